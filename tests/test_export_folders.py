"""Tests that partitioned exports write one file per coin and are read with few tasks. The data is synthetic."""

from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import concat, lit, raise_error

from moodtape.session import get_shuffle_partitions
from moodtape.sources.exports import export_hours, export_posts, read_export
from tests.comparing import assert_same_rows
from tests.observing import get_max_stage_tasks, unmounted
from tests.rows import time_at, make_df


def make_numbered_posts_df(spark, count):
    return spark.range(count).select(
        concat(lit("c"), "id").alias("coin"), "id", lit("moon").alias("text")
    )


@pytest.mark.parametrize("coins", [0, 300])
def test_export_writes_one_file_per_coin_and_reads_with_bounded_task_count(
    spark, tmp_path, coins
):
    posts_df = make_numbered_posts_df(spark, coins)
    path = f"{tmp_path}/posts"
    export_posts(posts_df, path)
    assert get_max_stage_tasks(
        spark, lambda: read_export(spark, path, posts_df.schema).count()
    ) <= get_shuffle_partitions(spark)
    assert len(list(tmp_path.glob("posts/coin=*/*"))) == coins
    assert (tmp_path / "posts" / "_SUCCESS").exists() and list(tmp_path.iterdir()) == [
        tmp_path / "posts"
    ]
    assert_same_rows(read_export(spark, path, posts_df.schema), posts_df)


@pytest.mark.parametrize(
    "columns",
    [["hour", 'a "b", c.d', "value"], ["hour", "value", 'a "b", c.d'], ["hour"]],
)
def test_export_is_byte_identical_across_file_systems(spark, tmp_path, columns):
    def read_partition_bytes(export_name):
        return {
            path.parent.name: path.read_bytes()
            for path in tmp_path.glob(f"{export_name}/*/*.csv")
        }

    texts = [
        None,
        "",
        "#",
        "\ufeff🚀",
        "long " * 5000,
        *map("".join, product('a, "\\\r\n\0', repeat=3)),
    ]
    rows = [
        (("", "a/b", "é")[i % 3], time_at(-i / 7), text, i / 7)
        for i, text in enumerate(texts)
    ]
    hourly_df = make_df(
        spark,
        'coin string, hour timestamp, `a "b", c.d` string, value double',
        [*rows, ("é", *[None] * 3)],
    )
    hourly_df = hourly_df.select("coin", *(f"`{name}`" for name in columns))
    export_hours(hourly_df, f"{tmp_path}/near")
    with unmounted(spark, tmp_path) as remote_root:
        export_hours(hourly_df, f"{remote_root}/far")
    assert len(read_partition_bytes("near")) == 3 and read_partition_bytes(
        "near"
    ) == read_partition_bytes("far")


def test_export_cleans_up_on_failure_and_does_not_overwrite(spark, tmp_path):
    posts_df = make_numbered_posts_df(spark, 3)
    path = f"{tmp_path}/posts"
    with pytest.raises(Exception, match="unreadable"):
        export_posts(
            posts_df.withColumn("text", raise_error("unreadable").cast("string")), path
        )
    assert not list(tmp_path.iterdir())
    export_posts(posts_df, path)
    with pytest.raises(AnalysisException, match="already exists"):
        export_posts(posts_df.limit(1), path)
    assert_same_rows(read_export(spark, path, posts_df.schema), posts_df)

"""Tests for word tokenization, shuffle bundles, prefix sums and row replication."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, when

from moodtape.llm.bundles import (
    ShuffleRoute,
    partition_into_bundles,
    unpack_bundles,
    compress_ints,
    unpack,
)
from moodtape.llm.rows import replicate_rows, row_key, with_prefix_sum
from moodtape.llm.texts import TokenizedTexts, slice_bounds
from moodtape.session import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, words


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 abé")))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(["sliced off", *texts], pa.string())[1:])
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    assert tokenized.joined(
        np.arange(len(tokenized.ids)), tokenized.counts
    ).to_pylist() == [" ".join(words(text)) for text in texts]


def test_slice_bounds_cover_all_rows_without_splitting_long_texts():
    assert list(slice_bounds(pa.array(["ab", "c", "d" * 50, "", "e" * 9]), 10)) == [
        (0, 3),
        (3, 5),
    ]
    assert list(slice_bounds(pa.array([], pa.string()))) == []


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 2)))
def test_integer_compression_round_trips(values):
    assert unpack(compress_ints(np.array(values, np.int64))).tolist() == values


def test_partitioning_preserves_record_order_within_shard():
    bundles = partition_into_bundles(
        np.array([70_000, 1, 70_000, 1]), value=np.array([9, 8, 7, 6])
    )
    assert bundles["shard"].to_pylist() == [1, 70_000]
    assert unpack_bundles(bundles, "value")[0].tolist() == [8, 6, 9, 7]


@settings(database=None, deadline=None)
@given(st.integers(1, 10**8), st.integers(2, 1000))
def test_shuffle_stages_respect_fan_out_limit(n_shards, fan_out):
    spans = ShuffleRoute(n_shards, ("value",), fan_out).spans
    assert spans[-1] == 1
    assert all(
        prev_span <= fan_out * span
        for prev_span, span in zip([n_shards, *spans], spans)
    )


@pytest.mark.parametrize(
    ("fan_out", "most_bundles"), [(1000, 20_000), (32, 4000), (10, 4000)]
)
def test_multi_stage_shuffle_delivers_each_record_once_in_fewer_bundles(
    spark, fan_out, most_bundles
):
    route = ShuffleRoute(1000, ("value",), fan_out)

    def emit_bundles(batches):
        for batch in batches:
            for values in [
                *np.array_split(batch["id"].to_numpy(), 10),
                np.empty(0, np.int64),
            ]:
                yield route.send(values * 7 % 1000, value=values)

    bundles = route.deliver(
        spark.range(20_000, numPartitions=4).mapInArrow(emit_bundles, route.schema)
    ).toArrow()
    actual = [
        (value, row["shard"])
        for row in bundles.to_pylist()
        for value in unpack(row["value"]).tolist()
    ]
    assert sorted(actual) == [(value, value * 7 % 1000) for value in range(20_000)]
    assert len(bundles) <= most_bundles


def test_prefix_sum_spans_range_partitions_of_skewed_null_group(spark):
    df = spark.range(300).withColumn("group", when(col("id") % 5 == 0, "rare"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_prefix_sum(
            df, "before", col("id"), [col("id")], within=["group"]
        )
    expected = [
        (n, sum(m for m in range(n) if (m % 5 == 0) == (n % 5 == 0)))
        for n in range(300)
    ]
    assert_same_rows(result_df.select("id", "before"), expected)


def test_replicating_duplicate_rows_yields_total_planned_copies(spark):
    docs = documents(
        spark, [(1, "same")] * 3000 + [(1, "other"), (None, None)], clashing=True
    )
    row_number = expr("row_number() OVER (PARTITION BY text ORDER BY doc_id)")
    plan = docs.select(
        row_key(),
        when(col("text") == "other", 0)
        .when(row_number <= 2500, 2)
        .otherwise(1)
        .alias("copies"),
    )
    replicated_df = replicate_rows(docs, row_key(), plan)
    assert replicated_df.columns == docs.columns
    assert_same_rows(replicated_df.groupBy("text").count(), [("same", 5500), (None, 2)])

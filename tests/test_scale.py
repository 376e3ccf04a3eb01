"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from moodtape.operators.posts import collect_searched_posts
from moodtape.operators.reaction import post_price_reaction
from moodtape.plans import backtests, market, personas, posts, sentiment, signals
from moodtape.plans.settings import RUN_TIME
from moodtape.plans.views import Views
from moodtape.session import session_settings
from moodtape.sources.keyed_table import KeyedTable
from moodtape.streaming.alerts import StreamingHistorySignals
from tests.rows import NOON, time_at, make_hourly_snapshots_df

NO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, tiny_data):
    with session_settings(spark, NO_BROADCAST_CONFIG):
        yield lambda query: get_final_plan(query(spark, tiny_data))


@pytest.mark.parametrize(
    "query",
    [
        backtests.persona_predictiveness,
        backtests.rolling_predictiveness,
        backtests.horizon_sweep,
        market.post_price_reaction,
        personas.persona_agreement,
        signals.sliding_timing_clusters,
        signals.smoothed_sentiment,
    ],
)
def test_query_scans_each_table_once_and_avoids_unscalable_operators(plan_of, query):
    plan = plan_of(query)
    scanned_tables = re.findall(r"FileScan parquet .*/(\w+)\.parquet", plan)
    assert len(scanned_tables) == len(set(scanned_tables)) > 0
    assert not re.search(
        "Python|CartesianProduct|NestedLoopJoin|SinglePartition|BroadcastExchange", plan
    )


def test_newest_posts_uses_partial_window_group_limits_and_predicate_pushdown(plan_of):
    plan = plan_of(posts.newest_posts)
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Exchange")
        == 2
    )
    assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(fetched_at", plan)
    assert "body" not in plan


def test_scans_prune_unused_columns(plan_of):
    read_schema = "coin:string,snapshot_ts:timestamp,close:double,hour:timestamp"
    assert f"ReadSchema: struct<{read_schema}>" in plan_of(backtests.forward_returns)
    assert "url" not in plan_of(sentiment.hourly_sentiment)


def test_search_join_keys_include_subreddit_and_token(plan_of):
    assert re.search(
        r"BroadcastHashJoin \[_forum#\d+, _token#\d+\]", plan_of(posts.search_posts)
    )


def test_keyed_table_pushes_down_date_filter(spark, tmp_path):
    snapshots_df = make_hourly_snapshots_df(spark, close=[1] * 100)
    table = KeyedTable(
        spark, str(tmp_path), snapshots_df.schema, ["coin", "hour"], time_key="hour"
    )
    table.replace(snapshots_df)
    with session_settings(spark, NO_BROADCAST_CONFIG):
        plan = get_final_plan(
            table.read(
                only=make_hourly_snapshots_df(spark, close=[1]).select("coin", "hour")
            )
        )
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(_part,\d+\)[^]]*GreaterThanOrEqual\(hour,2025-12-01",
        plan,
    )


def test_keyed_table_prunes_partitions_for_single_coin_read(spark, tmp_path):
    table = StreamingHistorySignals(spark, str(tmp_path)).history
    table.upsert(
        make_hourly_snapshots_df(spark, "vel", close=[1]).union(
            make_hourly_snapshots_df(spark, "tor", close=[2])
        )
    )
    initial_files = table.read().inputFiles()
    table.upsert(make_hourly_snapshots_df(spark, "tor", close=[3, 4]))
    with session_settings(spark, NO_BROADCAST_CONFIG):
        coin_df = table.read(
            only=make_hourly_snapshots_df(spark, "vel", close=[1]).select("coin")
        )
        assert coin_df.inputFiles() == initial_files
        assert re.search(
            r"PushedFilters: \[[^]]*EqualTo\(_part,\d+\)", get_final_plan(coin_df)
        )


@pytest.mark.parametrize("selection", ["run", "bursts"])
def test_hits_are_filtered_by_broadcast_semi_join_before_text_is_shuffled(
    plan_of, selection
):
    def query_searched_posts(spark, data_dir):
        views = Views(spark, data_dir)
        return collect_searched_posts(views.search_hits, views.coins, RUN_TIME)

    plan_lines = plan_of(
        query_searched_posts if selection == "run" else signals.burst_top_posts
    ).splitlines()
    (scan_index,) = (
        i for i, line in enumerate(plan_lines) if "FileScan" in line and "body" in line
    )
    downstream_operator = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Join|Exchange|Sort", line)
    )
    assert re.search("BroadcastHashJoin .*LeftSemi", downstream_operator)


def test_price_join_splits_skewed_partition(spark):
    skewed_posts_df = spark.range(50_000, numPartitions=8).select(
        when(col("id") % 3 > 0, "vel")
        .otherwise(col("id").cast("string"))
        .alias("coin"),
        timestamp_micros(unix_micros(lit(NOON)) + col("id")).alias("created_at"),
    )
    skew_join_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, NO_BROADCAST_CONFIG | skew_join_config):
        assert "skew=true" in get_final_plan(
            post_price_reaction(
                skewed_posts_df,
                make_hourly_snapshots_df(spark, close=[1], close_time=[time_at(0, 59)]),
            )
        )

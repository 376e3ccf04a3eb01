"""Tests comparing the skew-resistant operators with equivalent window functions and Python loops."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, collect_list, count, desc, least, lit

from moodtape.operators.components import connected_components
from moodtape.operators.ranking import top_n_per_key, with_average_ranks
from moodtape.operators.salting import with_group_aggregates
from moodtape.operators.series import SeriesStep, apply_series_steps
from tests.comparing import assert_same_rows
from tests.rows import time_at, make_df


@pytest.mark.parametrize(("before", "after"), [(0, 1), (1, 0), (3, 2), (0, 0)])
def test_series_steps_match_window_partitioned_by_coin(spark, before, after):
    rng = Random(1)
    hours_by_coin = {
        "dense": range(-3000, 3000),
        "sparse": rng.sample(range(-500_000, 50_000), 200),
        "patchy": rng.sample(range(20_000), 120),
        "single": [7],
    }
    input_df = make_df(
        spark,
        "coin string, hour timestamp, value int",
        [
            (coin, time_at(hour), hour)
            for coin in hours_by_coin
            for hour in hours_by_coin[coin]
        ],
    )

    def with_frame_values(df, window):
        return df.withColumn(
            "around", collect_list("value").over(window.rowsBetween(-before, after))
        )

    expected_df = with_frame_values(
        input_df, Window.partitionBy("coin").orderBy("hour")
    )
    assert_same_rows(
        apply_series_steps(input_df, SeriesStep(with_frame_values, before, after)),
        expected_df,
    )


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_n_per_key_handles_hot_key(spark, limit):
    df = spark.range(5000).select("id", (col("id") > 0).alias("hot"))
    expected = [(0, False, 1)] + [
        (5000 - position, True, position) for position in range(1, limit + 1)
    ]
    assert_same_rows(top_n_per_key(df, ["hot"], [desc("id")], limit), expected)


def test_top_n_per_key_rejects_limit_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_n_per_key(spark.range(1), ["id"], [asc("id")], 0)


def test_group_aggregates_match_window_aggregation(spark):
    df = spark.range(5000).select("id", least("id", lit(3)).alias("key"))
    result_df = with_group_aggregates(
        df, ["key"], "id", count("*").alias("size")
    ).select("id", "key", "size")
    assert_same_rows(
        result_df, df.withColumn("size", count("*").over(Window.partitionBy("key")))
    )


def test_average_ranks_handle_ties_and_extreme_values(spark):
    rng = Random(2)
    edge_values = [0.0, -0.0, 1.0, -1.0, 1e-300, -1e300, 1e300]
    rows = [
        (row_id, row_id % 3, rng.choice([*edge_values, rng.gauss(0, 0.01)]))
        for row_id in range(400)
    ]

    def compute_average_rank(key, value):
        group_values = [other for _, other_key, other in rows if other_key == key]
        return (
            sum(other < value for other in group_values)
            + (group_values.count(value) + 1) / 2
        )

    ranked_df = with_average_ranks(
        make_df(spark, "name int, key int, x double", rows),
        "key",
        ["x"],
        spread_by="name",
    )
    assert_same_rows(
        ranked_df.select("name", "x_rank"),
        [(row_id, compute_average_rank(key, value)) for row_id, key, value in rows],
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(100, 400), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    cycle_edges = [(1, 2), (2, 3), (3, 1), (2, 1)]
    edges_df = make_df(
        spark,
        "one int, other int",
        [*zip(path_nodes, path_nodes[1:]), *star_edges, *cycle_edges, (9, 9)],
    )
    expected = [
        (node, min(component))
        for component in (range(100, 400), range(1000, 2000), range(1, 4))
        for node in component
    ]
    assert_same_rows(connected_components(edges_df), expected)

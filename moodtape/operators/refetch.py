"""Plan requests to backfill the candles needed to price posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    sort_array,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

from moodtape.functions.columns import explode_cases
from moodtape.functions.times import HOUR, period_index, period_start
from moodtape.sources.workspace import materialize


def candle_refetch_plan(
    posts: DataFrame, candles: DataFrame, catalog: DataFrame, max_candles: int = 500
) -> DataFrame:
    """Plan the fewest requests of at most ``max_candles`` hours that cover each coin's missing and unfinished candles.

    A post needs the candles for its UTC hour and the next. ``candles`` must be unique by coin and hour; a candle
    fetched at or before its ``close_time`` is unfinished. ``unpriced_posts`` counts the posts in a request's
    missing hours. Each request's start depends on the previous one, so a coin's pending hours are collected
    into a single array of hour indexes.
    """
    hour = period_start("created_at", HOUR)
    next_hour = timestamp_seconds(unix_seconds(hour) + HOUR.seconds)
    post_hours = posts.select(
        "coin",
        explode_cases([{"hour": hour, "posts": 1}, {"hour": next_hour, "posts": 0}]),
    )
    required_hours = (
        post_hours.dropna().groupBy("coin", "hour").agg(F.sum("posts").alias("posts"))
    )
    fetched_hours = candles.select(
        "coin", "hour", (col("fetched_at") <= col("close_time")).alias("unfinished")
    )
    is_missing = col("unfinished").isNull()
    pending_hours = required_hours.join(fetched_hours, ["coin", "hour"], "left").filter(
        is_missing | col("unfinished")
    )
    pending_hours = materialize(
        pending_hours.withColumn("number", period_index("hour", HOUR))
    )

    def append_if_uncovered(starts: Column, hour_index: Column) -> Column:
        is_covered = hour_index < try_element_at(starts, lit(-1)) + max_candles
        return when(is_covered, starts).otherwise(array_append(starts, hour_index))

    def block_index(name: str) -> Column:
        return floor(col(name) / max_candles)

    starts = aggregate(
        sort_array(collect_list("number")),
        array().cast("array<long>"),
        append_if_uncovered,
    )
    requests = pending_hours.groupBy("coin").agg(explode(starts).alias("start"))
    requests = requests.withColumn(
        "block", explode(array(block_index("start"), block_index("start") + 1))
    )
    return (
        pending_hours.withColumn("block", block_index("number"))
        .join(requests.join(catalog, "coin"), ["coin", "block"])
        .filter((col("number") - col("start")).between(0, max_candles - 1))
        .groupBy("coin", col("binance_pair").alias("pair"), "start")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            (F.max("number") - col("start") + 1).cast("int").alias("candles"),
            count_if(is_missing).alias("missing_hours"),
            count_if("unfinished").alias("unfinished_hours"),
            F.sum(when(is_missing, col("posts")).otherwise(0)).alias("unpriced_posts"),
        )
        .drop("start")
    )

"""Forum attention metrics: trending coins, co-mentions, unlisted cashtags and top posts in volume bursts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    collect_set,
    count,
    date_add,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from moodtape.functions.statistics import percentiles
from moodtape.functions.text import compose_text
from moodtape.functions.times import MARKET_ZONE, local_date, micros_between
from moodtape.operators.hourly import count_mentions_per_bar, with_hour
from moodtape.operators.posts import coin_posts, get_hits_by_id
from moodtape.operators.ranking import first_row_per_key, top_n_per_key
from moodtape.operators.signals import volume_bursts
from moodtape.sources.workspace import materialize

_CASHTAG_PATTERN = r"\$([a-z]{2,6})(?![a-z0-9])"
# A sketch with 2**14 registers has a standard error of 0.8% and stays small at low cardinality.
_HLL_LG_CONFIG_K = 14
_COINS_PER_TILE = 256


def trending_coins(
    posts: DataFrame, limit: int = 10, zone: str = MARKET_ZONE
) -> DataFrame:
    """Return each day's top ``limit`` coins by day-over-day mention growth, with their share of daily mentions."""
    daily = materialize(
        posts.filter(col("created_at").isNotNull())
        .groupBy(local_date("created_at", zone).alias("day"), "coin")
        .agg(count("*").alias("mentions"))
    )
    previous_day = daily.select(
        date_add("day", 1).alias("day"),
        "coin",
        col("mentions").alias("previous_mentions"),
    )
    joined = daily.join(previous_day, ["day", "coin"], "left").fillna(
        0, ["previous_mentions"]
    )
    growth = col("mentions") - col("previous_mentions")
    share = col("mentions") / col("total")
    return (
        top_n_per_key(joined, ["day"], [growth.desc(), asc("coin")], limit)
        .join(daily.groupBy("day").agg(F.sum("mentions").alias("total")), "day")
        .select(
            "day",
            "position",
            "coin",
            "mentions",
            "previous_mentions",
            share.alias("share"),
        )
    )


def coin_co_mentions(hits: DataFrame) -> DataFrame:
    """Return the pairs of coins that share posts, with the Jaccard similarity of their post sets as ``overlap``.

    To avoid a self-join on hits, posts are first counted by their set of coins, whose size is bounded by
    the catalog. Only the distinct sets are then expanded into pairs.
    """
    coins_per_post = hits.groupBy("post_id").agg(
        sort_array(collect_set("coin")).alias("coins")
    )
    coin_sets = materialize(coins_per_post.groupBy("coins").count())
    totals = (
        coin_sets.select(explode("coins").alias("coin"), "count")
        .groupBy("coin")
        .sum("count")
    )
    overlap = col("shared_posts") / (
        col("posts_a") + col("posts_b") - col("shared_posts")
    )
    return (
        _count_posts_per_coin_pair(coin_sets.filter(size("coins") > 1))
        .join(totals.toDF("coin_a", "posts_a"), "coin_a")
        .join(totals.toDF("coin_b", "posts_b"), "coin_b")
        .select(
            "coin_a",
            "coin_b",
            "shared_posts",
            "posts_a",
            "posts_b",
            overlap.alias("overlap"),
        )
    )


def _count_posts_per_coin_pair(coin_sets: DataFrame) -> DataFrame:
    """Count posts per coin pair. Large sets are split into tiles so that no single task explodes a whole set."""

    def explode_tile_starts(first_start: Column) -> Column:
        return explode(sequence(first_start, size("coins"), lit(_COINS_PER_TILE)))

    def slice_tile(start_col: str) -> Column:
        return F.slice("coins", col(start_col), _COINS_PER_TILE)

    return (
        coin_sets.withColumn("start_a", explode_tile_starts(lit(1)))
        .withColumn("start_b", explode_tile_starts(col("start_a")))
        .select(
            slice_tile("start_a").alias("tile_a"),
            slice_tile("start_b").alias("tile_b"),
            "count",
        )
        .repartition("tile_a", "tile_b")
        .select(explode("tile_a").alias("coin_a"), "tile_b", "count")
        .select("coin_a", explode("tile_b").alias("coin_b"), "count")
        .filter(col("coin_a") < col("coin_b"))
        .groupBy("coin_a", "coin_b")
        .agg(F.sum("count").alias("shared_posts"))
    )


def burst_top_posts(bars: DataFrame, hits: DataFrame, limit: int = 3) -> DataFrame:
    """Return full hit rows for the ``limit`` most commented posts per burst hour, with ``position`` and ``mentions``.

    Bursts and ranks are computed from one scan of a narrow projection; text is fetched only for the top posts.
    """
    posts = materialize(
        coin_posts(hits).select(
            "coin", "post_id", "hit_id", "created_at", "num_comments"
        )
    )
    bursts = (
        volume_bursts(count_mentions_per_bar(bars, posts))
        .filter("volume_burst")
        .select("coin", "hour", "mentions")
    )
    order = [desc_nulls_last("num_comments"), asc("post_id")]
    ranked = top_n_per_key(with_hour(posts), ["coin", "hour"], order, limit).join(
        bursts, ["coin", "hour"]
    )
    top_posts = materialize(ranked.select("hit_id", "hour", "position", "mentions"))
    return get_hits_by_id(hits, top_posts).join(top_posts, "hit_id")


def estimate_distinct_posts(hits: DataFrame) -> DataFrame:
    """Return exact ``hits`` and approximate distinct ``posts`` per coin and UTC day. A null key marks a total row.

    Hits are scanned once to build a HyperLogLog sketch per coin and day; the totals merge those sketches.
    """
    sketches = (
        hits.filter(col("created_at").isNotNull())
        .groupBy("coin", local_date("created_at", "UTC").alias("day"))
        .agg(
            count("*").alias("hits"),
            hll_sketch_agg(xxhash64("post_id"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return sketches.cube("coin", "day").agg(
        F.sum("hits").alias("hits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("posts"),
    )


def estimate_fetch_delays(
    hits: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each coin's maximum and approximate percentile delays, in seconds, from post creation to first hit."""
    return (
        first_row_per_key(hits, ["coin", "post_id"], [asc("fetched_at"), asc("hit_id")])
        .filter(col("created_at").isNotNull())
        .withColumn("delay", micros_between("created_at", "fetched_at") / 1e6)
        .groupBy("coin")
        .agg(
            count("*").alias("posts"),
            F.max("delay").alias("max_delay"),
            *percentiles("delay", percents)
        )
    )


def unlisted_cashtags(
    posts: DataFrame, catalog: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the cashtags missing from the catalog that make up at least ``min_share`` of all unlisted tag mentions.

    Tags have at most six letters, so exact counts pre-aggregate before the shuffle as effectively as a sketch would.
    """
    tags = array_distinct(
        regexp_extract_all(lower(compose_text()), lit(_CASHTAG_PATTERN), 1)
    )
    counts = materialize(
        posts.select(explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("posts"))
        .join(catalog.select(lower("symbol").alias("tag")), "tag", "left_anti")
    )
    return counts.filter(
        col("posts") / counts.agg(F.sum("posts")).scalar() >= min_share
    )

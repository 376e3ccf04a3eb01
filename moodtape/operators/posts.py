"""Deduplicate overlapping search hits to the latest row per post."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from moodtape.functions.times import as_utc
from moodtape.operators.joins import broadcast_if_small
from moodtape.operators.ranking import first_row_per_key, top_n_per_key
from moodtape.sources.workspace import materialize

POST_COLUMNS = (
    "coin",
    "post_id",
    "subreddit",
    "search_term",
    "title",
    "body",
    "num_comments",
    "created_at",
    "reddit_url",
    "external_url",
)
SEARCH_KEYS = ("coin", "subreddit", "search_term")
LOOKBACK = timedelta(days=30)


def latest_hit_order() -> list[Column]:
    """Return the sort order for a post's hits: latest run first, with ties going to the first search that found it."""
    return [desc("fetched_at"), asc("hit_id")]


def hit_precedence() -> Column:
    """Return :func:`latest_hit_order` as a comparable struct that is greatest for the latest hit."""
    return struct("fetched_at", bitwise_not("hit_id").alias("earliness"))


def coin_posts(hits: DataFrame) -> DataFrame:
    """Return the latest hit per coin and post. A post that matches several coins has one row for each."""
    return first_row_per_key(hits, ["coin", "post_id"], latest_hit_order())


def forum_posts(hits: DataFrame) -> DataFrame:
    """Return the latest hit per post across all coins."""
    return first_row_per_key(hits, ["post_id"], latest_hit_order())


def dedup_posts(hits: DataFrame) -> DataFrame:
    """Return :func:`coin_posts` with a ``hits`` column counting the distinct hits per coin and post."""
    counts = hits.groupBy("coin", "post_id").agg(count_distinct("hit_id").alias("hits"))
    return (
        coin_posts(hits)
        .join(counts, ["coin", "post_id"])
        .select(*POST_COLUMNS, "fetched_at", "hits")
    )


def is_recent(run_time: datetime) -> Column:
    """Return whether a post was created in the 30 days up to and including ``run_time``."""
    end = as_utc(run_time)
    return (col("created_at") > end - LOOKBACK) & (col("created_at") <= end)


def limit_posts_per_search(
    posts: DataFrame, search_keys: Sequence[str], limit: int | None
) -> DataFrame:
    """Keep the newest ``limit`` posts per search and add ``position``. ``None`` returns ``posts`` unchanged."""
    if limit is None:
        return posts
    return top_n_per_key(
        posts, search_keys, [desc("created_at"), asc("post_id")], limit
    )


def select_recent_hits(
    hits: DataFrame, run_time: datetime, limit: int | None = 100
) -> DataFrame:
    """Select the hits for each search's newest ``limit`` posts in the lookback window, as of ``run_time``.

    A post's creation time comes from its latest hit, so the lookback filter must run after deduplication.
    """
    fetched_hits = hits.filter(col("fetched_at") <= as_utc(run_time))
    latest_hits = first_row_per_key(
        fetched_hits, [*SEARCH_KEYS, "post_id"], latest_hit_order()
    )
    return limit_posts_per_search(
        latest_hits.filter(is_recent(run_time)), SEARCH_KEYS, limit
    )


def collect_searched_posts(
    hits: DataFrame, catalog: DataFrame, run_time: datetime, limit: int | None = 100
) -> DataFrame:
    """Return the hits from :func:`select_recent_hits` for catalog coins, deduplicated by coin and post.

    Hits are selected using only keys and timestamps; text is then fetched for the selected hits.
    """
    hit_ids = materialize(
        coin_posts(select_recent_hits(hits, run_time, limit))
        .join(catalog, "coin")
        .select("hit_id")
    )
    return get_hits_by_id(
        hits.filter(is_recent(run_time) & (col("fetched_at") <= as_utc(run_time))),
        hit_ids,
    )


def get_hits_by_id(hits: DataFrame, hit_ids: DataFrame) -> DataFrame:
    """Return the deduplicated hits whose ``hit_id`` is in ``hit_ids``, which should be materialized.

    If the IDs fit in a broadcast, other hits are dropped in the scan stage and their text is never shuffled.
    """
    matched_hits = hits.join(
        broadcast_if_small(hit_ids.select("hit_id")), "hit_id", "left_semi"
    )
    return first_row_per_key(matched_hits, ["hit_id"], latest_hit_order())


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def merge_post_sources(search_posts: DataFrame, feed_posts: DataFrame) -> DataFrame:
    """Merge both sources into one row per coin and post, with ``found_by`` set to ``search``, ``feed`` or ``both``.

    The schemas may differ. If a post is in both sources, all values come from the search row.
    """
    combined = union_batches(
        search_posts.withColumn("_searched", lit(True)),
        feed_posts.withColumn("_searched", lit(False)),
    )
    found_by = (
        when(F.min("_searched"), "search")
        .when(F.max("_searched"), "both")
        .otherwise("feed")
    )
    value_columns = [
        name
        for name in combined.columns
        if name not in ("coin", "post_id", "_searched")
    ]
    return combined.groupBy("coin", "post_id").agg(
        found_by.alias("found_by"),
        *(max_by(name, "_searched").alias(name) for name in value_columns),
    )


def search_term_yield(hits: DataFrame, plan: DataFrame) -> DataFrame:
    """Count the posts contributed by each search that appears in ``plan`` or ``hits``.

    ``posts`` counts the distinct posts it found, ``sole_posts`` those that no other search for the coin
    found, and ``credited_posts`` those whose latest hit came from it. Hits are first aggregated to one row
    per search and post, so each window partition is bounded by the coin's number of searches.
    """
    post_window = Window.partitionBy("coin", "post_id")
    attribution = (
        hits.groupBy(*SEARCH_KEYS, "post_id")
        .agg(F.max(hit_precedence()).alias("best_hit"))
        .select(
            *SEARCH_KEYS,
            (count("*").over(post_window) == 1).alias("sole"),
            (col("best_hit") == F.max("best_hit").over(post_window)).alias("credited"),
        )
    )
    return (
        union_batches(
            attribution, plan.select(*SEARCH_KEYS, lit(True).alias("in_plan"))
        )
        .groupBy(*SEARCH_KEYS)
        .agg(
            (count("in_plan") > 0).alias("planned"),
            count("sole").alias("posts"),
            count_if("sole").alias("sole_posts"),
            count_if("credited").alias("credited_posts"),
        )
    )

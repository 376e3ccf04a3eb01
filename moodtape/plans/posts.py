"""Queries that collect posts from search results and the feed, and summarize their coin mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtape.jobs.quarantine import quarantine_feed_lines
from moodtape.operators import attention, feed, hourly, posts, search
from moodtape.plans.settings import (
    FORUM_SITE,
    OVERRIDE_SUBREDDIT,
    REPORT_ZONES,
    RUN_TIME,
)
from moodtape.plans.views import Views
from moodtape.sources.workspace import get_output_folder


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each feed post. Lines that are not valid submissions are quarantined."""
    views = Views(spark, data_dir)
    quarantine_feed_lines(views.feed_lines, get_output_folder(spark))
    return views.feed_posts


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered list of searches from the coin catalog."""
    return search.search_plan(Views(spark, data_dir).coins)


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed posts against the search plan and flag the first matching search for each coin and post."""
    views = Views(spark, data_dir)
    matches = search.match_posts(views.feed_posts, search.search_plan(views.coins))
    return search.mark_first_hits(
        matches.select(*search.SEARCH_COLUMNS, "post_id", "created_at")
    )


def search_one_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect a run's posts, overriding every coin's configured subreddits with a single subreddit."""
    views = Views(spark, data_dir)
    received_posts = feed.parse_posts(
        views.feed_lines.filter(col("received_at") <= RUN_TIME), FORUM_SITE
    )
    matched_posts = search.collect_feed_posts(
        received_posts,
        search.search_plan(views.coins, subreddit=OVERRIDE_SUBREDDIT),
        RUN_TIME,
    )
    return matched_posts.select("coin", "post_id", "search_term", "title", "created_at")


def newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent posts from the last month per coin, subreddit and term, as collected by a run."""
    recent_hits = posts.select_recent_hits(Views(spark, data_dir).search_hits, RUN_TIME)
    return recent_hits.select(
        *posts.SEARCH_KEYS, "post_id", "position", "hit_id", "fetched_at", "created_at"
    )


def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping search results to the latest row per coin and post."""
    return posts.dedup_posts(Views(spark, data_dir).search_hits)


def merge_post_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the posts from the remote search and the feed, showing which posts each source missed."""
    views = Views(spark, data_dir)
    common_columns = [
        "coin",
        "post_id",
        "search_term",
        "title",
        "num_comments",
        "created_at",
    ]
    feed_hits = search.first_hits(
        search.match_posts(views.feed_posts, search.search_plan(views.coins))
    )
    return posts.merge_post_sources(
        views.coin_posts.select(*common_columns, "fetched_at"),
        feed_hits.select(*common_columns),
    )


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yield of each search, identifying redundant searches and those with no results."""
    views = Views(spark, data_dir)
    return posts.search_term_yield(views.search_hits, search.search_plan(views.coins))


def local_hour_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coin's posts by local hour in the New York and Kolkata time zones."""
    return hourly.local_hour_mentions(Views(spark, data_dir).coin_posts, REPORT_ZONES)


def trending_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten coins by growth in mentions."""
    return attention.trending_coins(Views(spark, data_dir).coin_posts)


def coin_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins mentioned in the same posts, whose sentiment series are therefore not independent."""
    return attention.coin_co_mentions(Views(spark, data_dir).search_hits)


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post counts per coin and day, with totals, directly from the raw search hits."""
    return attention.estimate_distinct_posts(Views(spark, data_dir).search_hits)


def approx_fetch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coin's delay from post creation to first fetch, which determines a run's lookback window."""
    return attention.estimate_fetch_delays(Views(spark, data_dir).search_hits)


def approx_unlisted_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently mentioned tickers in the feed that are missing from the coin catalog."""
    views = Views(spark, data_dir)
    return attention.unlisted_cashtags(views.feed_posts, views.coins)

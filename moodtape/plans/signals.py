"""Queries that detect anomalies in the hourly history and in posts."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import attention, campaigns, rolling, scoring, signals, timing
from moodtape.plans.views import Views


def price_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly history with its price trend, flagging hours in which strong sentiment opposes the trend."""
    flagged = signals.price_divergence(Views(spark, data_dir).history)
    return flagged.select(
        "coin", "hour", "average_sentiment", "price_trend", "sentiment_price_divergence"
    )


def volume_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each hour's mention count and flag bursts."""
    return signals.volume_bursts(
        Views(spark, data_dir).history.select("coin", "hour", "mentions")
    )


def flagged_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in the loaded history with a sentiment-price divergence or a mention burst."""
    return signals.flagged_hours(signals.flag_signals(Views(spark, data_dir).history))


def signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coin's total hours, hours with posts and flagged hours."""
    return signals.signal_counts(signals.flag_signals(Views(spark, data_dir).history))


def smoothed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a time-decayed sentiment index that carries over hours without posts instead of dropping to zero."""
    return rolling.smoothed_sentiment(Views(spark, data_dir).history)


def burst_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify only the three most commented posts of each burst hour, since burst detection needs just counts."""
    views = Views(spark, data_dir)
    scored = scoring.score_sentiment(
        attention.burst_top_posts(views.bars, views.search_hits), views.classifier
    )
    return scored.select(
        "coin",
        "hour",
        "position",
        "mentions",
        "post_id",
        "title",
        "num_comments",
        "sentiment_score",
    )


def coordinated_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute tumbling windows with at least three posts about one coin, including the post IDs."""
    return timing.coordinated_timing(Views(spark, data_dir).coin_posts)


def coordinated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timing clusters as one row per post. Use this when a window's IDs would not fit in one row."""
    return timing.coordinated_posts(Views(spark, data_dir).coin_posts)


def sliding_timing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of closely timed posts, including those that span a ten-minute tumbling window boundary."""
    return timing.sliding_timing_clusters(Views(spark, data_dir).coin_posts)


def campaign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts transitively connected by a shared URL or title within minutes, across coins and forums."""
    return campaigns.campaign_groups(Views(spark, data_dir).forum_posts)

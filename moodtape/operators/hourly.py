"""Aggregate posts by hour, join them to price bars, and roll the result up to days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from moodtape import schemas
from moodtape.defaults import PERSONA_KEYS
from moodtape.functions.columns import explode_cases
from moodtape.functions.times import MARKET_ZONE, hour_bucket, local_date, local_text
from moodtape.operators.scoring import persona_score


def with_hour(posts: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Add the ``hour`` bucket of ``created_at`` in time zone ``zone``, dropping posts with no timestamp."""
    return posts.filter(col("created_at").isNotNull()).withColumn(
        "hour", hour_bucket("created_at", zone)
    )


def sentiment_aggregates() -> list[Column]:
    """Return the aggregates for scored posts. Failed posts count as mentions but are excluded from the means."""
    return [
        avg("sentiment_score").alias("average_sentiment"),
        count("post_id").alias("mentions"),
        avg("confidence").alias("average_confidence"),
    ]


def hourly_sentiment(scored_posts: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Compute :func:`sentiment_aggregates` for each coin and hour that has posts."""
    return (
        with_hour(scored_posts, zone)
        .groupBy("coin", "hour")
        .agg(*sentiment_aggregates())
    )


def hourly_personas(
    judged_posts: DataFrame,
    personas: Sequence[str] = PERSONA_KEYS,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Compute each persona's mean score, the mean divergence and the mention count per coin and hour.

    A mean is null if there are no values to average or ``judged_posts`` has no score column for the persona.
    """

    def mean_score(persona: str) -> Column:
        has_score_column = f"{persona}_score" in judged_posts.columns
        return avg(
            persona_score(persona) if has_score_column else lit(None).cast("int")
        ).alias(f"{persona}_avg_score")

    return (
        with_hour(judged_posts, zone)
        .groupBy("coin", "hour")
        .agg(
            *map(mean_score, personas),
            avg("persona_divergence").alias("persona_divergence_avg"),
            count("post_id").alias("mentions"),
        )
    )


def market_sentiment(bars: DataFrame, hourly_metrics: DataFrame) -> DataFrame:
    """Left-join hourly sentiment metrics to the bars, filling missing metrics with 0."""
    metrics = [
        coalesce(name, lit(0)).alias(name) for name in schemas.SENTIMENT_METRICS.names
    ]
    return bars.join(hourly_metrics, ["coin", "hour"], "left").select(
        *bars.columns, *metrics
    )


def count_mentions_per_bar(bars: DataFrame, posts: DataFrame) -> DataFrame:
    """Count ``mentions`` for each bar's coin and hour. The posts do not need to be scored."""
    counts = (
        with_hour(posts).groupBy("coin", "hour").agg(count("post_id").alias("mentions"))
    )
    return (
        bars.select("coin", "hour")
        .join(counts, ["coin", "hour"], "left")
        .fillna(0, ["mentions"])
    )


def market_personas(hourly_df: DataFrame, persona_scores: DataFrame) -> DataFrame:
    """Left-join hourly persona means to ``hourly_df``, leaving them null for unmatched hours."""
    return hourly_df.join(persona_scores.drop("mentions"), ["coin", "hour"], "left")


def local_hour_mentions(posts: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Count posts per time zone, coin and local hour in a single pass."""
    buckets = explode_cases(
        {"zone": zone, "hour": hour_bucket("created_at", zone)} for zone in zones
    )
    dated_posts = posts.filter(col("created_at").isNotNull())
    counts = dated_posts.select("coin", buckets).groupBy("zone", "coin", "hour").count()
    label = coalesce(
        *(when(col("zone") == zone, local_text("hour", zone)) for zone in zones)
    )
    return counts.select(
        "zone",
        "coin",
        "hour",
        label.alias("local_hour"),
        col("count").alias("mentions"),
    )


def daily_market_sentiment(hourly_df: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Roll :func:`market_sentiment` up to calendar days in ``zone``, weighting hourly sentiment by mentions."""
    weighted_mean = try_divide(
        F.sum(col("average_sentiment") * col("mentions")), F.sum("mentions")
    )
    return hourly_df.groupBy("coin", local_date("hour", zone).alias("day")).agg(
        count("*").alias("hours"),
        min_by("open", "hour").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "hour").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("mentions").alias("mentions"),
        coalesce(F.round(weighted_mean, 9), lit(0.0)).alias("average_sentiment"),
    )

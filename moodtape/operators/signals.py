"""Hourly anomaly flags: sentiment that opposes the price trend, and bursts of mentions."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lit,
    signum,
    sqrt,
    struct,
    when,
)

from moodtape.functions.numbers import finite_or_null, relative_change
from moodtape.operators.history import coverage_aggregates
from moodtape.operators.series import SeriesStep, apply_series_steps

TREND_WINDOW_ROWS = 6
MIN_SENTIMENT = 0.15
MIN_PRICE_MOVE = 0.005
BURST_WINDOW_ROWS = 24
BURST_Z_THRESHOLD = 2.0

FLAG_COLUMNS = ("sentiment_price_divergence", "volume_burst")
FLAGGED_HOUR_COLUMNS = (
    "coin",
    "hour",
    "close",
    "average_sentiment",
    "mentions",
    *FLAG_COLUMNS,
)


def divergence_step(
    trend_window: int = TREND_WINDOW_ROWS,
    min_sentiment: float = MIN_SENTIMENT,
    min_price_move: float = MIN_PRICE_MOVE,
) -> SeriesStep:
    """Build the series step used by :func:`price_divergence`."""
    if trend_window < 1:
        raise ValueError(f"trend_window must be at least 1, not {trend_window}")

    def apply(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        close = finite_or_null("close")
        sentiment = finite_or_null("average_sentiment")
        trend = col("price_trend")
        is_divergent = (
            (F.abs(sentiment) >= min_sentiment)
            & (F.abs(trend) >= min_price_move)
            & (signum(sentiment) != signum(trend))
        )
        trend_df = df.withColumn(
            "price_trend",
            relative_change(lag(close, trend_window).over(window_spec), close),
        )
        return trend_df.withColumn(
            "sentiment_price_divergence", coalesce(is_divergent, lit(False))
        )

    return SeriesStep(apply, before=trend_window)


def mention_stats_step(window: int, output_col: str) -> SeriesStep:
    """Build a step that adds rolling mention statistics for :func:`mentions_zscore` and :func:`is_burst`.

    The struct ``output_col`` is null unless the last ``window`` rows, including the current one, all have
    non-null mentions and are not all equal. The sums are integers, so they are exact and can be computed as
    differences of running totals.
    """
    if window < 2:
        raise ValueError(f"window must be at least 2, not {window}")

    def apply(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        mentions = col("mentions").try_cast("decimal(19,0)")
        aggs = {
            "count": F.count(mentions),
            "sum": F.sum(mentions),
            "squares": F.sum(mentions * mentions),
        }
        cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
        running_totals = struct(
            *(agg.over(cumulative_window).alias(key) for key, agg in aggs.items())
        )
        count, total, sum_squares = (
            col("_now")[key] - coalesce(col("_then")[key], lit(0)) for key in aggs
        )
        scaled_variance = window * sum_squares - total * total
        stats = struct(
            lit(window).alias("rows"),
            (window * mentions - total).alias("excess"),
            scaled_variance.alias("scatter"),
        )
        return (
            df.withColumn("_now", running_totals)
            .withColumn("_then", lag("_now", window).over(window_spec))
            .withColumn(
                output_col, when((count == window) & (scaled_variance > 0), stats)
            )
            .drop("_now", "_then")
        )

    return SeriesStep(apply, before=window - 1)


def mentions_zscore(stats: Column) -> Column:
    """Return the z-score of a row's mentions within its window, using the sample standard deviation."""
    scaled_deviation, scaled_variance, n = (
        stats[name].cast("double") for name in ("excess", "scatter", "rows")
    )
    return scaled_deviation / sqrt(scaled_variance * n / (n - 1))


def is_burst(stats: Column, z_threshold: float) -> Column:
    """Return whether the z-score is at least the threshold, comparing squared integers so that ties are exact."""
    if z_threshold < 0:
        raise ValueError(f"z_threshold must not be negative, not {z_threshold}")
    threshold_squared = Fraction(z_threshold).limit_denominator(10_000) ** 2
    observed = (
        stats["excess"]
        * stats["excess"]
        * (stats["rows"] - 1)
        * threshold_squared.denominator
    )
    required = stats["scatter"] * stats["rows"] * threshold_squared.numerator
    return coalesce((stats["excess"] >= 0) & (observed >= required), lit(False))


def burst_step(
    window: int = BURST_WINDOW_ROWS, z_threshold: float = BURST_Z_THRESHOLD
) -> SeriesStep:
    """Build the series step used by :func:`volume_bursts`."""
    stats_step = mention_stats_step(window, "_surge")
    stats = col("_surge")
    burst_cols = {
        "mentions_zscore": mentions_zscore(stats),
        "volume_burst": is_burst(stats, z_threshold),
    }

    def apply(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return stats_step.apply(df, window_spec).withColumns(burst_cols).drop("_surge")

    return SeriesStep(apply, before=stats_step.before)


def price_divergence(
    hourly_df: DataFrame,
    trend_window: int = TREND_WINDOW_ROWS,
    min_sentiment: float = MIN_SENTIMENT,
    min_price_move: float = MIN_PRICE_MOVE,
) -> DataFrame:
    """Add ``price_trend`` over the last ``trend_window`` rows and flag hours where sentiment opposes it.

    The absolute sentiment and trend must be at least ``min_sentiment`` and ``min_price_move`` respectively.
    """
    return apply_series_steps(
        hourly_df, divergence_step(trend_window, min_sentiment, min_price_move)
    )


def volume_bursts(
    hourly_df: DataFrame,
    window: int = BURST_WINDOW_ROWS,
    z_threshold: float = BURST_Z_THRESHOLD,
) -> DataFrame:
    """Add ``mentions_zscore`` over the last ``window`` rows and flag hours at or above the threshold."""
    return apply_series_steps(hourly_df, burst_step(window, z_threshold))


def flag_signals(hourly_df: DataFrame) -> DataFrame:
    """Apply :func:`price_divergence` and :func:`volume_bursts` with their defaults in a single pass."""
    return apply_series_steps(hourly_df, divergence_step(), burst_step())


def any_flag() -> Column:
    """Return whether an hour has the divergence flag or the burst flag set."""
    return col("sentiment_price_divergence") | col("volume_burst")


def flagged_hours(flagged_df: DataFrame) -> DataFrame:
    """Return the hours with at least one flag set, with their close, sentiment and mentions."""
    return flagged_df.filter(any_flag()).select(*FLAGGED_HOUR_COLUMNS)


def signal_counts(flagged_df: DataFrame) -> DataFrame:
    """Return history coverage and flagged hour counts per coin, including coins with no flags."""
    divergence, burst = map(col, FLAG_COLUMNS)
    return flagged_df.groupBy("coin").agg(
        *coverage_aggregates(),
        count_if(divergence).alias("divergence_hours"),
        count_if(burst).alias("burst_hours"),
        count_if(divergence & burst).alias("both_hours"),
    )


def signal_report(flagged_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Union flagged hours and timing clusters into one row per coin, ``kind`` and ``starts_at``."""
    kinds = array(
        *(
            when(col(flag), kind)
            for flag, kind in zip(FLAG_COLUMNS, ("divergence", "burst"))
        )
    )
    hour_signals_df = flagged_df.withColumn(
        "kind", explode(array_compact(kinds))
    ).select(
        "coin",
        "kind",
        col("hour").alias("starts_at"),
        "close",
        "average_sentiment",
        "mentions",
    )
    cluster_signals_df = clusters_df.withColumn(
        "kind", lit("cluster")
    ).withColumnRenamed("bin_start", "starts_at")
    return hour_signals_df.unionByName(cluster_signals_df, allowMissingColumns=True)

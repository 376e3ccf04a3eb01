"""Backtest variants that evaluate the robustness of the sentiment signal."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from moodtape.functions.columns import explode_cases
from moodtape.functions.numbers import finite_or_null
from moodtape.functions.statistics import pearson, percentiles
from moodtape.functions.times import HOUR, hour_bucket, to_micros, micros_between
from moodtape.models.classifiers import Classifier
from moodtape.operators.backtest import (
    NEXT_RETURN_STEP,
    forward_return,
    with_forward_returns,
    has_min_mentions,
    rank_sources,
    forward_returns_step,
    backtest_aggregates,
    with_samples,
)
from moodtape.operators.hourly import with_hour
from moodtape.operators.ranking import with_average_ranks
from moodtape.operators.scoring import score_sentiment
from moodtape.operators.series import SeriesStep, apply_series_steps
from moodtape.operators.signals import (
    MIN_SENTIMENT,
    burst_step,
    divergence_step,
    is_burst,
    mention_stats_step,
)
from moodtape.sources.workspace import materialize


def horizon_sweep(
    history_df: DataFrame,
    horizons: Sequence[int] = (1, 2, 3, 6, 12, 24),
    min_mentions: Sequence[int] = (0, 1, 3, 10),
) -> DataFrame:
    """Backtest every coin for each horizon and minimum mention count, in a single pass over the history."""
    param_grid = explode_cases(
        {
            "horizon": horizon,
            "min_mentions": minimum,
            "forward_return": col(f"return_{horizon}"),
        }
        for horizon, minimum in product(horizons, min_mentions)
    )
    cases_df = with_forward_returns(history_df, horizons).select(
        "coin", "average_sentiment", "mentions", param_grid
    )
    samples_df = with_samples(
        cases_df, "average_sentiment", has_min_mentions(col("min_mentions"))
    )
    return samples_df.groupBy("coin", "horizon", "min_mentions").agg(
        *backtest_aggregates()
    )


def lead_lag_correlation(history_df: DataFrame, max_shift: int = 12) -> DataFrame:
    """Correlate each coin's sentiment with its return ``shift`` rows later; negative shifts use earlier returns."""
    shifts = range(-max_shift, max_shift + 1)

    def add_shifted_returns(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        shifted_returns = array(
            *(lead("forward_return", shift).over(window_spec) for shift in shifts)
        )
        return NEXT_RETURN_STEP.apply(df, window_spec).withColumn(
            "nearby", shifted_returns
        )

    shifted_df = apply_series_steps(
        history_df,
        SeriesStep(add_shifted_returns, before=max_shift, after=max_shift + 1),
    ).select(
        "coin",
        "average_sentiment",
        "mentions",
        posexplode("nearby").alias("place", "forward_return"),
    )
    samples_df = with_samples(shifted_df, "average_sentiment", has_min_mentions())
    return (
        samples_df.groupBy("coin", (col("place") - max_shift).alias("shift"))
        .agg(*backtest_aggregates())
        .drop("hit_rate")
    )


def point_in_time_backtest(snapshots_df: DataFrame) -> DataFrame:
    """Backtest each coin on the ``first`` sentiment saved after the hour ended and on its ``latest`` revision.

    A difference between the two is look-ahead bias. Both use the latest prices and come from one aggregation.
    """
    post_close_ts = when(
        micros_between("hour", "snapshot_ts") >= to_micros(HOUR), col("snapshot_ts")
    )
    signal_cols = ("average_sentiment", "mentions")
    history_df = snapshots_df.groupBy("coin", "hour").agg(
        max_by("close", "snapshot_ts").alias("close"),
        *(max_by(name, "snapshot_ts").alias(f"latest_{name}") for name in signal_cols),
        *(min_by(name, post_close_ts).alias(f"first_{name}") for name in signal_cols),
    )
    basis_cases = explode_cases(
        {"basis": basis, **{name: col(f"{basis}_{name}") for name in signal_cols}}
        for basis in ("latest", "first")
    )
    cases_df = forward_return(history_df).select("coin", "forward_return", basis_cases)
    return (
        with_samples(cases_df, "average_sentiment", has_min_mentions())
        .groupBy("coin", "basis")
        .agg(*backtest_aggregates())
    )


def cross_coin_rank_correlation(history_df: DataFrame, min_coins: int = 3) -> DataFrame:
    """Compute the hourly Spearman correlation across coins between sentiment and the next consecutive hour's return."""

    def add_samples(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        is_consecutive = micros_between(
            "hour", lead("hour").over(window_spec)
        ) == to_micros(HOUR)
        return with_samples(
            NEXT_RETURN_STEP.apply(df, window_spec),
            "average_sentiment",
            has_min_mentions() & is_consecutive,
        )

    sample_cols = ["sample_score", "sample_return"]
    samples_df = materialize(
        apply_series_steps(history_df, SeriesStep(add_samples, after=1)).select(
            "hour", "coin", *sample_cols
        )
    )
    has_sample = col("sample_score").isNotNull()
    ranked_df = with_average_ranks(
        samples_df.filter(has_sample), "hour", sample_cols, spread_by="coin"
    )
    coin_count = count("sample_score")
    correlation = pearson(col("sample_score_rank"), col("sample_return_rank"))
    return (
        ranked_df.unionByName(samples_df.filter(~has_sample), allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            coin_count.alias("coins"),
            when(coin_count >= min_coins, correlation).alias("rank_correlation"),
        )
    )


def sentiment_spillover(history_df: DataFrame, num_leaders: int = 10) -> DataFrame:
    """Measure how well sentiment for each of the most mentioned coins predicts every other coin's return."""
    hourly_df = materialize(
        forward_return(
            history_df.select("coin", "hour", "close", "average_sentiment", "mentions")
        )
    )
    mention_totals_df = hourly_df.groupBy("coin").agg(
        coalesce(F.sum("mentions"), lit(0)).alias("total")
    )
    top_coins_df = mention_totals_df.orderBy(desc("total"), "coin").limit(num_leaders)
    leader_sentiment_df = (
        hourly_df.filter(
            has_min_mentions() & finite_or_null("average_sentiment").isNotNull()
        )
        .join(broadcast(top_coins_df), "coin", "left_semi")
        .select(
            col("coin").alias("leader"),
            "hour",
            col("average_sentiment").alias("sample_score"),
        )
    )
    follower_returns_df = hourly_df.filter(col("forward_return").isNotNull()).select(
        col("coin").alias("follower"),
        "hour",
        col("forward_return").alias("sample_return"),
    )
    pairs_df = follower_returns_df.join(leader_sentiment_df, "hour").filter(
        col("leader") != col("follower")
    )
    return pairs_df.groupBy("leader", "follower").agg(*backtest_aggregates())


def weighted_sentiment_backtest(bars_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Backtest each coin with posts weighted equally, by classifier confidence, and by comment count."""
    weights = {
        "equal": lit(1.0),
        "confidence": col("confidence"),
        "comments": greatest("num_comments", lit(0)) + 1.0,
    }
    score = col("sentiment_score")
    weighted_means = {
        # Round to nine decimals so that terms that cancel give exactly zero regardless of summation order.
        name: F.round(
            try_divide(F.sum(weight * score), F.sum(when(score.isNotNull(), weight))), 9
        )
        for name, weight in weights.items()
    }
    return _backtest_variants(bars_df, scored_df, "weighting", weighted_means)


def compare_classifiers(
    bars_df: DataFrame, posts_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Backtest each named classifier as a ``source`` on the same posts and rank the results per coin."""
    mean_scores = {}
    for index, (name, classifier) in enumerate(classifiers.items()):
        scored_df = score_sentiment(posts_df, classifier)
        posts_df = scored_df.select(
            *posts_df.columns, col("sentiment_score").alias(f"score_{index}")
        )
        mean_scores[name] = coalesce(avg(f"score_{index}"), lit(0.0))
    return rank_sources(_backtest_variants(bars_df, posts_df, "source", mean_scores))


def _backtest_variants(
    bars_df: DataFrame,
    posts_df: DataFrame,
    variant_col: str,
    score_aggs: Mapping[str, Column],
) -> DataFrame:
    """Backtest each coin that has price bars, once per named hourly score aggregation."""
    hourly_df = (
        with_hour(posts_df)
        .groupBy("coin", "hour")
        .agg(array(*score_aggs.values()).alias("scores"))
    )
    variants = explode_cases(
        {variant_col: name, "score": get("scores", index)}
        for index, name in enumerate(score_aggs)
    )
    cases_df = (
        forward_return(bars_df)
        .join(hourly_df, ["coin", "hour"], "left")
        .select("coin", "forward_return", variants)
    )
    return (
        with_samples(cases_df, "score", lit(True))
        .groupBy("coin", variant_col)
        .agg(*backtest_aggregates())
    )


def subreddit_predictiveness(bars_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Backtest each pair of coin and lowercased subreddit that has at least one post."""
    group_keys = [
        "coin",
        lower("subreddit").alias("subreddit"),
        hour_bucket("created_at").alias("hour"),
    ]
    hourly_df = scored_df.groupBy(*group_keys).agg(
        coalesce(avg("sentiment_score"), lit(0.0)).alias("score")
    )
    joined_df = hourly_df.join(forward_return(bars_df), ["coin", "hour"], "left")
    return (
        with_samples(joined_df, "score", lit(True))
        .groupBy("coin", "subreddit")
        .agg(*backtest_aggregates())
    )


def signal_outcomes(
    history_df: DataFrame, horizons: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Run an event study over all coins, comparing returns after each signal type with an all-hours baseline."""
    is_divergent = col("sentiment_price_divergence")
    sentiment = col("average_sentiment")
    signal_conditions = {
        "all_hours": lit(True),
        "burst": col("volume_burst"),
        "bullish_divergence": is_divergent & (sentiment > 0),
        "bearish_divergence": is_divergent & (sentiment < 0),
    }

    def aggregate_outcome(signal: str, horizon: int) -> Column:
        event_return = when(signal_conditions[signal], col(f"return_{horizon}"))
        return struct(
            lit(signal).alias("signal"),
            lit(horizon).alias("horizon"),
            count(event_return).alias("events"),
            avg(event_return).alias("mean_return"),
            avg(F.abs(event_return)).alias("mean_abs_return"),
            avg((event_return > 0).cast("double")).alias("up_share"),
        )

    returns_step = forward_returns_step(
        {f"return_{horizon}": horizon for horizon in horizons}
    )
    outcomes = array(
        *(
            aggregate_outcome(signal, horizon)
            for signal, horizon in product(signal_conditions, horizons)
        )
    )
    flagged_df = apply_series_steps(
        history_df, returns_step, divergence_step(), burst_step()
    )
    return flagged_df.agg(outcomes.alias("outcomes")).select(inline("outcomes"))


def burst_threshold_sweep(
    history_df: DataFrame,
    windows: Sequence[int] = (12, 24, 72),
    thresholds: Sequence[float] = (2, 3, 4),
) -> DataFrame:
    """Return the burst count and the mean absolute forward return after a burst, per coin, window and threshold."""
    stats_steps = [mention_stats_step(window, f"surge_{window}") for window in windows]
    param_grid = explode_cases(
        {
            "window_rows": window,
            "z_threshold": threshold,
            "scored": col(f"surge_{window}").isNotNull(),
            "burst": is_burst(col(f"surge_{window}"), threshold),
        }
        for window, threshold in product(windows, thresholds)
    )
    return (
        apply_series_steps(history_df, NEXT_RETURN_STEP, *stats_steps)
        .select("coin", "forward_return", param_grid)
        .groupBy("coin", "window_rows", "z_threshold")
        .agg(
            count_if("scored").alias("scored_hours"),
            count_if("burst").alias("bursts"),
            avg(when(col("burst"), F.abs("forward_return"))).alias("mean_abs_return"),
        )
    )


def return_quantiles(
    history_df: DataFrame, percents: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate forward return percentiles for silent, bullish, bearish and mixed hours across all coins."""
    sentiment = col("average_sentiment")
    sentiment_bucket = (
        when(~has_min_mentions(), "silent")
        .when(sentiment >= MIN_SENTIMENT, "bullish")
        .when(sentiment <= -MIN_SENTIMENT, "bearish")
        .otherwise("mixed")
    )
    return (
        forward_return(history_df)
        .dropna(subset=["average_sentiment", "forward_return"])
        .groupBy(sentiment_bucket.alias("mood"))
        .agg(count("*").alias("hours"), *percentiles("forward_return", percents))
    )

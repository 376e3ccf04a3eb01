"""Queries that test whether sentiment predicts prices."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import backtest, rolling, studies, trading
from moodtape.plans.views import Views


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour of history with its forward returns over the next 1, 6 and 24 rows."""
    return backtest.with_forward_returns(
        Views(spark, data_dir).history.select("coin", "hour", "close"), (1, 6, 24)
    )


def baseline_predictiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well hourly sentiment predicts each coin's forward return over the loaded history."""
    return backtest.backtest_sources(Views(spark, data_dir).history)


def persona_predictiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier and the personas' logged verdicts as predictors, over all landed data."""
    hourly_df, persona_hourly_df = Views(spark, data_dir).hourly_sources()
    return backtest.rank_sources(
        backtest.backtest_sources(hourly_df, persona_hourly_df)
    )


def horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every coin over a grid of horizons and minimum mention counts."""
    return studies.horizon_sweep(Views(spark, data_dir).history)


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether sentiment leads or lags returns."""
    return studies.lead_lag_correlation(Views(spark, data_dir).history)


def rolling_predictiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each coin's signal performance over the trailing week, for every hour."""
    return rolling.rolling_predictiveness(Views(spark, data_dir).history)


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backtests on sentiment as first saved and as later revised."""
    return studies.point_in_time_backtest(Views(spark, data_dir).snapshot_rows)


def cross_coin_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, for every hour, whether coins with higher sentiment go on to outperform the others."""
    return studies.cross_coin_rank_correlation(Views(spark, data_dir).history)


def sentiment_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether sentiment for the ten most mentioned coins predicts every other coin's returns."""
    return studies.sentiment_spillover(Views(spark, data_dir).history)


def weighted_sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment weighted by confidence or comment count with the unweighted hourly mean as predictors."""
    views = Views(spark, data_dir)
    return studies.weighted_sentiment_backtest(views.bars, views.scored_posts)


def subreddit_predictiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each subreddit's sentiment predicts each coin's returns."""
    views = Views(spark, data_dir)
    return studies.subreddit_predictiveness(views.bars, views.scored_posts)


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns after each signal type with an all-hours baseline."""
    return studies.signal_outcomes(Views(spark, data_dir).history)


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the burst count and mean absolute forward return for each window and threshold."""
    return studies.burst_threshold_sweep(Views(spark, data_dir).history)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of next-hour returns after bullish, bearish, mixed and silent hours."""
    return studies.return_quantiles(Views(spark, data_dir).history)


def sentiment_trading_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's hourly equity curve from trading on sentiment, net of fees, alongside buy-and-hold."""
    return trading.sentiment_trading_equity(Views(spark, data_dir).history)

"""Queries over exchange candle data."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.jobs.quarantine import quarantine_responses
from moodtape.operators import candles, hourly, reaction, refetch
from moodtape.plans.views import Views
from moodtape.sources.exports import export_hours, read_export
from moodtape.sources.workspace import get_output_folder


def parse_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid responses into one typed row per candle. Invalid responses are quarantined and counted."""
    responses = Views(spark, data_dir).candle_responses
    quarantine_responses(responses, get_output_folder(spark))
    return candles.parse_candles(responses)


def rejected_candle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined responses with the rejection reason and whether each was successfully refetched."""
    responses = Views(spark, data_dir).candle_responses
    rejected = quarantine_responses(responses, get_output_folder(spark))
    return candles.mark_refetched(
        rejected.select(*candles.RESPONSE_COLUMNS, "reason"), responses
    )


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping fetches to the latest bar per coin and hour."""
    return Views(spark, data_dir).bars


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's 500 most recent bars, matching the exchange's default request limit."""
    return candles.latest_bars(Views(spark, data_dir).bars)


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample 15-minute candles to hourly bars, including the exchange's hourly close for comparison."""
    return candles.resample_candles(Views(spark, data_dir).candle_responses)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bars and their hourly sentiment to one CSV file per coin, then read the export back."""
    hourly_df = Views(spark, data_dir).market_sentiment
    path = f"{get_output_folder(spark)}/hours"
    export_hours(hourly_df, path)
    return read_export(spark, path, hourly_df.schema)


def daily_market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each coin's prices, mentions and sentiment by New York calendar day."""
    return hourly.daily_market_sentiment(Views(spark, data_dir).market_sentiment)


def post_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to its coin's last preceding price and the first price at least one hour later."""
    views = Views(spark, data_dir)
    return reaction.post_price_reaction(
        views.coin_posts.select("coin", "post_id", "created_at"), views.bars
    )


def candle_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest exchange requests needed to fetch the missing and incomplete candles for all posts."""
    views = Views(spark, data_dir)
    current_candles = candles.current_candles(views.candle_responses, views.coins)
    return refetch.candle_refetch_plan(views.coin_posts, current_candles, views.coins)

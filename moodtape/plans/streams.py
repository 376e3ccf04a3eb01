"""Queries that replay a landed table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.plans.views import Views
from moodtape.sources.workspace import get_output_folder, make_scratch_folder
from moodtape.streaming.alerts import (
    StreamingHistorySignals,
    StreamingPersonaPanel,
    StreamingTimingClusters,
)
from moodtape.streaming.ingest import StreamingBars, StreamingPosts
from moodtape.streaming.runner import replay_as_stream
from moodtape.streaming.sentiment import (
    StreamingHourlySentiment,
    StreamingMarketSentiment,
)


def _replay_as_stream(df: DataFrame, *batch_keys: str) -> DataFrame:
    return replay_as_stream(
        df, f"{make_scratch_folder(df.sparkSession)}/inbox", batch_keys
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed and maintain the latest version of each coin's posts, including edits."""
    views = Views(spark, data_dir)
    job = StreamingPosts(spark, get_output_folder(spark))
    job.start(
        _replay_as_stream(views.feed_lines, "line_id"), views.coins
    ).awaitTermination()
    return job.read()


def stream_candle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exchange responses and upsert the hourly bars."""
    views = Views(spark, data_dir)
    job = StreamingBars(spark, get_output_folder(spark))
    job.start(
        _replay_as_stream(views.candle_responses, "response_id"), views.coins
    ).awaitTermination()
    return job.read()


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search hits and incrementally update each coin's hourly sentiment."""
    views = Views(spark, data_dir)
    job = StreamingHourlySentiment(spark, get_output_folder(spark))
    job.start(
        _replay_as_stream(views.search_hits, "hit_id"), views.classifier
    ).awaitTermination()
    return job.read()


def stream_market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both candles and posts and incrementally update the hourly price and sentiment table."""
    views = Views(spark, data_dir)
    job = StreamingMarketSentiment(spark, get_output_folder(spark))
    responses = _replay_as_stream(views.candle_responses, "response_id")
    hits = _replay_as_stream(views.search_hits, "hit_id")
    job.start(responses, hits, views.coins, views.classifier).awaitTermination()
    return job.read()


def stream_coordinated_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search hits and emit an alert as soon as three posts about one coin share a ten-minute window."""
    job = StreamingTimingClusters(spark, get_output_folder(spark))
    job.start(
        _replay_as_stream(Views(spark, data_dir).search_hits, "hit_id")
    ).awaitTermination()
    return job.read()


def stream_history_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots and update the flagged hours as later snapshots revise earlier ones."""
    job = StreamingHistorySignals(spark, get_output_folder(spark))
    job.start(
        _replay_as_stream(Views(spark, data_dir).snapshot_rows, "coin", "snapshot_ts")
    ).awaitTermination()
    return job.read()


def stream_persona_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream persona replies and emit each post's divergence once every persona has replied."""
    views = Views(spark, data_dir)
    job = StreamingPersonaPanel(spark, get_output_folder(spark))
    job.start(
        _replay_as_stream(views.persona_replies, "reply_id"), views.panel
    ).awaitTermination()
    return job.read()

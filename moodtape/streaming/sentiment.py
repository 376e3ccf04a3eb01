"""Streaming hourly sentiment per coin, optionally joined to price bars.

Streaming state tracks the current hit for each post but stores no text. A post is classified only if the micro-batch
contains that hit and its text has changed. Scores are upserted into a table clustered by day, and only the affected
hours are re-aggregated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, struct, when
from pyspark.sql.streaming import StreamingQuery

from moodtape import schemas
from moodtape.functions.text import compose_text, label_score, truncate_model_input
from moodtape.functions.times import hour_bucket
from moodtape.models.classifiers import Classifier, CachingClassifier
from moodtape.models.inference import text_digest
from moodtape.operators.candles import current_candles
from moodtape.operators.hourly import market_sentiment, sentiment_aggregates
from moodtape.operators.posts import hit_precedence, union_batches
from moodtape.operators.scoring import CLASSIFIER_MAX_CHARS
from moodtape.schemas import BINARY, DOUBLE, INT, STRING, build_schema
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.workspace import materialized
from moodtape.streaming.ingest import get_bar_table
from moodtape.streaming.runner import start_foreach_batch_query

_POST_SCORE_SCHEMA = build_schema(
    schemas.COIN_HOUR,
    post_id=STRING,
    text_digest=BINARY,
    sentiment=STRING,
    sentiment_score=INT,
    confidence=DOUBLE,
)


def _union_hits_with_post_state(hits: DataFrame) -> DataFrame:
    """Union incoming hits with each post's state: its highest rank (``best``) and all ``hours`` seen so far."""
    hour = hour_bucket("created_at").alias("hour")
    text = truncate_model_input(compose_text(), CLASSIFIER_MAX_CHARS).alias("text")
    ranked_hits = hits.select(
        "coin", "post_id", hit_precedence().alias("rank"), hour, text
    )
    hits_by_post = ranked_hits.groupBy("coin", "post_id")
    post_state = hits_by_post.agg(
        F.max("rank").alias("best"), collect_set("hour").alias("hours")
    )
    return union_batches(ranked_hits, post_state)


def _upsert_scores(
    batch_df: DataFrame, scores: KeyedTable, classifier: Classifier, batch_label: str
) -> None:
    """Upsert scores for posts whose current hit is in the batch, deleting stale rows if a post's hour changed."""
    updates_df = (
        batch_df.groupBy("coin", "post_id")
        .agg(
            F.max(struct("rank", "hour", "text")).alias("hit"),
            F.max("best").alias("best"),
            F.max("hours").alias("hours"),
        )
        .filter(col("hit.rank") == col("best"))
        .withColumn("hour", explode("hours"))
        .select(
            "coin",
            "hour",
            "post_id",
            when(col("hour") == col("hit.hour"), col("hit.text")).alias("text"),
        )
    )
    with materialized(updates_df) as posts:
        caching_classifier = CachingClassifier(
            classifier, scores.read(only=posts.select("hour", "post_id"))
        )
        derived_columns = {
            "text_digest": text_digest(col("text")),
            "sentiment_score": label_score("sentiment"),
        }
        scored_df = caching_classifier.classify(posts, col("text")).withColumns(
            derived_columns
        )
        scores.upsert(scored_df, batch_label, delete_where=col("text").isNull())


def _get_score_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/post_scores",
        _POST_SCORE_SCHEMA,
        ["coin", "hour", "post_id"],
        time_key="hour",
    )


def _get_changed_hours(batch_label: str, *tables: KeyedTable) -> DataFrame:
    return (
        union_batches(*(table.changed_keys(batch_label) for table in tables))
        .select("coin", "hour")
        .distinct()
    )


def _aggregate_hourly_sentiment(scores: KeyedTable, hours: DataFrame) -> DataFrame:
    return scores.read(only=hours).groupBy("coin", "hour").agg(*sentiment_aggregates())


class StreamingHourlySentiment:
    """Maintains hourly sentiment per coin under ``output``, including hours without price data."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.scores = _get_score_table(spark, output)
        self.hours = KeyedTable(
            spark,
            f"{output}/hours",
            build_schema(schemas.COIN_HOUR, schemas.SENTIMENT_METRICS),
            ["coin", "hour"],
        )

    def start(
        self, hits: DataFrame, classifier: Classifier, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that scores and aggregates search hits."""

        def process_batch(batch_df: DataFrame, batch_label: str) -> None:
            _upsert_scores(batch_df, self.scores, classifier, batch_label)
            with materialized(
                _get_changed_hours(batch_label, self.scores)
            ) as changed_hours:
                hourly_df = changed_hours.join(
                    _aggregate_hourly_sentiment(self.scores, changed_hours),
                    ["coin", "hour"],
                    "left",
                )
                self.hours.upsert(
                    hourly_df, batch_label, delete_where=col("mentions").isNull()
                )

        return start_foreach_batch_query(
            _union_hits_with_post_state(hits),
            process_batch,
            [self.scores, self.hours],
            self._output,
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per coin and hour that has posts."""
        return self.hours.read()


class StreamingMarketSentiment:
    """Maintains each bar's close price and sentiment under ``output`` as candles or posts arrive."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.bars = get_bar_table(spark, output)
        self.scores = _get_score_table(spark, output)
        schema = build_schema(
            schemas.COIN_HOUR, build_schema(close=DOUBLE), schemas.SENTIMENT_METRICS
        )
        self.hours = KeyedTable(spark, f"{output}/hours", schema, ["coin", "hour"])

    def start(
        self,
        responses: DataFrame,
        hits: DataFrame,
        catalog: DataFrame,
        classifier: Classifier,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start one query over both streams, so they share a checkpoint and each table has a single writer.

        A stream-stream join is unsuitable because it cannot retract a row when a candle or post is revised.
        """

        def process_batch(batch_df: DataFrame, batch_label: str) -> None:
            is_response = col("response_id").isNotNull()
            batch_df.persist()
            try:
                batch_responses = batch_df.filter(is_response).select(
                    *schemas.CANDLE_RESPONSES.names
                )
                self.bars.upsert(current_candles(batch_responses, catalog), batch_label)
                _upsert_scores(
                    batch_df.filter(~is_response), self.scores, classifier, batch_label
                )
            finally:
                batch_df.unpersist()
            with materialized(
                _get_changed_hours(batch_label, self.bars, self.scores)
            ) as changed_hours:
                hourly_df = market_sentiment(
                    self.bars.read(only=changed_hours),
                    _aggregate_hourly_sentiment(self.scores, changed_hours),
                )
                self.hours.upsert(hourly_df, batch_label)

        combined_stream = union_batches(responses, _union_hits_with_post_state(hits))
        return start_foreach_batch_query(
            combined_stream,
            process_batch,
            [self.bars, self.scores, self.hours],
            self._output,
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per coin and hour that has a bar. Sentiment metrics are zero for hours without posts."""
        return self.hours.read()

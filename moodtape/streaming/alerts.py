"""Streaming alerts, raised in the micro-batch that triggers them and corrected as later data arrives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    count,
    desc,
    lit,
    size,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodtape import schemas
from moodtape.functions.text import score_spread
from moodtape.operators.history import latest_history
from moodtape.operators.ranking import top_n_per_key
from moodtape.operators.signals import (
    BURST_WINDOW_ROWS,
    FLAG_COLUMNS,
    TREND_WINDOW_ROWS,
    any_flag,
    flag_signals,
)
from moodtape.operators.timing import BIN_MINUTES, MIN_POSTS, with_time_bin
from moodtape.operators.verdicts import parse_panel_replies, panel_scores
from moodtape.schemas import DOUBLE, BOOLEAN, INT, LONG, STRING, TIMESTAMP, build_schema
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.workspace import materialized
from moodtape.streaming.runner import start_foreach_batch_query

_BIN_KEY_SCHEMA = build_schema(coin=STRING, bin_start=TIMESTAMP)
_PANEL_SCHEMA = build_schema(
    post_id=STRING, persona_divergence=INT, mean_score=DOUBLE, completed_at=TIMESTAMP
)
_SIGNAL_INPUT_SCHEMA = build_schema(
    schemas.COIN_HOUR, close=DOUBLE, average_sentiment=DOUBLE, mentions=LONG
)


class StreamingTimingClusters:
    """Maintains alerts under ``output`` for time bins with several posts about the same coin.

    The streaming state and the members table hold one entry per post, so the cost per post is independent of bin size.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        members_schema = build_schema(_BIN_KEY_SCHEMA, post_id=STRING)
        alerts_schema = build_schema(_BIN_KEY_SCHEMA, post_count=LONG)
        self.members = KeyedTable(
            spark,
            f"{output}/members",
            members_schema,
            members_schema.names,
            time_key="bin_start",
        )
        self.alerts = KeyedTable(
            spark,
            f"{output}/alerts",
            alerts_schema,
            _BIN_KEY_SCHEMA.names,
            time_key="bin_start",
        )

    def start(self, hits_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of search hits."""
        new_members_df = (
            with_time_bin(hits_df, BIN_MINUTES)
            .select(*self.members.keys)
            .dropDuplicates()
        )
        return start_foreach_batch_query(
            new_members_df,
            self._apply_batch,
            [self.members, self.alerts],
            self._output,
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per alert, with its post IDs in ascending order."""
        members_df = self.alerts.read().join(self.members.read(), _BIN_KEY_SCHEMA.names)
        return members_df.groupBy(*self.alerts.schema.names).agg(
            sort_array(collect_list("post_id")).alias("post_ids")
        )

    def _apply_batch(self, batch_df: DataFrame, label: str) -> None:
        self.members.upsert(batch_df, label)
        changed_bins_df = (
            self.members.changed_keys(label).select(*_BIN_KEY_SCHEMA.names).distinct()
        )
        counts_df = (
            self.members.read(only=changed_bins_df)
            .groupBy(*_BIN_KEY_SCHEMA.names)
            .agg(count("*").alias("post_count"))
        )
        self.alerts.upsert(counts_df.filter(col("post_count") >= MIN_POSTS), label)


class StreamingPersonaPanel:
    """Maintains each post's persona divergence under ``output``, emitted once every persona has a verdict.

    The streaming state holds one verdict and one timestamp per post and persona, regardless of the number of retries.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.panels = KeyedTable(spark, f"{output}/panels", _PANEL_SCHEMA, ["post_id"])

    def start(
        self, replies_df: DataFrame, personas: Sequence[str], every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of logged replies. A restarted query must use the same personas."""
        personas = sorted(personas)
        answered_at = when(col("score").isNotNull(), col("replied_at"))
        first_answer_times = array(
            *(
                F.min(when(col("persona") == persona, answered_at))
                for persona in personas
            )
        )
        total_score = aggregate("scores", lit(0), lambda acc, score: acc + score)
        panels_df = (
            parse_panel_replies(replies_df, personas)
            .groupBy("post_id")
            .agg(
                panel_scores(personas),
                array_max(first_answer_times.cast("array<timestamp>")).alias(
                    "completed_at"
                ),
            )
            .withColumns(
                {
                    "persona_divergence": score_spread("scores"),
                    "mean_score": total_score / size("scores"),
                }
            )
            .filter(col("persona_divergence").isNotNull())
        )
        return start_foreach_batch_query(
            panels_df, self.panels.upsert, [self.panels], self._output, every
        )

    def read(self) -> DataFrame:
        """Return one row per post that has a verdict from every persona."""
        return self.panels.read()


class StreamingHistorySignals:
    """Maintains the flagged hours under ``output``, adding, updating or retracting them as late snapshots arrive."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        keys = ["coin", "hour"]
        self.history = KeyedTable(
            spark,
            f"{output}/history",
            build_schema(_SIGNAL_INPUT_SCHEMA, snapshot_ts=TIMESTAMP),
            keys,
            [desc("snapshot_ts")],
        )
        self.alerts = KeyedTable(
            spark,
            f"{output}/alerts",
            build_schema(_SIGNAL_INPUT_SCHEMA, **dict.fromkeys(FLAG_COLUMNS, BOOLEAN)),
            keys,
        )

    def start(
        self, snapshots_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of snapshot rows."""
        return start_foreach_batch_query(
            snapshots_df,
            self._apply_batch,
            [self.history, self.alerts],
            self._output,
            every,
        )

    def read(self) -> DataFrame:
        """Return one row per coin and hour flagged as a divergence or a burst."""
        return self.alerts.read()

    def _apply_batch(self, batch_df: DataFrame, label: str) -> None:
        self.history.upsert(latest_history(batch_df), label)
        earliest_change_df = (
            self.history.changed_keys(label)
            .groupBy("coin")
            .agg(F.min("hour").alias("since"))
        )
        with materialized(earliest_change_df) as changed_coins_df:
            self.alerts.upsert(
                self._reconsider(changed_coins_df), label, delete_where=~any_flag()
            )

    def _reconsider(self, changed_coins_df: DataFrame) -> DataFrame:
        """Recompute flags from each coin's earliest change onward, returning hours flagged now or previously.

        Only the changed coins' buckets are read, and their earlier history is limited to the rows in the flags'
        lookback windows.
        """
        coins_df = changed_coins_df.select("coin")
        is_affected = col("hour") >= col("since")
        # Each affected hour is its own group, so the top-N limit only trims each coin's group of earlier hours.
        history_df = (
            self.history.read(only=coins_df)
            .join(changed_coins_df, "coin")
            .withColumn("group", when(is_affected, col("hour")))
        )
        signal_input_df = top_n_per_key(
            history_df,
            ["coin", "group"],
            [desc("hour")],
            max(TREND_WINDOW_ROWS, BURST_WINDOW_ROWS - 1),
        )
        signals_df = flag_signals(signal_input_df).filter(is_affected)
        existing_alerts_df = self.alerts.read(only=coins_df).select(
            "coin", "hour", lit(True).alias("raised")
        )
        return signals_df.join(existing_alerts_df, ["coin", "hour"], "left").filter(
            any_flag() | col("raised")
        )

"""Jobs over the snapshot history: backtesting, signal detection, incremental merges and compaction."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from moodtape import schemas
from moodtape.operators.backtest import (
    BASELINE_SOURCE,
    baseline_samples,
    validate_horizon,
    backtest_aggregates,
)
from moodtape.operators.history import (
    coverage_aggregates,
    drop_superseded,
    history_changes,
    latest_history,
)
from moodtape.operators.posts import union_batches
from moodtape.operators.search import find_missing_coins
from moodtape.operators.signals import (
    FLAGGED_HOUR_COLUMNS,
    flag_signals,
    flagged_hours,
    signal_counts,
)
from moodtape.operators.snapshot_files import (
    deduplicate_by_snapshot_ts,
    read_snapshots,
    rejected_snapshot_lines,
    deduplicate_by_listing_order,
)
from moodtape.sources.csv_store import read_csv_store
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.outputs import save_table
from moodtape.sources.snapshot_store import SnapshotStore
from moodtape.sources.workspace import materialize, materialized

logger = logging.getLogger(__name__)

# A CSV snapshot directory, a DataFrame with the snapshot_files or snapshot_rows schema, or the Parquet snapshot store.
Store = str | DataFrame | SnapshotStore

_HISTORY_TABLE_SCHEMA = schemas.build_schema(
    schemas.SNAPSHOT_ROWS, outcome=schemas.STRING
)


@dataclass(frozen=True)
class HistoryBacktest:
    """Backtest ``results`` with one row per coin that has history, and the requested coins that have none."""

    results: DataFrame
    coins_without_history: list[str]


@dataclass(frozen=True)
class HistorySignals:
    """The flagged hours, their counts per coin, and the requested coins that have no history."""

    flagged_hours: DataFrame
    counts: DataFrame
    coins_without_history: list[str]


def load_history(
    spark: SparkSession, store: Store, coins: Sequence[str] | None = None
) -> DataFrame:
    """Load all snapshots, deduplicated to one row per coin and hour. A missing or empty store yields no rows."""
    if isinstance(store, SnapshotStore):
        return latest_history(store.load(coins))
    df = (
        read_csv_store(spark, store, coins, empty_files=False)
        if isinstance(store, str)
        else store
    )
    if "object_key" in df.columns:
        return deduplicate_by_listing_order(read_snapshots(df, coins)).select(
            *schemas.SNAPSHOT_ROWS.names
        )
    return latest_history(
        df if coins is None else df.filter(col("coin").isin(list(coins)))
    )


def backtest_history(
    spark: SparkSession,
    store: Store,
    coins: Sequence[str] | None = None,
    horizon: int = 1,
) -> HistoryBacktest:
    """Backtest the classifier's sentiment over each coin's full history, and include coverage metrics."""
    validate_horizon(horizon)
    history, missing_coins = _load_requested_history(spark, store, coins)
    aggregates = [
        *coverage_aggregates(),
        lit(BASELINE_SOURCE).alias("source"),
        *backtest_aggregates(),
    ]
    results = (
        baseline_samples(history, horizon)
        .groupBy("coin")
        .agg(*aggregates)
        .drop("first_hour", "last_hour")
    )
    return HistoryBacktest(results, missing_coins)


def report_history_signals(
    spark: SparkSession,
    store: Store,
    output_dir: str,
    coins: Sequence[str] | None = None,
) -> HistorySignals:
    """Flag divergences and bursts over each coin's full history, and write flags and counts under ``output_dir``."""
    history, missing_coins = _load_requested_history(spark, store, coins)
    flags = save_table(
        flag_signals(history).select(*FLAGGED_HOUR_COLUMNS), f"{output_dir}/flags"
    )
    return HistorySignals(
        flagged_hours(flags),
        save_table(signal_counts(flags), f"{output_dir}/signal_counts"),
        missing_coins,
    )


def _load_requested_history(
    spark: SparkSession, store: Store, coins: Sequence[str] | None
) -> tuple[DataFrame, list[str]]:
    history = load_history(spark, store, coins).select(
        "coin", "hour", "close", "average_sentiment", "mentions"
    )
    if coins is None:
        return history, []
    history = materialize(history)
    missing_coins = find_missing_coins(history, coins)
    if missing_coins:
        logger.warning("No history is stored for %s", ", ".join(missing_coins))
    return history, missing_coins


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table. A row's ``outcome`` is ``kept`` unless a merge ``inserted`` or ``replaced`` it."""
    return KeyedTable(
        spark,
        f"{path}/history",
        _HISTORY_TABLE_SCHEMA,
        ["coin", "hour"],
        time_key="hour",
    )


def initialize_history_table(snapshot_rows: DataFrame, path: str) -> None:
    """Create the history table from loaded snapshots if it does not exist."""
    table = history_table(snapshot_rows.sparkSession, path)
    if not table.exists():
        table.replace(latest_history(snapshot_rows).withColumn("outcome", lit("kept")))


def merge_snapshot_files(snapshot_files: DataFrame, path: str) -> None:
    """Upsert CSV snapshots into the history table, keeping the latest snapshot for each coin and hour.

    Reads only the days that the files cover, and writes only the changed rows, in a single commit.
    The merge is atomic and idempotent: an interrupted merge or a repeat of the same files leaves the table unchanged.
    Rejected lines are written to a separate table under ``path``.
    """
    spark = snapshot_files.sparkSession
    rejected = rejected_snapshot_lines(snapshot_files)
    KeyedTable(
        spark, f"{path}/rejected_lines", rejected.schema, ["object_key", "line_no"]
    ).upsert(rejected)
    table = history_table(spark, path)
    with materialized(
        deduplicate_by_snapshot_ts(read_snapshots(snapshot_files))
    ) as incoming:
        table.upsert(
            history_changes(table.read(only=incoming.select("coin", "hour")), incoming)
        )


def compacted_snapshot_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`compact_snapshots`."""
    return KeyedTable(
        spark, path, schemas.SNAPSHOT_ROWS, ["coin", "hour", "snapshot_ts"]
    )


def compact_snapshots(
    snapshot_rows: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Write the rows needed to rebuild history as of ``cutoff`` or later to ``path``, leaving the input unchanged.

    Returns ``rows_before`` and ``rows_after`` for each snapshot. An interrupted compaction is safe to rerun.
    """
    table = compacted_snapshot_table(snapshot_rows.sparkSession, path)
    table.replace(drop_superseded(snapshot_rows, cutoff))
    combined = union_batches(
        snapshot_rows.withColumn("after", lit(False)),
        table.read().withColumn("after", lit(True)),
    )
    return combined.groupBy("coin", "snapshot_ts").agg(
        count_if(~col("after")).alias("rows_before"),
        count_if("after").alias("rows_after"),
    )

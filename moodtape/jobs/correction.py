"""Correct CSV store hours left missing or stale by per-run limits, late-arriving posts or incomplete candles."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from moodtape import schemas
from moodtape.functions.times import as_utc
from moodtape.models.classifiers import Classifier
from moodtape.operators.candles import hourly_bars
from moodtape.operators.hourly import hourly_sentiment, market_sentiment
from moodtape.operators.scoring import score_current_posts
from moodtape.operators.search import select_coins
from moodtape.operators.snapshot_files import deduplicate_by_snapshot_ts, read_snapshots
from moodtape.sources.csv_store import (
    NEEDS_QUOTES_PATTERN,
    read_csv_run,
    read_csv_store,
    write_csv_snapshots,
)
from moodtape.sources.workspace import materialize

_MEAN_COLUMNS = ("average_sentiment", "average_confidence")
_MEAN_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CorrectionResult:
    """The ``coin`` and ``object_key`` of each written file, and the ``rows`` read back, each with its ``reason``."""

    keys: DataFrame
    rows: DataFrame


def correct_history(
    catalog: DataFrame,
    candle_responses: DataFrame,
    search_hits: DataFrame,
    classifier: Classifier,
    store_path: str,
    run_time: datetime,
    coins: Sequence[str] | None = None,
) -> CorrectionResult:
    """Write the store's ``missing`` and ``stale`` hours as one new snapshot per coin.

    Expected values are recomputed from all landed data. ``run_time`` only names the new files and must be later than
    the corrected coins' existing snapshots. Existing files are not modified, and a rerun writes nothing (idempotent).
    The exchange's unused ``ignore`` field is not compared, and is left empty if its value would need CSV quoting.
    """
    spark = catalog.sparkSession
    run_time = as_utc(run_time).replace(microsecond=0)
    hits = (
        search_hits
        if coins is None
        else search_hits.filter(col("coin").isin(list(coins)))
    )
    bars = hourly_bars(candle_responses, select_coins(catalog, coins))
    expected = market_sentiment(
        bars, hourly_sentiment(score_current_posts(hits, classifier))
    )
    stored = materialize(
        deduplicate_by_snapshot_ts(
            read_snapshots(read_csv_store(spark, store_path, coins, empty_files=False))
        )
    )
    corrections = materialize(_find_missing_or_stale_hours(expected, stored))
    if (
        not stored.filter(col("snapshot_ts") >= run_time)
        .join(corrections, "coin", "left_semi")
        .isEmpty()
    ):
        raise ValueError(
            f"A correction at {run_time} would not be the newest snapshot of its coin."
        )

    sanitized_ignore = when(~col("ignore").rlike(NEEDS_QUOTES_PATTERN), col("ignore"))
    keys = write_csv_snapshots(
        corrections.withColumn("ignore", sanitized_ignore), store_path, run_time
    )
    written = read_snapshots(read_csv_run(spark, store_path, run_time))
    return CorrectionResult(
        keys,
        written.join(corrections.select("coin", "hour", "reason"), ["coin", "hour"]),
    )


def _find_missing_or_stale_hours(expected: DataFrame, stored: DataFrame) -> DataFrame:
    compare_columns = [
        name for name in schemas.SNAPSHOT.names if name not in ("hour", "ignore")
    ]
    stored_row = col("old")

    def matches_stored(name: str) -> Column:
        if name in _MEAN_COLUMNS:
            return coalesce(
                F.abs(stored_row[name] - col(name)) <= _MEAN_TOLERANCE, lit(False)
            )
        return stored_row[name].eqNullSafe(col(name))

    reason = when(stored_row.isNull(), "missing").when(
        ~reduce(and_, map(matches_stored, compare_columns)), "stale"
    )
    joined = expected.join(
        stored.select("coin", "hour", struct(*compare_columns).alias("old")),
        ["coin", "hour"],
        "left",
    )
    return joined.select(*expected.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )

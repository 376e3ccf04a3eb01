"""Merge overlapping snapshots from multiple runs into one history per coin."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from moodtape.functions.numbers import finite_or_null, relative_change
from moodtape.functions.times import HOUR, as_utc, to_micros, micros_between
from moodtape.operators.ranking import first_row_per_key
from moodtape.operators.series import SeriesStep, apply_series_steps

# Maps each column tracked for revisions to the output column for its previous value.
_PREVIOUS_VALUE_COLUMNS = {
    "close": "old_close",
    "average_sentiment": "old_sentiment",
    "mentions": "old_mentions",
}


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def latest_history(snapshots: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest snapshot row per coin and hour, preserving nulls and nullifying non-finite values.

    ``count_as`` names an optional column for the number of snapshot rows per coin and hour. Partial
    aggregation means each map task shuffles one row per key, regardless of the number of snapshots.
    """
    latest_values = [
        max_by(name, "snapshot_ts").alias(name)
        for name in snapshots.columns
        if name not in ("coin", "hour")
    ]
    latest = snapshots.groupBy("coin", "hour").agg(
        *latest_values, count("*").alias("_saved")
    )
    count_columns = [col("_saved").cast("int").alias(count_as)] if count_as else []
    return nullify_non_finite(latest.select(*snapshots.columns, *count_columns))


def history_coverage(history: DataFrame) -> DataFrame:
    """Return each coin's time range, number of ``hours`` and number of ``active_hours`` (hours with posts)."""
    return history.groupBy("coin").agg(*coverage_aggregates())


def coverage_aggregates() -> list[Column]:
    """Return the aggregates of :func:`history_coverage`, so they can be combined with others in one pass."""
    return [
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        count("*").alias("hours"),
        count_if(col("mentions") > 0).alias("active_hours"),
    ]


def history_gaps(history: DataFrame) -> DataFrame:
    """Find gaps between a coin's consecutive rows, where a row-to-row return spans more than an hour."""

    def add_next_row(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next", lead(struct("hour", "close")).over(window))

    hours_apart = micros_between("hour", "next.hour") / to_micros(HOUR)
    return (
        apply_series_steps(history, SeriesStep(add_next_row, after=1))
        .filter(hours_apart > 1)
        .select(
            "coin",
            col("hour").alias("last_before"),
            col("next.hour").alias("first_after"),
            (ceil(hours_apart) - 1).alias("missing_hours"),
            relative_change("close", "next.close").alias("return_across"),
        )
    )


def snapshot_revisions(snapshots: DataFrame) -> DataFrame:
    """Return one row per revision of an hour's close, sentiment or mentions, with the old and new values.

    Duplicates are removed map-side before the first shuffle, and hours with many snapshots are
    partitioned by run time to avoid skew.
    """

    def add_previous_version(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "old", lag(struct("snapshot_ts", *_PREVIOUS_VALUE_COLUMNS)).over(window)
        )

    versions = nullify_non_finite(
        snapshots.select("coin", "hour", "snapshot_ts", *_PREVIOUS_VALUE_COLUMNS)
    ).distinct()
    step = SeriesStep(add_previous_version, before=1)
    old = col("old")
    changed = reduce(
        or_, (~old[name].eqNullSafe(col(name)) for name in _PREVIOUS_VALUE_COLUMNS)
    )
    old_and_new = [
        column
        for name, old_name in _PREVIOUS_VALUE_COLUMNS.items()
        for column in (old[name].alias(old_name), name)
    ]
    return (
        apply_series_steps(
            versions,
            step,
            keys=["coin", "hour"],
            time="snapshot_ts",
            spacing=timedelta(seconds=1),
        )
        .filter(old.isNotNull() & changed)
        .select(
            "coin",
            "hour",
            "snapshot_ts",
            old["snapshot_ts"].alias("previous_ts"),
            *old_and_new
        )
    )


def drop_superseded(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep only the rows needed to reconstruct history as of ``cutoff`` or any later time.

    These are all rows saved after the cutoff and, per coin and hour, the latest one at or before it.
    Rows are deduplicated but otherwise unchanged.
    """
    generation = when(col("snapshot_ts") > as_utc(cutoff), col("snapshot_ts"))
    keyed = snapshots.withColumn("_generation", generation)
    return first_row_per_key(
        keyed, ["coin", "hour", "_generation"], [desc("snapshot_ts")]
    ).drop("_generation")


def history_changes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert into ``history``, with an ``outcome`` of ``inserted`` or ``replaced``.

    Both inputs must be unique by coin and hour. Only a strictly later snapshot replaces a stored row, and
    a null ``snapshot_ts`` is treated as older than any other.
    """
    stored = history.select("coin", "hour", struct("snapshot_ts").alias("stored"))
    outcome = when(col("stored").isNull(), "inserted").when(
        struct("snapshot_ts") > col("stored"), "replaced"
    )
    joined = incoming.join(stored, ["coin", "hour"], "left")
    return joined.select(*incoming.columns, outcome.alias("outcome")).filter(
        col("outcome").isNotNull()
    )

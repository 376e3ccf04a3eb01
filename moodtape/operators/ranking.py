"""Skew-tolerant top-N selection and ranking per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, row_number, signum

from moodtape.operators.salting import (
    SALT_COLUMN,
    explode_salts,
    compute_salt,
    collect_salts,
)

# Up to this many rows per key, Spark applies a window's rank filter in every map task before the shuffle.
_MAP_SIDE_TOP_K_LIMIT = 1000


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. A hot key shuffles only one row per map task."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    position_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by`` and numbered from 1 in ``position_column``.

    To avoid skew, each map task shuffles only its local top ``limit`` rows per key. If the limit is too
    large for Spark to push down, it is first applied within salted partitions of each key.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")

    def take_top_n(candidates: DataFrame, *extra_keys: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)
        return candidates.withColumn(position_column, row_number().over(window)).filter(
            col(position_column) <= limit
        )

    return take_top_n(
        df
        if limit < _MAP_SIDE_TOP_K_LIMIT
        else take_top_n(df, compute_salt(*df.columns))
    )


def with_average_ranks(
    df: DataFrame, key: str, value_columns: Sequence[str], spread_by: str
) -> DataFrame:
    """Add ``<column>_rank`` for each value column, ranking non-null values per key and averaging ties.

    To avoid sorting an entire key in one task, ties are counted first and then ranked within log-scale
    buckets, so only the bucket totals are sorted per key. ``spread_by`` is the column to salt on and should
    vary within a key.
    """
    salted = df.withColumn(SALT_COLUMN, compute_salt(spread_by))
    ranked = salted
    for value_column in value_columns:
        ranked = ranked.join(
            _build_rank_lookup(salted, key, value_column),
            [key, value_column, SALT_COLUMN],
        )
    return ranked.drop(SALT_COLUMN)


def _build_rank_lookup(salted: DataFrame, key: str, value_column: str) -> DataFrame:
    # Monotonic log-scale bucketing; adjacent buckets differ by about 6% in magnitude.
    bucket = signum(value_column) * floor(log1p(F.abs(value_column) * 1e4) * 16)
    value_counts = salted.groupBy(key, value_column).agg(
        count("*").alias("ties"), collect_salts()
    )
    value_counts = value_counts.withColumn("band", bucket.cast("long"))

    def sum_preceding(name: str, window: Window) -> Column:
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            name
        )

    buckets = value_counts.groupBy(key, "band").agg(F.sum("ties").alias("size"))
    buckets = buckets.withColumn(
        "below", sum_preceding("size", Window.partitionBy(key).orderBy("band"))
    )
    offset_in_bucket = sum_preceding(
        "ties", Window.partitionBy(key, "band").orderBy(value_column)
    )
    rank = col("below") + offset_in_bucket + (col("ties") + 1) / 2
    ranks = value_counts.join(buckets, [key, "band"]).withColumn(
        f"{value_column}_rank", rank
    )
    return explode_salts(ranks).select(
        key, value_column, SALT_COLUMN, f"{value_column}_rank"
    )

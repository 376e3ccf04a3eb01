"""Row keys, prefix sums and helpers for joining narrow per-document results back to the full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from moodtape.operators.joins import broadcast_if_small
from moodtape.sources.workspace import materialize

_MAX_COPIES_PER_ROW = 1024


def row_key(*extra_cols: str) -> Column:
    """Hash ``doc_id``, ``text`` and ``extra_cols`` into a join key that works even with null or duplicate ids."""
    key_cols = ("doc_id", "text", *extra_cols)
    return xxhash64(*key_cols, *map(isnull, key_cols)).alias("row_key")


def replicate_rows(docs: DataFrame, key: Column, plan: DataFrame) -> DataFrame:
    """Replicate the full rows of ``docs`` so that each key's row count equals its total ``copies`` in ``plan``.

    ``plan`` has one row, with its ``row_key``, for each row of ``docs``. Rows that share a key are interchangeable.
    """
    totals = plan.groupBy("row_key").agg(
        count("*").alias("n_rows"), F.sum("copies").alias("copies")
    )
    totals = materialize(totals.filter("copies > 0"))
    keyed_rows = docs.select(struct("*").alias("row"), key)

    def join_copy_counts(count_expr: str) -> DataFrame:
        counts = totals.select("row_key", expr(count_expr).alias("times")).filter(
            "times > 0"
        )
        return keyed_rows.join(broadcast_if_small(counts), "row_key").select(
            "row_key", "row", "times"
        )

    # One row per key supplies the copies that don't divide evenly, in chunks so that no single task emits them all.
    remainder = join_copy_counts("copies % n_rows").dropDuplicates(["row_key"])
    chunks = remainder.withColumn(
        "done", explode(sequence(lit(0), col("times") - 1, lit(_MAX_COPIES_PER_ROW)))
    )
    chunk_size = least(col("times") - col("done"), lit(_MAX_COPIES_PER_ROW)).alias(
        "times"
    )
    chunks = chunks.repartition("row_key", "done").select("row_key", "row", chunk_size)
    with_counts = join_copy_counts("copies div n_rows").unionByName(chunks)
    return with_counts.select("row", explode(sequence(lit(1), "times"))).select("row.*")


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` that pass a filter, given its ``verdicts`` with ``row_key`` and ``kept``."""
    return replicate_rows(
        docs,
        row_key(),
        verdicts.select("row_key", col("kept").cast("long").alias("copies")),
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` in each ``within`` group, ordered by ``order_by``.

    Rows are range-partitioned and summed locally, and only the partition totals are combined, so no task has to
    process a whole group. Null is treated as a regular group key. Sampling the range boundaries scans ``df`` an
    extra time, so it should be materialized.
    """

    def exclusive_sum(column: Column, window: Window) -> Column:
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    range_key = struct(*within, spark_partition_id().alias("number"))
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn("_range", range_key)
    )
    range_window = Window.partitionBy(
        lit(True), *(col("_range")[key] for key in within)
    ).orderBy("_range.number")
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_range", exclusive_sum(col("_total"), range_window).alias("_base")
    )
    local_sum = exclusive_sum(value, Window.partitionBy("_range").orderBy(*order_by))
    return (
        partitioned.join(offsets, "_range")
        .withColumn(output_col, col("_base") + local_sum)
        .drop("_range", "_base")
    )

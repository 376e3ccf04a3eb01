"""Helpers for writing a job's plain output tables and collecting row counts during the write."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if

from moodtape.session import session_settings, get_shuffle_partitions


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads it. Fail if ``path`` already exists.

    The shuffle files are not needed once the table is written, so Spark is configured to clean them up immediately.
    """
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RowCounter:
    """Counts total rows, and rows matching each named condition, in the same pass that writes them."""

    def __init__(self, conditions: Mapping[str, Column] | None = None):
        self._conditions = dict(conditions or {})
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the count metrics attached. The counts are available once it has been written."""
        count_exprs = [
            count_if(condition).alias(f"where {name}")
            for name, condition in self._conditions.items()
        ]
        return df.observe(self._observation, count("*").alias("total"), *count_exprs)

    @property
    def total(self) -> int:
        return self._observation.get["total"]

    @property
    def counts(self) -> dict[str, int]:
        metrics = self._observation.get
        return {name: metrics[f"where {name}"] for name in self._conditions}


def repartition_for_write(hourly_df: DataFrame) -> DataFrame:
    """Repartition and sort an hourly table so it can be written as one file per coin, sorted by hour.

    The partition count is fixed because opening files dominates the cost, which adaptive coalescing ignores.
    """
    return hourly_df.repartition(
        get_shuffle_partitions(hourly_df.sparkSession), "coin"
    ).sortWithinPartitions("coin", "hour")

"""Append-only Parquet store holding the snapshot from each run."""

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from moodtape import schemas
from moodtape.functions.times import as_utc
from moodtape.session import get_shuffle_partitions
from moodtape.sources import files
from moodtape.sources.coin_folders import batched_file_listing, write_coin_files
from moodtape.sources.literals import empty_dataframe
from moodtape.sources.outputs import repartition_for_write

_STORED_SCHEMA = schemas.build_schema(
    schemas.SNAPSHOT_ROWS, dt=schemas.STRING, run=schemas.STRING
)
_OBJECT_KEY_ROWS_SCHEMA = schemas.build_schema(
    schemas.SNAPSHOT_ROWS, object_key=schemas.STRING
)


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots partitioned as ``coin=<coin>/dt=<UTC date of the run>/run=<name>/``.

    Each run attempt writes under a unique name and commits that name last. Reads go directly to the committed
    partitions, so they never list the whole store or see partial output from failed attempts. Past days are also
    compacted into archives of a few large files each, which serve historical reads. Files are never rewritten.
    """

    spark: SparkSession
    path: str

    def has_run(self, run_time: datetime, coins: Sequence[str] | None = None) -> bool:
        """Return whether the run at ``run_time`` for ``coins`` (all coins by default) has been committed."""
        return bool(self._runs(self._prefix(run_time, coins)))

    def append(
        self,
        hourly_df: DataFrame,
        run_time: datetime,
        coins: Sequence[str] | None = None,
    ) -> None:
        """Append the hourly table of the run for ``coins``, skipping any coin already saved at ``run_time``."""
        if self.has_run(run_time, coins):
            return
        run_time = as_utc(run_time)
        run_name = self._prefix(run_time, coins) + uuid.uuid4().hex[:12]
        if self._runs(self._time_prefix(run_time)):
            hourly_df = hourly_df.join(
                self.load(run_time=run_time).select("coin").distinct(),
                "coin",
                "left_anti",
            )
        run_columns = {
            "snapshot_ts": lit(run_time),
            "dt": lit(run_time.date().isoformat()),
            "run": lit(run_name),
        }
        output_df = repartition_for_write(
            hourly_df.withColumns(run_columns).select(*_STORED_SCHEMA.names)
        )
        if local_root := files.to_local_path(self.spark, self.path):
            data_columns = output_df.drop("coin", "dt", "run").columns
            partition_path = f"dt={_parse_run_date(run_name)}/run={run_name}"
            write_coin_files(
                output_df,
                local_root,
                data_columns,
                _write_parquet,
                ".snappy.parquet",
                ["hour"],
                partition_path,
            )
        else:
            output_df.write.mode("append").partitionBy("coin", "dt", "run").parquet(
                self.path
            )
        self._log("commits").add(run_name)

    def keys(self, run_time: datetime, coins: Sequence[str] | None = None) -> DataFrame:
        """Return the ``coin`` and ``object_key`` (relative to the store root) of each file saved for ``run_time``."""
        return (
            self._read_runs(self._runs(self._time_prefix(run_time)), coins)
            .select("coin", "object_key")
            .distinct()
        )

    def load(
        self, coins: Sequence[str] | None = None, run_time: datetime | None = None
    ) -> DataFrame:
        """Load committed rows with the ``snapshot_rows`` schema, optionally filtered by coin or run time."""
        if run_time:
            return self._read_runs(self._runs(self._time_prefix(run_time)), coins).drop(
                "object_key"
            )
        runs = self._runs()
        archive_paths = self._archives(runs)
        recent_df = self._read_runs(
            [run for run in runs if _parse_run_date(run) not in archive_paths], coins
        ).drop("object_key")
        if not archive_paths:
            return recent_df
        archived_df = self.spark.read.schema(schemas.SNAPSHOT_ROWS).parquet(
            *archive_paths.values()
        )
        return recent_df.union(
            archived_df
            if coins is None
            else archived_df.filter(col("coin").isin(list(coins)))
        )

    def archive(self, before: datetime) -> None:
        """Compact the runs of each unarchived UTC day before the date of ``before`` into a few large files."""
        runs = self._runs()
        for day in sorted(
            set(map(_parse_run_date, runs)) - self._archives(runs).keys()
        ):
            if day < as_utc(before).date():
                day_runs = [run for run in runs if _parse_run_date(run) == day]
                archive_name = f"{day:%Y%m%d}-{len(day_runs)}-{uuid.uuid4().hex[:12]}"
                day_df = (
                    self._read_runs(day_runs, None)
                    .drop("object_key")
                    .hint("rebalance", "coin")
                )
                day_df.sortWithinPartitions("coin", "hour").write.parquet(
                    f"{self.path}/_archives/{archive_name}"
                )
                self._log("archived").add(archive_name)

    def _archives(self, runs: Sequence[str]) -> dict[date, str]:
        """Map each day to its archive path, ignoring stale archives whose run count differs from the day's."""
        run_counts = Counter(map(_parse_run_date, runs))
        complete_archives = (
            name
            for name in self._log("archived").names()
            if int(name.split("-")[1]) == run_counts[_parse_run_date(name)]
        )
        return {
            _parse_run_date(name): f"{self.path}/_archives/{name}"
            for name in complete_archives
        }

    def _read_runs(self, runs: Sequence[str], coins: Sequence[str] | None) -> DataFrame:
        folders = {"coin=*"}
        if coins is not None:
            folders = {
                files.partition_folder_name(self.spark, "coin", coin) for coin in coins
            }
        patterns = (
            f"{self.path}/{folder}/dt={_parse_run_date(run)}/run={run}"
            for folder in folders
            for run in runs
        )
        matched_patterns = [
            pattern for pattern in patterns if files.glob_exists(self.spark, pattern)
        ]
        if not matched_patterns:
            return empty_dataframe(self.spark, _OBJECT_KEY_ROWS_SCHEMA)
        with batched_file_listing(self.spark):
            df = (
                self.spark.read.schema(_STORED_SCHEMA)
                .option("basePath", self.path)
                .parquet(*matched_patterns)
            )
        # The metadata path is percent-encoded. Escape "+" so that url_decode does not turn it into a space.
        object_key = url_decode(
            replace(
                substring_index("_metadata.file_path", "/", -4), lit("+"), lit("%2B")
            )
        )
        # Partition folder names do not distinguish an empty string from null, and coin is never null.
        snapshots_df = df.select(
            *schemas.SNAPSHOT_ROWS.names, object_key.alias("object_key")
        ).fillna("", "coin")
        # Spark assumes an open cost of several megabytes per file, so each task would get only a few small files.
        return snapshots_df.coalesce(get_shuffle_partitions(self.spark))

    def _log(self, name: str) -> files.CommitLog:
        return files.CommitLog(self.spark, f"{self.path}/_{name}")

    def _runs(self, prefix: str = "") -> list[str]:
        return [
            name for name in self._log("commits").names() if name.startswith(prefix)
        ]

    @staticmethod
    def _time_prefix(run_time: datetime) -> str:
        return f"{as_utc(run_time):%Y%m%dT%H%M%S.%fZ}-"

    def _prefix(self, run_time: datetime, coins: Sequence[str] | None) -> str:
        scope = (
            "all"
            if coins is None
            else hashlib.sha256(repr(sorted(set(coins))).encode()).hexdigest()[:12]
        )
        return f"{self._time_prefix(run_time)}{scope}-"


def _write_parquet(file: BinaryIO, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    options = {
        "use_dictionary": False,
        "store_schema": False,
        "write_page_checksum": True,
    }
    with pq.ParquetWriter(file, first_batch.schema, **options) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)


def _parse_run_date(name: str) -> date:
    """Parse the UTC date prefix of a run or archive name."""
    return date.fromisoformat(name[:8])

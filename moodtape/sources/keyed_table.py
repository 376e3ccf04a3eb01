"""A Parquet table that supports upserts and deletes by key."""

import math
import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from moodtape import schemas
from moodtape.functions.times import DAY, period_index
from moodtape.operators.ranking import first_row_per_key
from moodtape.sources import files
from moodtape.sources.literals import empty_dataframe

_ALL_BUCKETS = frozenset(range(256))
# Special ``since`` values: a commit supersedes all earlier rows in the table, or all earlier rows in its own buckets.
_EVERYTHING, _FIRST_VERSION = 0, 1


class _Commit(NamedTuple):
    """A write to the buckets in ``parts``, superseding earlier writes to them from version ``since`` onward."""

    version: int
    since: int
    parts: frozenset[int]
    folder: str
    label: str

    @classmethod
    def parse(cls, name: str) -> Self:
        version, since, hex_mask, folder, label = name.split("-", 4)
        mask = int(hex_mask, 16)
        return cls(
            int(version),
            int(since),
            frozenset(bucket for bucket in _ALL_BUCKETS if mask >> bucket & 1),
            folder,
            label,
        )

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.since}-{sum(1 << bucket for bucket in self.parts):x}-{self.folder}-{self.label}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: writes append change sets, and reads deduplicate them by key.

    Writes are atomic, cost in proportion to the rows changed, and never modify existing files. A write whose
    ``label`` is already committed is skipped, which makes retries idempotent. Concurrent writers are not supported.
    Rows with the same key are ranked by ``precedence``, if given, and then by most recent write.

    Rows are assigned to 256 buckets by the UTC day of ``time_key``, if set, or else by a hash of the first key. Reads
    and compactions prune commits with no relevant buckets; Parquet statistics skip irrelevant buckets in the rest.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[Column] = ()
    time_key: str | None = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._log().names())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self._commits())

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._write(df, lit(False), label, since=_EVERYTHING)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_where`` delete their keys instead."""
        self._write(df, lit(False) if delete_where is None else delete_where, label)

    def compact(self) -> None:
        """Compact all commits into one, after which all earlier files can be expired. This rewrites the whole table."""
        if len(self._live()) > 1:
            self.replace(self.read())

    def compact_changed(self, min_changes: int = 1) -> None:
        """Compact the latest commits for buckets that have changed at least ``min_changes`` times.

        An older commit is included only once the newer ones total half its size. This keeps write amplification
        logarithmic in the table size, even if every write touches every bucket.
        """
        live_commits = self._live()
        write_counts = Counter(chain.from_iterable(live_commits.values()))
        change_counts = Counter(
            chain.from_iterable(
                live_commits[commit]
                for commit in live_commits
                if commit.since == commit.version
            )
        )
        eligible_buckets = frozenset(
            bucket
            for bucket, count in change_counts.items()
            if count >= min_changes and write_counts[bucket] > 1
        )
        selected_commits = {}
        selected_size = 0
        since = _FIRST_VERSION
        for commit in (
            commit
            for commit, buckets in live_commits.items()
            if buckets & eligible_buckets
        ):
            size = files.size_in_bytes(self.spark, self._folder(commit.folder))
            if (
                len(selected_commits) >= max(min_changes // 2, 2)
                and size > 2 * selected_size
            ):
                since = commit.version + 1
                break
            selected_commits[commit], selected_size = (
                live_commits[commit],
                selected_size + size,
            )
        if selected_commits:
            deduplicated_df = self._winners(
                self._scan(selected_commits).filter(
                    col("_part").isin(*eligible_buckets)
                )
            )
            compacted_df = (
                deduplicated_df.filter("NOT _deleted")
                if since == _FIRST_VERSION
                else deduplicated_df
            )
            self._write(compacted_df, col("_deleted"), None, since, eligible_buckets)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``only``, a DataFrame with a subset of the key columns."""
        buckets, scan_filter = self._reach(only)
        live_commits = {
            commit: live_buckets
            for commit, live_buckets in self._live().items()
            if live_buckets & buckets
        }
        df = self._scan(live_commits).filter(scan_filter)
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        return (
            (self._winners(df) if len(live_commits) > 1 else df)
            .filter("NOT _deleted")
            .select(*self.schema.names)
        )

    def superseded_paths(self) -> list[str]:
        """Return the data and commit paths superseded by later writes, which the table's owner can expire.

        Once a commit file is deleted, a write with the same label is no longer skipped.
        """
        live_commits = self._live()
        superseded_commits = [
            candidate
            for candidate in self._commits()[:-1]
            if not any(
                candidate.since <= commit.version <= candidate.version
                for commit in live_commits
            )
        ]
        return [
            path
            for commit in superseded_commits
            for path in (
                f"{self.path}/commits/{commit.name}",
                self._folder(commit.folder),
            )
        ]

    def changed_keys(self, label: str) -> DataFrame:
        """Return the keys inserted, updated or deleted by the write with this label."""
        matching_commits = {
            commit: commit.parts for commit in self._commits() if commit.label == label
        }
        return self._scan(matching_commits).select(*self.keys)

    def _log(self) -> files.CommitLog:
        return files.CommitLog(self.spark, f"{self.path}/commits")

    def _commits(self) -> list[_Commit]:
        return list(map(_Commit.parse, self._log().names()))

    def _live(self) -> dict[_Commit, frozenset[int]]:
        """Map each live commit to the buckets in which it has not been superseded, newest commit first."""
        live_commits, superseded_from = {}, dict.fromkeys(_ALL_BUCKETS, math.inf)
        for commit in reversed(self._commits()):
            if buckets := frozenset(
                bucket
                for bucket in commit.parts
                if commit.version < superseded_from[bucket]
            ):
                live_commits[commit] = buckets
            superseded_from |= {
                bucket: min(commit.since, superseded_from[bucket])
                for bucket in commit.parts
            }
            if commit.since == _EVERYTHING:
                break
        return live_commits

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _part(self) -> Column:
        bucket_key = (
            coalesce(period_index(self.time_key, DAY), lit(0))
            if self.time_key
            else xxhash64(self.keys[0])
        )
        return pmod(bucket_key, lit(len(_ALL_BUCKETS))).cast("int")

    def _reach(self, only: DataFrame | None) -> tuple[frozenset[int], Column]:
        """Return the buckets containing the requested keys, and a pushdown filter that keeps all of their rows."""
        key = self.time_key or self.keys[0]
        if only is None or key not in only.columns:
            return _ALL_BUCKETS, lit(True)
        time_bounds = (
            [unix_micros(agg_func(key)) for agg_func in (F.min, F.max)]
            if self.time_key
            else []
        )
        keys_df = only.select(col(key).cast(self.schema[key].dataType))
        buckets, *time_bounds = keys_df.agg(
            collect_set(self._part()), *time_bounds
        ).first()
        scan_filter = col("_part").isin(buckets)
        if time_bounds:
            scan_filter &= col(key).between(
                *(timestamp_micros(lit(bound).cast("long")) for bound in time_bounds)
            )
        return frozenset(buckets), scan_filter

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_row_per_key(df, self.keys, [*self.precedence, desc("_version")])

    def _write(
        self,
        df: DataFrame,
        is_deleted: Column,
        label: str | None,
        since: int | None = None,
        buckets: frozenset[int] | None = None,
    ) -> None:
        if label is not None and not re.fullmatch(r"[\w.-]{1,120}", label):
            raise ValueError(
                f"A label may hold only up to 120 letters, digits, dots and dashes: {label!r}"
            )
        commits = self._commits()
        if any(commit.label == label for commit in commits):
            return
        version = commits[-1].version + 1 if commits else _FIRST_VERSION
        folder = uuid.uuid4().hex
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        output_df = df.select(
            *columns, is_deleted.alias("_deleted"), lit(version).alias("_version")
        )
        output_df = output_df.withColumn("_part", self._part()).hint(
            "rebalance", "_part"
        )
        observation = Observation()
        output_df = output_df.sortWithinPartitions(
            "_part", self.time_key or self.keys[0]
        )
        output_df.observe(
            observation, collect_set("_part").alias("parts")
        ).write.parquet(self._folder(folder))
        buckets = frozenset(observation.get["parts"]) if buckets is None else buckets
        self._log().add(
            _Commit(
                version,
                version if since is None else since,
                buckets,
                folder,
                label or "",
            ).name
        )

    def _scan(self, buckets_by_commit: Mapping[_Commit, frozenset[int]]) -> DataFrame:
        stored_schema = schemas.build_schema(
            self.schema,
            _deleted=schemas.BOOLEAN,
            _version=schemas.INT,
            _part=schemas.INT,
        )
        if not buckets_by_commit:
            return empty_dataframe(self.spark, stored_schema)
        df = self.spark.read.schema(stored_schema).parquet(
            *(self._folder(commit.folder) for commit in buckets_by_commit)
        )
        for commit, buckets in buckets_by_commit.items():
            if buckets != commit.parts:
                df = df.filter(
                    (col("_version") != commit.version) | col("_part").isin(*buckets)
                )
        return df

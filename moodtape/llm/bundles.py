"""Shuffle billions of small integer records as compressed bundles instead of one row per record.

Each task partitions its records by shard and emits one row (a bundle) per shard, with one compressed column per field.
At very high shard counts each bundle would hold only about one record, so :class:`ShuffleRoute` uses several hops.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, spark_partition_id

from moodtape.llm.texts import run_starts, to_offsets
from moodtape.session import get_shuffle_partitions

FAN_OUT = 512
_SHARDS_PER_TASK = 32
_RELAY_BATCH_SIZE = 1 << 19


def compress_ints(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, as a bitmap of run starts followed by the run values split by byte plane."""
    starts = run_starts(values)
    is_run_start = np.zeros(len(values), bool)
    is_run_start[starts] = True
    byte_planes = values[starts].astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(
        len(values).to_bytes(8, "little")
        + np.packbits(is_run_start).tobytes()
        + byte_planes.tobytes(),
        1,
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_ints` into signed 64-bit integers."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    size = int.from_bytes(data[:8].tobytes(), "little")
    bitmap, byte_planes = np.split(data[8:], [(size + 7) // 8])
    values = np.stack(byte_planes.reshape(8, -1), axis=1).view("<i8").ravel()
    return np.repeat(
        values,
        np.diff(
            np.flatnonzero(np.unpackbits(bitmap, count=size).view(bool)), append=size
        ),
    )


def bundle_schema(*fields: str) -> str:
    """Return the Spark DDL schema for bundles with the given fields."""
    return ", ".join(["shard long", *(f"{field} binary" for field in fields)])


def group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    """Group by the zero-based ``shard`` column, assigning shards to partitions round-robin.

    Hash partitioning would skew the load across tasks. The partition count scales with the shard count, which keeps
    the size of each task bounded.
    """
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession), n_shards // _SHARDS_PER_TASK
    )
    return (
        df.withColumn("shard", col("shard").cast("int"))
        .repartitionById(n_partitions, "shard")
        .groupBy("shard")
    )


def partition_into_bundles(shards: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Build one bundle per non-empty shard, preserving record order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = run_starts(shards[order])
    columns = {"shard": pa.array(shards[order[starts]].astype(np.int64))}
    for name, values in fields.items():
        columns[name] = pa.array(
            [compress_ints(chunk) for chunk in np.split(values[order], starts)[1:]],
            pa.binary(),
        )
    return pa.record_batch(columns)


def unpack_bundles(
    bundles: pa.Table | pa.RecordBatch, *fields: str
) -> list[np.ndarray]:
    """Decompress the given fields, returning one array per field concatenated across all bundles."""
    return [
        np.concatenate(
            [np.empty(0, np.int64), *map(unpack, bundles[field].to_pylist())]
        )
        for field in fields
    ]


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle of records with ``fields`` to ``n_shards`` shards, with up to about ``fan_out`` targets per hop.

    When there are more shards than ``fan_out``, records first go to a relay for a contiguous shard range, which merges
    input from many senders and repartitions it into narrower ranges. Each range has one relay per shard, so a relay
    handles an average shard's load and the hop count is logarithmic in the shard count. The records that each shard
    receives do not depend on the route.
    """

    n_shards: int
    fields: tuple[str, ...]
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, not {self.fan_out}")

    @property
    def spans(self) -> list[int]:
        """The number of consecutive shards that share a bundle at each hop. The last span is always 1."""
        n_hops = next(
            n_hops for n_hops in count(1) if self.fan_out**n_hops >= self.n_shards
        )
        base = min(math.ceil(self.n_shards ** (1 / n_hops)), self.fan_out)
        return [base**power for power in reversed(range(n_hops))]

    @property
    def schema(self) -> str:
        """The Spark schema of the batches returned by :meth:`send`."""
        return self._schema(self.spans[0])

    def send(self, shards: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Partition records into bundles for the first hop. Call this inside an executor task."""
        return _partition_by_shard_range(shards, self.spans[0], fields)

    def deliver(self, bundles_df: DataFrame) -> DataFrame:
        """Run the relay hops and return single-shard bundles, ready for :func:`group_by_shard`."""
        for span, next_span in pairwise(self.spans):
            bundles_df = self._relayed(bundles_df, span, next_span)
        return bundles_df

    def _schema(self, span: int) -> str:
        return bundle_schema(*self.fields) + (
            ", bound_for binary, n_records long" if span > 1 else ""
        )

    def _relayed(self, bundles_df: DataFrame, span: int, next_span: int) -> DataFrame:
        def repartition_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunk_ids = (
                    to_offsets(batch["n_records"].to_numpy())[:-1] // _RELAY_BATCH_SIZE
                )
                for start, end in pairwise(
                    [*run_starts(chunk_ids).tolist(), len(batch)]
                ):
                    shards, *values = unpack_bundles(
                        batch[start:end], "bound_for", *self.fields
                    )
                    yield _partition_by_shard_range(
                        shards, next_span, dict(zip(self.fields, values))
                    )

        # Within a range, the relay depends only on the source partition ID, so routing is deterministic on task retry.
        relay_id = col("shard") * span + spark_partition_id() % span
        return group_by_shard(
            bundles_df.withColumn("shard", relay_id), self.n_shards
        ).applyInArrow(repartition_bundles, self._schema(next_span))


def _partition_by_shard_range(
    shards: np.ndarray, span: int, fields: dict[str, np.ndarray]
) -> pa.RecordBatch:
    if span == 1:
        return partition_into_bundles(shards, **fields)
    range_ids = (shards // span).astype(np.int64)
    sizes = np.bincount(range_ids)
    return partition_into_bundles(range_ids, **fields, bound_for=shards).append_column(
        "n_records", pa.array(sizes[sizes > 0])
    )

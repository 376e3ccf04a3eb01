"""Helpers for writing and listing the small files of a table with a very large number of coin partitions.

On a mounted file system, Hadoop without its native library spawns a process for every directory, file and checksum
that Spark's writer creates, and the files are then committed one by one. This overhead far exceeds the cost of writing
a coin's rows, so on such file systems the tasks stream the files out directly, using the same partition layout.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from moodtape.session import session_settings, get_shuffle_partitions

FileWriter = Callable[[BinaryIO, Iterator[pa.RecordBatch]], None]

# Hive's placeholder for null or empty partition values, and the characters percent-encoded in partition paths.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition discovery parallelism so that each task lists many directories instead of one."""
    parallelism = str(get_shuffle_partitions(spark))
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def write_coin_files(
    df: DataFrame,
    root: Path,
    columns: Sequence[Column | str],
    write: FileWriter,
    suffix: str,
    sort_by: Sequence[str] = (),
    below: str = "",
) -> None:
    """Write each coin's ``columns`` to ``root/coin=<coin>/<below>`` using ``write``, with files sorted by ``sort_by``.

    ``root`` must be mounted on all executors. Each file is committed by atomic rename and named after its Spark
    partition ID, so a retried task overwrites its own output. Rows are streamed in batches, not buffered per coin.
    """
    keyed_df = df.withColumn(
        "coin",
        coalesce(
            nullif(col("coin").cast("string"), lit("")), lit(_HIVE_DEFAULT_PARTITION)
        ),
    )
    sorted_df = keyed_df.sortWithinPartitions("coin", *sort_by).select("coin", *columns)
    sorted_df.mapInArrow(
        partial(_write_files, root, below, suffix, write), "coin string"
    ).collect()


def _write_files(
    root: Path,
    below: str,
    suffix: str,
    write: FileWriter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_name = f"part-{TaskContext.get().partitionId():05d}{suffix}"
    temp_name = f".{uuid.uuid4().hex}.draft"
    for coin, slices in groupby(_split_batches_by_coin(batches), itemgetter(0)):
        folder = (
            root
            / (
                "coin="
                + _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", coin)
            )
            / below
        )
        folder.mkdir(parents=True, exist_ok=True)
        with (folder / temp_name).open("wb") as file:
            write(file, map(itemgetter(1), slices))
        (folder / temp_name).replace(folder / file_name)
    return iter(())


def _split_batches_by_coin(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        coin_runs = pc.run_end_encode(batch["coin"])
        data = batch.drop_columns("coin")
        run_ends = coin_runs.run_ends.to_pylist()
        for coin, start, end in zip(
            coin_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield coin, data.slice(start, end - start)

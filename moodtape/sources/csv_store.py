"""CSV snapshot store for downstream tools, laid out as ``sentiment/<coin>/dt=<date>/<coin>_<run time>.csv``."""

import math
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    lit,
    make_valid_utf8,
    regexp_count,
    substr,
    when,
)
from pyspark.sql.types import StructField

from moodtape import schemas
from moodtape.functions.columns import array_literal
from moodtape.functions.times import (
    MARKET_ZONE,
    as_utc,
    local_text,
    format_run_timestamp,
)
from moodtape.operators.snapshot_files import STORE_PREFIX
from moodtape.sources import files
from moodtape.sources.literals import empty_dataframe
from moodtape.sources.outputs import repartition_for_write
from moodtape.sources.workspace import materialize

NEEDS_QUOTES_PATTERN = r"[,\r\n]"
# Coin names are used as folder names, so they must not escape the store root or be hidden from Spark's file listing.
_VALID_FOLDER_NAME_PATTERN = r"\A[^._/:][^/:]*\z"
_MAX_REPORTED_INVALID_COINS = 10_000


def read_csv_store(
    spark: SparkSession,
    root: str,
    coins: Sequence[str] | None = None,
    empty_files: bool = True,
) -> DataFrame:
    """Read each file under ``root`` as a row of ``object_key`` and ``body``. Return no rows if ``root`` is missing.

    If ``coins`` is given, only those coins' folders are listed and read. Spark's readers skip zero-byte files, so the
    executors list them separately. Set ``empty_files`` to ``False`` to skip that listing if only the lines are needed.
    """
    folders = (
        [""] if coins is None else [f"{STORE_PREFIX}/{coin}" for coin in set(coins)]
    )
    existing_folders = [
        folder for folder in folders if files.exists(spark, f"{root}/{folder}")
    ]
    files_df = _read_files(spark, root, existing_folders)
    if not (empty_files and existing_folders):
        return files_df
    root_uri = files.to_arrow_uri(spark, root)
    listing_schema = "object_key string, is_folder boolean"
    listing_df = spark.range(1).select(
        explode(array_literal(existing_folders, "array<string>")).alias("object_key")
    )
    listing_df = listing_df.withColumn("is_folder", lit(True))
    for depth in (2, math.inf):
        listing_df = listing_df.repartition("object_key").mapInArrow(
            partial(_find_empty_files, root_uri, depth), listing_schema
        )
    return files_df.union(listing_df.select("object_key", lit("")))


def read_csv_run(spark: SparkSession, root: str, run_time: datetime) -> DataFrame:
    """Read the files written by one run, with the same schema as :func:`read_csv_store`."""
    pattern = _object_key_template(run_time) % ("*", "*")
    return _read_files(
        spark, root, [pattern] if files.glob_exists(spark, f"{root}/{pattern}") else []
    )


def write_csv_snapshots(
    hourly_df: DataFrame, root: str, run_time: datetime, zone: str = MARKET_ZONE
) -> DataFrame:
    """Write one CSV file per coin for this run, sorted by hour. Return each file's ``coin`` and ``object_key``.

    If any coin is not a valid folder name or has a field that needs quoting, nothing is written and the error lists
    those coins. Spark's writer does not support custom file names, so Spark formats and sorts the lines and the
    executors stream them out through Arrow's file systems. A file becomes visible only when complete and existing
    files are never overwritten, so task retries and reruns are idempotent.
    """
    fields = (
        coalesce(_format_field(field, zone), lit("")) for field in schemas.SNAPSHOT
    )
    lines_df = materialize(
        hourly_df.select("coin", "hour", concat_ws(",", *fields).alias("line"))
    )
    _validate_storable(lines_df)
    object_key = format_string(_object_key_template(run_time), "coin", "coin").alias(
        "object_key"
    )
    writer = partial(_write_files, files.to_arrow_uri(hourly_df.sparkSession, root))
    return materialize(
        repartition_for_write(lines_df)
        .select("coin", object_key, "line")
        .mapInArrow(writer, "coin string, object_key string")
    )


def _object_key_template(run_time: datetime) -> str:
    return f"{STORE_PREFIX}/%s/dt={as_utc(run_time).date()}/%s_{format_run_timestamp(run_time)}.csv"


def _read_files(
    spark: SparkSession, root: str, relative_paths: Sequence[str]
) -> DataFrame:
    if not relative_paths:
        return empty_dataframe(spark, schemas.SNAPSHOT_FILES)
    prefix = files.qualify_path(spark, root).rstrip("/") + "/"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([prefix + path for path in relative_paths])
    )
    return files_df.select(
        substr("path", lit(len(prefix) + 1)).alias("object_key"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def _format_field(field: StructField, zone: str) -> Column:
    return (
        local_text(field.name, zone)
        if field.dataType == schemas.TIMESTAMP
        else col(field.name).cast("string")
    )


def _validate_storable(lines_df: DataFrame) -> None:
    needs_quotes = (
        regexp_count("line", lit(NEEDS_QUOTES_PATTERN)) != len(schemas.SNAPSHOT) - 1
    )
    error_reason = when(
        ~col("coin").rlike(_VALID_FOLDER_NAME_PATTERN), "Not a usable key"
    ).when(needs_quotes, "An unquoted field cannot hold a comma or line break")
    invalid_df = (
        lines_df.select(error_reason.alias("complaint"), "coin").dropna().distinct()
    )
    if invalid_rows := invalid_df.orderBy("coin").take(_MAX_REPORTED_INVALID_COINS):
        details = "\n".join(f"{reason}: {coin!r}" for reason, coin in invalid_rows)
        raise ValueError(
            f"Nothing was saved, because {invalid_df.count()} coins cannot be.\n{details}"
        )


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(root_uri)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (coin, key), file_rows in groupby(rows, key=lambda row: row[:2]):
        target_path = posixpath.join(root, key)
        if file_system.get_file_info(target_path).type == FileType.NotFound:
            staging_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}.draft"
            )
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(
                staging_path, buffer_size=1 << 20
            ) as stream:
                stream.write(f"{','.join(schemas.SNAPSHOT.names)}\n".encode())
                stream.writelines(f"{line}\n".encode() for *_, line in file_rows)
            file_system.move(staging_path, target_path)
        yield pa.record_batch({"coin": [coin], "object_key": [key]})


def _find_empty_files(
    root_uri: str, depth: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder into its empty files down to ``depth`` and the subfolders at that depth. Skip hidden paths."""
    file_system, root = FileSystem.from_uri(root_uri)

    def expand(key: str, is_folder: bool, remaining_depth: float) -> Iterator[dict]:
        if not (is_folder and remaining_depth):
            yield {"object_key": key, "is_folder": is_folder}
            return
        for entry in file_system.get_file_info(FileSelector(posixpath.join(root, key))):
            if not (entry.base_name.startswith((".", "_")) or entry.size):
                yield from expand(
                    posixpath.join(key, entry.base_name),
                    not entry.is_file,
                    remaining_depth - 1,
                )

    for batch in batches:
        for key, is_folder in zip(*batch.to_pydict().values()):
            if entries := list(expand(key, is_folder, depth)):
                yield pa.RecordBatch.from_pylist(entries)

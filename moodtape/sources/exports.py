"""Standard quoted CSV exports, partitioned by coin, that round-trip any string losslessly."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, struct, to_csv
from pyspark.sql.types import StructType

from moodtape.functions.columns import as_column
from moodtape.functions.times import MARKET_ZONE
from moodtape.session import get_shuffle_partitions
from moodtape.sources import files
from moodtape.sources.coin_folders import batched_file_listing, write_coin_files
from moodtape.sources.outputs import repartition_for_write

# The reader's default null marker is the empty string, which would turn a quoted empty field into null.
_UNUSED_NULL_MARKER = "\uffffno value\uffff"
_CSV_OPTIONS = {
    "header": True,
    # Escape quotes by doubling them; no other character is special. Without the second option, NULs are dropped.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator preserves CRLF inside a field.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}


def export_hours(hourly_df: DataFrame, path: str, zone: str = MARKET_ZONE) -> None:
    """Export an hourly table as one file per coin, sorted by hour."""
    _write(repartition_for_write(hourly_df), path, zone, ["hour"])


def export_posts(posts_df: DataFrame, path: str, zone: str = MARKET_ZONE) -> None:
    """Export posts partitioned by coin. Skewed coins are split across several tasks and files."""
    _write(posts_df.hint("rebalance", "coin"), path, zone)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with the given schema. An unquoted empty field is null; a quoted one is an empty string."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_UNUSED_NULL_MARKER, mode="FAILFAST"
    )
    with batched_file_listing(spark):
        df = reader.schema(schema).csv(path).coalesce(get_shuffle_partitions(spark))
    # Partition folder names do not distinguish an empty string from null, and coin is never null.
    return df.fillna("", "coin").select(*map(as_column, schema.names))


def _write(
    df: DataFrame, path: str, zone: str, sort_columns: Sequence[str] = ()
) -> None:
    """Write a new export that becomes visible only when complete. Spark's writer fails if ``path`` already exists."""
    spark = df.sparkSession
    options = {**_CSV_OPTIONS, "timeZone": zone}
    target_path = files.to_local_path(spark, path)
    if target_path is None or target_path.exists():
        df.write.partitionBy("coin").options(**options).csv(path)
        return

    def to_csv_line(fields: Iterable[Column]) -> Column:
        return (
            concat(to_csv(struct(*fields), options), lit(_CSV_OPTIONS["lineSep"]))
            .cast("binary")
            .alias("line")
        )

    data_columns = df.drop("coin").columns
    writer = partial(
        _write_lines,
        spark.range(1, numPartitions=1)
        .select(to_csv_line(map(lit, data_columns)))
        .first()
        .line,
    )
    with files.temporary_folder(
        spark, f"file:{target_path.parent}", "_export"
    ) as temp_folder:
        staging_path = f"{temp_folder}/rows"
        # Writing zero rows validates the column types and creates the folder with its _SUCCESS marker.
        df.limit(0).write.partitionBy("coin").options(**options).csv(staging_path)
        staging_root = files.to_local_path(spark, staging_path)
        write_coin_files(
            df,
            staging_root,
            [to_csv_line(map(as_column, data_columns))],
            writer,
            ".csv",
            sort_columns,
        )
        staging_root.rename(target_path)


def _write_lines(
    header: bytes, file: BinaryIO, batches: Iterator[pa.RecordBatch]
) -> None:
    file.write(header)
    for batch in batches:
        file.write(b"".join(batch["line"].drop_null().to_pylist()))

"""Parse and audit stored CSV snapshots, given as rows of ``object_key`` and ``body``.

The files are unquoted, and their columns and column order can vary. Spark's CSV reader applies a single
schema by position and provides no line numbers, so lines are split here and mapped to each file's header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    get,
    greatest,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    struct,
    when,
)

from moodtape import schemas
from moodtape.functions.columns import explode_if
from moodtape.functions.numbers import parse_count, parse_decimal
from moodtape.functions.times import parse_local_text, parse_run_stamp
from moodtape.operators.ranking import first_row_per_key

STORE_PREFIX = "sentiment"

_LINE_END_PATTERN = r"\r?\n"
_PARSERS = {
    schemas.TIMESTAMP: parse_local_text,
    schemas.DOUBLE: parse_decimal,
    schemas.LONG: parse_count,
    schemas.STRING: lambda text: nullif(text, lit("")),
}


def _coin_from_object_key() -> Column:
    return nullif(
        regexp_extract("object_key", rf"\A{STORE_PREFIX}/([^/]+)/", 1), lit("")
    )


def _parse_field(name: str) -> Column:
    raw_value = get("fields", col("places")[name])
    return _PARSERS[schemas.SNAPSHOT[name].dataType](raw_value).alias(name)


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line after the header, or a single row with a null ``line`` if a file has none."""
    header = split(get("lines", 0), ",")
    col_indexes = [
        (array_position(header, name) - 1).cast("int").alias(name)
        for name in schemas.SNAPSHOT.names
    ]
    split_df = files_df.withColumn(
        "lines",
        when(_coin_from_object_key().isNotNull(), split("body", _LINE_END_PATTERN)),
    ).select(
        "object_key",
        _coin_from_object_key().alias("coin"),
        parse_run_stamp(
            regexp_extract("object_key", r"_(\d{8}T\d{6}Z)\.csv\z", 1)
        ).alias("snapshot_ts"),
        (col("body") == "").alias("is_empty"),
        size(header).alias("width"),
        struct(*col_indexes).alias("places"),
        "lines",
    )
    return (
        split_df.select(
            "*",
            posexplode_outer(F.slice("lines", 2, size("lines"))).alias("index", "line"),
        )
        .withColumns({"line_no": col("index") + 2, "fields": split("line", ",")})
        .withColumn("hour", when(size("fields") == col("width"), _parse_field("hour")))
    )


def _is_rejected() -> Column:
    return (col("line") != "") & col("hour").isNull()


def read_snapshots(
    files_df: DataFrame, coins: Sequence[str] | None = None
) -> DataFrame:
    """Return one typed row per line that matches its header's field count and has a parseable ``hour``.

    ``coin`` is extracted from the object key, as is ``snapshot_ts`` if the key ends in a run timestamp. Files
    outside the store prefix are skipped. Missing, empty and unparseable values become null, and duplicate
    hours are kept.
    """
    coin_filter = (
        _coin_from_object_key().isNotNull()
        if coins is None
        else _coin_from_object_key().isin(list(coins))
    )
    metadata_cols = ["object_key", "line_no", "coin", "snapshot_ts"]
    valid_hour = explode_if(col("hour").isNotNull(), col("hour")).alias("hour")
    valid_df = _explode_data_lines(files_df.filter(coin_filter)).select(
        *metadata_cols, "fields", "places", valid_hour
    )
    return valid_df.select(
        *metadata_cols,
        *(
            name if name == "hour" else _parse_field(name)
            for name in schemas.SNAPSHOT.names
        ),
    )


def rejected_snapshot_lines(files_df: DataFrame) -> DataFrame:
    """Return the raw, non-empty lines that :func:`read_snapshots` rejects."""
    return _explode_data_lines(files_df).select(
        "object_key", "line_no", explode_if(_is_rejected(), col("line")).alias("line")
    )


def audit_snapshot_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``state``, valid and rejected line counts, and hour range.

    The state is the first match among ``foreign`` (outside the store prefix), ``empty``,
    ``no_hour_column``, ``damaged`` (at least one rejected line), ``no_rows`` and ``ok``.
    """
    unusable_reason = (
        when(col("coin").isNull(), "foreign")
        .when(col("is_empty"), "empty")
        .when(col("places.hour") < 0, "no_hour_column")
    )
    file_stats_df = (
        _explode_data_lines(files_df)
        .withColumn("unusable", unusable_reason)
        .groupBy("object_key", "unusable")
        .agg(
            count("hour").alias("good_lines"),
            count_if(col("unusable").isNull() & _is_rejected()).alias("rejected_lines"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
        )
    )
    content_state = when(col("rejected_lines") > 0, "damaged").when(
        col("good_lines") == 0, "no_rows"
    )
    state = coalesce("unusable", content_state, lit("ok")).alias("state")
    return file_stats_df.select(
        "object_key", state, "good_lines", "rejected_lines", "first_hour", "last_hour"
    )


def summarize_snapshot_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``header``, ``data_lines`` count, and the raw hour of its first and last data lines."""
    lines, header = col("lines"), get("lines", 0)
    hour_index = (array_position(split(header, ","), "hour") - 1).cast("int")
    last_index = size(lines) - 1
    return files_df.withColumn(
        "lines", array_remove(split("body", _LINE_END_PATTERN), "")
    ).select(
        "object_key",
        _coin_from_object_key().alias("coin"),
        header.alias("header"),
        last_index.cast("long").alias("data_lines"),
        get(split(get(lines, 1), ","), hour_index).alias("first_hour"),
        get(split(get(lines, greatest(last_index, lit(1))), ","), hour_index).alias(
            "last_hour"
        ),
    )


def deduplicate_by_listing_order(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate :func:`read_snapshots` output by coin and hour, keeping the last line in store listing order."""
    return first_row_per_key(
        snapshots_df, ["coin", "hour"], [desc("object_key"), desc("line_no")]
    )


def deduplicate_by_snapshot_ts(snapshots_df: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_by_listing_order`, but order by ``snapshot_ts`` first, treating null as oldest."""
    order_by = [desc_nulls_last("snapshot_ts"), desc("object_key"), desc("line_no")]
    return first_row_per_key(snapshots_df, ["coin", "hour"], order_by)

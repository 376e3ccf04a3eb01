"""Parse, validate and deduplicate raw exchange responses into one current bar per coin and hour."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from moodtape import schemas
from moodtape.functions.columns import evaluate_once
from moodtape.functions.documents import parse_json_document
from moodtape.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, finite_or_null
from moodtape.functions.times import HOUR, from_epoch_millis, period_start
from moodtape.operators.ranking import first_row_per_key, top_n_per_key
from moodtape.operators.salting import with_group_aggregates

RESPONSE_COLUMNS = ("response_id", "pair", "bar_interval", "fetched_at")

_RAW_CANDLES_TYPE = ArrayType(schemas.STRING_ARRAY)
_NUMERIC_FIELDS = [
    field for field in schemas.CANDLE if field.dataType != schemas.STRING
]
_TYPE_CONVERTERS = {
    schemas.TIMESTAMP: lambda text: from_epoch_millis(text.try_cast("long")),
    schemas.DOUBLE: lambda text: text.try_cast("double"),
    schemas.LONG: lambda text: text.try_cast("long"),
    schemas.STRING: lambda text: text,
}

# The exchange's standard payload format: no spaces, and numbers too short to overflow their types.
_STANDARD_INTEGER_PATTERN = r'(?:0|[1-9]\d{0,13}+|"\d{1,14}+")'
_STANDARD_DECIMAL_PATTERN = r'"\d{1,30}+(?:\.\d++)?"'
_STANDARD_CANDLE_PATTERN = ",".join(
    (
        _STANDARD_DECIMAL_PATTERN
        if field.dataType == schemas.DOUBLE
        else _STANDARD_INTEGER_PATTERN
    )
    for field in schemas.CANDLE
)
_STANDARD_PAYLOAD_PATTERN = rf"\A\[\[{_STANDARD_CANDLE_PATTERN}\](?:,\[{_STANDARD_CANDLE_PATTERN}\])*+\][ \r\n]*\z"


def latest_candle_order() -> list[Column]:
    """Return the sort order for candle versions: latest fetch, then highest response id, then last position."""
    return [desc("fetched_at"), desc("response_id"), desc("position")]


def rejection_reason() -> Column:
    """Return the reason a response is invalid, or null if it is valid. One invalid candle rejects the whole response.

    The reason is the first match among ``http_error``, ``not_an_array``, ``bad_shape`` (a candle is not
    an array of twelve values) and ``bad_number``. Payloads in the standard format take a fast path: a single
    regex match, which is much cheaper than parsing the JSON and validating every value.
    """

    def get_payload_error(candles: Column) -> Column:
        has_bad_shape = exists(
            candles, lambda values: ~size(values).eqNullSafe(len(schemas.CANDLE))
        )
        return (
            when(
                candles.isNull()
                & parse_json_document("payload", schemas.STRING_ARRAY).isNull(),
                "not_an_array",
            )
            .when(candles.isNull() | has_bad_shape, "bad_shape")
            .when(exists(candles, _has_invalid_number), "bad_number")
        )

    return (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(col("payload").rlike(_STANDARD_PAYLOAD_PATTERN), None)
        .otherwise(
            evaluate_once(
                parse_json_document("payload", _RAW_CANDLES_TYPE), get_payload_error
            )
        )
    )


def _has_invalid_number(values: Column) -> Column:
    def is_invalid(text: Column, data_type: DataType) -> Column:
        value = _TYPE_CONVERTERS[data_type](text)
        if data_type == schemas.DOUBLE:
            return finite_or_null(value).isNull() | ~text.rlike(DECIMAL_PATTERN)
        return value.isNull() | ~text.rlike(INTEGER_PATTERN)

    return reduce(
        or_,
        (
            is_invalid(get(values, i), field.dataType)
            for i, field in enumerate(_NUMERIC_FIELDS)
        ),
    )


def _explode_candles(responses: DataFrame) -> DataFrame:
    candles = when(rejection_reason().isNull(), from_json("payload", _RAW_CANDLES_TYPE))
    typed_columns = [
        _TYPE_CONVERTERS[field.dataType](get("values", i)).alias(field.name)
        for i, field in enumerate(schemas.CANDLE)
    ]
    return (
        responses.select(
            *RESPONSE_COLUMNS, posexplode(candles).alias("index", "values")
        )
        .select(*RESPONSE_COLUMNS, (col("index") + 1).alias("position"), *typed_columns)
        .withColumn("hour", period_start("close_time", HOUR))
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    return first_row_per_key(responses, ["response_id"], [asc("fetched_at")])


def parse_candles(responses: DataFrame) -> DataFrame:
    """Return one typed row per candle of each valid response, including incomplete and duplicate candles.

    ``hour`` is the UTC hour of ``close_time``, so a candle that closes exactly on the hour falls in the next one.
    """
    return _explode_candles(_deduplicate_responses(responses))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the deduplicated invalid responses with their original columns and a ``reason``."""
    return _deduplicate_responses(
        responses.withColumn("reason", rejection_reason()).filter(
            col("reason").isNotNull()
        )
    )


def mark_refetched(rejected: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``refetched``: whether a strictly later valid response exists for the same pair and interval.

    Any response not in ``rejected`` is treated as valid, which avoids reading the payloads again.
    """
    valid = (
        responses.select(*RESPONSE_COLUMNS)
        .distinct()
        .join(rejected, "response_id", "left_anti")
    )
    combined = rejected.unionByName(valid, allowMissingColumns=True)
    is_valid = col("reason").isNull()
    last_valid_at = F.max(when(is_valid, col("fetched_at"))).alias("last_good_at")
    is_refetched = coalesce(col("last_good_at") > col("fetched_at"), lit(False))
    return (
        with_group_aggregates(
            combined, ["pair", "bar_interval"], "response_id", last_valid_at
        )
        .filter(~is_valid)
        .select(*rejected.columns, is_refetched.alias("refetched"))
    )


def _deduplicate_candles(responses: DataFrame, *intervals: str) -> DataFrame:
    """Return the latest version of each candle. Hourly candles are keyed by ``hour``, others by ``open_time``."""
    time_key = when(col("bar_interval") == "1h", col("hour")).otherwise(
        col("open_time")
    )
    candles = _explode_candles(
        responses.filter(col("bar_interval").isin(*intervals))
    ).withColumn("slot", time_key)
    return first_row_per_key(
        candles, ["pair", "bar_interval", "slot"], latest_candle_order()
    ).drop("slot")


def current_candles(
    responses: DataFrame, catalog: DataFrame, interval: str = "1h"
) -> DataFrame:
    """Return the latest version of each coin's candles for one interval, with their source response and position.

    Overlapping fetches are deduplicated before the catalog join, so a pair shared by several coins is processed once.
    """
    return _deduplicate_candles(responses, interval).join(
        catalog.select("coin", col("binance_pair").alias("pair")), "pair"
    )


def hourly_bars(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one current bar per coin and hour. Zero prices are kept and missing hours are not filled in."""
    return current_candles(responses, catalog).select("coin", *schemas.BAR.names)


def latest_bars(
    bars: DataFrame, limit: int | None = 500, time: str = "hour"
) -> DataFrame:
    """Return each coin's latest ``limit`` bars, or all for ``None``. Use ``time="open_time"`` for sub-hourly bars."""
    return (
        bars
        if limit is None
        else top_n_per_key(bars, ["coin"], [desc(time)], limit, "_age").drop("_age")
    )


def resample_candles(responses: DataFrame, interval: str = "15m") -> DataFrame:
    """Resample each pair's sub-hourly candles to hours, alongside the close of the exchange's own 1h candle.

    Both intervals are deduplicated and aggregated together, which avoids a join.
    """
    is_subhourly = col("bar_interval") == interval

    def subhourly_col(name: str) -> Column:
        return when(is_subhourly, col(name))

    return (
        _deduplicate_candles(responses, interval, "1h")
        .groupBy("pair", "hour")
        .agg(
            count_if(is_subhourly).alias("candles"),
            min_by("open", subhourly_col("open_time")).alias("open"),
            F.max(subhourly_col("high")).alias("high"),
            F.min(subhourly_col("low")).alias("low"),
            max_by("close", subhourly_col("open_time")).alias("close"),
            F.sum(subhourly_col("volume")).alias("volume"),
            F.sum(subhourly_col("number_of_trades")).alias("number_of_trades"),
            F.max(when(~is_subhourly, col("close"))).alias("exchange_close"),
        )
        .filter(col("candles") > 0)
    )

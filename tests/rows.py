"""Builders for small input tables. All posts, prices and replies in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape import schemas
from tests.comparing import to_records

NOON = datetime(2025, 12, 1, 12, tzinfo=UTC)


def time_at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Columns missing from a dictionary are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values into a list, optionally sorted by the ``order_by`` columns."""
    return [
        record[column]
        for record in to_records(df.orderBy(*order_by) if order_by else df)
    ]


def make_hourly_snapshots_df(
    spark: SparkSession, coin: str = "vel", **columns: Sequence
) -> DataFrame:
    """Build consecutive hourly snapshot rows for one coin, starting at ``NOON``, from a list of values per column."""
    rows = [
        {
            "coin": coin,
            "hour": time_at(hour_offset),
            "snapshot_ts": time_at(1000),
            **dict(zip(columns, values)),
        }
        for hour_offset, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return make_df(spark, schemas.SNAPSHOT_ROWS, rows)


def coin(
    name: str = "vel",
    terms: Sequence[str | None] | None = None,
    subreddits: Sequence = ("Porch",),
) -> dict:
    return {
        "coin": name,
        "symbol": name.upper(),
        "binance_pair": f"{name.upper()}USD",
        "search_terms": [name] if terms is None else list(terms),
        "subreddits": list(subreddits),
    }


def make_candle(
    open_time: datetime, close: float | str = 100.0, minutes: int = 60
) -> list:
    open_ms = int(open_time.timestamp() * 1000)
    return [
        open_ms,
        "100.0",
        "110.0",
        "90.0",
        str(close),
        "10.0",
        open_ms + minutes * 60_000 - 1,
        "1.5",
        5,
        "6.0",
        "7.0",
        "0",
    ]


def make_response(
    response_id: int, candles: list | str | None, **fields: object
) -> dict:
    payload = (
        json.dumps(candles, separators=(",", ":"))
        if isinstance(candles, list)
        else candles
    )
    defaults = {
        "pair": "VELUSD",
        "bar_interval": "1h",
        "fetched_at": time_at(48),
        "http_status": 200,
    }
    return {"response_id": response_id, "payload": payload, **defaults, **fields}


def make_hit(
    hit_id: int, post_id: str, title: str | None = "a post", **fields: object
) -> dict:
    defaults = {
        "coin": "vel",
        "subreddit": "Porch",
        "search_term": "vel",
        "fetched_at": time_at(48),
        "created_at": time_at(),
    }
    return {"hit_id": hit_id, "post_id": post_id, "title": title, **defaults, **fields}


def make_feed_line(
    line_id: int,
    post_id: str,
    title: str,
    received_at: datetime = NOON,
    **fields: object,
) -> dict:
    submission = {
        "id": post_id,
        "subreddit": "Porch",
        "title": title,
        "created_utc": NOON.timestamp(),
        **fields,
    }
    return {
        "line_id": line_id,
        "received_at": received_at,
        "payload": json.dumps(submission),
    }


def make_reply(
    reply_id: int,
    post_id: str,
    persona: str,
    sentiment: str | None,
    replied_at: datetime = NOON,
) -> dict:
    payload = sentiment and json.dumps(
        {"sentiment": sentiment, "reasoning": f"reason {reply_id}"}
    )
    return {
        "reply_id": reply_id,
        "post_id": post_id,
        "persona": persona,
        "replied_at": replied_at,
        "reply": payload,
    }

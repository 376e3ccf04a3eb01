"""Helpers for comparing Spark results with DuckDB results or expected rows, within floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moodtape.plans.statements import build_statement

RAW_TABLES = (
    "coins",
    "personas",
    "lexicon",
    "search_hits",
    "feed_lines",
    "candle_responses",
    "snapshot_rows",
    "snapshot_files",
    "persona_replies",
    "post_labels",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in RAW_TABLES:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(data_dir, build_statement(name))


def to_records(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as deterministically sorted tuples, using float columns only as tiebreakers."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = (record.values() for record in to_records(rows))
    normalized_rows = [tuple(map(_to_utc, row)) for row in rows]
    float_indices = {
        i
        for row in normalized_rows
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, repr(value))
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return exact_key, [
            (row[i] is None, f"{(row[i] or 0) + 0.0:.6e}")
            for i in sorted(float_indices)
        ]

    return sorted(normalized_rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring row order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"\n   got {got}\nwanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

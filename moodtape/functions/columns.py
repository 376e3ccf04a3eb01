"""Helpers for referencing columns, building literals and exploding rows."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or reference a column by its exact name, including any dots and backticks."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build a ``data_type`` literal from a possibly nested or empty list, passing it to the JVM in one call."""
    return from_json(lit(json.dumps(values)), data_type)


def explode_cases(cases: Iterable[Mapping[str, object]]) -> Column:
    """Explode each row into one row per case. A case maps output column names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in case.items()))
        for case in cases
    ]
    return inline(array(*structs))


def explode_if(condition: Column, value: Column) -> Column:
    """Return a generator expression that emits ``value`` where ``condition`` is true and drops the row otherwise.

    Use this instead of filtering on a parsed column. Predicate pushdown moves a filter below the projection
    that does the parsing, so Spark parses the input again for every reference to the result.
    """
    return explode(when(condition, array(value)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return get(transform(array(value), func), 0)

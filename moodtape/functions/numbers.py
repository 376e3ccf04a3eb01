"""Arithmetic and numeric parsing helpers that always represent missing values as null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, substring_index, try_divide, when

from moodtape.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
# Fast path for common formats, which are too short to overflow and need no validation after the cast.
_SHORT_DECIMAL_PATTERN = r"\A-?\d{1,30}+\.?+\d*+\z"
_SHORT_COUNT_PATTERN = r"\A\d{1,18}+(?:\.0)?+\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def clamp(value: ColumnOrName, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    value = as_column(value)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def relative_change(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end / start - 1``, or null if either is null or ``start`` is zero."""
    return try_divide(end, start) - 1


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent; null otherwise, even for castable strings like ``1d``."""
    number = text.try_cast("double")
    return when(text.rlike(_SHORT_DECIMAL_PATTERN), number).when(
        text.rlike(DECIMAL_PATTERN), finite_or_null(number)
    )


def parse_count(text: Column) -> Column:
    """Parse an integer, including forms like ``3.0``; null for anything else."""
    number = text.try_cast("decimal(38,18)")
    return when(
        text.rlike(_SHORT_COUNT_PATTERN), substring_index(text, ".", 1).try_cast("long")
    ).when(
        text.rlike(DECIMAL_PATTERN) & (number == floor(number)), number.try_cast("long")
    )

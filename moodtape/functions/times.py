"""Timestamp bucketing, conversion, parsing and formatting."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_replace,
    rint,
    struct,
    timestamp_micros,
    timestamp_millis,
    to_csv,
    unix_micros,
    when,
)

from moodtape.functions.columns import ColumnOrName, as_column

MARKET_ZONE = "America/New_York"
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799
_OFFSET_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?[+-]\d\d:\d\d\z"
_RUN_TIMESTAMP_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is interpreted as UTC, not as system local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def format_run_timestamp(run_time: datetime) -> str:
    """Format a run time for use in file names, e.g. ``20251102T075820Z``."""
    return f"{as_utc(run_time):%Y%m%dT%H%M%SZ}"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def period_index(time: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the epoch-aligned ``period`` containing ``time``, negative before the epoch."""
    epoch_micros = unix_micros(time)
    period_micros = lit(to_micros(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(time: ColumnOrName, period: timedelta) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned ``period``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def hour_bucket(time: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Truncate ``time`` to the start of its local hour in ``zone``.

    Subtracts the time elapsed in the local hour instead of converting a truncated local time, so the
    repeated hour at the end of daylight saving time maps to two separate buckets.
    """
    micros_into_hour = pmod(
        unix_micros(from_utc_timestamp(time, zone)), lit(to_micros(HOUR))
    )
    return timestamp_micros(unix_micros(time) - micros_into_hour)


def local_date(time: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Return the calendar date of ``time`` in ``zone``."""
    return date_from_unix_date(
        period_index(from_utc_timestamp(time, zone), DAY).cast("int")
    )


def local_text(time: ColumnOrName, zone: str = MARKET_ZONE) -> Column:
    """Format ``time`` in ``zone`` like ``2025-11-02 01:00:00-05:00``, adding six fractional digits only if nonzero."""
    time = as_column(time)

    def format_timestamp(pattern: str) -> Column:
        # to_csv is the only formatter that takes the time zone as an option instead of from the session.
        return to_csv(struct(time), {"timeZone": zone, "timestampFormat": pattern})

    is_whole_second = unix_micros(time) % 1_000_000 == 0
    return when(is_whole_second, format_timestamp("yyyy-MM-dd HH:mm:ssxxx")).when(
        ~is_whole_second, format_timestamp("yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
    )


def parse_local_text(text: Column) -> Column:
    """Parse a timestamp in :func:`local_text` format with any UTC offset; null for anything else."""
    return when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_run_stamp(text: Column) -> Column:
    """Parse a timestamp in :func:`format_run_timestamp` format; null for anything else, including invalid dates."""
    iso_text = regexp_replace(text, _RUN_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6Z")
    return when(text.rlike(_RUN_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert possibly fractional epoch seconds to a timestamp; null outside the years 1 to 9999."""
    timestamp = timestamp_micros(rint(seconds * 1e6).cast("long"))
    return when(seconds.between(_FIRST_SECOND, _LAST_SECOND), timestamp)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return when(
        millis.between(_FIRST_SECOND * 1000, _LAST_SECOND * 1000),
        timestamp_millis(millis),
    )

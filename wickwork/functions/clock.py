"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and
shift values around DST transitions. These helpers are independent of the session time zone.
"""

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZERO_DURATION = timedelta(0)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)
# The last millisecond of the year 9999, in epoch milliseconds.
MAX_EPOCH_MILLIS = 253402300799999


def column(value: Column | str) -> Column:
    """Convert a SQL expression string to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def timestamp_lit(value: date | None) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def start_of_day(value: date) -> datetime:
    return datetime(value.year, value.month, value.day)


def shift_days(days: Collection[date], offsets: Iterable[int]) -> set[date]:
    """Return the dates obtained by shifting each of ``days`` by each offset."""
    return {day + offset * DAY for offset in offsets for day in days}


def interval(duration: timedelta) -> str:
    """Format ``duration`` as a SQL interval literal."""
    return f"INTERVAL '{duration / SECOND:f}' SECOND"


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` for use in triggers, windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def intervals_between(
    start: Column | str, end: Column | str, step: timedelta = MINUTE
) -> Column:
    """Count the whole ``step`` intervals from ``start`` to ``end``."""
    return F.call_function("div", column(end) - column(start), F.lit(step))


def to_epoch(timestamp: Column | str, unit: timedelta) -> Column:
    return intervals_between(timestamp_lit(EPOCH), timestamp, unit)


def from_epoch(epoch_time: Column | str, unit: timedelta) -> Column:
    return timestamp_lit(EPOCH) + F.lit(unit) * column(epoch_time)


def truncate_to_day(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to midnight."""
    return column(timestamp).cast("date").cast("timestamp_ntz")


def with_floor(
    df: DataFrame, output_col: str, time_col: str, step: timedelta
) -> DataFrame:
    """Add ``time_col`` rounded down to a multiple of ``step``, dropping rows where it is null.

    A time window uses integer arithmetic, which is several times faster than subtracting intervals.
    """
    return df.withColumn(output_col, F.window(time_col, format_duration(step))["start"])


def with_ceiling(
    df: DataFrame, output_col: str, time_col: str, step: timedelta
) -> DataFrame:
    """Add ``time_col`` rounded up to a multiple of ``step``, dropping rows where it is null."""
    duration = format_duration(step)
    shifted_end = F.window(time_col, duration, duration, format_duration(MICROSECOND))[
        "end"
    ]
    return with_floor(
        df.withColumn(output_col, shifted_end), output_col, output_col, step
    )


def time_sequence(step: timedelta, start: Column | str, end: Column | str) -> Column:
    """Build a timestamp array from ``start`` to ``end`` inclusive, empty if ``end`` is earlier."""
    start, end = column(start), column(end)
    return (
        F.when(start == end, F.array(start))
        .when(start < end, F.sequence(start, end, F.lit(step)))
        .otherwise(F.array())
    )


def explode_time_sequence(
    step: timedelta, start: Column | str, end: Column | str
) -> Column:
    """Generate one row per timestamp in :func:`time_sequence`."""
    return F.explode(time_sequence(step, start, end))


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the timezone-aware timestamp that watermarks require."""
    return F.timestamp_micros(to_epoch(timestamp, MICROSECOND))


def from_instant(instant: Column | str) -> Column:
    return from_epoch(F.unix_micros(instant), MICROSECOND)


def utc_now() -> Column:
    return from_instant(F.current_timestamp())

"""Time-zone-independent arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These helpers use only intervals, so they
return the same result in every time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod

from sluiceway.functions.text import column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Read once per run to timestamp all rows."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def after_midnight(day: Column | str, offset: timedelta) -> Column:
    """Return the timestamp at the start of ``day`` plus ``offset``."""
    return column(day).cast("timestamp_ntz") + interval(offset)


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Count the ``unit`` intervals from ``start`` to ``end``, truncating toward zero."""
    return call_function("div", column(end) - column(start), interval(unit))


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00."""
    return elapsed(timestamp_ntz_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of :func:`epoch_micros`."""
    return timestamp_ntz_literal(EPOCH) + interval(MICROSECOND) * column(micros)


def round_down(micros: Column | str, step: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of ``step``."""
    return column(micros) - pmod(column(micros), lit(step // MICROSECOND))


def round_up(micros: Column | str, step: timedelta) -> Column:
    """Round epoch microseconds up to a multiple of ``step``."""
    return -round_down(-column(micros), step)

"""Date filters and date spines, for reports that include days without data."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, explode, expr, lit, sequence

from sluiceway.dataset import LOGICAL_DATE
from sluiceway.functions.casts import cast_date
from sluiceway.functions.clock import timestamp_ntz_literal
from sluiceway.functions.text import any_of, column, quote_name

# A filter pushed down to Parquet misses dates in the Julian-Gregorian cutover gap. Wrapping the
# column in an expression prevents the pushdown.
_LAST_JULIAN_DAY = date(1582, 10, 4)
_FIRST_GREGORIAN_DAY = date(1582, 10, 15)
_MAX_RANGES = 32


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def date_literal(day: date) -> Column:
    """Build a date literal that bypasses JVM calendar and time zone conversion."""
    return expr(_sql_date_literals([day]))


def collect_logical_dates(df: DataFrame) -> list[date]:
    """Collect the distinct logical dates, oldest first. The result grows with days, not rows."""
    return sorted(row[0] for row in df.select(LOGICAL_DATE).distinct().collect())


def in_logical_dates(dates: Iterable[date]) -> Column:
    """Build a predicate for the given logical dates, using literals so that scans are pruned."""
    return on_days(LOGICAL_DATE, dates)


def collect_distinct_days(df: DataFrame, time_column: str) -> list[date]:
    """Collect the distinct dates in a column of timestamps or ISO strings."""
    day_strings = df.select(
        column(time_column).cast("string").substr(1, 10).alias("day")
    ).distinct()
    days = day_strings.withColumn("day", cast_date("day")).dropna()
    return sorted(row.day for row in days.collect())


def on_days(time_column: str, days: Iterable[date]) -> Column:
    """Build a predicate that is true where a date or timestamp falls on one of ``days``."""
    days, date_expr = list(days), f"date({quote_name(time_column)})"
    if any(_LAST_JULIAN_DAY < day < _FIRST_GREGORIAN_DAY for day in days):
        date_expr = f"date_add({date_expr}, 0)"
    return expr(f"{date_expr} IN ({_sql_date_literals(days)})") if days else lit(False)


def in_day_ranges(time_column: str, days: Iterable[date]) -> Column:
    """Build a predicate for timestamps on ``days``, with range filters that allow file skipping."""
    days = sorted(days)
    by_gap = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    splits = sorted(
        i for i in by_gap[: _MAX_RANGES - 1] if (days[i] - days[i - 1]).days > 1
    )
    ranges = (
        column(time_column).between(
            timestamp_ntz_literal(datetime.combine(days[start], time.min)),
            timestamp_ntz_literal(datetime.combine(days[end - 1], time.max)),
        )
        for start, end in pairwise([0, *splits, len(days)] if days else [])
    )
    return any_of(ranges) & on_days(time_column, days)


def prune_to_matching_days(
    history: DataFrame, df: DataFrame, time_column: str
) -> DataFrame:
    """Filter ``history`` to the days present in ``df``, since only those rows can match."""
    return history.filter(
        in_day_ranges(time_column, collect_distinct_days(df, time_column))
    )


def load_sequence_number(dates: Iterable[date]) -> Column:
    """Return the 1-based position of a row's logical date in ``dates``."""
    return expr(f"array_position(array({_sql_date_literals(dates)}), {LOGICAL_DATE})")


def build_load_calendar(df: DataFrame) -> DataFrame:
    """Build a date spine with one row per day from the earliest to the latest ``logical_date``."""
    span = df.agg(sequence(F.min(LOGICAL_DATE), F.max(LOGICAL_DATE)).alias("days"))
    return span.select(explode("days").alias(LOGICAL_DATE))


def explode_following_days(start: int, end: int) -> Column:
    """Explode each row into the dates ``start`` to ``end`` days after its logical date."""
    return explode(sequence(date_add(LOGICAL_DATE, start), date_add(LOGICAL_DATE, end)))


def _sql_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)

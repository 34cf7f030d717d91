"""Date and timestamp parsing, formatting and arithmetic.

Timestamps are ``TIMESTAMP_NTZ`` in UTC. These helpers avoid ``date_format`` and ``timestampdiff``,
which convert to the session time zone and shift times around daylight-saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.numbers import is_full_match
from tidegauge.functions.text import quoted

MILLIS_PER_DAY = 86_400_000
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return F.when(
        is_full_match(text, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        text.try_cast("date"),
    )


def format_time(value: Column, style: str = "date") -> Column:
    """Format as ``yyyy-MM-dd`` for style ``date``, or ``yyyy-MM-dd HH:mm:ss UTC`` for style ``timestamp``."""
    if style == "date":
        return value.cast("date").cast("string")
    if style == "timestamp":
        truncated = F.substring_index(
            value.cast("timestamp_ntz").cast("string"), ".", 1
        )
        return F.concat(truncated, F.lit(" UTC"))
    raise ValueError(f"unknown time style {style!r}; use 'date' or 'timestamp'")


def epoch_millis(day: Column | str) -> Column:
    """Return the milliseconds from the Unix epoch to the start of the date."""
    return F.unix_date(day).cast("bigint") * MILLIS_PER_DAY


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole seconds from the Unix epoch to the timestamp."""
    return (timestamp - F.expr(EPOCH)).cast("bigint")


def epoch_micros(column: str) -> Column:
    """Return the microseconds from the Unix epoch to the timestamp."""
    return F.expr(f"({quoted(column)} - {EPOCH}) DIV INTERVAL 1 MICROSECOND")


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours that can be added to a timestamp."""
    return F.expr(f"INTERVAL {int(count)} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    elapsed = end - start.cast("timestamp_ntz")
    truncated = elapsed.cast("bigint")
    return truncated - (truncated.cast("interval second") > elapsed).cast("int")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def week_ending(day: Column, iso_weekday: Column) -> Column:
    """Return the first date on or after ``day`` that falls on ``iso_weekday`` (1 is Monday, 7 is Sunday)."""
    return F.date_add(day, F.pmod(iso_weekday - 1 - F.weekday(day), F.lit(7)))


def count_weekly_dates_between(
    start: Column, end: Column, iso_weekday: Column
) -> Column:
    """Count the dates strictly between ``start`` and ``end`` that fall on ``iso_weekday``."""
    first_date = week_ending(F.date_add(start, 1), iso_weekday)
    return (F.datediff(week_ending(end, iso_weekday), first_date) / 7).cast("int")


def count_weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) strictly between ``start`` and ``end``."""

    def count_weekdays_before(day: Column) -> Column:
        # 1970-01-01 was a Thursday, so add 3 days to align weeks to Monday.
        whole_weeks = F.floor((F.unix_date(day) + 3) / 7)
        return whole_weeks * 5 + F.least(F.weekday(day), F.lit(5))

    return (
        count_weekdays_before(end) - count_weekdays_before(F.date_add(start, 1))
    ).cast("int")

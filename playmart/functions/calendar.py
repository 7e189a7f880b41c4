"""UTC calendar values from epoch milliseconds.

Everything is integer or zone-free arithmetic, so the session's time zone never matters.
Arguments are column names.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    hour,
    lit,
    month,
    pmod,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Timestamps are 64-bit counts of microseconds.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def epoch_ms(day: date) -> int:
    """The first millisecond of a UTC date."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def _time_bucket_sql(ms: str, width_ms: int) -> str:
    return f"({ms} div {width_ms} - IF({ms} % {width_ms} < 0, 1, 0))"


def slot(ms: str, width_ms: int) -> Column:
    """Number the slots of ``width_ms`` since 1970, rounding down also before 1970."""
    return expr(_time_bucket_sql(ms, width_ms))


def _seconds_to_timestamp(seconds: Column) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return when(
        F.abs(seconds) <= _MAX_EPOCH_SECONDS, epoch + seconds.cast("interval second")
    )


def start_time(ms: str) -> Column:
    """The timestamp cut toward zero to whole seconds; null if no timestamp can hold it."""
    return _seconds_to_timestamp(expr(f"{ms} div {SECOND_MS}"))


def to_epoch_ms(timestamp: str) -> Column:
    """The epoch milliseconds of a timestamp without zone; a fraction counts as a whole one."""
    seconds = f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(19, 6))"
    return expr(f"CAST(ceil({seconds} * {SECOND_MS}) AS BIGINT)")


def time_bucket_start(ms: str, width_ms: int) -> Column:
    """The timestamp at which the slot begins. ``width_ms`` is a whole number of seconds."""
    return _seconds_to_timestamp(slot(ms, width_ms) * (width_ms // SECOND_MS))


def utc_date_sql(ms: str) -> str:
    """``utc_date`` as SQL text, for partition declarations."""
    return f"date_from_unix_date(TRY_CAST({_time_bucket_sql(ms, DAY_MS)} AS INT))"


def utc_date(ms: str) -> Column:
    """The UTC date."""
    return expr(utc_date_sql(ms))


def utc_hour(ms: str) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return pmod(slot(ms, HOUR_MS), lit(24)).cast("int")


def week_start(ms: str) -> Column:
    """The Monday of the UTC week."""
    return trunc(utc_date(ms), "week")


def month_start(ms: str) -> Column:
    """The first day of the UTC month."""
    return trunc(utc_date(ms), "month")


def weekday_flag(moment: Column | str) -> Column:
    """1 for a date or timestamp from Monday to Friday, 0 on Saturday and Sunday."""
    return (weekday(moment) < 5).cast("int")


def calendar_parts(timestamp: str) -> dict[str, Column]:
    """The time dimension's attributes. The week is the ISO week, the year the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": weekday_flag(timestamp),
    }

"""Tests for calendar and text expressions against Python reference results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from playmart.functions import calendar, text
from playmart.sources.literals import create_arrow_dataframe
from tests.support import assert_rows, ms, settings

EPOCH = datetime(1970, 1, 1)
TIMESTAMPS_MS = [
    *(-86_400_001, -1500, -1000, -999, -1, 0, 999, 1000, 1999),
    *map(
        ms,
        ["2023-01-01", "2024-02-29T23:59:59", "2024-12-30", "2025-01-03", "2025-01-04"],
    ),
    # DST transitions: in local time, the first is nonexistent and the second is ambiguous.
    *map(ms, ["2025-03-09T02:30", "2024-11-03T01:30"]),
]


def evaluate(spark, values, value_type, *columns):
    return create_arrow_dataframe(spark, zip(values), f"x {value_type}").select(
        "x", *columns
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_start_time_and_calendar_parts_ignore_session_time_zone(spark, zone):
    def expected(ts):
        dt = EPOCH + timedelta(seconds=int(ts / 1000))
        week = dt.isocalendar().week
        is_weekday = int(dt.weekday() < 5)
        return ts, dt, dt.hour, dt.day, week, dt.month, dt.year, is_weekday

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = evaluate(
            spark, TIMESTAMPS_MS, "bigint", calendar.start_time("x").alias("at")
        )
        assert_rows(
            df.withColumns(calendar.calendar_parts("at")), map(expected, TIMESTAMPS_MS)
        )


def test_dates_and_hours_are_floored_before_and_after_epoch(spark):
    def expected(ts):
        dt = EPOCH + timedelta(milliseconds=ts)
        day = dt.date()
        hour = dt.replace(minute=0, second=0, microsecond=0)
        return (
            ts,
            day,
            day - timedelta(day.weekday()),
            day.replace(day=1),
            dt.hour,
            hour,
        )

    funcs = (
        calendar.utc_date,
        calendar.week_start,
        calendar.month_start,
        calendar.utc_hour,
    )
    columns = [
        *(func("x") for func in funcs),
        calendar.time_bucket_start("x", calendar.HOUR_MS),
    ]
    assert_rows(
        evaluate(spark, TIMESTAMPS_MS, "bigint", *columns), map(expected, TIMESTAMPS_MS)
    )


def test_out_of_range_timestamps_return_null(spark):
    extremes = [-(2**63), 2**63 - 1]
    result = evaluate(
        spark, extremes, "bigint", calendar.start_time("x"), calendar.utc_date("x")
    )
    assert_rows(result, [(ts, None, None) for ts in extremes])


def test_epoch_ms_is_midnight_utc():
    assert calendar.epoch_ms(date(2025, 3, 1)) == ms("2025-03-01")


def test_canonicalize_name_lowercases_trims_and_normalizes_unicode(spark):
    cases = {
        " Café ": "café",
        "CAFÉ": "café",
        "a  B": "a  b",
        "\tx": "\tx",
        None: None,
    }
    assert_rows(
        evaluate(spark, cases, "string", text.canonicalize_name("x")), cases.items()
    )


def test_parse_user_agent_extracts_app_and_device(spark):
    cases = [
        ("Tuner/1.2 (Phone; System 7) Kit/4", "Tuner", "Phone"),
        ('"Tuner/9 (Smart Speaker) Kit/4"', "Tuner", "Smart Speaker"),
        ("something else", None, None),
        (None, None, None),
    ]
    columns = text.parse_user_agent(col("x")).values()
    assert_rows(evaluate(spark, [case[0] for case in cases], "string", *columns), cases)

import datetime as dt

import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F

from tests.support import utc_datetime, create_df, collect_sorted_tuples
from wattledger.functions import clock
from wattledger.functions.easter import easter_sunday
from wattledger.operators.hourly import add_local_calendar

TIMESTAMP_CASES = {
    "2025-03-30T03:00:00+02:00": utc_datetime("2025-03-30T01:00"),
    "2025-03-30T03:00+02:00": utc_datetime("2025-03-30T01:00"),
    "2025-03-09T02:30": utc_datetime("2025-03-09T02:30"),
    "2025-03-09T02:30Z": utc_datetime("2025-03-09T02:30"),
    "2025-01-01T00:00:00.1234567-03:30": utc_datetime("2025-01-01T03:30:00.123456"),
    "2025-01-01T00:00:00+23:00": utc_datetime("2024-12-31T01:00"),
    "2024-02-29T00:00": utc_datetime("2024-02-29"),
    "2025-02-29T00:00": None,
    "2025-01-01T24:00": None,
    "2025-01-01T23:59:60": None,
    "2025-01-01 00:00": None,
    "2025-01-01T00:00.5": None,
    "2025-01-01T00:00+0100": None,
    "2025-01-01T00:00+ab:cd": None,
    "2025-01-01T00:00\n": None,
    " 2025-01-01T00:00": None,
    "0000-01-01T00:00": None,
    "2025-01-01": None,
    "": None,
    None: None,
}


def test_parses_only_valid_iso_timestamps(spark):
    texts_df = create_df(
        spark, [{"text": text} for text in TIMESTAMP_CASES], {"text": "string"}
    )
    assert (
        dict(
            collect_sorted_tuples(
                texts_df.select("text", clock.parse_iso_timestamp(F.col("text")))
            )
        )
        == TIMESTAMP_CASES
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def test_local_calendar_and_keys_across_dst_transitions(spark, session_zone):
    expected = [
        (
            utc_datetime("1969-12-31T22:59:59.5"),
            dt.date(1969, 12, 31),
            23,
            4,
            False,
            "196912312259",
        ),
        (
            utc_datetime("2023-12-31T23:00"),
            dt.date(2024, 1, 1),
            0,
            2,
            False,
            "202312312300",
        ),
        (
            utc_datetime("2024-03-31T01:00"),
            dt.date(2024, 3, 31),
            3,
            1,
            True,
            "202403310100",
        ),
        (
            utc_datetime("2024-03-31T02:15"),
            dt.date(2024, 3, 31),
            4,
            1,
            True,
            "202403310215",
        ),
        (
            utc_datetime("2024-10-27T00:00"),
            dt.date(2024, 10, 27),
            2,
            1,
            True,
            "202410270000",
        ),
        (
            utc_datetime("2024-10-27T01:00"),
            dt.date(2024, 10, 27),
            2,
            1,
            True,
            "202410270100",
        ),
        (
            utc_datetime("2026-08-24T22:00"),
            dt.date(2026, 8, 25),
            0,
            3,
            False,
            "202608242200",
        ),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    hours_df = create_df(
        session, [{"hour_utc": row[0]} for row in expected], {"hour_utc": "timestamp"}
    )
    calendar_df = add_local_calendar(hours_df).withColumn(
        "stamp", clock.format_utc_timestamp("hour_utc", with_minutes=True)
    )
    assert collect_sorted_tuples(calendar_df.drop("month_local")) == expected


def test_local_day_hours_accounts_for_dst(spark):
    dates = [dt.date(2024, 3, 31), dt.date(2024, 6, 1), dt.date(2024, 10, 27)]
    days_df = create_df(spark, [{"day": date} for date in dates], {"day": "date"})
    assert collect_sorted_tuples(
        days_df.select("day", clock.local_day_hours("day"))
    ) == list(zip(dates, (23, 24, 25)))


def test_hour_differences_truncate_toward_zero(spark):
    start = clock.timestamp_literal(utc_datetime("2025-01-01T00:45"))
    end = clock.timestamp_literal(utc_datetime("2025-01-01T02:15"))
    durations_df = spark.range(1).select(
        clock.whole_units_between(start, end), clock.whole_units_between(end, start)
    )
    assert collect_sorted_tuples(durations_df) == [(1, -1)]


def test_easter_sunday_matches_dateutil_for_gregorian_years(spark):
    easter_df = spark.range(1583, 4100).select("id", easter_sunday("int(id)"))
    assert collect_sorted_tuples(easter_df) == [
        (year, easter(year)) for year in range(1583, 4100)
    ]

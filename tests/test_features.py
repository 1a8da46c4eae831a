import datetime as dt
import random

import pandas as pd
import pytest

from tests.support import (
    utc_datetime,
    create_df,
    collect_sorted_tuples,
    create_wide_hourly_df,
)
from wattledger.operators import lags
from wattledger.operators.calendars import flag_special_days
from wattledger.operators.scoring import exclude_warmup

# Flag order: holiday, bridge day, Easter period, Christmas period, special day.
CALENDAR_CASES = {
    "2017-10-30": (0, 1, 0, 0, 1),
    "2017-10-31": (1, 0, 0, 0, 1),
    "2018-10-31": (0, 0, 0, 0, 0),
    "2018-12-31": (0, 1, 0, 1, 1),
    "2023-10-02": (0, 1, 0, 0, 1),
    "2024-12-23": (0, 0, 0, 0, 0),
    "2024-12-24": (0, 0, 0, 1, 1),
    "2025-01-01": (1, 0, 0, 1, 1),
    "2025-01-02": (0, 0, 0, 0, 0),
    "2025-04-18": (1, 0, 1, 0, 1),
    "2025-04-19": (0, 0, 0, 0, 0),
    "2025-04-20": (0, 0, 1, 0, 1),
    "2025-05-30": (0, 1, 0, 0, 1),
    "2025-12-26": (1, 0, 0, 1, 1),
}


def test_flags_special_days(spark):
    rows = [{"date_local": dt.date.fromisoformat(date)} for date in CALENDAR_CASES]
    flagged = collect_sorted_tuples(
        flag_special_days(create_df(spark, rows, {"date_local": "date"}))
    )
    assert {str(date): tuple(flags) for date, *flags in flagged} == CALENDAR_CASES


def create_consecutive_hours_df(spark, loads):
    return create_wide_hourly_df(
        spark,
        [
            ("de", utc_datetime("2025-01-01", hours=n), load, 1.0)
            for n, load in enumerate(loads)
        ],
    )


def test_features_start_after_two_week_warmup(spark):
    rows = collect_sorted_tuples(
        lags.build_feature_table(create_consecutive_hours_df(spark, range(400))),
        "actual_mw",
        *lags.HISTORY_COLUMNS,
    )
    assert len(rows) == 64
    assert rows[0] == (336, 312, 288, 168, 0, 228.5)


def test_drops_rows_whose_lag_features_depend_on_null_actual(spark):
    loads = [None if hour == 400 else hour for hour in range(1000)]
    assert (
        lags.build_feature_table(create_consecutive_hours_df(spark, loads)).count()
        == 495
    )


@pytest.mark.parametrize("segment_hours", [100, lags.SEGMENT_HOURS])
@pytest.mark.parametrize("mode", ["rows", "time"])
def test_segmented_lags_match_unsegmented_reference(
    spark, monkeypatch, mode, segment_hours
):
    rng = random.Random(3)
    hours = [
        h
        for h in range(3 * lags.SEGMENT_HOURS)
        if rng.random() > 0.002 and not 5000 < h < 5900
    ]
    loads = [
        None if rng.random() < 0.002 else float(rng.randrange(1000)) for _ in hours
    ]
    loads[1000] = 1e300
    wide_df = create_wide_hourly_df(
        spark,
        [
            ("de", utc_datetime("1969-06-01", hours=h), v, 1.0)
            for h, v in zip(hours, loads)
        ],
    )
    monkeypatch.setattr(lags, "SEGMENT_HOURS", segment_hours)
    result = lags.add_lags(wide_df, mode).orderBy("hour_utc").toArrow().to_pandas()

    series = pd.Series(loads, hours, float)
    series = series.reindex(range(hours[-1] + 1)) if mode == "time" else series
    expected = {f"lag_{days}d": series.shift(24 * days) for days in lags.LAG_DAYS}
    expected["lag_7d_mean"] = (
        sum(series.shift(offset) for offset in range(24, 192)) / 168
    )
    for name, column in expected.items():
        assert list(result[name]) == pytest.approx(
            list(column[hours]), nan_ok=True, rel=1e-12
        ), name

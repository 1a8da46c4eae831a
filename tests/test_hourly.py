from tests.support import (
    utc_datetime,
    create_df,
    make_observation,
    collect_sorted_tuples,
)
from wattledger.operators import hourly
from wattledger.operators.baseline import compute_forecast_metrics
from wattledger.operators.second_sources import fill_actuals
from wattledger.operators.versions import get_latest_load

FORECAST_SOURCE = "public_power_forecast"


def build_hourly_load(spark, rows):
    return hourly.hourly_load(get_latest_load(create_df(spark, rows)))


def make_hourly_observation(hour: int, value, **fields) -> dict:
    return make_observation(
        ts_utc=utc_datetime("2025-01-06", hours=hour),
        value=value,
        interval_minutes=60,
        **fields
    )


def test_hourly_load_averages_readings_and_keeps_incomplete_hours(spark):
    readings = {
        "a": [(10, 15), (20, 15), (30, 15), (40, 15)],
        "b": [(10, 15), (None, 15), (30, 15), (None, 15)],
        "c": [(None, 15)] * 4,
        "d": [(10, 60), (20, 15)],
        "e": [(10, 0)],
    }
    rows = [
        make_observation(
            country=country,
            ts_utc=utc_datetime("2025-01-06", minutes=15 * n),
            value=value,
            interval_minutes=interval,
        )
        for country, values in readings.items()
        for n, (value, interval) in enumerate(values)
    ]
    columns = (
        "load_mw",
        "load_mw_min",
        "load_mw_max",
        "readings_present",
        "readings_expected",
    )
    assert collect_sorted_tuples(
        build_hourly_load(spark, rows), "country", *columns, "is_complete_hour"
    ) == [
        ("a", 25, 10, 40, 4, 4, True),
        ("b", 20, 10, 30, 2, 4, False),
        ("c", None, None, None, 0, 4, False),
        ("d", 15, 10, 20, 2, 1, False),
        ("e", 10, 10, 10, 1, None, None),
    ]


def test_accuracy_requires_both_series_and_pivot_requires_any_non_null_load(spark):
    pairs = [(100, 110), (0, 5), (None, None)]
    rows = [make_hourly_observation(n, actual) for n, (actual, _) in enumerate(pairs)]
    rows += [
        make_hourly_observation(n, forecast, source=FORECAST_SOURCE)
        for n, (_, forecast) in enumerate([*pairs, (None, 7)])
    ]
    hourly_df = build_hourly_load(spark, rows)

    errors = collect_sorted_tuples(
        hourly.build_forecast_accuracy(hourly_df),
        "accuracy_key",
        "error_mw",
        "abs_pct_error",
    )
    assert errors == [
        ("de|2025010600", -10, 0.1),
        ("de|2025010601", -5, None),
        ("de|2025010602", None, None),
    ]
    assert collect_sorted_tuples(
        hourly.pivot_actual_forecast(hourly_df), "actual_mw", "tso_forecast_mw"
    ) == [
        (None, 7),
        (0, 5),
        (100, 110),
    ]


def test_metrics_skip_unscored_hours_but_count_them(spark):
    rows = [
        make_hourly_observation(n, value) for n, value in enumerate((100, 200, 300))
    ]
    rows += [
        make_hourly_observation(n, value, source=FORECAST_SOURCE)
        for n, value in enumerate((110, 180, None))
    ]
    assert collect_sorted_tuples(
        compute_forecast_metrics(
            hourly.build_forecast_accuracy(build_hourly_load(spark, rows))
        )
    ) == [("de", 3, 2, 15, 10, 5)]


def test_missing_actuals_are_imputed_by_rescaling_most_consistent_source(spark):
    loads_by_source = {
        "public_power": [100, 200, 300, None],
        "double": [200, 400, 600, 800],
        "noisy": [50, 200, 400, 1, 500],
        "unproven": [None, None, 300, 2, 2, 2],
    }
    rows = [
        make_hourly_observation(hour, mw, source=source)
        for source, series in loads_by_source.items()
        for hour, mw in enumerate(series)
    ]
    filled_df = fill_actuals(build_hourly_load(spark, rows), min_shared_hours=3)
    assert collect_sorted_tuples(filled_df, "load_mw", "filled_from")[2:] == [
        (300, None),
        (400, "double"),
        (500, "noisy"),
    ]

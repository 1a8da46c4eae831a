"""Model tests covering holdout accuracy, brute-force reference results and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import write_dataset
from tests.support import (
    assert_tables_equal,
    utc_datetime,
    make_observation,
    collect_sorted_tuples,
    create_wide_hourly_df,
)
from wattledger.operators.lags import build_feature_table
from wattledger.plans import features_sql, models, reports_sql, warehouse_sql
from wattledger.session import checkpoint_to_shared_dir

HOURS = [utc_datetime("2024-01-01", hours=n) for n in range(24 * 470)]
CLOUD_COVER = np.random.default_rng(5).random(470).repeat(24)

BACKTEST_HOURS_SQL = f"""
select hours.*, month_start from ({features_sql.FEATURES}) hours join ({features_sql.FOLDS}) folds
on folds.country = hours.country and month_start = date_trunc('month', date_local)"""


def simulate_load(scale: float, seed: int) -> np.ndarray:
    """Simulate hourly load with daily seasonality, weekend dips, daily drift and a midday cloud effect."""
    rng = np.random.default_rng(seed)
    hour, is_weekend = np.array([(h.hour, h.weekday() > 4) for h in HOURS]).T
    drift = np.convolve(rng.normal(0, 0.02, 470), 0.7 ** np.arange(20))[:470].repeat(24)
    cloud_effect = 0.15 * CLOUD_COVER * ((hour >= 9) & (hour <= 13))
    return scale * (
        1
        + 0.2 * np.sin(hour / 4)
        - 0.15 * is_weekend
        + drift
        + cloud_effect
        + rng.normal(0, 0.003, len(hour))
    )


@pytest.fixture(scope="module")
def wide(spark):
    """Build three series: a long history, a short one with much higher load, and one whose actuals stop early."""
    rows = [
        ("old", h, load, load + 20) for h, load in zip(HOURS, simulate_load(1000, 1))
    ]
    rows += [
        ("new", h, load, None) for h, load in zip(HOURS, simulate_load(50_000, 2))
    ][-24 * 28 :]
    rows += [
        ("gone", h, 5.0 if n < 336 else None, 5.0) for n, h in enumerate(HOURS[:400])
    ]
    return checkpoint_to_shared_dir(create_wide_hourly_df(spark, rows))


@pytest.fixture(scope="module")
def features(wide):
    return checkpoint_to_shared_dir(build_feature_table(wide))


def error_ratio_to_naive(predictions_df) -> float:
    """Return the model's MAE relative to the seasonal naive baseline (last week's load)."""
    return predictions_df.selectExpr(
        "avg(abs(actual_mw - model_mw)) / avg(abs(actual_mw - lag_7d))"
    ).first()[0]


def relative_error(report_df, column: str) -> float:
    return report_df.select(F.avg(F.col(column) / F.col("naive_mae_mw"))).first()[0]


def test_weather_backtest_detects_synthetic_gain_and_ignores_late_forecasts(
    spark, tmp_path
):
    def make_country_inputs(
        country: str, lead_hours: int
    ) -> tuple[list[dict], list[dict]]:
        loads = [
            make_observation(country=country, ts_utc=h, value=mw)
            for h, mw in zip(HOURS, simulate_load(1000, 1))
        ]
        forecasts = zip(HOURS[lead_hours:], HOURS, 1 - CLOUD_COVER[lead_hours:])
        forecasts = [
            {
                "country": country,
                "hour_utc": h,
                "issued_at": issued_at,
                "irradiance_wm2": irradiance,
            }
            for h, issued_at, irradiance in forecasts
        ]
        return loads, forecasts[3000:-48]

    (loads, timely_forecasts), (other_loads, late_forecasts) = make_country_inputs(
        "a", 48
    ), make_country_inputs("b", 1)
    dataset_dir = write_dataset(
        tmp_path,
        observations=loads + other_loads,
        weather_forecasts=timely_forecasts + late_forecasts,
    )
    midday, other, *unscored_rows = (
        models.weather_backtest(spark, str(dataset_dir))
        .orderBy("country", "day_part")
        .collect()
    )
    assert midday.hours == midday.backtest_hours - 12
    assert midday.weather_gain_mw > 0.2 * midday.plain_mae_mw > other.weather_gain_mw
    assert [
        (row.hours, row.plain_mae_mw, row.weather_gain_mw) for row in unscored_rows
    ] == [(0, None, None)] * 2


def test_backtest_predicts_every_test_hour_and_beats_naive_baseline(spark, sample):
    predictions_df = models.walk_forward_backtest(spark, sample.folder)
    assert_tables_equal(predictions_df.drop("model_mw"), sample.sql(BACKTEST_HOURS_SQL))
    assert predictions_df.filter("model_mw is null or isnan(model_mw)").isEmpty()
    assert error_ratio_to_naive(predictions_df) < 0.9


def test_complete_hours_backtest_counts_training_rows_and_beats_naive_baseline(
    spark, sample
):
    predictions_df = models.complete_hours_backtest(spark, sample.folder)
    expected = sample.sql(f"""with hours as (
            select country, hour_utc, date_trunc('month', f.date_local)::date as month_start,
                ifnull(is_complete_hour, false) as is_complete_hour, actual_mw, lag_7d
            from ({features_sql.FEATURES}) f
            left join (from ({warehouse_sql.HOURLY_LOAD}) where series_type = 'actual') using (country, hour_utc))
        select *, count(actual_mw) filter (is_complete_hour) over (
            months range between unbounded preceding and interval 1 day preceding) as train_rows
        from hours window months as (partition by country order by month_start)
        qualify dense_rank() over months > 12""")
    assert_tables_equal(predictions_df.drop("model_mw"), expected)
    assert error_ratio_to_naive(predictions_df) < 0.9


def test_retraining_publishes_model_that_beats_naive_baseline(
    spark, sample, stored_by_query
):
    headline_df = models.retrain_and_publish(spark, sample.folder)
    expected = sample.sql(
        f"""with everything as {warehouse_sql.OBSERVATIONS_WITH_LANDED}
        from (with observations as (from everything)
            select country, count(*) as hours, {reports_sql.error_metrics_sql("tso_forecast_mw", "tso_")},
                avg(abs(actual_mw - lag_7d)) as naive_mae_mw
            from ({BACKTEST_HOURS_SQL}) group by all)"""
    )
    assert_tables_equal(headline_df.select(expected.column_names), expected)
    assert relative_error(headline_df, "model_mae_mw") < 0.9
    output_dir = stored_by_query("retrain")
    for table in (
        "quality_report",
        "load_revisions",
        "dashboard/error_by_hour",
        "dashboard/error_by_day_type",
    ):
        assert not spark.read.parquet(str(output_dir / table)).isEmpty()


def test_experiments_beat_naive_baseline_with_default_settings(spark, sample):
    leakage_df = checkpoint_to_shared_dir(models.leakage_effect(spark, sample.folder))
    assert (
        relative_error(leakage_df, "leaky_mae_mw")
        < relative_error(leakage_df, "honest_mae_mw")
        < 0.9
    )
    ordinary_days_df = checkpoint_to_shared_dir(
        models.holiday_feature_effect(spark, sample.folder).filter(
            "day_type = 'ordinary'"
        )
    )
    assert (
        max(
            relative_error(ordinary_days_df, "flagged_mae_mw"),
            relative_error(ordinary_days_df, "plain_mae_mw"),
        )
        < 1
    )


def test_next_day_forecast_is_close_to_tso_forecast(spark, sample):
    forecasts_df = models.next_day_forecast(spark, sample.folder)
    assert set(
        collect_sorted_tuples(
            forecasts_df.groupBy("country").agg(F.count("model_mw").alias("hours")),
            "hours",
        )
    ) == {(24,)}
    median_relative_diff = F.expr("median(abs(model_mw / tso_forecast_mw - 1))")
    assert (
        forecasts_df.filter("tso_forecast_mw > 0")
        .select(median_relative_diff)
        .first()[0]
        < 0.15
    )


def test_pooled_backtest_covers_short_histories_and_beats_naive_baseline(spark, sample):
    predictions_df = checkpoint_to_shared_dir(
        models.pooled_backtest(spark, sample.folder)
    )
    expected = sample.sql(
        f"""select country, hour_utc, date_trunc('month', date_local)::date as month_start, actual_mw,
            tso_forecast_mw, lag_7d,
            count(actual_mw) over (order by month_start) - count(actual_mw) over (partition by month_start)
                as train_rows
        from ({features_sql.FEATURES}) qualify dense_rank() over (order by month_start) > 12"""
    )
    assert_tables_equal(predictions_df.drop("model_mw"), expected)
    assert error_ratio_to_naive(predictions_df) < 1


def test_tuning_validates_on_month_before_backtest(spark, dataset, stored_by_query):
    trials_df = models.model_tuning(spark, dataset.folder)
    expected = dataset.sql(f"""with months as (
            select *, dense_rank() over (partition by country order by date_trunc('month', date_local)) as n
            from ({features_sql.FEATURES}))
        select country, count(actual_mw) filter (n < 12) as train_rows,
            count(actual_mw) filter (n = 12) as validation_rows,
            avg(abs(actual_mw - mean)) filter (n = 12) as constant_mae_mw
        from (select *, avg(actual_mw) filter (n < 12) over (partition by country) as mean from months)
        group by all having max(n) > 12""")
    assert_tables_equal(
        trials_df.filter("is_best").select(expected.column_names), expected
    )
    best_params_df = spark.read.parquet(str(stored_by_query("tree-settings")))
    assert_tables_equal(
        best_params_df,
        trials_df.filter("is_best").select("country", "max_leaves", "rate_pct"),
    )
    ranked_trials = collect_sorted_tuples(
        trials_df, "mae_mw", "max_leaves", "rate_pct", "is_best"
    )
    assert {trial[1:3] for trial in ranked_trials} == {
        (15, 5),
        (15, 10),
        (31, 5),
        (31, 10),
    }
    assert [trial[3] for trial in ranked_trials] == [True, False, False, False]
    assert (
        ranked_trials[0][0]
        < ranked_trials[-1][0]
        < expected["constant_mae_mw"][0].as_py()
    )

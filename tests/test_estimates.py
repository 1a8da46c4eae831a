"""Compare approximate and iterative algorithms against exact brute-force results."""

import numpy as np
import pytest

from tests.support import utc_datetime, create_df, collect_sorted_tuples
from wattledger.forecasting.recalibration import fit_huber_regression
from wattledger.forecasting.shapes import cluster_daily_profiles
from wattledger.plans import (
    models,
    quality,
    reports,
    reports_sql,
    revisions,
    warehouse_sql,
)


def collect_values_by_key(dataset, query: str, key_cols: str, value_col: str) -> dict:
    grouped = dataset.sql(
        f"select {key_cols}, list({value_col}) from ({query}) where {value_col} is not null group by all"
    )
    return {
        tuple(key): np.array(values)
        for *key, values in (row.values() for row in grouped.to_pylist())
    }


def assert_is_quantile(estimate, values: np.ndarray, quantile: float) -> None:
    assert np.isclose(values, estimate, rtol=1e-12, atol=1e-9).any()
    assert (values < estimate - 1e-9).mean() <= quantile + 0.01
    assert (values <= estimate + 1e-9).mean() >= quantile - 0.01


def test_monthly_settlement_time_quantiles(spark, dataset):
    key_cols = "series_type, date_trunc('month', timezone('UTC', ts_utc))::date"
    delays = collect_values_by_key(
        dataset, warehouse_sql.LOAD_REVISIONS, key_cols, "hours_after_observation"
    )
    rows = collect_sorted_tuples(
        revisions.settlement_time_approx(spark, dataset.folder)
    )
    assert [row[:4] for row in rows] == [
        (*key, len(d), d.max()) for key, d in sorted(delays.items())
    ]
    for row in rows:
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(estimate, delays[row[:2]], quantile)


def test_error_quantiles(spark, dataset):
    errors = collect_values_by_key(
        dataset,
        warehouse_sql.FORECAST_ACCURACY,
        "country, hour_of_day_local",
        "error_mw",
    )
    rows = collect_sorted_tuples(reports.error_quantiles_approx(spark, dataset.folder))
    assert [row[:3] for row in rows] == [
        (*key, len(e)) for key, e in sorted(errors.items())
    ]
    for row in rows:
        for estimate, quantile in zip(row[3:], (0.05, 0.5, 0.95), strict=True):
            assert_is_quantile(estimate, errors[row[:2]], quantile)


def test_redundancy_estimates_are_within_five_percent(spark, dataset):
    exact = dataset.sql(
        "select country, source, count(*), count(distinct (series_id, ts_utc)), count(distinct payload_sha256)"
        " from observations group by all order by all"
    )
    estimates = collect_sorted_tuples(
        quality.raw_redundancy_approx(spark, dataset.folder)
    )
    for estimate, expected in zip(
        estimates, (tuple(row.values()) for row in exact.to_pylist()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:5] == pytest.approx(expected[3:5], rel=0.05, abs=2)
        assert estimate[5] == estimate[2] / estimate[3] >= 1


def test_improvement_confidence_interval_matches_larger_bootstrap(spark, dataset):
    daily_gain_sql = f"select country, avg(tso_ae - model_ae) as gain from ({reports_sql.SCORED_HOURS}) group by 1, date_local"
    gains = {
        key: g
        for key, g in collect_values_by_key(
            dataset, daily_gain_sql, "country", "gain"
        ).items()
        if len(g) >= 30
    }
    rows = collect_sorted_tuples(
        models.improvement_confidence_interval(spark, dataset.folder)
    )
    assert rows and [row[:2] for row in rows] == [
        (*key, len(g)) for key, g in sorted(gains.items())
    ]
    for country, count, mean, ci_lower, ci_upper, is_significant in rows:
        bootstrap_means = (
            np.random.default_rng(0)
            .choice(gains[country,], (40_000, count))
            .mean(axis=1)
        )
        bounds = np.quantile(bootstrap_means, [0.01, 0.04, 0.96, 0.99])
        assert mean == pytest.approx(gains[country,].mean())
        assert bounds[0] <= ci_lower <= bounds[1] and bounds[2] <= ci_upper <= bounds[3]
        assert is_significant == (not ci_lower <= 0 <= ci_upper)
    assert (
        collect_sorted_tuples(
            models.improvement_confidence_interval(spark, dataset.folder)
        )
        == rows
    )


def huber_loss(residuals: np.ndarray, threshold: float) -> float:
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= threshold,
        abs_error**2 / 2,
        threshold * (abs_error - threshold / 2),
    ).mean()


def reference_min_huber_loss(
    forecast: np.ndarray, actual: np.ndarray, threshold: float
) -> float:
    """Return the minimum Huber loss, using iteratively reweighted least squares run well past convergence."""
    design = np.column_stack([np.ones(len(actual)), forecast - forecast.mean()])
    residuals = actual - forecast
    for _ in range(3000):
        sqrt_weights = np.sqrt(threshold / np.maximum(np.abs(residuals), threshold))
        residuals = (
            actual
            - design
            @ np.linalg.lstsq(design * sqrt_weights[:, None], actual * sqrt_weights)[0]
        )
    return huber_loss(residuals, threshold)


def test_huber_regression_minimizes_loss_on_edge_cases(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(30_000, 60_000, 300)
    y = 500 + 0.97 * x + rng.normal(0, 800, 300)
    is_outlier = rng.random(300) < 0.3
    fitted_cases = {
        "dead meters": (x, np.where(is_outlier, 0, y)),
        "some forecasts in GW": (np.where(is_outlier, x / 1000, x), y),
        "all forecasts in GW": (x / 1000, y),
        "one forecast in W": (np.append(x[1:], 4e10), np.append(y[1:], 4e4)),
        "heavy tails": (x, 40_000 * rng.standard_cauchy(300)),
        "exact line": (x, 2 * x + 7),
        "perfect": (x, x),
    }
    skipped_cases = {
        "short": (x[:47], y[:47]),
        "flat": (np.ones(300), y),
        "off": (x, np.zeros(300)),
    }
    rows = [
        {"country": name, "forecast_mw": forecast, "actual_mw": actual}
        for name, series in (fitted_cases | skipped_cases).items()
        for forecast, actual in zip(*series)
    ]
    columns = {"country": "string", "forecast_mw": "double", "actual_mw": "double"}
    fits = fit_huber_regression(create_df(spark, rows, columns)).collect()
    assert {fit.country for fit in fits} == set(fitted_cases)
    for fit in fits:
        forecast, actual = fitted_cases[fit.country]
        threshold = 0.03 * np.abs(actual).mean()
        loss = huber_loss(actual - fit.intercept_mw - fit.slope * forecast, threshold)
        assert (fit.threshold_mw, fit.mean_loss) == pytest.approx(
            (threshold, loss), rel=1e-12, abs=1e-9
        )
        assert fit.plain_loss == pytest.approx(huber_loss(actual - forecast, threshold))
        assert (
            loss
            <= reference_min_huber_loss(forecast, actual, threshold) * 1.00001 + 1e-9
        ), fit.country


def test_daily_profiles_are_assigned_to_nearest_centroid(spark, sample):
    curves = sample.sql(
        f"""select country, date_local, list(load_mw order by hour_utc) as curve
        from ({warehouse_sql.HOURLY_LOAD}) where series_type = 'actual' group by all
        having count(*) = 24 and count(*) filter (load_mw > 0) = 24 and date_local != '2024-10-27'
        order by 1, 2"""
    ).to_pylist()
    days = collect_sorted_tuples(models.daily_shape_clusters(spark, sample.folder))
    assert [day[:2] for day in days] == [
        (row["country"], row["date_local"]) for row in curves
    ]

    loads = np.array([row["curve"] for row in curves])
    profiles = loads / loads.mean(axis=1, keepdims=True)
    labels = np.array([day[3] for day in days])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(days)), labels]
    assert [day[2] for day in days] == pytest.approx(loads.mean(axis=1))
    assert [day[4] for day in days] == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_rare_profiles_form_separate_clusters(spark, distinct):
    rows = [
        (
            "de",
            utc_datetime("2025-01-01", days=n).date(),
            1.0,
            [1.0, float(n if n < distinct else 0)],
        )
        for n in range(200)
    ]
    profiles_df = spark.createDataFrame(
        rows,
        "country string, date_local date, mean_load_mw double, shape array<double>",
    )
    assignments_df, centroids_df = cluster_daily_profiles(profiles_df)
    assert centroids_df.count() == distinct
    assert assignments_df.filter("distance > 0").isEmpty()


def test_writes_all_four_centroids(spark, sample, stored_by_query):
    models.daily_shape_clusters(spark, sample.folder)
    assert collect_sorted_tuples(
        spark.read.parquet(str(stored_by_query("shape-centres"))), "cluster_id"
    ) == [(0,), (1,), (2,), (3,)]

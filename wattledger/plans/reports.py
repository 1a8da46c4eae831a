"""Queries that evaluate the operator's forecast and compare challenger model predictions against it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.forecast import refresh_dashboard
from wattledger.operators import baseline, scoring
from wattledger.operators.components import hourly_components
from wattledger.operators.lags import LAG_COLUMNS
from wattledger.plans import layers
from wattledger.session import get_scratch_dir
from wattledger.sources.datasets import read_observations
from wattledger.sources.results import write_backtest

# Default chart date range: the days around Easter 2025.
CHART_START = dt.date(2025, 4, 15)
CHART_END = dt.date(2025, 4, 25)


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MAPE and bias of each operator's day-ahead forecast over its full history."""
    return baseline.compute_forecast_metrics(layers.forecast_errors(spark, data_dir))


def operator_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the operator's error metrics by local hour of day."""
    return baseline.compute_forecast_metrics(
        layers.forecast_errors(spark, data_dir), by=["hour_of_day_local"]
    )


def operator_error_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the operator's error metrics and the special days for each calendar month."""
    return baseline.compute_metrics_by_season(layers.forecast_errors(spark, data_dir))


def error_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error on weekends and special days, separating absolute error from the effect of lower load on MAPE."""
    return baseline.compare_day_types(layers.forecast_errors(spark, data_dir))


def worst_days(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` days with the highest forecast error for each operator."""
    return baseline.rank_worst_days(layers.forecast_errors(spark, data_dir), top_n)


def solar_error_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the operator's forecast error with solar generation by hour."""
    solar_df = hourly_components(read_observations(spark, data_dir), ["solar"])
    return baseline.correlate_with_solar(
        layers.forecast_errors(spark, data_dir), solar_df
    )


def rolling_operator_error(
    spark: SparkSession, data_dir: str, window_days: int = 28
) -> DataFrame:
    """Compute the operator's error metrics over a rolling window to detect forecast degradation."""
    return baseline.compute_rolling_metrics(
        layers.forecast_errors(spark, data_dir), window_days
    )


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the operator's error by local hour using a quantile sketch."""
    return baseline.estimate_error_quantiles(layers.forecast_errors(spark, data_dir))


def seasonal_naive_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score seasonal naive baselines (lagged load) against the operator's forecast."""
    return scoring.score_naive_forecasts(layers.features(spark, data_dir), LAG_COLUMNS)


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join challenger predictions to actual load and the operator's forecast, and compute both errors."""
    return layers.scored(spark, data_dir)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and operator over all months, post-warmup months, and their ordinary and special days."""
    return scoring.compare_forecasts(layers.scored(spark, data_dir))


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and operator MAE by local hour of day."""
    return scoring.compare_by_hour(layers.scored(spark, data_dir))


def error_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and operator MAPE and bias on ordinary and special days."""
    return scoring.compare_by_day_type(layers.scored(spark, data_dir))


def error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and operator error by month, which shows the model's cold start."""
    return scoring.compare_by_month(layers.scored(spark, data_dir))


def range_view(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = CHART_START,
    end: dt.date = CHART_END,
) -> DataFrame:
    """Return the actual, operator and model load curves for a UTC date range."""
    return scoring.select_chart_curves(
        layers.scored_between(spark, data_dir, start, end)
    )


def special_days_in_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = CHART_START,
    end: dt.date = CHART_END,
) -> DataFrame:
    """List the holidays and bridge days in a chart's date range."""
    return scoring.list_special_days(layers.scored_between(spark, data_dir, start, end))


def warm_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's error and its improvement over the operator, excluding warmup months."""
    return scoring.compute_headline_deltas(
        scoring.exclude_warmup(layers.scored(spark, data_dir))
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored predictions, rebuild the dashboard views from them, and return the headline metrics."""
    output_dir = get_scratch_dir(spark, "dashboard")
    write_backtest(layers.scored(spark, data_dir), f"{output_dir}/predictions")
    return refresh_dashboard(spark, f"{output_dir}/predictions", f"{output_dir}/views")[
        "headline"
    ]

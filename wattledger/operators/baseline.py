"""Accuracy metrics for the grid operator's day-ahead forecast, computed from the accuracy table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_KEY, COUNTRY_HOUR_KEY
from wattledger.functions.metrics import approx_quantiles, error_metrics, mae, mape
from wattledger.operators.calendars import flag_special_days
from wattledger.operators.sequences import top_n_per_key


def _metric_aggs() -> list[Column]:
    counts = [F.count("*").alias("hours"), F.count("error_mw").alias("scored_hours")]
    return counts + error_metrics("forecast_mw")


def compute_forecast_metrics(accuracy: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MAE, MAPE and bias, grouped by country and any ``by`` columns."""
    return accuracy.groupBy(*COUNTRY_KEY, *by).agg(*_metric_aggs())


def compute_metrics_by_season(accuracy: DataFrame) -> DataFrame:
    """Compute error metrics and the special-day count per country and calendar month, across all years."""
    special_day_count = F.expr(
        "count(distinct if(is_special_day = 1, date_local, null)) as special_days"
    )
    return (
        flag_special_days(accuracy)
        .groupBy(*COUNTRY_KEY, "month_local")
        .agg(*_metric_aggs(), special_day_count)
    )


def compare_day_types(accuracy: DataFrame) -> DataFrame:
    """Compare forecast error on weekends versus weekdays, and on special versus ordinary days.

    A higher MAPE with ``mae_ratio`` near 1 comes from the lower load, not from a worse forecast.
    """
    day_types_sql = "array(if(is_weekend, 'weekend', 'weekday'), if(is_special_day = 1, 'special', 'ordinary'))"
    day_type_metrics = (
        flag_special_days(accuracy.filter("error_mw is not null"))
        .withColumn("day_type", F.explode(F.expr(day_types_sql)))
        .groupBy(*COUNTRY_KEY, "day_type")
        .agg(
            F.count("*").alias("hours"),
            F.avg("actual_mw").alias("mean_actual_mw"),
            mae("forecast_mw").alias("mae_mw"),
            mape("forecast_mw").alias("mape_pct"),
        )
    )
    comparison_window = Window.partitionBy(
        *COUNTRY_KEY, F.expr("day_type in ('weekend', 'weekday')")
    )
    is_baseline = F.expr("day_type in ('weekday', 'ordinary')")

    def ratio_to_baseline(column: str) -> Column:
        baseline = F.max(F.when(is_baseline, F.col(column))).over(comparison_window)
        return F.when(~is_baseline, F.try_divide(column, baseline))

    return day_type_metrics.withColumns(
        {
            "mae_ratio": ratio_to_baseline("mae_mw"),
            "load_ratio": ratio_to_baseline("mean_actual_mw"),
        }
    )


def rank_worst_days(accuracy: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` days with the highest MAPE per country, breaking ties by earliest date."""
    daily_metrics = compute_forecast_metrics(accuracy, ["date_local"]).filter(
        "mape_pct is not null"
    )
    worst_days = top_n_per_key(
        daily_metrics,
        COUNTRY_KEY,
        [F.desc("mape_pct"), "date_local"],
        top_n,
        "day_rank",
    )
    return flag_special_days(worst_days).select(
        *COUNTRY_KEY,
        "day_rank",
        "date_local",
        "scored_hours",
        "mae_mw",
        "mape_pct",
        "bias_mw",
        "is_special_day",
    )


def correlate_with_solar(accuracy: DataFrame, solar: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between signed error and ``solar_mw`` per country and local hour."""
    can_correlate = "count(*) >= 3 and min(solar_mw) < max(solar_mw) and min(error_mw) < max(error_mw)"
    pearson = "try_divide(covar_pop(solar_mw, error_mw), stddev_pop(solar_mw) * stddev_pop(error_mw))"
    return (
        accuracy.filter("error_mw is not null")
        .join(solar.filter("solar_mw is not null"), list(COUNTRY_HOUR_KEY))
        .groupBy(*COUNTRY_KEY, "hour_of_day_local")
        .agg(
            F.count("*").alias("hours"),
            F.avg("solar_mw").alias("mean_solar_mw"),
            F.avg("abs_error_mw").alias("mae_mw"),
            F.expr(f"if({can_correlate}, {pearson}, null) as correlation"),
        )
    )


def compute_rolling_metrics(accuracy: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute error metrics over the ``window_days`` calendar days ending on each date, weighting hours equally."""
    daily_aggs = {
        "scored": F.count("error_mw"),
        "error": F.sum("error_mw"),
        "abs_error": F.sum("abs_error_mw"),
        "with_pct": F.count("abs_pct_error"),
        "pct_error": F.sum("abs_pct_error"),
    }
    daily = accuracy.groupBy(*COUNTRY_KEY, "date_local").agg(
        *(agg.alias(name) for name, agg in daily_aggs.items())
    )
    window = (
        Window.partitionBy(*COUNTRY_KEY)
        .orderBy(F.unix_date("date_local"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_aggs = {
        "window_days": F.count("*").over(window),
        **{name: F.sum(name).over(window) for name in daily_aggs},
    }
    return daily.withColumns(rolling_aggs).selectExpr(
        *COUNTRY_KEY,
        "date_local",
        "window_days",
        "scored as scored_hours",
        "try_divide(abs_error, scored) as mae_mw",
        "100 * try_divide(pct_error, with_pct) as mape_pct",
        "try_divide(error, scored) as bias_mw",
    )


def estimate_error_quantiles(accuracy: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of signed error per country and local hour."""
    quantiles = {"p05_error_mw": 0.05, "p50_error_mw": 0.5, "p95_error_mw": 0.95}
    return (
        accuracy.filter("error_mw is not null")
        .groupBy(*COUNTRY_KEY, "hour_of_day_local")
        .agg(F.count("*").alias("hours"), *approx_quantiles("error_mw", quantiles))
    )

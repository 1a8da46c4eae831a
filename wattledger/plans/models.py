"""Queries that fit models: backtests, experiments and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.domain import COUNTRY_KEY, COUNTRY_HOUR_KEY, WARMUP_MONTHS
from wattledger.forecasting import (
    backtests,
    corrections,
    shapes,
    trees,
    uncertainty,
    weather,
)
from wattledger.forecasting.boosting import TreeSettings
from wattledger.forecasting.features import DAY_AHEAD_FEATURES
from wattledger.forecasting.pooled import backtest_pooled
from wattledger.forecasting.recalibration import fit_huber_regression
from wattledger.forecasting.ridge import backtest_ridge
from wattledger.jobs import daily, forecast
from wattledger.operators.scoring import report_backtest
from wattledger.plans import layers
from wattledger.plans.features import day_ahead_weather
from wattledger.plans.warehouse import adopt_dataset
from wattledger.session import (
    checkpoint_to_shared_dir,
    releasing_shuffles,
    get_scratch_dir,
)
from wattledger.sources.datasets import read_payloads
from wattledger.sources.tables import overwrite_parquet
from wattledger.sources.warehouse import create_scratch_warehouse


def _checkpoint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_to_shared_dir(layers.features(spark, data_dir))


def _run_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, "backtest")
    with releasing_shuffles(spark):
        warehouse.hourly.replace(layers.hourly(spark, data_dir))
        return forecast.run_backtest(warehouse, warehouse.path("backtest"), **options)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Write the hourly table, run a monthly walk-forward backtest of boosted trees, and save the predictions."""
    return _run_backtest(spark, data_dir, settings=settings).drop(
        "train_rows", "tso_ae", "model_ae"
    )


def complete_hours_backtest(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Run the walk-forward backtest, training only on hours with no missing readings."""
    return _run_backtest(
        spark, data_dir, settings=settings, complete_hours_only=True
    ).select(
        *COUNTRY_HOUR_KEY,
        "month_start",
        "is_complete_hour",
        "actual_mw",
        "lag_7d",
        "train_rows",
        "model_mw"
    )


def backtest_report(
    spark: SparkSession,
    data_dir: str,
    warmup_months: int = WARMUP_MONTHS,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Backtest and score the model, reporting cold-start months and special days separately."""
    return report_backtest(
        walk_forward_backtest(spark, data_dir, settings), warmup_months
    )


def retrain_and_publish(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Ingest landed payloads, rebuild tables, backtest, refresh the dashboard, and return its headline metrics."""
    return daily.retrain(
        read_payloads(spark, data_dir),
        adopt_dataset(spark, data_dir, "retrain"),
        settings,
    )


def leakage_effect(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Measure data leakage from the previous day's final load, which is unavailable at day-ahead forecast time."""
    return backtests.measure_leakage(_checkpoint_features(spark, data_dir), settings)


def holiday_feature_effect(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Measure the effect of the special-day flags on model error."""
    return backtests.measure_holiday_flags(
        _checkpoint_features(spark, data_dir), settings
    )


def weather_backtest(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Measure the effect of day-ahead weather forecasts on model error, particularly at midday."""
    weather_df = day_ahead_weather(spark, data_dir).drop("issued_at")
    return weather.measure_weather(
        layers.features(spark, data_dir), weather_df, settings
    )


def model_tuning(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Tune tree hyperparameters on the month before each backtest, save each country's best, and return all trials."""
    trials_df = checkpoint_to_shared_dir(
        backtests.tune_trees(_checkpoint_features(spark, data_dir), settings=settings)
    )
    best_params_df = trials_df.filter("is_best").select(
        *COUNTRY_KEY, "max_leaves", "rate_pct"
    )
    overwrite_parquet(best_params_df, get_scratch_dir(spark, "tree-settings"))
    return trials_df


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit each country's model on its full history and rank the 13 features by importance."""
    models = trees.fit_models(
        _checkpoint_features(spark, data_dir), COUNTRY_KEY, DAY_AHEAD_FEATURES, settings
    )
    return trees.rank_features(models, COUNTRY_KEY)


def next_day_forecast(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train and save models on the full history, then forecast the next 24 hours for each country."""
    wide_df = checkpoint_to_shared_dir(layers.wide(spark, data_dir))
    warehouse = create_scratch_warehouse(spark, "forecast")
    forecast.train_models(wide_df, warehouse, settings)
    return forecast.forecast_next_day(wide_df, warehouse)


def pooled_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a monthly model pooled across countries, so that those with short histories also get forecasts."""
    return backtest_pooled(_checkpoint_features(spark, data_dir))


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ridge regression as a baseline for the boosted trees, using the same folds and features."""
    predictions_df = backtest_ridge(
        _checkpoint_features(spark, data_dir), refit="month"
    )
    return predictions_df.select(
        *COUNTRY_HOUR_KEY, "month_start", "actual_mw", "model_mw"
    )


def daily_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ridge regression with daily refits, as it would run in production."""
    predictions_df = backtest_ridge(_checkpoint_features(spark, data_dir), refit="day")
    return predictions_df.select(
        *COUNTRY_HOUR_KEY, "date_local", "actual_mw", "lag_7d", "train_rows", "model_mw"
    )


def improvement_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the model's improvement over the operator's forecast."""
    return uncertainty.bootstrap_model_gain(layers.scored(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 90% prediction intervals for the operator's error from prior months and report their coverage."""
    return uncertainty.estimate_error_bands(layers.forecast_errors(spark, data_dir))


def smoothed_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the operator's bias by exponential smoothing and compare error before and after daily correction."""
    return corrections.correct_bias(layers.forecast_errors(spark, data_dir))


def forecast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the model and operator forecasts with monthly weights and report the error of all three."""
    return corrections.blend_forecasts(layers.scored(spark, data_dir))


def robust_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression of actual load on each operator's forecast, robust to outliers from failed meters."""
    return fit_huber_regression(layers.forecast_errors(spark, data_dir))


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily load profiles into four clusters, save the centroids, and return the assignments."""
    assignments_df, centroids_df = shapes.cluster_daily_profiles(
        shapes.build_daily_profiles(layers.hourly(spark, data_dir))
    )
    overwrite_parquet(centroids_df, get_scratch_dir(spark, "shape-centres"))
    return assignments_df

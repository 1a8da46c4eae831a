"""Dataset layers as lazy DataFrames, derived from the raw table on demand."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.hourly import (
    add_forecast_errors,
    align_actual_forecast,
    build_forecast_accuracy,
    hourly_load,
    pivot_actual_forecast,
)
from wattledger.operators.lags import build_feature_table
from wattledger.operators.payloads import flatten_payloads, parse_payloads
from wattledger.operators.scoring import score_predictions, filter_date_range
from wattledger.operators.versions import (
    get_latest_load,
    load_revisions,
    get_load_versions,
)
from wattledger.sources.datasets import read_input, read_observations, read_payloads

# Default as-of time for queries, fixed so that results are reproducible.
REPORT_TIME = dt.datetime(2025, 5, 11, 6, tzinfo=dt.UTC)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payloads(read_payloads(spark, data_dir))


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed responses into raw rows."""
    return flatten_payloads(responses(spark, data_dir))


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_load_versions(read_observations(spark, data_dir))


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_revisions(read_observations(spark, data_dir))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_load(read_observations(spark, data_dir))


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_load(readings(spark, data_dir))


def hourly_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly load table including secondary sources, each with its own ``series_type``."""
    secondary_df = read_input(spark, data_dir, "second_source_load").selectExpr(
        "*", "'load' as series_id"
    )
    return hourly_load(
        get_latest_load(
            read_observations(spark, data_dir).unionByName(
                secondary_df, allowMissingColumns=True
            )
        )
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_forecast_accuracy(hourly(spark, data_dir))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the accuracy table without the key and completeness columns, which require the hourly table."""
    return add_forecast_errors(
        align_actual_forecast(readings(spark, data_dir), ts="ts_utc")
    )


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_actual_forecast(readings(spark, data_dir), ts="ts_utc")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_table(wide(spark, data_dir))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_predictions(
        wide(spark, data_dir), read_input(spark, data_dir, "challenger_forecasts")
    )


def scored_between(
    spark: SparkSession, data_dir: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Score hourly predictions in a UTC date range, filtering the inputs first to allow predicate pushdown."""
    observations_df = filter_date_range(
        read_observations(spark, data_dir), start, end, "ts_utc"
    )
    predictions_df = filter_date_range(
        read_input(spark, data_dir, "challenger_forecasts"), start, end
    )
    return score_predictions(
        pivot_actual_forecast(get_latest_load(observations_df), ts="ts_utc"),
        predictions_df,
    )

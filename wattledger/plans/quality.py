"""Data quality queries, from the declared check suite to column-level audits."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.build import report_quality
from wattledger.operators import audits, checks, components, gaps, second_sources
from wattledger.operators.hourly import build_forecast_accuracy, hourly_load
from wattledger.operators.versions import add_observation_key, get_latest_load
from wattledger.plans import layers
from wattledger.session import checkpoint_to_shared_dir, get_scratch_dir
from wattledger.sources.datasets import read_observations
from wattledger.sources.tables import overwrite_parquet


def _build_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return all layers by name, checkpointing those reused by checks and downstream layers to avoid recomputation."""
    raw_df = read_observations(spark, data_dir)
    staged_df = add_observation_key(checkpoint_to_shared_dir(get_latest_load(raw_df)))
    hourly_df = checkpoint_to_shared_dir(hourly_load(staged_df))
    return {
        "raw": raw_df,
        "staged": staged_df,
        "hourly": hourly_df,
        "accuracy": build_forecast_accuracy(hourly_df),
    }


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 20 quality checks across all layers, then write and return the result of each."""
    return report_quality(
        _build_models(spark, data_dir), get_scratch_dir(spark, "quality")
    ).checks


def quality_failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rows that fail each column check."""
    failures_df = checks.list_failures(_build_models(spark, data_dir))
    return overwrite_parquet(
        failures_df,
        get_scratch_dir(spark, "failures"),
        partition_by=("model", "check_name"),
    )


def source_freshness(
    spark: SparkSession, data_dir: str, now: dt.datetime = layers.REPORT_TIME
) -> DataFrame:
    """Check the freshness of each feed and of the raw table as a whole."""
    return audits.check_freshness(read_observations(spark, data_dir), now)


def raw_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings within a single fetch and flag conflicting values."""
    return audits.find_grain_duplicates(read_observations(spark, data_dir))


def raw_redundancy_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stored copies per reading for each feed."""
    return audits.estimate_redundancy(read_observations(spark, data_dir))


def unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings whose unit is null or differs from the most common unit for the series."""
    return audits.find_unusual_units(read_observations(spark, data_dir))


def interval_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in a feed's publication interval, which affect what its hourly mean represents."""
    return audits.find_interval_changes(layers.readings(spark, data_dir))


def local_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report local timestamps that are missing, invalid or inconsistent with ``ts_utc``."""
    return audits.find_local_time_problems(read_observations(spark, data_dir))


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fetch of actual load for completeness up to the feed's ``available_until`` timestamp."""
    return audits.check_fetch_completeness(read_observations(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing hours within the time range of each load series."""
    return gaps.find_missing_hours(gaps.hours_present(layers.versions(spark, data_dir)))


def outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive missing or null-valued hours into outages, each with a date range to refetch."""
    return gaps.find_outages(layers.hourly(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan backfill runs covering every outage, one per country and local date range."""
    return gaps.plan_refetches(outage_spans(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each secondary source against actual load and count the missing hours it could fill."""
    return second_sources.reconcile_sources(layers.hourly_all_sources(spark, data_dir))


def gap_filled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in hourly actual load with rescaled secondary-source values, recording the source used."""
    return second_sources.fill_actuals(
        checkpoint_to_shared_dir(layers.hourly_all_sources(spark, data_dir))
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range, coverage and completeness of each load series."""
    return gaps.series_bounds(layers.hourly(spark, data_dir))


def generation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest load, residual load, solar and wind values into columns."""
    return components.latest_components(read_observations(spark, data_dir))


def residual_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings where published residual load differs from load minus solar and wind."""
    return components.check_residual_identity(read_observations(spark, data_dir))


def residual_identity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate residual identity violations by day to distinguish definition changes from isolated outliers."""
    return components.identity_drift(generation_components(spark, data_dir))


def definition_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate load series with the forecast to identify which one shares its definition."""
    return components.compare_definitions(read_observations(spark, data_dir))

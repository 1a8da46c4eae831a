"""Revision queries: point-in-time snapshots, settlement times and their effect on forecast accuracy."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.build import rebuild
from wattledger.operators import settling, versions
from wattledger.operators.hourly import compute_local_daily_totals
from wattledger.plans import layers
from wattledger.session import checkpoint_to_shared_dir
from wattledger.sources.warehouse import create_scratch_warehouse

DEFAULT_AS_OF_TIME = dt.datetime(2025, 5, 9, tzinfo=dt.UTC)


def load_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return load readings as known at ``as_of``, alongside their current values."""
    return versions.get_readings_as_of(layers.versions(spark, data_dir), as_of)


def load_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history, with one row per reading and validity interval."""
    table = create_scratch_warehouse(spark, "history").history
    return rebuild(table, versions.version_history(layers.versions(spark, data_dir)))


def settlement_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revision delay percentiles, which show how long to wait before treating a day as final."""
    return settling.compute_settlement_percentiles(layers.revisions(spark, data_dir))


def settlement_time_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly settlement times across all countries using a quantile sketch."""
    return settling.estimate_monthly_settlement(layers.revisions(spark, data_dir))


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the magnitude of load revisions by delay band."""
    return settling.profile_revisions(layers.revisions(spark, data_dir))


def day_finality(
    spark: SparkSession, data_dir: str, now: dt.datetime = layers.REPORT_TIME
) -> DataFrame:
    """Determine which days of actual load are final, based on each country's settlement time."""
    actuals_filter = "series_type = 'actual'"
    daily_totals = compute_local_daily_totals(
        layers.hourly(spark, data_dir).filter(actuals_filter)
    )
    revisions = versions.find_revisions(
        layers.versions(spark, data_dir).filter(actuals_filter)
    )
    return settling.assess_finality(
        daily_totals, checkpoint_to_shared_dir(revisions), now
    )


def first_release_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the TSO forecast against both first-release and settled actuals."""
    return settling.score_first_release(layers.versions(spark, data_dir))


def forecast_lead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether TSO forecasts were ingested before their target time and left unchanged after it."""
    return settling.measure_forecast_lead(layers.versions(spark, data_dir))

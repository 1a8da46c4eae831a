"""Freshness and data quality checks for the raw observations table."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.domain import (
    ACCEPTED_INTERVALS,
    ACTUALS_FEED,
    FEED_KEY,
    FRESHNESS_ERROR_HOURS,
    FRESHNESS_WARN_HOURS,
    READING_KEY,
    SERIES_KEY,
)
from wattledger.functions.clock import (
    MICROS_PER_MINUTE,
    epoch_period,
    hours_between,
    timestamp_literal,
    parse_iso_timestamp,
    whole_units_between,
)
from wattledger.functions.values import finite_or_null, freshness_status
from wattledger.operators.sequences import (
    DAY_COLUMN,
    compare_with_previous,
    repartition_by_day,
)
from wattledger.operators.versions import select_series
from wattledger.session import checkpoint_to_shared_dir

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def check_freshness(
    observations: DataFrame,
    now: dt.datetime,
    warn_hours: float = FRESHNESS_WARN_HOURS,
    error_hours: float = FRESHNESS_ERROR_HOURS,
) -> DataFrame:
    """Return the age of each feed's latest ingestion, with feed-level and table-level freshness status."""
    feeds = observations.groupBy(*FEED_KEY).agg(
        F.max("ingested_at").alias("last_ingested_at"),
        hours_between(F.max("ingested_at"), timestamp_literal(now)).alias("age_hours"),
    )
    table_status = feeds.agg(
        freshness_status(F.min("age_hours"), warn_hours, error_hours)
    )
    return feeds.withColumns(
        {
            "status": freshness_status(F.col("age_hours"), warn_hours, error_hours),
            "table_status": table_status.scalar(),
        }
    )


def find_grain_duplicates(observations: DataFrame) -> DataFrame:
    """Find readings duplicated within a fetch. Equal values are retries; differing values are conflicts.

    Rows are counted per value, then per reading. Both aggregations share one shuffle, partitioned by day.
    """
    series_keys = [*FEED_KEY, "series_id"]
    grain = [*series_keys, "ts_utc", "ingested_at"]
    return (
        repartition_by_day(
            observations.select(*grain, finite_or_null("value").alias("value")),
            series_keys,
        )
        .groupBy(*grain, DAY_COLUMN, "value")
        .agg(F.count("*").alias("copies"))
        .groupBy(*grain, DAY_COLUMN)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter("copies > 1")
        .drop(DAY_COLUMN)
        .withColumn("is_conflict", F.col("distinct_values") > 1)
    )


def _count_and_time_range_aggs() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
    ]


def find_unusual_units(observations: DataFrame) -> DataFrame:
    """Summarize rows whose unit is null or differs from the most common unit of their series."""
    unit_stats = checkpoint_to_shared_dir(
        observations.groupBy(*FEED_KEY, "series_id", "unit").agg(
            *_count_and_time_range_aggs()
        )
    )
    most_common_units = (
        unit_stats.filter("unit is not null")
        .groupBy("series_id", "unit")
        .agg(F.sum("row_count").alias("uses"))
        .groupBy("series_id")
        .agg(F.expr("min_by(unit, struct(-uses, unit)) as usual_unit"))
    )
    return (
        unit_stats.join(most_common_units, "series_id", "left")
        .filter("unit is null or unit != usual_unit")
        .select(
            *FEED_KEY,
            "series_id",
            "unit",
            "usual_unit",
            "row_count",
            "first_ts",
            "last_ts",
        )
    )


def find_interval_changes(readings: DataFrame) -> DataFrame:
    """Find readings whose publication interval differs from that of the previous reading in the series."""
    changes = compare_with_previous(
        readings.select(*READING_KEY, "interval_minutes"),
        SERIES_KEY,
        order=["ts_utc"],
        carry=["ts_utc", "interval_minutes"],
        keep=F.expr(
            "previous is not null and interval_minutes is distinct from previous.interval_minutes"
        ),
        block=epoch_period("ts_utc", hours=24 * 7),
    )
    return changes.selectExpr(
        *READING_KEY,
        "interval_minutes",
        "previous.ts_utc as previous_ts",
        "previous.interval_minutes as previous_interval",
        f"nvl(interval_minutes in {ACCEPTED_INTERVALS}, false) as is_accepted",
    )


def find_local_time_problems(observations: DataFrame) -> DataFrame:
    """Summarize rows whose local timestamp is missing, malformed, lacks an offset or differs from ``ts_utc``."""
    local_ts_text = F.col("ts_local")
    parsed_ts = F.col("named_instant")
    problem = (
        F.when(local_ts_text.isNull(), "missing")
        .when(parsed_ts.isNull(), "malformed")
        .when(
            ~(local_ts_text.endswith("Z") | local_ts_text.substr(-6, 1).isin("+", "-")),
            "no_offset",
        )
        .when(parsed_ts != F.col("ts_utc"), "other_instant")
    )
    # Filter out valid rows after aggregating. Filtering first would parse every timestamp again.
    return (
        observations.withColumn("named_instant", parse_iso_timestamp(local_ts_text))
        .withColumn("problem", problem)
        .groupBy(*FEED_KEY, "problem")
        .agg(*_count_and_time_range_aggs(), F.count("problem").alias("unsound"))
        .filter("unsound > 0")
        .drop("unsound")
    )


def check_fetch_completeness(observations: DataFrame) -> DataFrame:
    """Check each fetch of actual load for missing values up to the feed's reported ``available_until``."""
    fetch_keys = ["country", "ingested_at"]
    actuals = select_series(observations, source=ACTUALS_FEED)
    availability = (
        actuals.select(*fetch_keys, "available_until")
        .distinct()
        .groupBy(*fetch_keys)
        .agg(F.max(parse_iso_timestamp(F.col("available_until"))).alias("available_at"))
    )
    readings = actuals.groupBy(*fetch_keys, "ts_utc").agg(
        F.count(finite_or_null("value")).alias("values")
    )
    is_due = "ts_utc <= available_at"
    return (
        readings.join(availability, fetch_keys)
        .groupBy(*fetch_keys, "available_at")
        .agg(
            whole_units_between("available_at", "ingested_at", MICROS_PER_MINUTE).alias(
                "lag_minutes"
            ),
            F.count("*").alias("readings"),
            F.expr(f"nvl2(available_at, count_if({is_due}), null) as readings_due"),
            F.expr(
                f"nvl2(available_at, count_if({is_due} and values = 0), null) as due_without_value"
            ),
        )
    )


def estimate_redundancy(observations: DataFrame) -> DataFrame:
    """Estimate each feed's stored copies per reading, using HyperLogLog sketches to avoid shuffling rows."""

    def estimate_distinct_count(column: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))

    return (
        observations.groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.least(
                estimate_distinct_count(F.xxhash64("series_id", "ts_utc")), F.count("*")
            ).alias("readings"),
            estimate_distinct_count("payload_sha256").alias("payloads"),
        )
        .withColumn("copies_per_reading", F.expr("row_count / readings"))
    )

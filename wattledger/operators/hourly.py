"""Resample readings to hourly grain, and pivot actual and forecast load from long to wide format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.domain import COUNTRY_KEY, COUNTRY_HOUR_KEY, DEFAULT_ZONE, SERIES_KEY
from wattledger.functions.clock import (
    truncate_to_hour,
    local_date,
    local_day_hours,
    local_hour,
    utc_date,
)
from wattledger.functions.metrics import approx_quantiles
from wattledger.functions.values import surrogate_key
from wattledger.operators.sequences import DAY_COLUMN
from wattledger.operators.versions import get_latest_values

LOCAL_CALENDAR = (
    "date_local",
    "hour_of_day_local",
    "day_of_week_local",
    "month_local",
    "is_weekend",
)
EXCEEDANCE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def resample_hourly(
    readings: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    ts: str = "ts_utc",
) -> DataFrame:
    """Compute the mean, min, max and count of ``value_col`` per key and UTC hour, plus any ``extra_aggs``.

    Readings are instantaneous power, so they must be averaged, not summed. Hours with only null values
    are kept, with a count of 0.

    Rows are repartitioned by the first key and UTC date only. This co-locates all series for a country
    and day, which compresses well and avoids another shuffle when they are pivoted later.
    """
    day = utc_date("hour_utc")
    return (
        readings.withColumn("hour_utc", truncate_to_hour(ts))
        .repartition(keys[0], day)
        .groupBy(*keys, "hour_utc", day.alias(DAY_COLUMN))
        .agg(
            F.avg(value_col).alias("mean_value"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            F.count(value_col).alias("readings_present"),
            *extra_aggs,
        )
        .drop(DAY_COLUMN)
    )


def flag_completeness(hours: DataFrame) -> DataFrame:
    """Flag hours with exactly the expected number of readings for their interval. No rows are dropped."""
    expected_count = F.expr("60 div nullif(interval_minutes, 0)")
    return hours.withColumns(
        {
            "readings_expected": expected_count,
            "is_complete_hour": F.col("readings_present") == expected_count,
        }
    )


def add_local_calendar(
    rows: DataFrame, ts: str = "hour_utc", zone: Column | str = DEFAULT_ZONE
) -> DataFrame:
    """Add the local date, hour, weekday (1 is Sunday), month and weekend flag.

    Keys stay in UTC, but consumption patterns follow local time.
    """
    rows = rows.withColumns(
        {"date_local": local_date(ts, zone), "hour_of_day_local": local_hour(ts, zone)}
    )
    return rows.withColumns(
        {
            "day_of_week_local": F.expr("bigint(dayofweek(date_local))"),
            "month_local": F.expr("bigint(month(date_local))"),
            "is_weekend": F.expr("weekday(date_local) >= 5"),
        }
    )


def hourly_load(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Build the hourly load table from deduplicated readings."""
    hourly = resample_hourly(
        readings,
        SERIES_KEY,
        "load_mw",
        F.max("interval_minutes").alias("interval_minutes"),
        F.max("ingested_at").alias("ingested_at"),
    )
    column_renames = {
        "mean_value": "load_mw",
        "min_value": "load_mw_min",
        "max_value": "load_mw_max",
    }
    return (
        hourly.withColumnsRenamed(column_renames)
        .transform(flag_completeness)
        .transform(add_local_calendar, zone=zone)
        .withColumn("load_hour_key", surrogate_key(SERIES_KEY, "hour_utc"))
        .select(*schemas.HOURLY_LOAD)
    )


def compute_hourly_means(observations: DataFrame) -> DataFrame:
    """Compute hourly means for every series. Readings in different units are averaged separately."""
    keys = ("country", "source", "series_id", "unit")
    return resample_hourly(
        get_latest_values(observations, carry=["unit"]), keys, "value"
    )


def _agg_for_series_type(series_type: str, agg_sql: str) -> Column:
    return F.expr(f"{agg_sql} filter (where series_type = '{series_type}')")


def _pivot_hourly_loads(
    rows: DataFrame, ts: str, zone: str, forecast_col: str, *extra_aggs: Column
) -> DataFrame:
    """Pivot mean actual and forecast load per hour, using conditional aggregation to avoid a self-join.

    ``rows`` can be hourly rows or, with ``ts="ts_utc"``, readings, which avoids a separate resampling step.
    """
    with_hour = (
        rows if ts == "hour_utc" else rows.withColumn("hour_utc", truncate_to_hour(ts))
    )
    # Including the date in the grouping keys reuses the partitioning from resampling and avoids a shuffle.
    pivoted = with_hour.groupBy(
        *COUNTRY_HOUR_KEY, utc_date("hour_utc").alias(DAY_COLUMN)
    ).agg(
        _agg_for_series_type("actual", "avg(load_mw)").alias("actual_mw"),
        _agg_for_series_type("forecast", "avg(load_mw)").alias(forecast_col),
        *extra_aggs,
    )
    measure_cols = pivoted.drop(*COUNTRY_HOUR_KEY, DAY_COLUMN).columns
    # Drop null keys, as a join would. Filtering here prevents downstream joins from pushing the filter
    # into only one of two plan branches, which would stop them from sharing a scan.
    with_valid_keys = pivoted.filter("country is not null and hour_utc is not null")
    return add_local_calendar(with_valid_keys, zone=zone).select(
        *COUNTRY_HOUR_KEY, *LOCAL_CALENDAR, *measure_cols
    )


def pivot_actual_forecast(
    rows: DataFrame, ts: str = "hour_utc", zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return one row per country and hour that has an actual load, a forecast load or both."""
    pivoted = _pivot_hourly_loads(rows, ts, zone, "tso_forecast_mw")
    return pivoted.filter("actual_mw is not null or tso_forecast_mw is not null")


def align_actual_forecast(
    rows: DataFrame, *extra_aggs: Column, ts: str = "hour_utc", zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the hours that have both an actual and a forecast row, even if either load is null."""
    has_both = F.expr(
        "any(series_type = 'actual') and any(series_type = 'forecast') as has_both"
    )
    return (
        _pivot_hourly_loads(rows, ts, zone, "forecast_mw", has_both, *extra_aggs)
        .filter("has_both")
        .drop("has_both")
    )


def flag_complete_actuals(hours: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add ``is_complete_hour``: whether the hourly table has a complete actual for the hour."""
    complete_actuals = hourly.filter(
        "series_type = 'actual' and is_complete_hour"
    ).select(*COUNTRY_HOUR_KEY, "is_complete_hour")
    return hours.join(complete_actuals, list(COUNTRY_HOUR_KEY), "left").fillna(
        {"is_complete_hour": False}
    )


def add_forecast_errors(
    rows: DataFrame, actual_col: str = "actual_mw", forecast_col: str = "forecast_mw"
) -> DataFrame:
    """Add signed error, absolute error and absolute percentage error (a fraction; null if the actual is 0)."""
    error = F.expr(f"{actual_col} - {forecast_col}")
    return rows.withColumns(
        {
            "error_mw": error,
            "abs_error_mw": F.abs(error),
            "abs_pct_error": F.try_divide(F.abs(error), actual_col),
        }
    )


def build_forecast_accuracy(hourly: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Build the accuracy table of the grid operator's hourly errors. Completeness refers to the actual load."""
    is_complete = _agg_for_series_type("actual", "max(is_complete_hour)").alias(
        "is_complete_hour"
    )
    return (
        add_forecast_errors(align_actual_forecast(hourly, is_complete, zone=zone))
        .withColumn("accuracy_key", surrogate_key(COUNTRY_KEY, "hour_utc"))
        .select(*schemas.FORECAST_ACCURACY)
    )


def compute_local_daily_totals(
    hourly: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compute energy, peak load and base load per local day. An hourly mean in MW equals energy in MWh."""
    hours_in_day = local_day_hours("date_local", zone)
    earliest_peak = F.expr(
        "min_by(hour_utc, nvl2(load_mw, struct(-load_mw, hour_utc), null))"
    )
    return hourly.groupBy(*SERIES_KEY, "date_local").agg(
        hours_in_day.alias("hours_in_day"),
        F.count("load_mw").alias("hours_with_load"),
        F.sum("load_mw").alias("energy_mwh"),
        F.max("load_mw").alias("peak_mw"),
        F.min("load_mw").alias("base_mw"),
        earliest_peak.alias("peak_hour"),
        (F.count_if("is_complete_hour") == hours_in_day).alias("is_complete_day"),
    )


def estimate_load_duration(
    hourly: DataFrame, percents: Sequence[int] = EXCEEDANCE_PERCENTS
) -> DataFrame:
    """Estimate the load duration curve per local year: the actual load exceeded in each percentage of hours."""
    quantiles = {str(percent): 1 - percent / 100 for percent in percents}
    return (
        hourly.filter("series_type = 'actual' and load_mw is not null")
        .groupBy(*COUNTRY_KEY, F.expr("bigint(year(date_local)) as year_local"))
        .agg(F.count("*").alias("hours"), *approx_quantiles("load_mw", quantiles))
        .unpivot(
            [*COUNTRY_KEY, "year_local", "hours"], list(quantiles), "percent", "load_mw"
        )
        .selectExpr(
            *COUNTRY_KEY,
            "year_local",
            "bigint(percent) as exceeded_pct",
            "hours",
            "load_mw",
        )
    )

"""Row-based, time-based and point-in-time lag features for load forecasting."""

import datetime as dt
from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_KEY, COUNTRY_HOUR_KEY, DEFAULT_ZONE
from wattledger.functions.clock import (
    day_ahead_cutoff,
    epoch_period,
    truncate_to_hour,
    add_hours,
    whole_units_between,
)
from wattledger.operators.calendars import (
    GERMAN_HOLIDAYS,
    SPECIAL_DAY_FLAGS,
    Holidays,
    flag_special_days,
)
from wattledger.operators.hourly import LOCAL_CALENDAR
from wattledger.operators.sequences import blocks_to_segments, split_into_segments
from wattledger.operators.versions import aggregate_readings, latest_load_where

LAG_DAYS = (1, 2, 7, 14)
LAG_COLUMNS = tuple(f"lag_{days}d" for days in LAG_DAYS)
HISTORY_COLUMNS = (*LAG_COLUMNS, "lag_7d_mean")
WEEK_HOURS = 168

# Hours of a series per window partition. Longer segments duplicate fewer rows at their boundaries.
SEGMENT_HOURS = 4096

LagMode = Literal["rows", "time"]


def _segment_with_window(
    wide_df: DataFrame, mode: LagMode, lookback: int
) -> tuple[DataFrame, WindowSpec]:
    """Split the data into segments overlapping by ``lookback`` rows or hours, and return them with a window spec."""
    if mode == "rows":
        segments = blocks_to_segments(
            wide_df,
            COUNTRY_KEY,
            "hour_utc",
            epoch_period("hour_utc", SEGMENT_HOURS),
            lookback,
        )
    else:
        segments = split_into_segments(
            wide_df.withColumn("position", epoch_period("hour_utc")),
            lookback,
            SEGMENT_HOURS,
        )
    return segments, Window.partitionBy(*COUNTRY_KEY, "segment").orderBy("position")


def lag_column(column: str, periods: int, window: WindowSpec, mode: LagMode) -> Column:
    """Lag ``column`` by ``periods`` rows or hours, returning null if no such row exists."""
    if mode == "rows":
        return F.lag(column, periods).over(window)
    return F.first(column).over(window.rangeBetween(-periods, -periods))


def build_seasonal_lags(window: WindowSpec, mode: LagMode) -> dict[str, Column]:
    return {
        f"lag_{days}d": lag_column("actual_mw", 24 * days, window, mode)
        for days in LAG_DAYS
    }


def add_trailing_mean(
    rows: DataFrame, window: WindowSpec, mode: LagMode, offset: int
) -> DataFrame:
    """Add the count and mean of actuals for the week ending ``offset`` rows or hours earlier.

    The mean is null if any actual is missing.

    Spark recomputes a sliding frame for every row, so the weekly sum is built from seven daily sums.
    Subtracting cumulative sums would be cheaper, but one huge value would degrade the precision of all
    later means.
    """

    def cumulative_count(end_offset: int) -> Column:
        return F.count("actual_mw").over(
            window.rangeBetween(Window.unboundedPreceding, -end_offset)
        )

    with_daily_sums = rows.withColumns(
        {
            "day_sum": F.sum("actual_mw").over(window.rangeBetween(-23, 0)),
            "window_hours": cumulative_count(offset)
            - cumulative_count(offset + WEEK_HOURS),
        }
    )
    week_sum = sum(
        lag_column("day_sum", offset + lag_hours, window, mode)
        for lag_hours in range(0, WEEK_HOURS, 24)
    )
    mean = F.when(F.col("window_hours") == WEEK_HOURS, week_sum / WEEK_HOURS)
    return with_daily_sums.withColumn("lag_7d_mean", mean).drop("day_sum")


def add_lags(
    wide_df: DataFrame, mode: LagMode = "rows", mean_offset: int = 24
) -> DataFrame:
    """Add the seasonal lags and the trailing mean for the week ending ``mean_offset`` hours earlier.

    In ``rows`` mode a day is 24 rows, so a missing hour shifts the lags; in ``time`` mode it is 24
    elapsed hours. An offset of 48 excludes the previous day's provisional load from the mean.
    """
    lookback = max(24 * max(LAG_DAYS), mean_offset + WEEK_HOURS - 1)
    segments, window = _segment_with_window(wide_df, mode, lookback)
    return (
        add_trailing_mean(segments, window, mode, mean_offset)
        .withColumns(build_seasonal_lags(window, mode))
        .filter("is_own")
        .select(*wide_df.columns, *LAG_COLUMNS, "window_hours", "lag_7d_mean")
    )


def drop_incomplete_history(
    rows: DataFrame, columns: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    return rows.dropna(subset=list(columns))


def add_day_features(
    rows: DataFrame, holidays: Holidays = GERMAN_HOLIDAYS
) -> DataFrame:
    """Add the special-day flags and cast ``is_weekend`` to an integer to match them."""
    return flag_special_days(rows, holidays).withColumn(
        "is_weekend", F.expr("int(is_weekend)")
    )


def build_feature_table(
    wide_df: DataFrame, mode: LagMode = "rows", holidays: Holidays = GERMAN_HOLIDAYS
) -> DataFrame:
    """Build the model feature table, keeping hours with all lag features (which require two weeks of history)."""
    lagged = drop_incomplete_history(add_lags(wide_df, mode))
    return add_day_features(lagged, holidays).select(
        *COUNTRY_HOUR_KEY,
        *LOCAL_CALENDAR,
        "actual_mw",
        "tso_forecast_mw",
        *SPECIAL_DAY_FLAGS,
        *HISTORY_COLUMNS,
    )


def measure_lag_shifts(wide_df: DataFrame) -> DataFrame:
    """Measure how often, and by how many hours, gaps shift each row-based lag from its intended hour."""
    segments, window = _segment_with_window(
        wide_df.select(*COUNTRY_HOUR_KEY), "rows", 24 * max(LAG_DAYS)
    )
    lagged_timestamps = {
        str(days): F.lag("hour_utc", 24 * days).over(window) for days in LAG_DAYS
    }
    return (
        segments.withColumns(lagged_timestamps)
        .filter("is_own")
        .unpivot(
            list(COUNTRY_HOUR_KEY), list(lagged_timestamps), "days", "earlier_hour"
        )
        .filter("earlier_hour is not null")
        .withColumn("lag_days", F.expr("bigint(days)"))
        .withColumn(
            "shift",
            whole_units_between("earlier_hour", "hour_utc") - F.expr("24 * lag_days"),
        )
        .groupBy(*COUNTRY_KEY, "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            F.expr("count_if(shift > 0) as shifted"),
            F.max("shift").alias("max_shift_hours"),
            F.expr("min(hour_utc) filter (where shift > 0) as first_shifted_hour"),
        )
    )


def build_point_in_time_lags(
    versions: DataFrame, due: dt.time = dt.time(12), zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Build lags using only data ingested by each hour's day-ahead forecast cutoff.

    Each reading is a lag for three target hours, whose cutoffs can be derived from its timestamp. One
    aggregation resolves its value as of all three cutoffs, and the results are then shifted to the
    target hours. This avoids an as-of join.
    """
    get_cutoff = partial(day_ahead_cutoff, due=due, zone=zone)

    def get_load_as_of_cutoff(lag_hours: int) -> Column:
        target_hour = add_hours(truncate_to_hour("ts_utc"), lag_hours)
        return latest_load_where(F.col("ingested_at") <= get_cutoff(target_hour))

    # Map each output column to its source load column and its lag in hours.
    as_of_lags = {f"known_{days}d": 24 * days for days in (1, 2, 7)}
    output_specs = {
        "actual_mw": ("final", 0),
        **{c: (c, lag) for c, lag in as_of_lags.items()},
        "final_2d": ("final", 48),
    }

    load_aggs = (
        latest_load_where().alias("final"),
        *(get_load_as_of_cutoff(lag).alias(c) for c, lag in as_of_lags.items()),
    )
    hourly = (
        aggregate_readings(versions.filter("series_type = 'actual'"), *load_aggs)
        .groupBy(*COUNTRY_KEY, truncate_to_hour("ts_utc").alias("own_hour"))
        .agg(*(F.avg(column).alias(column) for column in ("final", *as_of_lags)))
    )
    return (
        hourly.withColumn(
            "later", F.explode(F.lit([0, *as_of_lags.values()]).cast("array<bigint>"))
        )
        .groupBy(*COUNTRY_KEY, add_hours("own_hour", F.col("later")).alias("hour_utc"))
        .agg(
            F.min("later").alias("nearest"),
            *(
                F.expr(f"max(if(later = {lag}, {source_col}, null)) as {c}")
                for c, (source_col, lag) in output_specs.items()
            ),
        )
        .filter("nearest = 0")
        .select(
            *COUNTRY_HOUR_KEY,
            "actual_mw",
            get_cutoff("hour_utc").alias("cutoff_at"),
            *as_of_lags,
            "final_2d",
        )
    )

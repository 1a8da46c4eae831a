"""Feature generation for the forecast horizon."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_KEY, COUNTRY_HOUR_KEY
from wattledger.forecasting.features import LAG_FEATURES
from wattledger.functions.clock import add_hours, whole_units_between
from wattledger.operators.hourly import add_local_calendar
from wattledger.operators.lags import (
    LAG_DAYS,
    WEEK_HOURS,
    add_day_features,
    build_seasonal_lags,
)
from wattledger.session import materialize_lookup_table

HORIZON_HOURS = 24

# Columns used to impute a missing lag, in priority order.
FALLBACK_COLUMNS = ("lag_7d", "lag_14d", "lag_2d", "lag_7d_mean", "last_mw")


def build_horizon_features(
    wide_df: DataFrame, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Build features for the hours after each country's latest actual, indexed by ``horizon_hours``.

    Lags are based on elapsed time. Missing lags are imputed rather than dropped, as every hour needs a forecast.
    """
    origins_df = materialize_lookup_table(
        wide_df.filter("actual_mw is not null")
        .groupBy(*COUNTRY_KEY)
        .agg(
            F.max("hour_utc").alias("origin"),
            F.max_by("actual_mw", "hour_utc").alias("last_mw"),
        )
    )
    recent_df = (
        wide_df.join(origins_df, "country")
        .withColumn("horizon_hours", whole_units_between("origin", "hour_utc"))
        .filter(F.col("horizon_hours").between(-24 * max(LAG_DAYS), horizon))
    )
    future_df = origins_df.selectExpr(
        "*", f"explode(sequence(1L, {horizon})) as horizon_hours"
    ).withColumn("hour_utc", add_hours("origin", F.col("horizon_hours")))
    hourly_df = (
        recent_df.unionByName(future_df, allowMissingColumns=True)
        .groupBy(*COUNTRY_HOUR_KEY, "horizon_hours", "last_mw")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("actual_mw", "tso_forecast_mw")
            )
        )
    )
    # Window partitions stay small: only two weeks plus one day of data remain per country.
    window = Window.partitionBy(*COUNTRY_KEY).orderBy("horizon_hours")
    rolling_week_mean = F.avg("actual_mw").over(
        window.rangeBetween(-23 - WEEK_HOURS, -24)
    )
    return (
        hourly_df.withColumns(
            {**build_seasonal_lags(window, "time"), "lag_7d_mean": rolling_week_mean}
        )
        .filter("horizon_hours > 0")
        .withColumns({lag: F.coalesce(lag, *FALLBACK_COLUMNS) for lag in LAG_FEATURES})
        .transform(add_local_calendar)
        .transform(add_day_features)
    )

"""Settlement analysis of published load: revision size, revision delay and the effect on forecast error."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.domain import (
    COUNTRY_KEY,
    DEFAULT_ZONE,
    REVISION_TOLERANCE_MW,
    SERIES_KEY,
)
from wattledger.functions.clock import (
    truncate_to_hour,
    hours_between,
    timestamp_literal,
    local_date,
    local_day_end,
    add_hours,
    utc_date,
)
from wattledger.functions.metrics import approx_quantiles, bias, mae
from wattledger.operators.sequences import DAY_COLUMN
from wattledger.operators.versions import (
    VALUE_ORDER,
    aggregate_readings,
    latest_load_where,
)
from wattledger.session import materialize_lookup_table

# Exclusive upper bound of each band, in hours. A delay is assigned to the first matching band.
DELAY_BANDS = {"ahead": 0, "day_1": 24, "day_2": 48, "days_3_to_5": 120}


def _build_delay_histogram(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count revisions per whole-hour delay, which is sufficient for exact percentiles at any data volume."""
    delay = F.col("hours_after_observation").alias("delay")
    return revisions.groupBy(*keys, delay).agg(F.count("*").alias("revisions"))


def compute_settlement_percentiles(revisions: DataFrame) -> DataFrame:
    """Compute the exact median and p95 revision delay per series, plus the p95 across all countries."""
    histogram = _build_delay_histogram(revisions, SERIES_KEY)
    p50, p95 = (
        F.percentile("delay", quantile, F.col("revisions")) for quantile in (0.5, 0.95)
    )
    per_series = histogram.groupBy(*SERIES_KEY).agg(
        F.sum("revisions").alias("revisions"),
        p50.alias("p50_hours"),
        p95.alias("p95_hours"),
        F.max("delay").alias("max_hours"),
    )
    pooled = histogram.groupBy("series_type").agg(p95.alias("p95_all_hours"))
    return per_series.join(pooled, "series_type").select(
        *per_series.columns, "p95_all_hours"
    )


def estimate_monthly_settlement(revisions: DataFrame) -> DataFrame:
    """Compute approximate delay quantiles per series type and UTC month, across all countries."""
    month = F.trunc(utc_date("ts_utc"), "month").alias("month_start")
    quantiles = {"p50_hours": 0.5, "p95_hours": 0.95, "p99_hours": 0.99}
    return revisions.groupBy("series_type", month).agg(
        F.count("*").alias("revisions"),
        F.max("hours_after_observation").alias("max_hours"),
        *approx_quantiles("hours_after_observation", quantiles),
    )


def profile_revisions(revisions: DataFrame) -> DataFrame:
    """Summarize the count and size of revisions per series and delay band.

    Each reading belongs to one day, so distinct readings are counted per day and then summed. This
    matches the partitioning used to detect revisions.
    """
    when_clauses = " ".join(
        f"when hours_after_observation < {h} then '{b}'" for b, h in DELAY_BANDS.items()
    )
    band = F.expr(f"case {when_clauses} else 'later' end as delay_band")
    daily_stats = revisions.groupBy(
        *SERIES_KEY, utc_date("ts_utc").alias(DAY_COLUMN), band
    ).agg(
        F.count("*").alias("revisions"),
        F.count_distinct("ts_utc").alias("readings"),
        F.count_if(F.isnull("previous_mw")).alias("filled"),
        F.count_if(F.isnull("revised_mw")).alias("withdrawn"),
        F.count("revision_mw").alias("sized"),
        F.sum("revision_mw").alias("total_mw"),
        F.sum(F.abs("revision_mw")).alias("total_abs_mw"),
        F.max(F.abs("revision_mw")).alias("max_abs_mw"),
    )
    return daily_stats.groupBy(*SERIES_KEY, "delay_band").agg(
        *(
            F.sum(name).alias(name)
            for name in ("revisions", "readings", "filled", "withdrawn")
        ),
        F.try_divide(F.sum("total_mw"), F.sum("sized")).alias("mean_revision_mw"),
        F.try_divide(F.sum("total_abs_mw"), F.sum("sized")).alias(
            "mean_abs_revision_mw"
        ),
        F.max("max_abs_mw").alias("max_abs_revision_mw"),
    )


def compute_settlement_delays(revisions: DataFrame, percent: int = 95) -> DataFrame:
    """Return the smallest delay that covers at least ``percent`` of each country's revisions."""
    country_window = Window.partitionBy(*COUNTRY_KEY)
    running_total, total = (
        F.sum("revisions").over(w)
        for w in (country_window.orderBy("delay"), country_window)
    )
    return (
        _build_delay_histogram(revisions, COUNTRY_KEY)
        .withColumn("is_enough", running_total * 100 >= total * percent)
        .filter("is_enough")
        .groupBy(*COUNTRY_KEY)
        .agg(F.min("delay").alias("wait_hours"))
    )


def assess_finality(
    daily_totals: DataFrame,
    revisions: DataFrame,
    now: dt.datetime,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Check whether each day is past its country's settlement delay, and count revisions that arrived later.

    ``daily_totals`` and ``revisions`` must contain the same single series type.
    """
    day_key = ["country", "date_local"]
    day_end = local_day_end("date_local", zone)
    status = (
        F.when(F.col("final_at") > timestamp_literal(now), "provisional")
        .when(F.col("is_complete_day"), "final")
        .otherwise("incomplete")
    )
    settlement_delays = materialize_lookup_table(compute_settlement_delays(revisions))

    def add_final_at(df: DataFrame) -> DataFrame:
        return (
            df.join(settlement_delays, "country", "left")
            .withColumn("wait_hours", F.expr("greatest(wait_hours, 0)"))
            .withColumn("final_at", add_hours(day_end, F.col("wait_hours")))
        )

    late_revision_counts = (
        add_final_at(revisions.withColumn("date_local", local_date("ts_utc", zone)))
        .filter("revised_at > final_at")
        .groupBy(*day_key)
        .agg(F.count("*").alias("late_revisions"))
    )
    return (
        add_final_at(daily_totals)
        .join(late_revision_counts, day_key, "left")
        .fillna({"late_revisions": 0})
        .select(
            *day_key, "wait_hours", "final_at", status.alias("status"), "late_revisions"
        )
    )


def score_first_release(
    versions: DataFrame, tolerance: float = REVISION_TOLERANCE_MW
) -> DataFrame:
    """Compute the TSO forecast error against both the first published actuals and the latest actuals."""
    first_load = F.min(F.when(F.isnotnull("load_mw"), F.struct(*VALUE_ORDER)))[
        "load_mw"
    ]
    hourly = (
        aggregate_readings(
            versions, first_load.alias("first"), latest_load_where().alias("latest")
        )
        .groupBy(*COUNTRY_KEY, truncate_to_hour("ts_utc"))
        .agg(
            F.expr("avg(first) filter (where series_type = 'actual') as first_mw"),
            F.expr("avg(latest) filter (where series_type = 'actual') as actual_mw"),
            F.expr(
                "avg(latest) filter (where series_type = 'forecast') as forecast_mw"
            ),
        )
        .dropna(subset=["actual_mw", "forecast_mw"])
    )
    return hourly.groupBy(*COUNTRY_KEY).agg(
        F.count("*").alias("hours"),
        F.count_if(F.expr("abs(first_mw - actual_mw)") > tolerance).alias(
            "changed_hours"
        ),
        mae("forecast_mw", "first_mw").alias("first_mae_mw"),
        bias("forecast_mw", "first_mw").alias("first_bias_mw"),
        mae("forecast_mw").alias("latest_mae_mw"),
        bias("forecast_mw").alias("latest_bias_mw"),
    )


def measure_forecast_lead(
    versions: DataFrame,
    tolerance: float = REVISION_TOLERANCE_MW,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count, per month, the forecast readings ingested before their target time and those revised after it."""
    ingested_in_advance = F.expr("load_mw is not null and ingested_at < ts_utc")
    readings = (
        versions.filter("series_type = 'forecast'")
        .groupBy(*COUNTRY_KEY, "ts_utc")
        .agg(
            F.min(F.when(ingested_in_advance, F.col("ingested_at"))).alias(
                "held_since"
            ),
            (latest_load_where() - latest_load_where(ingested_in_advance)).alias(
                "change"
            ),
        )
    )
    is_revised = F.isnotnull("held_since") & (
        F.isnull("change") | (F.abs("change") > tolerance)
    )
    month = F.trunc(local_date("ts_utc", zone), "month").alias("month_start")
    return readings.groupBy(*COUNTRY_KEY, month).agg(
        F.count("*").alias("readings"),
        F.count("held_since").alias("held_ahead"),
        F.avg(hours_between("held_since", "ts_utc")).alias("mean_lead_hours"),
        F.count_if(is_revised).alias("rewritten"),
    )

"""Reconcile secondary load sources against the actuals and use them to impute missing hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_HOUR_KEY, FEED_KEY, SERIES_TYPES
from wattledger.session import materialize_lookup_table


def _join_actuals(hourly: DataFrame) -> DataFrame:
    """Return the hourly rows of each secondary ``source`` with the primary feed's ``actual_mw``."""
    actual = F.max(F.expr("if(series_type = 'actual', load_mw, null)"))
    return (
        hourly.withColumn(
            "actual_mw", actual.over(Window.partitionBy(*COUNTRY_HOUR_KEY))
        )
        .filter(~F.col("series_type").isin(*SERIES_TYPES.values()))
        .withColumnRenamed("series_type", "source")
    )


def reconcile_sources(hourly: DataFrame, tolerance_pct: float = 1.0) -> DataFrame:
    """Measure how closely each secondary source matches the actuals, to validate it before use.

    Hourly means are compared because the sources may report at different intervals.
    """
    return (
        _join_actuals(hourly)
        .withColumn("gap", F.expr("load_mw - actual_mw"))
        .groupBy("country", "source")
        .agg(
            F.count("gap").alias("shared_hours"),
            F.count_if(F.abs("gap") * 100 <= F.abs("actual_mw") * tolerance_pct).alias(
                "agreeing_hours"
            ),
            (F.count("load_mw") - F.count("gap")).alias("extra_hours"),
            F.avg("gap").alias("mean_gap_mw"),
            F.max(F.abs("gap")).alias("max_abs_gap_mw"),
        )
    )


def fill_actuals(hourly: DataFrame, min_shared_hours: int = 24) -> DataFrame:
    """Return hourly actual load, imputing missing hours from the secondary source named in ``filled_from``.

    A source may measure a larger quantity, so it is scaled by its median ratio to the country's actuals.
    This requires at least ``min_shared_hours`` in which both are positive. Each missing hour uses the
    available source whose ratio has the lowest relative interquartile range. ``hourly`` is read several times.
    """
    secondary = _join_actuals(hourly).filter("load_mw > 0")
    quartiles = F.expr(
        "percentile(actual_mw / load_mw, array(0.25, 0.5, 0.75)) as ratio"
    )
    scale_factors = (
        secondary.filter("actual_mw > 0")
        .groupBy(*FEED_KEY)
        .agg(quartiles, F.count("*").alias("shared_hours"))
        .filter(F.col("shared_hours") >= min_shared_hours)
        .selectExpr(
            *FEED_KEY, "ratio[1] as scale", "(ratio[2] - ratio[0]) / ratio[1] as spread"
        )
    )
    imputed = (
        secondary.filter("actual_mw is null")
        .join(materialize_lookup_table(scale_factors), list(FEED_KEY))
        .groupBy(*COUNTRY_HOUR_KEY)
        .agg(F.expr("min(struct(spread, source, load_mw * scale as load_mw)) as best"))
        .selectExpr(*COUNTRY_HOUR_KEY, "best.load_mw", "best.source as filled_from")
    )
    measured = hourly.filter("series_type = 'actual' and load_mw is not null").select(
        *COUNTRY_HOUR_KEY, "load_mw"
    )
    return measured.unionByName(imputed, allowMissingColumns=True)

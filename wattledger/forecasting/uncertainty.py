"""Confidence intervals for model improvement and prediction intervals for the TSO's forecast error."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_KEY
from wattledger.operators.scoring import add_month_start


def bootstrap_model_gain(
    scored_df: DataFrame, resamples: int = 4000, min_days: int = 30, seed: int = 42
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the model's mean daily MAE gain over the TSO forecast.

    Whole days are resampled because errors within a day are correlated. Hourly values are first aggregated
    by day. Sampling is seeded per country, so results are reproducible and independent of other countries.
    """

    @F.arrow_udf("array<double>")
    def bootstrap_interval(gains: pa.Array, seeds: pa.Array) -> pa.Array:
        bounds = []
        for daily_gains, country_seed in zip(gains, seeds.to_pylist()):
            daily_gains, rng = daily_gains.values.to_numpy(), np.random.default_rng(
                abs(country_seed)
            )
            batch_means = [
                rng.choice(daily_gains, (100, len(daily_gains))).mean(axis=1)
                for _ in range(0, resamples, 100)
            ]
            bounds.append(np.quantile(np.concatenate(batch_means), [0.025, 0.975]))
        return pa.array(bounds, pa.list_(pa.float64()))

    return (
        scored_df.dropna(subset=["tso_ae", "model_ae"])
        .groupBy(*COUNTRY_KEY, "date_local")
        .agg(F.expr("avg(tso_ae - model_ae) as gain"))
        .groupBy(*COUNTRY_KEY)
        .agg(
            F.count("*").alias("days"),
            F.sort_array(F.collect_list("gain")).alias("gains"),
        )
        .filter(F.col("days") >= min_days)
        .withColumn(
            "bounds", bootstrap_interval("gains", F.xxhash64(*COUNTRY_KEY, F.lit(seed)))
        )
        .selectExpr(
            *COUNTRY_KEY,
            "days",
            "aggregate(gains, 0D, (total, gain) -> total + gain) / days as mean_gain_mw",
            "bounds[0] as low_mw",
            "bounds[1] as high_mw",
            "low_mw > 0 or high_mw < 0 as is_significant",
        )
    )


def estimate_error_bands(
    accuracy_df: DataFrame, tail_pct: int = 5, min_train_hours: int = 40
) -> DataFrame:
    """Estimate an error band for each month and local hour from all prior months, and measure its coverage.

    Each country has about one error per day for each local hour, so the collected arrays stay small.
    """
    series_keys = [*COUNTRY_KEY, "hour_of_day_local"]
    prior_months = (
        Window.partitionBy(series_keys)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_percentile_sql(percent: int) -> str:
        return f"element_at(history, int((train_hours * {percent} + 99) div 100))"

    return (
        add_month_start(accuracy_df.filter("error_mw is not null"))
        .groupBy(*series_keys, "month_start")
        .agg(F.collect_list("error_mw").alias("errors"))
        .withColumn(
            "history",
            F.sort_array(F.flatten(F.collect_list("errors").over(prior_months))),
        )
        .withColumn("train_hours", F.sum(F.size("errors")).over(prior_months))
        .filter(F.col("train_hours") >= min_train_hours)
        .selectExpr(
            "*",
            f"{build_percentile_sql(tail_pct)} as low_mw",
            f"{build_percentile_sql(100 - tail_pct)} as high_mw",
        )
        .selectExpr(
            *COUNTRY_KEY,
            "month_start",
            "hour_of_day_local",
            "train_hours",
            "low_mw",
            "high_mw",
            "bigint(size(errors)) as hours",
            "bigint(size(filter(errors, e -> e >= low_mw and e <= high_mw))) as covered_hours",
        )
    )

"""Evaluate model predictions against the transmission system operator's (TSO) forecast.

The reports take scored hours: one row per country and hour, with ``actual_mw``,
``tso_forecast_mw`` and ``model_mw``. These rows come from a backtest or from ``score_predictions``.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_KEY, COUNTRY_HOUR_KEY, WARMUP_MONTHS
from wattledger.functions.clock import timestamp_literal, utc_date
from wattledger.functions.metrics import bias, error_metrics, mae, mape
from wattledger.functions.values import finite_or_null
from wattledger.operators.calendars import flag_special_days
from wattledger.operators.versions import latest_version

FORECASTERS = {"tso": "tso_forecast_mw", "model": "model_mw"}
REPORT_DECIMALS = 3


def add_month_start(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", F.trunc("date_local", "month"))


def month_ordinal(keys: Sequence[str] = COUNTRY_KEY) -> Column:
    """Return each month's zero-based dense rank per key, ignoring missing months. Intended for monthly totals."""
    return (
        F.dense_rank().over(Window.partitionBy(*keys).orderBy("month_start")) - 1
    ).cast("bigint")


def add_absolute_errors(predictions: DataFrame) -> DataFrame:
    errors = {
        f"{name}_ae": F.expr(f"abs(actual_mw - {c})") for name, c in FORECASTERS.items()
    }
    return predictions.withColumns(errors)


def score_predictions(wide_load: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each hour's latest prediction to its actual load and TSO forecast, and add absolute errors."""
    predictions = predictions.withColumn("model_mw", finite_or_null("predicted_mw"))
    latest = latest_version(predictions, COUNTRY_HOUR_KEY, ("issued_at", "model_mw"))
    joined = flag_special_days(
        add_month_start(wide_load.join(latest, list(COUNTRY_HOUR_KEY)))
    )
    calendar_cols = ("date_local", "hour_of_day_local", "month_start", "is_special_day")
    return add_absolute_errors(
        joined.select(
            *COUNTRY_HOUR_KEY, *calendar_cols, "actual_mw", *FORECASTERS.values()
        )
    )


def compute_segment_metrics(
    scored: DataFrame,
    forecasters: Mapping[str, str] = FORECASTERS,
    warmup_months: int = WARMUP_MONTHS,
) -> DataFrame:
    """Compute rounded error metrics for four overlapping segments, in columns prefixed by forecaster.

    ``full`` covers all hours. ``warm`` excludes each country's first ``warmup_months`` months and is
    further split into ordinary and special days. Hours are pre-aggregated by month, so identifying
    the warm-up period does not require a second pass over the hourly data.
    """
    partial_aggs, metrics = [], []
    for name, column in forecasters.items():
        error = f"(actual_mw - {column})"
        terms = {
            "mae_mw": f"abs{error}",
            "mape_pct": f"100 * try_divide(abs{error}, actual_mw)",
            "bias_mw": error,
        }
        for metric, term in terms.items():
            alias = f"{name}_{metric}"
            partial_aggs.append(
                F.expr(
                    f"struct(sum({term}) as total, count({term}) as hours) as {alias}"
                )
            )
            mean = f"try_divide(sum({alias}.total), sum({alias}.hours))"
            metrics.append(F.expr(f"bround({mean}, {REPORT_DECIMALS}) as {alias}"))

    warm_segments = (
        "array('full', 'warm', if(is_special_day = 1, 'warm_special', 'warm_ordinary'))"
    )
    return (
        scored.groupBy(*COUNTRY_KEY, "month_start", "is_special_day")
        .agg(F.count("*").alias("hours"), *partial_aggs)
        .withColumn("is_warm", month_ordinal() >= warmup_months)
        .withColumn(
            "segment", F.expr(f"explode(if(is_warm, {warm_segments}, array('full')))")
        )
        .groupBy(*COUNTRY_KEY, "segment")
        .agg(F.sum("hours").alias("hours"), *metrics)
    )


def compare_forecasts(
    scored: DataFrame,
    forecasters: Mapping[str, str] = FORECASTERS,
    warmup_months: int = WARMUP_MONTHS,
) -> DataFrame:
    """Unpivot ``compute_segment_metrics`` to one row per country, segment and forecaster."""
    stack_args = ", ".join(
        f"'{n}', {n}_mae_mw, {n}_mape_pct, {n}_bias_mw" for n in forecasters
    )
    stack_expr = f"stack({len(forecasters)}, {stack_args}) as (forecaster, mae_mw, mape_pct, bias_mw)"
    return (
        compute_segment_metrics(scored, forecasters, warmup_months)
        .selectExpr("*", stack_expr)
        .select(
            *COUNTRY_KEY,
            "segment",
            "forecaster",
            "hours",
            "mae_mw",
            "mape_pct",
            "bias_mw",
        )
    )


def report_backtest(
    backtest: DataFrame, warmup_months: int = WARMUP_MONTHS
) -> DataFrame:
    """Compute segment metrics for a backtest, using last week's load as the naive baseline."""
    report = compute_segment_metrics(
        backtest, {**FORECASTERS, "naive": "lag_7d"}, warmup_months
    )
    return report.drop("naive_mape_pct", "naive_bias_mw")


def exclude_warmup(scored: DataFrame, warmup_months: int = WARMUP_MONTHS) -> DataFrame:
    """Drop each country's first ``warmup_months`` predicted months, for reports that exclude warm-up."""
    keys = [*COUNTRY_KEY, "month_start"]
    ranked_months = (
        scored.select(keys).distinct().withColumn("ordinal", month_ordinal())
    )
    return scored.join(
        ranked_months.filter(F.col("ordinal") < warmup_months), keys, "left_anti"
    )


def compute_headline_deltas(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute model metrics and their deltas from the TSO's per country. A negative delta favours the model."""
    return scored.groupBy(*COUNTRY_KEY).agg(
        F.count("*").alias("hours"),
        utc_date(F.min("hour_utc")).alias("first_date"),
        utc_date(F.max("hour_utc")).alias("last_date"),
        *error_metrics("model_mw", "model_"),
        bias("tso_forecast_mw").alias("tso_bias_mw"),
        (mae("model_mw") - mae("tso_forecast_mw")).alias("mae_delta_mw"),
        (mape("model_mw") - mape("tso_forecast_mw")).alias("mape_delta_pp"),
        *extra_aggs,
    )


def compute_backtest_headline(backtest: DataFrame) -> DataFrame:
    """Extend ``compute_headline_deltas`` with all TSO metrics and last week's load as the naive baseline."""
    tso_mae, tso_mape, _ = error_metrics("tso_forecast_mw", "tso_")
    return compute_headline_deltas(
        backtest, tso_mae, tso_mape, mae("lag_7d").alias("naive_mae_mw")
    ).select(
        *COUNTRY_KEY,
        *("hours", "first_date", "last_date"),
        *("tso_mae_mw", "tso_mape_pct", "tso_bias_mw", "naive_mae_mw"),
        *(
            "model_mae_mw",
            "model_mape_pct",
            "model_bias_mw",
            "mae_delta_mw",
            "mape_delta_pp",
        ),
    )


def compare_by_hour(scored: DataFrame) -> DataFrame:
    return scored.groupBy(*COUNTRY_KEY, "hour_of_day_local").agg(
        F.count("*").alias("hours"),
        *(mae(c).alias(f"{n}_mae_mw") for n, c in FORECASTERS.items()),
    )


def compare_by_day_type(scored: DataFrame) -> DataFrame:
    day_type = F.expr("if(is_special_day = 1, 'Special', 'Ordinary') as day_type")
    return scored.groupBy(*COUNTRY_KEY, day_type).agg(
        F.count("*").alias("hours"),
        *(
            F.bround(mape(c), REPORT_DECIMALS).alias(f"{n}_mape_pct")
            for n, c in FORECASTERS.items()
        ),
        *(
            F.rint(bias(c)).try_cast("bigint").alias(f"{n}_bias_mw")
            for n, c in FORECASTERS.items()
        ),
    )


def compare_by_month(
    scored: DataFrame, warmup_months: int = WARMUP_MONTHS
) -> DataFrame:
    keys = (*COUNTRY_KEY, "month_start")
    metrics = (
        metric
        for name, c in FORECASTERS.items()
        for metric in error_metrics(c, f"{name}_")
    )
    monthly_metrics = scored.groupBy(*keys).agg(F.count("*").alias("hours"), *metrics)
    return monthly_metrics.select(
        *keys,
        month_ordinal().alias("month_ordinal"),
        (month_ordinal() >= warmup_months).alias("is_warm"),
        *monthly_metrics.columns[len(keys) :],
    )


def filter_date_range(
    df: DataFrame, start: dt.date, end: dt.date, ts: str = "hour_utc"
) -> DataFrame:
    """Filter to the UTC dates from ``start`` to ``end`` inclusive, in a way that allows predicate pushdown."""
    start_ts, end_exclusive = (
        dt.datetime.combine(d, dt.time()) for d in (start, end + dt.timedelta(days=1))
    )
    return df.filter(
        (F.col(ts) >= timestamp_literal(start_ts))
        & (F.col(ts) < timestamp_literal(end_exclusive))
    )


def select_chart_curves(scored: DataFrame) -> DataFrame:
    """Select the actual, TSO and model curves in time order, typically after ``filter_date_range``."""
    return scored.select(*COUNTRY_HOUR_KEY, "actual_mw", *FORECASTERS.values()).orderBy(
        *COUNTRY_HOUR_KEY
    )


def list_special_days(scored: DataFrame) -> DataFrame:
    """List the local dates of each country's special days in ``scored``, for use as a chart caption."""
    dates = F.sort_array(F.collect_set("date_local"))
    return (
        scored.filter("is_special_day = 1")
        .groupBy(*COUNTRY_KEY)
        .agg(
            F.array_join(dates.cast("array<string>"), ", ").alias("special_dates"),
            F.size(dates).cast("bigint").alias("day_count"),
            F.count("*").alias("hours"),
        )
    )


def score_naive_forecasts(features: DataFrame, lags: Sequence[str]) -> DataFrame:
    """Score each lag column as a naive forecast over the same hours as the TSO forecast."""
    forecasters = {"tso": "tso_forecast_mw", **{lag: lag for lag in lags}}
    scores = (
        F.struct(*error_metrics(column)).alias(name)
        for name, column in forecasters.items()
    )
    return (
        features.dropna(subset=["actual_mw", "tso_forecast_mw"])
        .groupBy(*COUNTRY_KEY)
        .agg(
            F.count("*").alias("hours"),
            mae("tso_forecast_mw").alias("tso_mae"),
            *scores,
        )
        .unpivot(
            [*COUNTRY_KEY, "hours", "tso_mae"], list(forecasters), "forecaster", "score"
        )
        .selectExpr(
            *COUNTRY_KEY,
            "forecaster",
            "hours",
            "score.*",
            "try_divide(score.mae_mw, tso_mae) as mae_ratio",
        )
    )

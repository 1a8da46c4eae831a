"""Bias correction and blending for the TSO forecast, fitted only on earlier periods to avoid leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_KEY
from wattledger.functions.metrics import mae

# Days per chunk for closed-form smoothing. Small enough that powers of the decay factor don't overflow.
SMOOTHING_CHUNK_DAYS = 32


def _add_smoothed_level(daily_bias_df: DataFrame, weight: float) -> DataFrame:
    """Add ``level_mw``, the exponentially smoothed bias: ``(1 - weight) * previous level + weight * bias_mw``.

    Within each chunk of days, the recurrence is computed as a weighted running sum. The carryover from
    earlier chunks is aggregated from their final values only.
    """
    decay = f"{1 - weight}D"
    country_window = Window.partitionBy(*COUNTRY_KEY).orderBy("date_local")
    chunk_window = Window.partitionBy(*COUNTRY_KEY, "stretch").orderBy("date_local")
    scaled_running_sum = F.sum(
        F.expr(f"{weight}D * bias_mw * pow({decay}, -step)")
    ).over(chunk_window)
    chunk_end_levels = F.collect_list(
        F.expr(f"if(step = {SMOOTHING_CHUNK_DAYS}, own_level, null)")
    ).over(country_window.rowsBetween(Window.unboundedPreceding, -1))
    carryover_expr = f"aggregate(ends, 0D, (level, last) -> level * pow({decay}, {SMOOTHING_CHUNK_DAYS}) + last)"
    return (
        daily_bias_df.withColumn("day_no", F.row_number().over(country_window) - 1)
        .selectExpr(
            "*",
            f"day_no div {SMOOTHING_CHUNK_DAYS} as stretch",
            f"day_no % {SMOOTHING_CHUNK_DAYS} + 1 as step",
        )
        .withColumn("own_level", scaled_running_sum * F.expr(f"pow({decay}, step)"))
        .withColumn("ends", chunk_end_levels)
        .selectExpr(
            *daily_bias_df.columns,
            f"own_level + pow({decay}, step) * {carryover_expr} as level_mw",
        )
    )


def correct_bias(
    accuracy_df: DataFrame, weight: float = 0.1, availability_lag_days: int = 2
) -> DataFrame:
    """Smooth each country's daily forecast bias and report the MAE before and after correction.

    Each day is corrected with the latest smoothed level from at least ``availability_lag_days`` earlier.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    day_key = [*COUNTRY_KEY, "date_local"]
    errors_df = accuracy_df.filter("error_mw is not null").select(*day_key, "error_mw")
    daily_bias_df = errors_df.groupBy(day_key).agg(
        F.count("*").alias("hours"), F.avg("error_mw").alias("bias_mw")
    )
    history_window = (
        Window.partitionBy(*COUNTRY_KEY)
        .orderBy(F.unix_date("date_local"))
        .rangeBetween(Window.unboundedPreceding, -availability_lag_days)
    )
    levels_df = _add_smoothed_level(daily_bias_df, weight).withColumn(
        "correction_mw", F.zeroifnull(F.last("level_mw").over(history_window))
    )
    return (
        errors_df.join(levels_df, day_key, "left")
        .groupBy(day_key)
        .agg(
            *(
                F.max(c).alias(c)
                for c in ("hours", "bias_mw", "level_mw", "correction_mw")
            ),
            F.avg(F.abs("error_mw")).alias("mae_before_mw"),
            mae("correction_mw", "error_mw").alias("mae_after_mw"),
        )
    )


def blend_forecasts(predictions_df: DataFrame) -> DataFrame:
    """Score a monthly blend of the model and TSO forecasts, with a least-squares weight fitted on prior months."""
    month_key = [*COUNTRY_KEY, "month_start"]
    valid_df = predictions_df.dropna(
        subset=["actual_mw", "tso_forecast_mw", "model_mw"]
    )
    agg_exprs = {
        "train_hours": "count(*)",
        "agreement": "sum((actual_mw - tso_forecast_mw) * (model_mw - tso_forecast_mw))",
        "spread": "sum(pow(model_mw - tso_forecast_mw, 2))",
    }
    history_window = (
        Window.partitionBy(*COUNTRY_KEY)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weights_df = (
        valid_df.groupBy(month_key)
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        .withColumns({name: F.sum(name).over(history_window) for name in agg_exprs})
        .withColumn(
            "model_weight",
            F.expr("least(greatest(nvl(try_divide(agreement, spread), 0.5), 0), 1)"),
        )
    )
    blend_expr = "(model_weight * model_mw + (1 - model_weight) * tso_forecast_mw)"
    return (
        valid_df.join(weights_df, month_key, "left")
        .groupBy(month_key)
        .agg(
            F.max("train_hours").alias("train_hours"),
            F.count("*").alias("hours"),
            F.max("model_weight").alias("model_weight"),
            mae("tso_forecast_mw").alias("tso_mae_mw"),
            mae("model_mw").alias("model_mae_mw"),
            mae(blend_expr).alias("blend_mae_mw"),
        )
        .filter("train_hours is not null")
    )

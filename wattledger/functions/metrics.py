"""Aggregate expressions for forecast accuracy metrics.

Error is defined as actual minus forecast, so over-forecasting gives a negative bias. Hours missing either
value are skipped, and a metric is null if no valid rows remain.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(forecast: str, actual: str = "actual_mw") -> Column:
    return F.expr(f"avg(abs({actual} - {forecast}))")


def mape(forecast: str, actual: str = "actual_mw") -> Column:
    """Return the mean absolute percentage error relative to the signed actual, skipping zero actuals."""
    return F.expr(f"100 * avg(try_divide(abs({actual} - {forecast}), {actual}))")


def bias(forecast: str, actual: str = "actual_mw") -> Column:
    return F.expr(f"avg({actual} - {forecast})")


def error_metrics(
    forecast: str,
    prefix: str = "",
    actual: str = "actual_mw",
    decimals: int | None = None,
) -> list[Column]:
    """Return the ``mae_mw``, ``mape_pct`` and ``bias_mw`` aggregates, with ``prefix`` prepended to each name.

    MAE is always reported with MAPE, because MAPE alone makes a forecast look worse when load is lower.
    """
    metrics = {
        "mae_mw": mae(forecast, actual),
        "mape_pct": mape(forecast, actual),
        "bias_mw": bias(forecast, actual),
    }
    return [
        (metric if decimals is None else F.bround(metric, decimals)).alias(
            prefix + name
        )
        for name, metric in metrics.items()
    ]


def approx_quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Compute named quantiles from one mergeable sketch. Each is an observed value with at most 0.1% rank error."""
    quantiles = F.percentile_approx(column, list(probabilities.values()), accuracy=1000)
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]

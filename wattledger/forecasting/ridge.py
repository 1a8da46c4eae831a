"""Walk-forward ridge regression using cumulative Gram matrices.

A linear fit needs only the Gram matrix of its columns, and Gram matrices are additive. Each month is
aggregated once, and each fold sums the matrices of the preceding months. No task processes more than one
month of rows, and refitting daily costs little more than refitting monthly.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_KEY, MIN_TRAIN_MONTHS
from wattledger.forecasting.features import DAY_AHEAD_FEATURES, TARGET
from wattledger.forecasting.folds import FOLD
from wattledger.forecasting.tasks import feature_matrix, predict_in_groups
from wattledger.operators.scoring import add_month_start
from wattledger.session import checkpoint_to_shared_dir


def _build_design_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Stack an intercept column, the features and the target into one matrix."""
    return np.column_stack(
        [np.ones(len(table)), feature_matrix(table, [*features, TARGET])]
    )


def _compute_gram_matrix(design: np.ndarray) -> np.ndarray:
    labelled = design[~np.isnan(design[:, -1])]
    return labelled.T @ labelled


def _solve_and_predict(
    design: np.ndarray, gram: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit on mean-centred data, leaving the intercept unpenalised, and predict. Return NaN without training rows."""
    count = gram[0, 0]
    if count == 0:
        return np.full(len(design), np.nan)
    means = gram[0, 1:] / count
    centred = gram[1:, 1:] - count * np.outer(means, means)
    weights = np.linalg.solve(
        centred[:-1, :-1] + penalty * np.eye(len(means) - 1), centred[:-1, -1]
    )
    return means[-1] + (design[:, 1:-1] - means[:-1]) @ weights


def backtest_ridge(
    features_df: DataFrame,
    refit: Literal["month", "day"] = "month",
    features: Sequence[str] = DAY_AHEAD_FEATURES,
    penalty: float = 1.0,
    min_train_months: int = MIN_TRAIN_MONTHS,
) -> DataFrame:
    """Predict ``model_mw`` for each test month or day, training on all earlier data for the country.

    ``train_rows`` is the number of training rows used for each prediction.
    """

    def compute_monthly_gram(month: pa.Table) -> pa.Table:
        gram = _compute_gram_matrix(
            _build_design_matrix(month.sort_by("hour_utc"), features)
        )
        return (
            month.select(FOLD)
            .slice(0, 1)
            .append_column("products", pa.array([gram.ravel()]))
        )

    def predict_month(month: pa.Table, history: pa.Table) -> list[np.ndarray]:
        design = _build_design_matrix(month, features)
        gram = np.reshape(history["products"][0].as_py(), (design.shape[1], -1))
        periods = (
            month["date_local"].to_numpy() if refit == "day" else np.zeros(len(month))
        )
        predictions = np.empty(len(month))
        train_rows = np.empty(len(month), np.int64)
        for period in np.unique(periods):
            mask = periods == period
            predictions[mask], train_rows[mask] = (
                _solve_and_predict(design[mask], gram, penalty),
                gram[0, 0],
            )
            gram += _compute_gram_matrix(design[mask])
        return [train_rows, predictions]

    hourly_df = add_month_start(features_df)
    monthly_gram_df = hourly_df.groupBy(*FOLD).applyInArrow(
        compute_monthly_gram, "country string, month_start date, products array<double>"
    )
    prior_months = (
        Window.partitionBy(*COUNTRY_KEY)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gram_sum_sql = "aggregate(earlier, array_repeat(0D, size(products)), (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    history_df = checkpoint_to_shared_dir(
        monthly_gram_df.withColumn(
            "earlier", F.collect_list("products").over(prior_months)
        )
        .filter(F.size("earlier") >= min_train_months)
        .select(*FOLD, F.expr(gram_sum_sql).alias("products"))
    )
    test_df = hourly_df.join(history_df, list(FOLD), "left_semi")
    output_types = {"train_rows": "long", "model_mw": "double"}
    return predict_in_groups(test_df, history_df, FOLD, predict_month, output_types)

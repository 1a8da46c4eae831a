"""Boosted trees for many series in parallel. Models are stored in a DataFrame with one row per tree.

A series has at most 8,784 hourly rows per year regardless of how often it was fetched, which bounds the
training set size. Each model is fitted in a single task, and all models are fitted in one stage.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.forecasting.boosting import Tree, TreeSettings, apply_trees, fit_trees
from wattledger.forecasting.features import TARGET
from wattledger.forecasting.tasks import (
    feature_matrix,
    fitting_tasks,
    predict_in_groups,
)

TREE_SCHEMA = (
    "features array<string>, tree_no bigint, feature array<bigint>, threshold array<double>, "
    "left array<bigint>, right array<bigint>, value array<double>, gain array<double>"
)


def fit_models(
    train_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit one model per key on the rows with a non-null target.

    A key column with the same name as a setting overrides it, allowing a hyperparameter search in one call.
    """
    labelled_df = train_df.filter(F.isnotnull(TARGET)).select(
        *keys, "hour_utc", TARGET, *features
    )

    def fit_group(group: pa.Table) -> pa.Table:
        key = group.select(keys).slice(0, 1)
        matrix = feature_matrix(group.sort_by("hour_utc"), [*features, TARGET])
        trees = fit_trees(
            matrix[:, :-1],
            matrix[:, -1],
            _apply_overrides(settings, key.to_pylist()[0]),
        )
        columns = {
            **{name: pa.repeat(key[name][0], len(trees)) for name in keys},
            "features": [list(features)] * len(trees),
            "tree_no": np.arange(len(trees)),
            **{name: list(arrays) for name, arrays in zip(Tree._fields, zip(*trees))},
        }
        return pa.table(columns)

    schema = f"{labelled_df.select(*keys).schema.toNullable().toDDL()}, {TREE_SCHEMA}"
    return (
        labelled_df.repartition(fitting_tasks(labelled_df.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(fit_group, schema)
    )


def apply_models(
    models_df: DataFrame,
    features_df: DataFrame,
    keys: Sequence[str],
    output_col: str = "model_mw",
) -> DataFrame:
    """Add each row's prediction, or null if its key has no model.

    All rows for a key are scored in a single task, so use this for a month or a day at a time.
    """

    def predict_group(group: pa.Table, model: pa.Table) -> list[np.ndarray]:
        model = model.sort_by("tree_no")
        trees = [
            Tree(*arrays)
            for arrays in zip(*(model[name].to_numpy() for name in Tree._fields))
        ]
        return [apply_trees(trees, feature_matrix(group, model["features"][0].as_py()))]

    return predict_in_groups(
        features_df, models_df, keys, predict_group, {output_col: "double"}
    )


def rank_features(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each model's features by their share of total split gain (reduction in squared error)."""
    gains_sql = "filter(gain, (node_gain, node) -> feature[node] = feature_no)"
    importance_df = (
        models_df.selectExpr("*", "posexplode(features) as (feature_no, name)")
        .withColumn("gains", F.expr(gains_sql))
        .groupBy(*keys, F.col("name").alias("feature"))
        .agg(
            F.sum(F.size("gains")).alias("splits"),
            F.expr("sum(aggregate(gains, 0D, (total, gain) -> total + gain)) as gain"),
        )
    )
    model_window = Window.partitionBy(*keys)
    rank = F.row_number().over(model_window.orderBy(F.desc("gain"), "feature"))
    return importance_df.select(
        *keys,
        "feature",
        rank.cast("bigint").alias("importance_rank"),
        F.zeroifnull(F.try_divide("gain", F.sum("gain").over(model_window))).alias(
            "gain_share"
        ),
        "splits",
    )


def _apply_overrides(settings: TreeSettings, overrides: dict) -> TreeSettings:
    return settings._replace(
        **{name: overrides[name] for name in settings._fields if name in overrides}
    )

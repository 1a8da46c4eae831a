"""Derive day types by clustering daily load profiles instead of using the calendar."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.domain import COUNTRY_KEY, DEFAULT_ZONE
from wattledger.functions.clock import local_day_hours
from wattledger.session import checkpoint_to_shared_dir

MAX_ITERATIONS = 300


def build_daily_profiles(hourly_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return hourly load divided by the daily mean for each complete 24-hour day of positive actual load."""
    load_curve = F.sort_array(F.collect_list(F.struct("hour_utc", "load_mw")))[
        "load_mw"
    ]
    return (
        hourly_df.filter("series_type = 'actual' and load_mw > 0")
        .groupBy(*COUNTRY_KEY, "date_local")
        .agg(
            F.count("*").alias("hours"),
            F.avg("load_mw").alias("mean_load_mw"),
            load_curve.alias("curve"),
        )
        .filter((F.col("hours") == 24) & (local_day_hours("date_local", zone) == 24))
        .selectExpr(
            *COUNTRY_KEY,
            "date_local",
            "mean_load_mw",
            "transform(curve, mw -> mw / mean_load_mw) as shape",
        )
    )


def cluster_daily_profiles(
    profiles_df: DataFrame, k: int = 4, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster all daily profiles with one k-means model. Return the cluster assignments and centroids."""
    features_df = checkpoint_to_shared_dir(
        profiles_df.withColumn("features", array_to_vector("shape"))
    )
    if features_df.isEmpty():
        assignments_df = features_df.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-5, predictionCol="cluster_id"
        )
        assignments_df = kmeans.fit(features_df).transform(features_df)
    centroids_df = checkpoint_to_shared_dir(
        assignments_df.groupBy("cluster_id").agg(
            F.count("*").alias("days"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        )
    )
    squared_diffs_sql = (
        "zip_with(shape, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    # There is only one centroid per cluster, so the table is safe to broadcast.
    clustered_df = assignments_df.join(
        F.broadcast(centroids_df), "cluster_id"
    ).selectExpr(
        *COUNTRY_KEY,
        "date_local",
        "mean_load_mw",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) as distance",
    )
    return clustered_df, centroids_df

"""Spark session configuration, scratch directories and execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 8
MAX_BROADCAST_ROWS = 500_000
MIN_CLUSTER_TASKS = 2000


def build_session(
    app_name: str = "wattledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session or reuse the active one. The master comes from ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return apply_default_tuning(active_session)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A job generates hundreds of classes. Evicting them would force recompilation and another JIT warm-up.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return apply_default_tuning(builder.getOrCreate())


def apply_default_tuning(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults for this workload without overriding explicitly configured values.

    These settings affect performance only, never results.
    """
    # Enforce a minimum on clusters, where most executors may not have registered yet.
    num_tasks = (
        2 * get_default_parallelism(spark)
        if _is_local(spark)
        else max(2 * get_default_parallelism(spark), MIN_CLUSTER_TASKS)
    )
    defaults = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        # Sorted series compress to a few bytes per row, so 1 MB is enough to justify a task.
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # A default 128 MB split would hold tens of millions of readings, too many to sort or group in memory.
        "spark.sql.files.maxPartitionBytes": "8m",
        # Shuffle data grows tenfold when decompressed, so the default 64 MB would spill in every sort.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Compression also makes file size a poor proxy for row count, so auto-broadcast on runtime statistics only.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold", "10m"
        ),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # List date partitions in a few tasks rather than one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
        # Unlike legacy INT96, this encoding has statistics that allow data skipping on timestamp filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zone IDs that Spark supports."""
    zone_ids = spark._jvm.java.lang.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    return [
        zone_id for zone_id in zone_ids.split() if not zone_id.startswith("SystemV/")
    ] + ["EST", "HST", "MST"]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wattledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/wattledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the session is configured otherwise.

    Without it, shuffle files from every step of a job accumulate until JVM garbage collection runs.
    ``apply_default_tuning`` does not enable this, since a DataFrame collected twice reuses its shuffle files.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it has at most ``max_rows`` rows.

    The hint avoids shuffling the other side of a join. Adaptive query execution switches too late to do so.
    """
    return df.hint("broadcast") if df.count() <= max_rows else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table and add a broadcast hint if it is small enough."""
    return broadcast_if_small(checkpoint_to_shared_dir(df))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

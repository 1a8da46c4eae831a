"""Deduplication, revision detection and point-in-time history for versioned readings.

The raw table is append-only, so a reading has one row for each time it was fetched.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.domain import (
    READING_KEY,
    REVISION_TOLERANCE_MW,
    SERIES_KEY,
    SERIES_TYPES,
)
from wattledger.functions.clock import timestamp_literal, whole_units_between
from wattledger.functions.values import finite_or_null, surrogate_key
from wattledger.operators.sequences import (
    DAY_COLUMN,
    add_balanced_blocks,
    compare_with_previous,
    repartition_by_day,
    estimate_day_skew,
    top_n_per_key,
)

# Versions are ordered by ingestion time. The other columns are tie-breakers that keep results
# deterministic. A job needs only the prefix that ends with the last column it reads.
VALUE_ORDER = ("ingested_at", "payload_sha256", "load_mw")
INTERVAL_ORDER = (*VALUE_ORDER, "interval_minutes")
VERSION_ORDER = (*INTERVAL_ORDER, "ts_local", "available_until")


def select_series(
    observations: DataFrame,
    series_ids: Sequence[str] = ("load",),
    source: str | None = None,
) -> DataFrame:
    df = observations.filter(F.col("series_id").isin(*series_ids))
    return df if source is None else df.filter(F.col("source") == source)


def add_series_type(
    df: DataFrame, labels: Mapping[str, str] = SERIES_TYPES
) -> DataFrame:
    """Map ``source`` to ``series_type``. Unknown sources pass through so data quality checks can flag them."""
    label = source = F.col("source")
    for name, series_type in labels.items():
        label = F.when(source == name, series_type).otherwise(label)
    return df.withColumn("series_type", label)


def get_load_versions(
    observations: DataFrame, labels: Mapping[str, str] = SERIES_TYPES
) -> DataFrame:
    """Return all versions of each load reading, with its ``series_type`` and its value as ``load_mw``."""
    return add_series_type(select_series(observations), labels).withColumn(
        "load_mw", finite_or_null("value")
    )


def latest_version(
    versions: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Deduplicate to the last row per key by ``order`` (nulls first). A newer null replaces an older value."""
    return top_n_per_key(versions, keys, [F.desc(c) for c in order], 1, "recency").drop(
        "recency"
    )


def latest_by_day(
    versions: DataFrame,
    series: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the ``latest_version`` of each reading, partitioning by series and day to reduce shuffle size."""
    return latest_version(
        repartition_by_day(versions, series), (*series, "ts_utc", DAY_COLUMN), order
    ).drop(DAY_COLUMN)


def _select_for_shuffle(versions: DataFrame, order: Sequence[str]) -> DataFrame:
    """Select the reading key and ``order`` columns, starting with those that are constant within a fetch.

    Consecutive shuffled rows then differ in one contiguous byte range, which compresses better than two.
    """
    return versions.select(
        *SERIES_KEY, *(name for name in order if name != "load_mw"), "load_mw", "ts_utc"
    )


def get_latest_load(observations: DataFrame) -> DataFrame:
    """Return the latest load of each reading, dropping string columns that hourly processing does not use."""
    versions = _select_for_shuffle(get_load_versions(observations), INTERVAL_ORDER)
    return latest_by_day(versions, order=INTERVAL_ORDER).drop("payload_sha256")


def get_latest_values(observations: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the latest value of each reading in any series, with that version's ``carry`` columns."""
    series = ("country", "source", "series_id")
    order = [*VERSION_ORDER, *carry] if carry else VALUE_ORDER
    order = ["value" if column == "load_mw" else column for column in order]
    versions = observations.withColumn("value", finite_or_null("value"))
    return latest_by_day(versions, series, order).select(
        *series, "ts_utc", "value", *carry
    )


def add_observation_key(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        "observation_key", surrogate_key(SERIES_KEY, "ts_utc", with_minutes=True)
    )


def build_staged_load(
    observations: DataFrame, partition_by_day: bool = False
) -> DataFrame:
    """Build the staging layer: one row per load reading, in its latest version.

    Set ``partition_by_day`` for full scans: it eagerly samples the raw table, but shuffles far less data.
    """
    deduplicate = latest_by_day if partition_by_day else latest_version
    return add_observation_key(deduplicate(get_load_versions(observations))).select(
        *schemas.STAGED_LOAD
    )


def aggregate_readings(versions: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate versions to one row per reading."""
    return (
        repartition_by_day(versions, SERIES_KEY)
        .groupBy(*READING_KEY, DAY_COLUMN)
        .agg(*aggregates)
        .drop(DAY_COLUMN)
    )


def latest_load_where(condition: Column | None = None) -> Column:
    """Return an aggregate expression for the load of a reading's latest version that meets ``condition``."""
    version = F.struct(*VALUE_ORDER)
    return F.max(version if condition is None else F.when(condition, version))[
        "load_mw"
    ]


def is_revision(tolerance: float = REVISION_TOLERANCE_MW) -> Column:
    """Check whether a version revises ``previous`` by filling a null or changing by more than ``tolerance``."""
    fills_null = "previous.load_mw is null and load_mw is not null"
    exceeds_tolerance = (
        f"abs(nvl(load_mw, 0) - nvl(previous.load_mw, 0)) > double({tolerance})"
    )
    return F.expr(f"previous is not null and ({fills_null} or {exceeds_tolerance})")


def add_revision_measures(revisions: DataFrame) -> DataFrame:
    """Compute each revision's change from ``previous`` and its delay after the observation time."""
    change = F.expr("load_mw - previous.load_mw")
    measures = {
        "previous_mw": F.col("previous.load_mw"),
        "revised_mw": F.col("load_mw"),
        "revision_mw": change,
        "revision_pct": F.try_divide(change, "previous.load_mw"),
        "previous_ingested_at": F.col("previous.ingested_at"),
        "revised_at": F.col("ingested_at"),
        "hours_after_observation": whole_units_between("ts_utc", "ingested_at"),
    }
    return revisions.withColumns(measures).select(*schemas.LOAD_REVISIONS)


def _repartition_values_by_day(
    versions: DataFrame, is_crowded: bool | None
) -> tuple[DataFrame, bool]:
    """Return the key and ``VALUE_ORDER`` columns after ``repartition_by_day``, and whether any day is skewed."""
    is_crowded, row_count = (
        estimate_day_skew(versions, SERIES_KEY)
        if is_crowded is None
        else (is_crowded, 0)
    )
    projected = _select_for_shuffle(versions, VALUE_ORDER)
    return (
        repartition_by_day(
            projected, SERIES_KEY, is_crowded=is_crowded, row_count=row_count
        ),
        is_crowded,
    )


def find_revisions(
    versions: DataFrame,
    tolerance: float = REVISION_TOLERANCE_MW,
    is_crowded: bool | None = None,
) -> DataFrame:
    """Return one row for each version that revises the immediately preceding one.

    This normally takes one shuffle. If any day is skewed, rows are deduplicated map-side and then
    split into balanced blocks. Skew is detected by sampling unless ``is_crowded`` is given.
    """
    versions, is_crowded = _repartition_values_by_day(versions, is_crowded)
    block = None
    if is_crowded:
        versions = add_balanced_blocks(versions.distinct(), versions.columns)
        block = F.col("block")
    revisions = compare_with_previous(
        versions,
        (*READING_KEY, DAY_COLUMN),
        VALUE_ORDER,
        ("load_mw", "ingested_at"),
        is_revision(tolerance),
        block,
    )
    return add_revision_measures(revisions)


def load_revisions(
    observations: DataFrame, tolerance: float = REVISION_TOLERANCE_MW
) -> DataFrame:
    """Build the revisions table. Requires raw rows, because staging keeps only the latest version."""
    return find_revisions(get_load_versions(observations), tolerance)


def get_readings_as_of(
    versions: DataFrame, as_of: dt.datetime, tolerance: float = REVISION_TOLERANCE_MW
) -> DataFrame:
    """Return each reading's load as known at ``as_of``, alongside its current load."""
    was_known = F.col("ingested_at") <= timestamp_literal(as_of)
    exceeds_tolerance = f"abs(known_mw - current_mw) > double({tolerance})"
    return (
        aggregate_readings(
            versions,
            latest_load_where(was_known).alias("known_mw"),
            F.max(F.when(was_known, F.col("ingested_at"))).alias("known_since"),
            latest_load_where().alias("current_mw"),
        )
        .filter("known_since is not null")
        .withColumn(
            "has_changed",
            F.expr(f"nvl({exceeds_tolerance}, known_mw is distinct from current_mw)"),
        )
    )


def version_history(versions: DataFrame, is_crowded: bool | None = None) -> DataFrame:
    """Build an SCD Type 2 history with one row per reading and validity period; ``valid_to`` is exclusive.

    This normally takes one shuffle. If any day is skewed, runs of equal values are first merged within
    balanced blocks, so only the merged runs are sent to a single task.
    """
    versions, is_crowded = _repartition_values_by_day(versions, is_crowded)
    keys = (*READING_KEY, DAY_COLUMN)
    runs = latest_version(versions, (*keys, "ingested_at"), VALUE_ORDER[1:]).selectExpr(
        *keys, "load_mw", "ingested_at as valid_from", "1L as fetches"
    )
    if is_crowded:
        runs = _merge_adjacent_runs(
            add_balanced_blocks(runs, (*keys, "valid_from")), (*keys, "block")
        )
    window = Window.partitionBy(*keys).orderBy("version_no")
    return (
        _merge_adjacent_runs(runs, keys)
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .select(*schemas.VERSION_HISTORY)
    )


def _merge_adjacent_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive runs with the same value and number the results as ``version_no``."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    value = F.struct("load_mw")
    return (
        runs.withColumn("is_new_value", ~value.eqNullSafe(F.lag(value).over(window)))
        .withColumn("version_no", F.count_if("is_new_value").over(window))
        .groupBy(*keys, "version_no")
        .agg(
            F.max("load_mw").alias("load_mw"),
            F.min("valid_from").alias("valid_from"),
            F.sum("fetches").alias("fetches"),
        )
    )

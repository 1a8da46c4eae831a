"""Order-dependent operations on series that may be too large for a single task.

A plain window function sends an entire series to one task. These operators partition it into time
blocks, process each block separately, and pass only the boundary rows on to the next block.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.clock import utc_date
from wattledger.session import MAX_BROADCAST_ROWS, checkpoint_to_shared_dir

DAY_COLUMN = "series_day"

SKEWED_KEY_ROWS = 200_000
CROWDED_DAY_ROWS = 2_000_000
SAMPLE_ROWS_PER_SKEWED_KEY = 100
# About 250 MB of version rows once deserialized in a task.
SORTED_ROWS_PER_TASK = 1_000_000


class SkewEstimate(NamedTuple):
    is_crowded: bool
    row_count: int


def estimate_key_skew(rows: DataFrame, keys: Sequence[str], limit: int) -> SkewEstimate:
    """Estimate the total row count and whether any key has roughly ``limit`` rows or more.

    Only the key columns are sampled. The estimate is used to choose between equivalent plans, so an
    inaccurate one affects performance but never correctness.
    """
    sample_threshold = min(SAMPLE_ROWS_PER_SKEWED_KEY, limit)
    sample = rows.select(*keys).sample(fraction=sample_threshold / limit, seed=0)
    max_count, total = (
        sample.groupBy(*keys)
        .count()
        .selectExpr("nvl(max(count), 0)", "nvl(sum(count), 0)")
        .first()
    )
    return SkewEstimate(
        max_count >= sample_threshold, total * limit // sample_threshold
    )


def estimate_day_skew(
    rows: DataFrame, series: Sequence[str], ts: str = "ts_utc"
) -> SkewEstimate:
    return estimate_key_skew(
        rows.withColumn(DAY_COLUMN, utc_date(ts)),
        (*series, DAY_COLUMN),
        CROWDED_DAY_ROWS,
    )


def has_skewed_key(
    rows: DataFrame, keys: Sequence[str], limit: int = SKEWED_KEY_ROWS
) -> bool:
    """Estimate whether any key has roughly ``limit`` rows or more."""
    return estimate_key_skew(rows, keys, limit).is_crowded


def has_skewed_day(rows: DataFrame, series: Sequence[str], ts: str = "ts_utc") -> bool:
    """Estimate whether any series has more rows in one UTC day than a single task should sort."""
    return estimate_day_skew(rows, series, ts).is_crowded


def repartition_by_day(
    rows: DataFrame,
    series: Sequence[str],
    ts: str = "ts_utc",
    is_crowded: bool | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Add the UTC day as ``DAY_COLUMN`` and repartition by series and day.

    Readings from the same fetch share its digest and timestamps. These compress to almost nothing
    when shuffled by day, whereas shuffling by reading writes them for every row. Aggregations and
    windows whose keys include ``series`` and ``DAY_COLUMN`` need no further shuffle. If any day is
    skewed, repartitioning is skipped so those finer keys can distribute the rows instead. Skew is
    detected by sampling unless ``is_crowded`` is given.

    The sample also estimates ``row_count``. If the session has too few shuffle partitions to sort that
    many rows in memory, more are used, since a sort that spills writes every row to disk a second time.
    """
    if is_crowded is None:
        is_crowded, row_count = estimate_day_skew(rows, series, ts)
    day = utc_date(ts)
    num_partitions = math.ceil(row_count / SORTED_ROWS_PER_TASK)
    if not is_crowded:
        exceeds_default = num_partitions > int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows = (
            rows.repartition(num_partitions, *series, day)
            if exceeds_default
            else rows.repartition(*series, day)
        )
    return rows.withColumn(DAY_COLUMN, day)


def semi_join_on_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    ts: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Semi join ``rows`` on all columns of ``keys_df``: the series key and the timestamp ``ts``.

    A small key set is broadcast. A large one is co-partitioned with the rows by day, falling back to
    a regular semi join if any day is skewed.
    """
    keys = keys_df.columns
    series = [name for name in keys_df.columns if name != ts]
    keys_df = checkpoint_to_shared_dir(
        repartition_by_day(keys_df.dropna(), series, ts).distinct().drop(DAY_COLUMN)
    )
    is_small = keys_df.count() <= max_broadcast_rows
    if is_small or has_skewed_day(rows, series, ts):
        return rows.join(
            keys_df.hint("broadcast") if is_small else keys_df, keys, "left_semi"
        ).select(rows.columns)
    combined = rows.unionByName(
        keys_df.withColumn("is_mark", F.lit(True)), allowMissingColumns=True
    )
    return (
        repartition_by_day(combined, series, ts, is_crowded=False)
        .withColumn(
            "is_wanted", F.max("is_mark").over(Window.partitionBy(*keys, DAY_COLUMN))
        )
        .filter("is_wanted and is_mark is null")
        .select(rows.columns)
    )


def add_balanced_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition into similarly sized blocks despite skew, with ``block`` non-decreasing along ``order``."""
    num_blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint_to_shared_dir(
        rows.repartitionByRange(num_blocks, *order).withColumn(
            "block", F.spark_partition_id()
        )
    )


def compare_with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    keep: Column,
    block: Column | None,
) -> DataFrame:
    """Add the preceding row's ``carry`` columns to each row, then filter on ``keep``.

    The lagged values are stored in the struct ``previous``, which is null for a key's first row.
    ``block`` must be non-decreasing along ``order``; pass None if every key is known to have few rows.
    """
    carry_struct = F.struct(*carry)
    if block is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumn("previous", F.lag(carry_struct).over(key_window)).filter(
            keep
        )

    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    lagged = rows.withColumn("block", block).withColumns(
        {
            "previous": F.lag(carry_struct).over(block_window),
            "ends_block": F.lead("block").over(block_window).isNull(),
        }
    )
    # Only each block's first and last rows share a partition across blocks; the rest stay partitioned by block.
    is_boundary = F.expr("previous is null or ends_block")
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("block"))
    ).orderBy("block", "ends_block")
    return (
        lagged.filter(is_boundary | keep)
        .withColumn(
            "previous",
            F.coalesce("previous", F.lag(carry_struct).over(boundary_window)),
        )
        .filter(keep)
        .drop("block", "ends_block")
    )


def blocks_to_segments(
    rows: DataFrame, keys: Sequence[str], order: str, block: Column, lookback: int
) -> DataFrame:
    """Convert each block to a ``segment`` that also includes the preceding ``lookback`` rows.

    Rows are numbered by ``order`` as ``position``, and the overlap rows have ``is_own`` set to false.
    All rows are shuffled once; only each block's trailing rows are shuffled again.
    """
    segment_key = [*keys, "segment"]
    row = F.struct(*(c for c in rows.columns if c not in keys)).alias("row")
    # A non-nullable segment stops the join from adding a null filter to one side, so both reuse one shuffle.
    rows = rows.withColumn("segment", F.coalesce(block, F.lit(0))).repartition(
        *segment_key
    )
    newest_first = F.sort_array(F.collect_list(F.struct("age", row)))["row"]
    tails = (
        top_n_per_key(rows, segment_key, [F.desc(order)], lookback, "age")
        .groupBy(segment_key)
        .agg(newest_first.alias("tail"))
    )
    prior_tails = F.collect_list("tail").over(
        Window.partitionBy(*keys).orderBy("segment").rowsBetween(-lookback, -1)
    )
    overlaps = tails.select(
        *segment_key,
        F.slice(F.flatten(F.reverse(prior_tails)), 1, lookback).alias("lead_in"),
    )

    with_overlap = F.when(
        F.col("place") == 1, F.array_prepend("lead_in", row)
    ).otherwise(F.array(row))
    return (
        rows.withColumn(
            "place", F.row_number().over(Window.partitionBy(segment_key).orderBy(order))
        )
        .join(overlaps.hint("shuffle_hash"), segment_key)
        .select(*segment_key, "place", F.posexplode(with_overlap).alias("back", "row"))
        .selectExpr(
            *segment_key, "row.*", "place - back as position", "back = 0 as is_own"
        )
    )


def split_into_segments(rows: DataFrame, lookback: int, length: int) -> DataFrame:
    """Split series into segments of ``length`` positions, each with an overlap of ``lookback`` earlier positions.

    Rows near the end of a segment are duplicated into the next one with ``is_own`` set to false.
    """
    segment_expr = f"explode(sequence(floor(position / {length}), floor((position + {lookback}) / {length})))"
    return rows.selectExpr("*", f"{segment_expr} as segment").selectExpr(
        "*", f"segment = floor(position / {length}) as is_own"
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap_micros: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's time spans that overlap or are at most ``max_gap_micros`` apart.

    The ``sum_cols`` columns are summed. The output has the same shape as the input, so a long series
    can be merged within blocks first and then across blocks.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_prior_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "is_apart",
            F.unix_micros(start) - F.unix_micros(max_prior_end) > max_gap_micros,
        )
        .withColumn("span_no", F.count_if("is_apart").over(window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(c).alias(c) for c in sum_cols),
        )
        .drop("span_no")
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit map-side, so the rows discarded there are never shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def split_by_range(
    rows: DataFrame, position: Column, num_splits: int
) -> list[DataFrame]:
    """Split rows into similarly sized ranges of a numeric ``position``. Equal positions stay in the same split."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = (
        rows.agg(F.percentile_approx(position, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    splits = []
    for boundary in sorted(set(boundaries or [])):
        splits.append(rows.filter(position <= boundary))
        rows = rows.filter(position > boundary)
    return [*splits, rows]

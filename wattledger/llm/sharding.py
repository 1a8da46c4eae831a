"""Partition rows into shards of roughly equal byte size, using the leaves of a k-d tree over their metadata.

The tree is built level by level on a narrow table of points. The exact weighted medians of all
nodes in a level are found together, by iteratively refining histograms aggregated in Spark. Only
one row per node is collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattledger.llm.frames import (
    add_lookup_columns,
    add_exclusive_prefix_sum,
    add_group_aggregates,
    create_broadcast_df,
    unique_column_name,
)
from wattledger.session import checkpoint_to_shared_dir

# A point's key in each dimension is its quantized coordinate (cell), followed by a tie-breaking hash.
CELL_BITS = 20
TIEBREAK_BITS = 42
HISTOGRAM_BINS = 256
MAX_SHARDS = 1_000_000
# A split that misses the median by more than this fraction of a shard is retried on the next widest dimension.
BALANCE_TOLERANCE = 0.02


class _MedianSearch(NamedTuple):
    """State of a node's search for the key between ``low`` and ``high`` with ``wanted`` bytes of that range below it."""

    shard: int
    dimension: int
    low: int
    high: int
    wanted: int


class _SplitPoint(NamedTuple):
    """A split that sends keys up to ``last_left`` to the left child, leaving it ``miss`` bytes off its target size."""

    shard: int
    dimension: int
    last_left: int
    miss: int


def assign_shards(
    docs: DataFrame,
    size: Column,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    shards: int | None = None,
    together: Column | str | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in its shard in a deterministic pseudo-random order.

    The shard count is derived from ``target_bytes`` and is at least ``shards``; pass either or both.
    Each node is split on its widest dimension relative to the whole table, unless a large row or
    group straddles that median. Numeric values keep their order, other values are hashed, and null,
    NaN and infinity sort first. Duplicate rows are co-located in one shard, as are rows with the same
    ``together`` value unless they exceed the shard size. Each row counts as at least one byte. Some
    shards stay empty if there are too few rows.
    """
    if (target_bytes is None and shards is None) or not dimensions:
        raise ValueError("give at least one dimension, and target_bytes or shards")
    group_key = F.xxhash64(id_column if together is None else together)
    unit_key = F.xxhash64(group_key, id_column)
    axes = {
        f"axis{index}": _to_coordinate(docs, dimension)
        for index, dimension in enumerate(dimensions)
    }
    units = checkpoint_to_shared_dir(
        docs.groupBy(unit_key.alias("unit")).agg(
            F.min(group_key).alias("group"),
            F.sum(F.greatest(size.cast("long"), F.lit(1))).alias("bytes"),
            F.count("*").alias("rows"),
            *(F.min(coordinate).alias(axis) for axis, coordinate in axes.items()),
        )
    )
    ranges = (F.struct(F.min(axis), F.max(axis)).alias(axis) for axis in axes)
    table_stats = units.agg(
        F.zeroifnull(F.sum("bytes")).alias("bytes"),
        F.count("*").alias("units"),
        *ranges,
    ).first()
    if target_bytes is not None:
        shards = max(shards or 1, math.ceil(table_stats.bytes / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there can be 1 to {MAX_SHARDS} shards, not {shards}")

    points = checkpoint_to_shared_dir(
        _build_points(units, list(axes), table_stats, table_stats.bytes / shards)
    )
    # Map each node, identified by the first shard in its subtree, to the number of shards in that subtree.
    leaf_counts = {0: shards}
    while max(leaf_counts.values()) > 1:
        points = checkpoint_to_shared_dir(
            _split_nodes(
                points,
                leaf_counts,
                len(axes),
                BALANCE_TOLERANCE * table_stats.bytes / shards,
            )
        )
        for first_shard, count in list(leaf_counts.items()):
            leaf_counts |= {
                first_shard: count // 2,
                first_shard + count // 2: count - count // 2,
            }

    offsets = add_exclusive_prefix_sum(
        points.select("unit", "shard", "rows"),
        "shard",
        "unit",
        "rows",
        table_stats.units,
    )
    key_column = unique_column_name(docs, "unit")
    sharded_docs = add_lookup_columns(
        docs.withColumn(key_column, unit_key),
        F.col(key_column),
        offsets.select("unit", "shard", "before"),
        lambda matched: {"shard": matched["shard"], "slot": matched["before"]},
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy(key_column).orderBy(key_column)) - 1
    )
    return sharded_docs.withColumn("slot", F.col("slot") + duplicate_index).drop(
        key_column
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to the new directory ``path``. Each shard's file names sort in slot order.

    Rows are range-partitioned by shard and slot, so multiple tasks can write a large shard.
    """
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _to_coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))


def _build_points(
    units: DataFrame, axes: list[str], table_stats: Row, shard_bytes: float
) -> DataFrame:
    """Assign every unit to the root node with one key per axis. Units of a group that fits in a shard share keys."""
    min_coordinates = F.struct(*(F.min(axis).alias(axis) for axis in axes))
    units = add_group_aggregates(
        units,
        "group",
        F.when(F.sum("bytes") <= shard_bytes, min_coordinates).alias("corner"),
    )
    fits_in_shard = F.col("corner").isNotNull()
    tiebreaker = F.pmod(
        F.when(fits_in_shard, F.col("group")).otherwise(F.col("unit")),
        F.lit(1 << TIEBREAK_BITS),
    )

    def build_key(axis: str) -> Column:
        low, high = table_stats[axis]
        value = F.when(fits_in_shard, F.col("corner")[axis]).otherwise(F.col(axis))
        normalized = F.try_divide(
            value / 2 - F.lit(low) / 2, F.lit(high) / 2 - F.lit(low) / 2
        )
        return (
            F.shiftleft(
                F.zeroifnull(1 + F.floor(normalized * (2**CELL_BITS - 2))),
                TIEBREAK_BITS,
            )
            + tiebreaker
        )

    keys = F.array(*map(build_key, axes)).alias("keys")
    return units.select("unit", "bytes", "rows", keys, F.lit(0).alias("shard"))


def _split_nodes(
    points: DataFrame, leaf_counts: dict[int, int], n_dimensions: int, tolerance: float
) -> DataFrame:
    """Split every node with multiple leaves in two. An odd leaf count shifts the split off the median proportionally."""
    keys = [F.col("keys")[dimension] for dimension in range(n_dimensions)]
    bounding_boxes = points.groupBy("shard").agg(
        F.sum("bytes"), F.array(*map(F.min, keys)), F.array(*map(F.max, keys))
    )
    pending, best_splits = {}, {}
    for shard, node_bytes, lows, highs in bounding_boxes.collect():
        if (count := leaf_counts[shard]) > 1:
            axes_by_width = sorted(
                range(n_dimensions),
                key=lambda axis: (lows[axis] >> TIEBREAK_BITS)
                - (highs[axis] >> TIEBREAK_BITS),
            )
            target_left_bytes = node_bytes * (count // 2) // count
            pending[shard] = [
                _MedianSearch(shard, axis, lows[axis], highs[axis], target_left_bytes)
                for axis in axes_by_width
            ]
    while pending:
        for split in _find_median_splits(
            points, [searches.pop(0) for searches in pending.values()]
        ):
            best_splits[split.shard] = min(
                best_splits.get(split.shard, split),
                split,
                key=lambda candidate: candidate.miss,
            )
        pending = {
            shard: remaining
            for shard, remaining in pending.items()
            if remaining and best_splits[shard].miss > tolerance
        }

    splits = [
        (shard, split.dimension, split.last_left, shard + leaf_counts[shard] // 2)
        for shard, split in best_splits.items()
    ]
    splits = create_broadcast_df(
        points.sparkSession,
        splits,
        "shard int, dimension int, last_left long, right_child int",
    )
    child = F.expr("if(keys[dimension] > last_left, right_child, shard)")
    return (
        points.join(splits, "shard", "left")
        .withColumn("shard", child)
        .select(points.columns)
    )


def _find_median_splits(
    points: DataFrame, searches: list[_MedianSearch]
) -> Iterator[_SplitPoint]:
    """Narrow each search to a single key, then assign that key to the side that minimizes the imbalance."""
    while searches:
        narrowed = _narrow_searches(points, searches)
        searches = []
        for search, bin_bytes in narrowed:
            if search.low < search.high:
                searches.append(search)
            else:
                last_left = (
                    search.low if bin_bytes <= 2 * search.wanted else search.low - 1
                )
                yield _SplitPoint(
                    search.shard,
                    search.dimension,
                    last_left,
                    min(search.wanted, bin_bytes - search.wanted),
                )


def _narrow_searches(
    points: DataFrame, searches: list[_MedianSearch]
) -> list[tuple[_MedianSearch, int]]:
    """Narrow each search to the histogram bin containing its median, and return it with that bin's size in bytes."""
    searches_df = create_broadcast_df(
        points.sparkSession,
        searches,
        "shard int, dimension int, low long, high long, wanted long",
    )
    points_in_range = (
        points.join(searches_df, "shard")
        .withColumn("key", F.expr("keys[dimension]"))
        .filter("key between low and high")
    )
    bin_number = F.expr(
        f"(key - low) div ((high - low) div {HISTOGRAM_BINS} + 1)"
    ).alias("bin")
    bins = points_in_range.groupBy("shard", "dimension", "wanted", bin_number).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("bytes").alias("bytes"),
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - F.col("bytes")
    median_bins = bins.withColumn("wanted", F.col("wanted") - preceding_bytes).filter(
        "wanted >= 0 and wanted < bytes"
    )
    return [
        (_MedianSearch(*search), bin_bytes)
        for *search, bin_bytes in median_bins.select(
            *_MedianSearch._fields, "bytes"
        ).collect()
    ]

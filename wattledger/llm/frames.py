"""Shared DataFrame helpers for the corpus operators."""

import string
from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.session import materialize_lookup_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prepare_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame aggregated by ``key`` for a join with data that may be skewed on that key.

    Spark splits a hot key across tasks only if it shuffles both sides for the join. Passing the key
    through a generator prevents it from reusing the aggregation's shuffle instead.
    """
    return aggregated_df.withColumn(key, F.explode(F.array(key)))


def add_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-``key`` aggregates to each row. Unlike a window, this does not require a group to fit in one task."""
    return df.join(prepare_skew_join(df.groupBy(key).agg(*aggregates), key), key)


def add_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` where its first column equals ``join_key``, and add ``build_columns(match)``.

    ``match`` is the lookup row, or null if unmatched. It is packed in a struct to avoid column name collisions.
    """
    match_column = unique_column_name(df, "match")
    packed_df = prepare_skew_join(lookup_df, lookup_df.columns[0]).select(
        F.struct("*").alias(match_column)
    )
    joined_df = df.join(
        packed_df, join_key == F.col(match_column)[lookup_df.columns[0]], "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(match_column)))).drop(
        match_column
    )


def filter_by_text(
    docs: DataFrame, text_column: str, filter_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows with ``filter_func``, which reads a ``text`` column, and return only the original columns."""
    packed_df = docs.select(
        F.struct("*").alias("document"), F.col(text_column).alias("text")
    )
    return filter_func(packed_df).select("document.*")


def create_broadcast_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with a broadcast hint from in-memory rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).hint("broadcast")


def add_exclusive_prefix_sum(
    df: DataFrame, key: str, order_column: str, weight_column: str, row_count: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight_column`` per ``key``, ordered by ``order_column``.

    ``order_column`` must be a 64-bit hash that is unique within each key. The hash range is split into
    about sqrt(``row_count``) buckets, which limits each window to about that many rows regardless of skew.
    """
    bucketed_df = df.withColumn(
        "slice", F.shiftright(order_column, 63 - row_count.bit_length() // 2)
    )

    def sum_preceding(partition_by: list[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(weight_column).over(window) - F.col(weight_column)

    totals_df = bucketed_df.groupBy(key, "slice").agg(
        F.sum(weight_column).alias(weight_column)
    )
    offsets_df = totals_df.select(
        key, "slice", sum_preceding([key], "slice").alias("before")
    )
    joined_df = bucketed_df.join(materialize_lookup_table(offsets_df), [key, "slice"])
    return joined_df.withColumn(
        "before", F.col("before") + sum_preceding([key, "slice"], order_column)
    ).drop("slice")

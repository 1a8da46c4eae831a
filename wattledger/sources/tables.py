"""Parquet tables that are partitioned by time and sorted for row-group skipping.

Concurrent writes to the same table are not supported.
"""

import datetime as dt
import json
import logging
import re
import secrets
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F

from wattledger.functions.clock import utc_date
from wattledger.operators.sequences import has_skewed_day
from wattledger.operators.versions import latest_version
from wattledger.schemas import Columns, to_ddl
from wattledger.session import broadcast_if_small, checkpoint_to_shared_dir
from wattledger.sources.files import Location, OwnedFolder

log = logging.getLogger(__name__)

# A UTC date, or a (date, bucket) pair.
Partition = dt.date | tuple[dt.date, int]
# None selects the whole table.
Partitions = Sequence[Partition] | None

EPOCH = dt.date(1970, 1, 1)

# Parquet pages have their own checksums, so skip the .crc sidecar files on the local file system.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Use the Parquet-specific option, since text formats share the writer and do not support this codec.
PARQUET_CODEC = {"parquet.compression": "zstd"}

# Matches data files, partition directories, commit markers and staging directories.
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*\.parquet|\w+=.*|_SUCCESS|_temporary|__magic.*|\.spark-staging-.*"
)


def create_isolated_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Create a writer with its own staging directory.

    Writes to the same path share one by default, so a later job would commit a killed job's completed tasks.
    """
    attempt_options = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
    }
    return df.write.mode(mode).options(
        **PARQUET_CODEC, **NO_CHECKSUM_FILES, **attempt_options
    )


def _validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, so a mistyped path cannot wipe unrelated files."""
    unexpected = [
        name
        for name in Location(spark, path).matching()
        if not SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, so it is no table and is not replaced"
        )


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and read it back."""
    _validate_overwrite_path(df.sparkSession, path)
    rebalanced_df = df.hint("rebalance", *partition_by)
    create_isolated_writer(rebalanced_df, "overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


class ChangeSet(NamedTuple):
    """Rows for the affected keys before and after an update, plus each added or removed row, including duplicates."""

    before: DataFrame
    after: DataFrame
    changes: DataFrame


@dataclass(frozen=True)
class Partitioning:
    """Daily partitioning, where partition column ``name`` holds the UTC date of the timestamp ``column``.

    If ``buckets`` is set, each day is hash-partitioned by country into that many subdirectories.
    """

    name: str
    column: str
    buckets: int | None = None

    @property
    def folders(self) -> Columns:
        # The column name includes the bucket count to prevent updating a table with a different count.
        return {
            self.name: "date",
            **({f"bucket_of_{self.buckets}": "int"} if self.buckets else {}),
        }

    def values(self) -> list[Column]:
        exprs = (utc_date(self.column), F.pmod(F.hash("country"), F.lit(self.buckets)))
        return [expr.alias(name) for name, expr in zip(self.folders, exprs)]

    def folder(self, partition: Partition) -> str:
        return "/".join(
            map(
                "{}={}".format, self.folders, partition if self.buckets else [partition]
            )
        )

    def partition(self, partition_path: str) -> Partition:
        day, *bucket = (
            segment.partition("=")[2] for segment in partition_path.split("/")
        )
        return (
            (dt.date.fromisoformat(day), int(*bucket))
            if bucket
            else dt.date.fromisoformat(day)
        )

    def listed_in(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``. The result size is bounded by the date range."""
        rows = (
            df.selectExpr(*(f"{dtype}({name})" for name, dtype in self.folders.items()))
            .distinct()
            .collect()
        )
        return sorted(tuple(row) if self.buckets else row[0] for row in rows)

    def among(self, partitions: Sequence[Partition]) -> Column:
        """Build a filter for ``partitions``, encoded as integers to keep a long IN list cheap to plan."""
        day, bucket, *_ = *self.folders, 0
        num_buckets = self.buckets or 1
        pairs = (p if self.buckets else (p, 0) for p in partitions)
        ids = ", ".join(
            str((date - EPOCH).days * num_buckets + bucket_id)
            for date, bucket_id in pairs
        )
        return (
            F.expr(f"unix_date({day}) * {num_buckets} + {bucket} in ({ids})")
            if ids
            else F.lit(False)
        )


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema. Within each file, rows are sorted by ``cluster_by``."""

    spark: SparkSession
    path: str
    columns: Columns
    partitioning: Partitioning | None = None
    cluster_by: Sequence[str] = ()

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the given partitions, or return an empty DataFrame if the table does not exist yet."""
        df = self._scan_stored(partitions)
        for entry in self._unfinished_rewrites():
            journal_df = self._scan_journal(entry).filter(self._among(partitions))
            df = df.filter(~self._among(self._partitions_in(entry))).unionByName(
                journal_df
            )
        return df.selectExpr(*self.columns)

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the partitions that the rows of ``df`` belong to."""
        return self.partitioning and self.partitioning.listed_in(
            df.select(self.partitioning.values())
        )

    def append(self, df: DataFrame) -> None:
        self._prepare_partial_write()
        self._writer(self._arrange(df), "append").parquet(self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not already in the table."""
        self.append(df.join(self.read(), list(keys), "left_anti"))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. The table remains readable even if ``df`` is empty."""
        self.recover()
        self._overwrite_all(self._arrange(df))

    def rewrite(
        self, df: DataFrame, partitions: Partitions = None, is_partitioned: bool = False
    ) -> None:
        """Safely overwrite ``partitions`` with data derived from those same partitions.

        Spark deletes a partition before moving its replacement in, so a crash in between would lose
        data. To prevent this, ``df`` is first written to a write-ahead journal next to the table. Until
        the overwrite completes, ``read`` uses the journal, and the next write replays it if needed. The
        journal is already in table order, so publishing it needs no shuffle. Set ``is_partitioned`` if
        ``df`` is already distributed by partition, to skip the shuffle for the journal write as well.
        """
        self._prepare_partial_write()
        entry = OwnedFolder(self.spark, f"{self.path}.journal/{uuid.uuid4().hex}")
        create_isolated_writer(
            self._sort(df if is_partitioned else self._arrange(df)), "error"
        ).parquet(f"{entry.uri}/rows")
        partition_paths = partitions and [
            self.partitioning.folder(partition) for partition in partitions
        ]
        (entry / "partitions.json").write_text(json.dumps(partition_paths))
        (entry / "ready").write_text()
        self._publish(entry)
        entry.discard(first="ready")

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        report: bool = True,
    ) -> ChangeSet | None:
        """Replace the rows matching ``keys_df`` with the result of applying ``transform`` to them.

        The key must include the timestamp. Only partitions with removed rows are rewritten. Insert-only
        partitions are appended to, and unchanged ones are skipped. The diff is computed against the
        stored data, so retrying an interrupted update writes only the remaining changes.
        If ``report`` is false, return None and skip checkpointing the affected rows.
        """
        self._prepare_partial_write()
        existing_df = self.read(self.partitions_of(keys_df))
        updated_df = self._typed(
            transform(existing_df.join(keys_df, keys_df.columns, "left_semi"))
        )
        with self._set_aside(
            self._compare(existing_df, keys_df, updated_df)
        ) as diff_df:
            partitions_to_rewrite = self.partitioning.listed_in(
                diff_df.filter("change = 'removed'")
            )
            self._write_changes(
                diff_df.filter("change != 'removed'"),
                F.col("change") == "added",
                partitions_to_rewrite,
            )
            if not report:
                return None
            affected_df = checkpoint_to_shared_dir(
                diff_df.filter("change != 'untouched'").select("change", *self.columns)
            )
        before, after = (
            affected_df.filter(F.col("change") != excluded).drop("change")
            for excluded in ("added", "removed")
        )
        return ChangeSet(before, after, affected_df.filter("change != 'kept'"))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], report: bool = True
    ) -> ChangeSet | None:
        """Insert ``df``, replacing existing rows with the same keys. ``df`` is evaluated several times."""
        return self.update(df.select(*keys), lambda _: df, report)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge ``df`` into the table on ``keys`` and return the resulting rows for those keys.

        ``aggregate`` reduces the rows per key, first within the batch and then with the existing rows.
        If it is insensitive to duplicates, like ``max``, replaying a batch writes nothing.
        """
        incoming_df = checkpoint_to_shared_dir(aggregate(self._typed(df)))
        keys_df = broadcast_if_small(incoming_df.select(*keys))
        return self.update(
            keys_df, lambda existing_df: aggregate(existing_df.unionByName(incoming_df))
        ).after

    def merge_versions(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        report_by: Sequence[str] = (),
    ) -> DataFrame | None:
        """Merge ``df`` into the table in a single shuffle, keeping the latest row per key by ``order_by``.

        Using all columns as the key removes exact duplicates. Partitions are written as in
        ``update``. If ``report_by``, a subset of ``keys``, is given, return the merged rows that match
        a row of ``df`` on those columns.
        """
        self._prepare_partial_write()
        incoming_df = self._typed(df)
        group_keys = report_by or keys
        existing_df = self.read(self.partitions_of(incoming_df))
        if has_skewed_day(
            incoming_df, self._series(group_keys), self.partitioning.column
        ):
            incoming_df = latest_version(incoming_df, keys, order_by or keys)
        versions_df = self._line_up(existing_df, incoming_df, group_keys)
        if report_by:
            report_window = Window.partitionBy(*self._in_stored_order(report_by))
            versions_df = versions_df.withColumn(
                "is_touched", ~F.min("is_stored").over(report_window)
            )
        latest_df = latest_version(
            versions_df, self._in_stored_order(keys), [*order_by, "is_stored"]
        )

        with self._set_aside(latest_df) as staged_df:
            partition_cols = list(self._folders())
            existing_counts = self._conform(existing_df).groupBy(partition_cols).count()
            retained_counts = (
                staged_df.filter("is_stored").groupBy(partition_cols).count()
            )
            self._write_changes(
                staged_df,
                ~F.col("is_stored"),
                self.partitioning.listed_in(existing_counts.subtract(retained_counts)),
            )
            return (
                checkpoint_to_shared_dir(
                    staged_df.filter("is_touched").select(*self.columns)
                )
                if report_by
                else None
            )

    def recover(self) -> None:
        """Replay interrupted rewrites from the journal. Runs before every write."""
        for entry in self._unfinished_rewrites():
            self._publish(entry)
            (entry / "applied").write_text()
            log.warning(
                "completed the rewrite that an earlier run began; %s is no longer needed",
                entry.uri,
            )

    def _folders(self) -> Columns:
        return self.partitioning.folders if self.partitioning else {}

    def _stored_columns(self) -> Columns:
        return {**self.columns, **self._folders()}

    def _among(self, partitions: Partitions) -> Column:
        return (
            F.lit(True) if partitions is None else self.partitioning.among(partitions)
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(to_ddl(self._stored_columns()))

    def _scan_stored(self, partitions: Partitions) -> DataFrame:
        """Scan ``partitions``, listing files only for the requested days so the cost is independent of table size."""
        if partitions is None:
            return (
                self._reader().parquet(self.path) if self.exists() else self._no_rows()
            )
        day_dirs = {
            self.partitioning.folder(partition).split("/")[0]
            for partition in partitions
        }
        pattern = f"{{{','.join(day_dirs)}}}"
        if not day_dirs or not any(Location(self.spark, self.path).matching(pattern)):
            return self._no_rows()
        df = (
            self._reader()
            .option("basePath", self.path)
            .parquet(f"{self.path}/{pattern}")
        )
        return df.filter(self._among(partitions))

    def _scan_journal(self, entry: Location) -> DataFrame:
        return self._reader().parquet(f"{entry.uri}/rows")

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"cast(null as {dtype}) {name}"
            for name, dtype in self._stored_columns().items()
        )
        return self.spark.sql(f"select {', '.join(null_exprs)} limit 0")

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(f"cast({name} as {dtype}) {name}" for name, dtype in self.columns.items())
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return self._typed(df).select(
            "*", *(self.partitioning.values() if self.partitioning else ())
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Conform and rebalance ``df``, so small partitions get one file and large ones are split across tasks."""
        return self._conform(df).hint(
            "rebalance", *(self._folders() or self.cluster_by[:1])
        )

    def _series(self, keys: Sequence[str]) -> list[str]:
        """Return the key columns that can subdivide a partition without splitting a key or a time series."""
        return [
            name
            for name in self.cluster_by
            if name in keys and name != self.partitioning.column
        ]

    def _in_stored_order(self, keys: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*self._folders(), *self._series(keys), *keys]))

    def _line_up(
        self, existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Union both inputs with an ``is_stored`` flag and range-partition by the partition and series columns.

        Adjacent rows share most of their values, so co-locating them improves compression.
        Windows over ``_in_stored_order(keys)`` and the subsequent write need no further shuffle.
        """
        flagged_dfs = existing_df.withColumn(
            "is_stored", F.lit(True)
        ), incoming_df.withColumn("is_stored", F.lit(False))
        combined_df = DataFrame.unionByName(
            *flagged_dfs, allowMissingColumns=True
        ).select("*", *self.partitioning.values())
        return combined_df.repartitionByRange(*self._folders(), *self._series(keys))

    def _compare(
        self, existing_df: DataFrame, keys_df: DataFrame, updated_df: DataFrame
    ) -> DataFrame:
        """Diff existing and updated rows as multisets, setting ``change`` to untouched, kept, added or removed."""
        keys = keys_df.columns
        markers_df = keys_df.dropna().withColumn("is_mark", F.lit(True))
        combined_df = self._line_up(
            existing_df,
            updated_df.unionByName(markers_df, allowMissingColumns=True),
            keys,
        )

        value_cols = [name for name in self.columns if name not in keys]
        ordered_window = Window.partitionBy(*self._in_stored_order(keys)).orderBy(
            "is_mark", *value_cols
        )
        key_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        peer_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
        count_exprs = {
            "marks": F.count("is_mark").over(key_window),
            "old_copies": F.count_if("is_stored").over(peer_window),
            "new_copies": F.count_if(~F.col("is_stored")).over(peer_window),
            "copy_no": F.row_number().over(ordered_window)
            - F.rank().over(ordered_window),
        }
        change_expr = """case
            when marks = 0 then if(is_stored, 'untouched', 'added')
            when copy_no < least(old_copies, new_copies) then 'kept'
            when copy_no < old_copies then 'removed'
            else 'added' end as change"""
        return (
            combined_df.withColumns(count_exprs)
            .filter(
                "is_mark is null and (marks = 0 or copy_no < greatest(old_copies, new_copies))"
            )
            .selectExpr(change_expr, *self._stored_columns())
        )

    @contextmanager
    def _set_aside(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` as Parquet until the context exits. This uses far less space than a checkpoint."""
        staging_dir = OwnedFolder(self.spark, f"{self.path}.journal/{uuid.uuid4().hex}")
        try:
            create_isolated_writer(df, "error").parquet(f"{staging_dir.uri}/rows")
            yield self.spark.read.schema(df.schema).parquet(f"{staging_dir.uri}/rows")
        finally:
            staging_dir.discard(first="rows/_SUCCESS")

    def _write_changes(
        self,
        partitioned_df: DataFrame,
        is_added: Column,
        partitions_to_rewrite: Partitions,
    ) -> None:
        """Overwrite ``partitions_to_rewrite`` from ``partitioned_df`` and append new rows to the other partitions."""
        columns = list(self._stored_columns())
        if partitions_to_rewrite:
            self.rewrite(
                partitioned_df.filter(self._among(partitions_to_rewrite)).select(
                    columns
                ),
                partitions_to_rewrite,
                True,
            )
        added_df = partitioned_df.filter(
            is_added & ~self._among(partitions_to_rewrite)
        ).select(columns)
        if not added_df.isEmpty():
            self._writer(added_df, "append").parquet(self.path)

    def _sort(self, partitioned_df: DataFrame) -> DataFrame:
        sort_cols = [*self._folders(), *self.cluster_by]
        return (
            partitioned_df.sortWithinPartitions(sort_cols)
            if sort_cols
            else partitioned_df
        )

    def _writer(self, partitioned_df: DataFrame, mode: str) -> DataFrameWriter:
        return create_isolated_writer(self._sort(partitioned_df), mode).partitionBy(
            list(self._folders())
        )

    def _overwrite(self, partitioned_df: DataFrame, mode: str) -> None:
        self._writer(partitioned_df, "overwrite").option(
            "partitionOverwriteMode", mode
        ).parquet(self.path)

    def _overwrite_all(self, partitioned_df: DataFrame) -> None:
        _validate_overwrite_path(self.spark, self.path)
        self._overwrite(partitioned_df, "static")
        if self.partitioning and not any(
            Location(self.spark, self.path).matching("*=*")
        ):
            self._write_empty_partition(
                (EPOCH, 0) if self.partitioning.buckets else EPOCH
            )

    def _write_empty_partition(self, partition: Partition) -> None:
        path = f"{self.path}/{self.partitioning.folder(partition)}"
        create_isolated_writer(
            self._no_rows().select(*self.columns), "overwrite"
        ).parquet(path)

    def _publish(self, entry: Location) -> None:
        journal_df = self._scan_journal(entry)
        partitions = self._partitions_in(entry)
        if partitions is None:
            self._overwrite_all(journal_df)
            return
        self._overwrite(journal_df, "dynamic")
        # Dynamic overwrite skips partitions with no incoming rows, so clear their stale data explicitly.
        if skipped := sorted(
            set(partitions).difference(self.partitions_of(journal_df))
        ):
            for partition in self.partitions_of(self._scan_stored(skipped)):
                self._write_empty_partition(partition)

    def _prepare_partial_write(self) -> None:
        directory = Location(self.spark, self.path)
        for name in self._folders():
            first_child = next(iter(directory.matching("[^_.]*")), f"{name}=")
            if not first_child.startswith(f"{name}="):
                raise ValueError(f"{self.path} is not partitioned by {name}")
            directory /= first_child
        self.recover()

    def _unfinished_rewrites(self) -> list[Location]:
        journal = Location(self.spark, f"{self.path}.journal")
        markers = [
            marker.split("/") for marker in journal.matching("*/{ready,applied}")
        ]
        return [
            journal / entry for entry, _ in markers if [entry, "applied"] not in markers
        ]

    def _partitions_in(self, entry: Location) -> Partitions:
        partition_paths = json.loads((entry / "partitions.json").read_text())
        return partition_paths and [
            self.partitioning.partition(path) for path in partition_paths
        ]

"""Warehouse table definitions and their paths under the root directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattledger import schemas
from wattledger.session import get_scratch_dir
from wattledger.sources.tables import Partitioning, Partitions, Table

COUNTRY_BUCKETS = 4


class Warehouse:
    """All tables under ``root``, partitioned by UTC day.

    Reading-level tables receive frequent corrections, so each day is split by country into
    ``buckets`` hash buckets. This avoids rewriting every grid's data when one grid is corrected.
    ``archive`` is historical raw data stored externally. It is read in place and unioned with the
    raw table, so it does not need to be copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive: DataFrame | None = None,
        buckets: int = COUNTRY_BUCKETS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.archive = archive

        # Each raw row records its source payload, so an interrupted load can identify what it already wrote.
        self.raw = Table(
            spark,
            self.path("observations"),
            {**schemas.OBSERVATIONS, "payload_id": "bigint"},
            Partitioning("ts_date", "ts_utc"),
            ("country", "series_id", "source", "ts_utc"),
        )
        self.quarantine = Table(spark, self.path("quarantine"), schemas.QUARANTINE)
        self.schema_warnings = Table(
            spark, self.path("schema_warnings"), schemas.SCHEMA_WARNINGS
        )
        self.dropped_records = Table(
            spark, self.path("dropped_records"), schemas.DROPPED_RECORDS
        )
        self.claims = Table(spark, self.path("claims"), {"payload_id": "bigint"})
        self.ledger = Table(spark, self.path("ledger"), schemas.LEDGER)
        self.refreshed = Table(spark, self.path("refreshed"), {"payload_id": "bigint"})

        series_cols = ("country", "series_type")
        self.latest = self.bucketed_table(
            "latest_load", schemas.LATEST_LOAD, series_cols
        )
        self.hourly = self.table(
            "hourly_load", schemas.HOURLY_LOAD, "hour_utc", series_cols
        )
        self.accuracy = self.table(
            "forecast_accuracy", schemas.FORECAST_ACCURACY, "hour_utc"
        )
        self.revisions = self.table(
            "load_revisions", schemas.LOAD_REVISIONS, "ts_utc", series_cols
        )
        self.history = self.table(
            "version_history", schemas.VERSION_HISTORY, "ts_utc", series_cols
        )
        self.forecasts = self.table("forecasts", schemas.FORECASTS, "hour_utc")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        columns: schemas.Columns,
        ts_col: str,
        cluster_by: Sequence[str] = ("country",),
    ) -> Table:
        """Define a derived table partitioned by the UTC day of ``ts_col``."""
        return Table(
            self.spark,
            self.path(name),
            columns,
            Partitioning("utc_day", ts_col),
            (*cluster_by, ts_col),
        )

    def bucketed_table(
        self,
        name: str,
        columns: schemas.Columns,
        cluster_by: Sequence[str] = ("country",),
    ) -> Table:
        """Define a reading-level table partitioned by UTC day and country bucket."""
        partitioning = Partitioning("utc_day", "ts_utc", self.buckets)
        return Table(
            self.spark, self.path(name), columns, partitioning, (*cluster_by, "ts_utc")
        )

    def observations(self, days: Partitions = None) -> DataFrame:
        """Read observations for the given UTC days from the raw table and the archive."""
        raw_df = self.raw.read(days).drop("payload_id")
        if self.archive is None:
            return raw_df
        archive_df = self.archive
        partitioning = self.raw.partitioning
        if days is not None:
            if partitioning.name not in archive_df.columns:
                archive_df = archive_df.select("*", *partitioning.values())
            archive_df = archive_df.filter(partitioning.among(days))
        return archive_df.selectExpr(*schemas.OBSERVATIONS).unionByName(raw_df)


def create_scratch_warehouse(
    spark: SparkSession, name: str, archive: DataFrame | None = None
) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, get_scratch_dir(spark, name), archive)

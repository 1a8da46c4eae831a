"""Streaming sinks that monitor raw observations for late corrections, feed gaps and residual identity violations.

Like the load sinks, they store their state in tables and use idempotent, order-independent merges.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger import schemas
from wattledger.domain import (
    COUNTRY_HOUR_KEY,
    FEED_KEY,
    FRESHNESS_ERROR_HOURS,
    FRESHNESS_WARN_HOURS,
    IDENTITY_TOLERANCE_MW,
)
from wattledger.functions.clock import (
    MICROS_PER_HOUR,
    epoch_period,
    hours_between,
    timestamp_literal,
    add_hours,
)
from wattledger.functions.values import freshness_status
from wattledger.operators.components import (
    COMPONENTS,
    INSTANT,
    identity_violations,
    pivot_components,
)
from wattledger.operators.sequences import merge_spans
from wattledger.operators.versions import VALUE_ORDER, get_load_versions
from wattledger.session import run_concurrently
from wattledger.sources.tables import Table
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.load import (
    VERSION_COLUMNS,
    hours_of,
    read_hours,
    touched_days,
)

SETTLING_HOURS = 120

SETTLED_HOURS = {
    "country": "string",
    "hour_utc": "timestamp",
    "load_mw": "double",
    "readings_present": "bigint",
    "late_versions": "bigint",
}
ACTIVE_SPANS = {
    "country": "string",
    "source": "string",
    "first_fetch": "timestamp",
    "last_fetch": "timestamp",
}
FETCHED_INSTANT = {
    "country": "string",
    "ts_utc": "timestamp",
    "ingested_at": "timestamp",
}
RESIDUAL_ALERTS = {
    **FETCHED_INSTANT,
    "residual_mw": "double",
    "expected_residual_mw": "double",
    "discrepancy_mw": "double",
}


class SettledHoursMonitor:
    """Maintains hourly actuals as of the end of a settling period and routes later versions to ``late``.

    A watermark would silently drop these versions and would depend on arrival order. Here, lateness
    is determined by each row's own timestamps.
    """

    reads = VERSION_COLUMNS

    def __init__(self, warehouse: Warehouse, settling_hours: int = SETTLING_HOURS):
        self.spark = warehouse.spark
        self.settling_hours = settling_hours
        columns = schemas.select_columns(schemas.LATEST_LOAD, *INSTANT, *VALUE_ORDER)
        self.on_time = warehouse.bucketed_table("settled_readings", columns)
        self.late = warehouse.table("late_versions", columns, "ts_utc")
        self.hours = warehouse.table("settled_hours", SETTLED_HOURS, "hour_utc")

    def __call__(self, observations: DataFrame, batch_id: int) -> None:
        versions_df = get_load_versions(observations).filter("series_type = 'actual'")
        is_late = F.col("ingested_at") > add_hours("ts_utc", self.settling_hours)
        run_concurrently(
            self.spark,
            lambda: self.on_time.merge_versions(
                versions_df.filter(~is_late), INSTANT, VALUE_ORDER
            ),
            lambda: self.late.merge_versions(
                versions_df.filter(is_late), list(self.late.columns)
            ),
        )
        affected_days = touched_days(versions_df)
        late_df = read_hours(self.late, affected_days).selectExpr(
            *INSTANT, "hour_utc", "ingested_at as late_at"
        )
        hourly_df = (
            read_hours(self.on_time, affected_days)
            .unionByName(late_df.distinct(), allowMissingColumns=True)
            .groupBy(*COUNTRY_HOUR_KEY)
            .agg(
                F.avg("load_mw").alias("load_mw"),
                F.count("load_mw").alias("readings_present"),
                F.count("late_at").alias("late_versions"),
            )
        )
        self.hours.update(hours_of(affected_days), lambda _: hourly_df, report=False)

    def read(self) -> DataFrame:
        return self.hours.read()


class FeedGapMonitor:
    """Tracks the gaps between each feed's active spans, in which fetches are at most ``warn_hours`` apart.

    Spans can only grow or merge, so an out-of-order fetch can split or close a gap
    without the need to store individual fetches.
    """

    reads = (*FEED_KEY, "ingested_at")

    def __init__(
        self,
        warehouse: Warehouse,
        now: dt.datetime | None = None,
        warn_hours: int = FRESHNESS_WARN_HOURS,
        error_hours: int = FRESHNESS_ERROR_HOURS,
    ):
        self.now = now
        self.warn_hours = warn_hours
        self.error_hours = error_hours
        columns = {**ACTIVE_SPANS, "resumed_at": "timestamp"}
        self.spans = Table(
            warehouse.spark,
            warehouse.path("feed_silences"),
            columns,
            cluster_by=FEED_KEY,
        )

    def __call__(self, observations: DataFrame, batch_id: int) -> None:
        # A window of warn_hours is too short to contain a gap, so each window yields at most one span.
        spans_df = observations.groupBy(
            *FEED_KEY, epoch_period("ingested_at", self.warn_hours)
        ).agg(
            F.min("ingested_at").alias("first_fetch"),
            F.max("ingested_at").alias("last_fetch"),
            F.expr("timestamp(null) as resumed_at"),
        )
        all_spans_df = self.spans.read().unionByName(
            spans_df.select(*self.spans.columns)
        )
        self.spans.rewrite(self._join_spans(all_spans_df))

    def _join_spans(self, spans_df: DataFrame) -> DataFrame:
        merged_df = merge_spans(
            spans_df,
            FEED_KEY,
            "first_fetch",
            "last_fetch",
            self.warn_hours * MICROS_PER_HOUR,
        )
        feed_window = Window.partitionBy(*FEED_KEY).orderBy("first_fetch")
        return merged_df.withColumn(
            "resumed_at", F.lead("first_fetch").over(feed_window)
        )

    def read(self) -> DataFrame:
        """Return past and ongoing gaps. Ongoing gaps are measured at read time, so they grow without new batches."""
        current_ts = (
            F.current_timestamp() if self.now is None else timestamp_literal(self.now)
        )
        gap_hours = hours_between("last_fetch", F.coalesce("resumed_at", current_ts))
        return (
            self.spans.read()
            .filter(gap_hours > self.warn_hours)
            .select(
                *FEED_KEY,
                F.col("last_fetch").alias("silent_from"),
                "resumed_at",
                gap_hours.alias("silent_hours"),
                freshness_status(gap_hours, self.warn_hours, self.error_hours).alias(
                    "status"
                ),
            )
        )


class ResidualAlertMonitor:
    """Maintains an alert for each timestamp where values from a single fetch violate the residual identity.

    A fetch may span multiple micro-batches, so a later row can raise, update or clear an alert.
    """

    reads = (*FETCHED_INSTANT, "source", "series_id", "value")

    def __init__(self, warehouse: Warehouse, tolerance: float = IDENTITY_TOLERANCE_MW):
        self.tolerance = tolerance
        columns = {**FETCHED_INSTANT, **dict.fromkeys(COMPONENTS.values(), "double")}
        self.components = warehouse.bucketed_table("fetched_components", columns)
        self.alerts = warehouse.table("residual_alerts", RESIDUAL_ALERTS, "ts_utc")

    def __call__(self, observations: DataFrame, batch_id: int) -> None:
        keys = list(FETCHED_INSTANT)
        components_df = self.components.merge(
            pivot_components(observations, keys), keys, self._greatest
        )
        self.alerts.update(
            components_df.select(keys),
            lambda _: identity_violations(components_df, keys, self.tolerance),
        )

    @staticmethod
    def _greatest(components_df: DataFrame) -> DataFrame:
        return components_df.groupBy(*FETCHED_INSTANT).agg(
            *(F.max(c).alias(c) for c in COMPONENTS.values())
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

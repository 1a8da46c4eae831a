"""Streaming tests for out-of-order arrival and batch replay after a restart."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    utc_datetime,
    create_df,
    make_observation,
    collect_sorted_tuples,
)
from wattledger.plans.layers import REPORT_TIME
from wattledger.schemas import FEED_PAYLOADS, OBSERVATIONS
from wattledger.sources.tables import Table
from wattledger.streaming import monitors


def test_late_version_is_stored_separately_from_settled_hours(spark, warehouse):
    sink = monitors.SettledHoursMonitor(warehouse)
    sink(
        create_df(
            spark,
            [
                make_observation(),
                make_observation(value=7.0, ingested_at=utc_datetime("2025-02-01")),
            ],
        ),
        0,
    )
    assert collect_sorted_tuples(sink.read(), "load_mw", "late_versions") == [(100, 1)]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("late_versions")), "load_mw"
    ) == [(7,)]


def test_correction_clears_only_alert_in_partition(spark, warehouse):
    values = {
        "load": 100,
        "solar": 10,
        "wind_onshore": 20,
        "wind_offshore": 5,
        "residual_load": 60,
    }
    sink = monitors.ResidualAlertMonitor(warehouse)
    sink(
        create_df(
            spark,
            [
                make_observation(series_id=series_id, value=value)
                for series_id, value in values.items()
            ],
        ),
        0,
    )
    assert collect_sorted_tuples(sink.read(), "discrepancy_mw") == [(-5,)]
    sink(create_df(spark, [make_observation(series_id="residual_load", value=65)]), 1)
    assert sink.read().isEmpty()


def test_out_of_order_fetch_splits_feed_gap(spark, warehouse):
    def create_fetches_df(*hours):
        return create_df(
            spark,
            [
                make_observation(ingested_at=utc_datetime("2025-01-01", hours=hour))
                for hour in hours
            ],
        )

    sink = monitors.FeedGapMonitor(warehouse, now=utc_datetime("2025-01-01", hours=127))
    sink(create_fetches_df(0, 100), 0)
    assert collect_sorted_tuples(sink.read(), "silent_hours", "status") == [
        (27, "warn"),
        (100, "error"),
    ]
    sink(create_fetches_df(26, 52), 1)
    assert collect_sorted_tuples(sink.read(), "silent_hours", "status") == [
        (27, "warn"),
        (48, "warn"),
    ]

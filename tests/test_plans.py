"""Tests for the executed physical plans, whose structure determines how the queries scale."""

import re

import pytest
from wattledger.operators.payloads import deduplicate_payloads
from wattledger.plans import layers, quality, reports, revisions
from wattledger.session import broadcast_if_small
from wattledger.sources.datasets import read_input


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_accuracy_uses_two_shuffles_avoids_joins_and_prunes_text_columns(spark, sample):
    plan = get_executed_plan(layers.accuracy(spark, sample.folder))
    assert count_shuffles(plan) == 2
    assert not re.search("Join|source_url|ts_local|available_until", plan)


def test_lag_features_add_three_shuffles_and_reuse_exchange(spark, sample):
    wide_plan, features_plan = (
        get_executed_plan(layer(spark, sample.folder))
        for layer in (layers.wide, layers.features)
    )
    assert (
        count_shuffles(features_plan) == count_shuffles(wide_plan) + 3
        and "ReusedExchange" in features_plan
    )


def test_range_view_pushes_down_time_filters(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(reports.range_view(session, sample.folder))
    assert (
        "GreaterThanOrEqual(ts_utc," in plan and "GreaterThanOrEqual(hour_utc," in plan
    )


def test_revisions_use_one_shuffle(spark, sample):
    assert (
        count_shuffles(get_executed_plan(layers.revisions(spark, sample.folder))) == 1
    )


def test_unit_audit_reads_only_materialized_counts(spark, sample):
    assert "FileScan" not in get_executed_plan(quality.unit_audit(spark, sample.folder))


def test_table_is_broadcast_only_within_row_limit(spark):
    def get_initial_plan(max_rows):
        joined_df = spark.range(10**6).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "Broadcast" in get_initial_plan(10)
    assert "Broadcast" not in get_initial_plan(9)


def test_revisions_are_not_shuffled_by_country_alone(spark, sample):
    plan = get_executed_plan(revisions.day_finality(spark, sample.folder))
    assert not re.search(r"hashpartitioning\(country#\d+, \d", plan)


def test_only_redelivered_payloads_are_shuffled(spark, awkward):
    plan = get_executed_plan(
        deduplicate_payloads(read_input(spark, awkward.folder, "feed_payloads"))
    )
    above_exchange, below_exchange = plan.split("- Exchange ")
    assert re.search("BroadcastHashJoin .* LeftAnti", above_exchange) and re.search(
        "BroadcastHashJoin .* LeftSemi", below_exchange
    )

import math

import pytest

from tests.support import (
    assert_tables_equal,
    utc_datetime,
    create_df,
    make_observation,
    collect_sorted_tuples,
)
from wattledger.domain import READING_KEY
from wattledger.operators import versions
from wattledger.operators.sequences import add_balanced_blocks, has_skewed_key
from wattledger.plans import layers, revisions_sql, warehouse_sql

# Each case: (values in fetch order, expected latest load, expected revision sizes as (MW, fraction)).
REVISION_CASES = [
    ([100], 100, []),
    ([100, 100], 100, []),
    ([100, 100.0005], 100.0005, []),
    ([100, 110], 110, [(10, 0.1)]),
    ([100, 100, 110], 110, [(10, 0.1)]),
    ([None, 100], 100, [(None, None)]),
    ([100, None], None, [(None, None)]),
    ([100, math.nan], None, [(None, None)]),
    ([None, 0], 0, [(None, None)]),
    ([0, None], None, []),
    ([None, math.inf], None, []),
    ([0, 5], 5, [(5, None)]),
]


@pytest.fixture(scope="module")
def histories(spark):
    rows = [
        make_observation(
            country=f"{case_id:02}",
            value=value,
            ingested_at=utc_datetime("2025-01-07", days=fetch_index),
        )
        for case_id, (values, _, _) in enumerate(REVISION_CASES)
        for fetch_index, value in enumerate(values)
    ]
    return create_df(spark, rows[::-1] + rows)


def test_staged_load_keeps_latest_version_even_if_null(histories):
    expected = [
        (f"{case_id:02}", latest)
        for case_id, (_, latest, _) in enumerate(REVISION_CASES)
    ]
    assert (
        collect_sorted_tuples(
            versions.build_staged_load(histories), "country", "load_mw"
        )
        == expected
    )


def test_detects_revisions_from_value_changes(histories):
    expected = [
        (f"{case_id:02}", *size)
        for case_id, (_, _, sizes) in enumerate(REVISION_CASES)
        for size in sizes
    ]
    assert (
        collect_sorted_tuples(
            versions.load_revisions(histories), "country", "revision_mw", "revision_pct"
        )
        == expected
    )


def test_breaks_ties_by_highest_digest_then_highest_value(spark):
    rows = [
        make_observation(payload_sha256=None, value=9.0),
        make_observation(payload_sha256="a", value=8.0),
        make_observation(payload_sha256="b", value=None),
        make_observation(payload_sha256="b", value=1.0),
    ]
    assert collect_sorted_tuples(
        versions.build_staged_load(create_df(spark, rows)), "observation_key", "load_mw"
    ) == [("de|actual|202501060000", 1.0)]


def test_reverted_value_starts_new_validity_period(spark):
    fetch_times = [utc_datetime("2025-01-07", days=day) for day in range(5)]
    rows = [
        make_observation(value=value, ingested_at=ts)
        for value, ts in zip((1, 1, None, None, 1), fetch_times)
    ]
    history_df = versions.version_history(
        versions.get_load_versions(create_df(spark, rows))
    )
    assert collect_sorted_tuples(history_df.drop(*READING_KEY)) == [
        (1, 1.0, fetch_times[0], fetch_times[2], 2),
        (2, None, fetch_times[2], fetch_times[4], 2),
        (3, 1.0, fetch_times[4], None, 1),
    ]


def test_detects_skew_when_one_key_has_a_third_of_rows(spark):
    df = spark.range(90_000).selectExpr(
        "id as even", "if(id % 3 = 0, -1, id) as skewed"
    )
    assert has_skewed_key(df, ["skewed"], limit=10_000)
    assert not has_skewed_key(df, ["even"], limit=10_000)


def test_skew_handling_matches_reference_sql(spark, awkward):
    versions_df = layers.versions(spark, awkward.folder)
    assert_tables_equal(
        versions.find_revisions(versions_df, is_crowded=True),
        awkward.sql(warehouse_sql.LOAD_REVISIONS),
    )
    assert_tables_equal(
        versions.version_history(versions_df, is_crowded=True),
        awkward.sql(revisions_sql.VERSION_HISTORY),
    )


def test_subsecond_version_burst_is_split_into_blocks(spark):
    rows = [
        make_observation(
            value=n // 3, ingested_at=utc_datetime("2025-01-07", microseconds=n // 2)
        )
        for n in range(60_000)
    ]
    burst_df = versions.get_load_versions(create_df(spark, rows))
    block_sizes_df = (
        add_balanced_blocks(burst_df, versions.VALUE_ORDER).groupBy("block").count()
    )
    assert max(size for _, size in collect_sorted_tuples(block_sizes_df)) < 20_000
    for transform in (versions.find_revisions, versions.version_history):
        assert_tables_equal(
            transform(burst_df, is_crowded=True), transform(burst_df, is_crowded=False)
        )

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, preserves_extra_columns
from wattledger.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, size long, x double, y double, text string"


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(
            range(len(rows))
        ) and preserves_extra_columns(rows)
    return shards


def read_slots_by_file(folder) -> list[list[int]]:
    return [
        pq.read_table(file)["slot"].to_pylist()
        for file in sorted(folder.glob("*.parquet"))
    ]


def reference_kd_tree(rows: list[tuple], leaves: int) -> list[set]:
    """Return the document IDs in each k-d tree leaf, assuming the points span the unit square."""
    if leaves == 1:
        return [{row[0] for row in rows}]
    axis = max(
        (2, 3),
        key=lambda axis: max(row[axis] for row in rows)
        - min(row[axis] for row in rows),
    )
    rows, remaining, split = (
        sorted(rows, key=lambda row: row[axis]),
        sum(r[1] for r in rows) * (leaves // 2) // leaves,
        0,
    )
    while rows[split][1] <= 2 * remaining:
        remaining = remaining - rows[split][1]
        split = split + 1
    return reference_kd_tree(rows[:split], leaves // 2) + reference_kd_tree(
        rows[split:], leaves - leaves // 2
    )


def test_shards_match_reference_kd_tree_and_target_size(spark):
    rng = random.Random(0)
    xs, ys = (rng.sample(range(3001), 3001) for _ in "xy")
    rows = [
        (n, rng.randint(1, 200), x / 3000, (y / 3000) ** 0.5, None)
        for n, (x, y) in enumerate(zip(xs, ys))
    ]
    total = sum(row[1] for row in rows)
    shards = group_by_shard(
        assign_shards(
            create_df(spark, rows, SCHEMA),
            F.col("size"),
            ["x", "y"],
            math.ceil(total / 7),
        )
    )
    assert [
        {row.doc_id for row in shards[shard]} for shard in range(7)
    ] == reference_kd_tree(rows, 7)
    assert [sum(row.size for row in docs) for docs in shards.values()] == pytest.approx(
        [total / 7] * 7, abs=200
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    rows = [
        (n, 10, float(n % 7), 0.0, "hot" if n % 3 == 0 else f"text {n % 400}")
        for n in range(3000)
    ]
    shards = group_by_shard(
        assign_shards(
            create_df(spark, rows, SCHEMA),
            F.col("size"),
            ["x", "y"],
            shards=4,
            together="text",
        )
    )
    assert [len(docs) for docs in shards.values()] == pytest.approx([750] * 4, abs=5)
    assert (
        sum(len({row.text for row in docs} - {"hot"}) for docs in shards.values())
        == 400
    )


def test_large_group_at_widest_axis_median_stays_colocated_in_balanced_shards(spark):
    rows = [(n, 10, float(n), float(n * 7 % 100), str(n)) for n in range(100)]
    rows += [(n, 10, 50.0, 0.0, "copied") for n in range(100, 160)]
    shards = group_by_shard(
        assign_shards(
            create_df(spark, rows, SCHEMA),
            F.col("size"),
            ["x", "y"],
            shards=2,
            together="text",
        )
    )
    assert [
        (len(shards[n]), sum(row.text == "copied" for row in shards[n])) for n in (0, 1)
    ] == [(80, 60), (80, 0)]


def test_edge_case_rows_are_all_assigned_and_written_in_slot_order(spark, tmp_path):
    rows = [(None, None, None, None, None)] * 2 + [(1, 5, math.nan, math.inf, "")] * 3
    rows += [
        (2, 0, -1e308, 0.0, "a"),
        (3, 10**12, 1e308, 0.0, "b"),
        (3, -4, 0.0, 0.0, "c"),
    ]
    sharded_df = assign_shards(
        create_df(spark, rows, SCHEMA),
        F.col("size"),
        ["x", "y", "text"],
        shards=4,
        together="text",
    )
    shards = group_by_shard(sharded_df)
    assert sum(map(len, shards.values())) == len(rows) and set(shards) <= {0, 1, 2, 3}

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, docs in shards.items():
        assert sum(read_slots_by_file(tmp_path / f"shards/shard={shard}"), []) == list(
            range(len(docs))
        )


@pytest.mark.parametrize(("target_bytes", "expected"), [(10**6, 2), (1000, 3)])
def test_target_size_can_raise_shard_count_above_minimum(spark, target_bytes, expected):
    docs_df = create_df(
        spark, [(n, 10, float(n), 0.0, None) for n in range(300)], SCHEMA
    )
    assert (
        len(
            group_by_shard(
                assign_shards(docs_df, F.col("size"), ["x"], target_bytes, shards=2)
            )
        )
        == expected
    )


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    write_shards(
        spark.range(200_000).selectExpr("0 as shard", "id * 7 % 200000 as slot"),
        str(tmp_path / "shards"),
    )
    slots_by_file = read_slots_by_file(tmp_path / "shards/shard=0")
    assert len(slots_by_file) > 1 and sum(slots_by_file, []) == list(range(200_000))

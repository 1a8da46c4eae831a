import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_df, preserves_extra_columns
from tests.support import collect_sorted_tuples
from wattledger.llm import merkle

LINES = [f"paragraph {i}" for i in range(300)]


def reference_merkle_root(text: str) -> str:
    def hash_node(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in text.split("\n"):
        sections[-1] += (leaf := hash_node("paragraph", line))
        if leaf[0] in "01" or not line:
            sections.append("")
    return hash_node(
        "document",
        "".join(hash_node("section", section) for section in sections if section),
    )


def create_versions_df(spark, *pairs):
    rows = [
        (doc_id, *("\n".join(lines) for lines in pair))
        for doc_id, pair in enumerate(pairs)
    ]
    return create_df(spark, rows, "doc_id long, old string, new string")


def compare_trees(spark, compare_fn, *pairs) -> list:
    trees_df = create_versions_df(spark, *pairs).select(
        *(merkle.merkle_tree(version).alias(version) for version in ("old", "new"))
    )
    return [
        row[0]
        for row in trees_df.select(compare_fn(F.col("old"), F.col("new"))).collect()
    ]


def test_root_hashes_match_reference_without_python_udfs(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, "\n".join(map(str, range(50_000)))),
        (31, "\n"),
        (32, "one\n"),
    ]
    fingerprinted_df = merkle.fingerprint_documents(
        create_df(spark, rows).repartition(2)
    ).drop("tree")
    actual = fingerprinted_df.collect()
    assert all(
        row.fingerprint == reference_merkle_root(row.text or "") for row in actual
    ) and preserves_extra_columns(actual)
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert not re.search(
        "Python|Arrow", fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_similarity_is_one_only_for_identical_texts(spark):
    pairs = [("abc", "abc"), ("", ""), ("abc", "cba"), ("abc", "abx"), ("abc", "xyz")]
    assert compare_trees(spark, merkle.likeness, *pairs) == pytest.approx(
        [1, 1, 0.75, 0.5, 0]
    )


def test_inserted_paragraph_changes_only_its_own_section(spark):
    (changed,) = compare_trees(spark, merkle.changed_sections, (LINES, ["new", *LINES]))
    assert len(changed) <= 1


def test_tree_traversal_finds_first_difference(spark):
    positions = range(1, 300, 7)
    pairs = [
        (LINES, [*LINES[:position], "new", *LINES[position:]]) for position in positions
    ]
    pairs += [(LINES, LINES[:position]) for position in positions] + [
        (LINES[:position], LINES) for position in positions
    ]
    assert compare_trees(spark, merkle.first_difference, *pairs, (LINES, LINES)) == [
        *positions,
        *positions,
        *positions,
        None,
    ]


def test_diff_locates_added_and_removed_paragraphs(spark):
    revised = [*LINES[:10], "new", *LINES[10:200], "changed", *LINES[201:]]
    versions_df = create_versions_df(
        spark, (LINES, revised), (LINES, LINES), (LINES, LINES[::-1])
    )
    edge_case_df = create_df(
        spark,
        [(None, None, "text"), (9, None, "")],
        "doc_id long, old string, new string",
    )
    assert collect_sorted_tuples(
        merkle.diff_paragraphs(versions_df.union(edge_case_df), "old", "new")
    ) == [
        (None, "added", 0),
        (None, "removed", 0),
        (0, "added", 10),
        (0, "added", 201),
        (0, "removed", 200),
    ]
    assert merkle.diff_paragraphs(versions_df.limit(0), "old", "new").isEmpty()


def test_diff_locates_all_changes_in_long_heavily_edited_text(spark):
    old = [str(i) for i in range(60_000)]
    new = [f"{line}!" if i % 3 else line for i, line in enumerate(old)]
    diff_df = merkle.diff_paragraphs(
        create_versions_df(spark, (old, new)), "old", "new"
    )
    actual_df = diff_df.groupBy("change").agg(F.sort_array(F.collect_list("paragraph")))
    changed_positions = [i for i in range(len(old)) if i % 3]
    assert dict(actual_df.collect()) == {
        "added": changed_positions,
        "removed": changed_positions,
    }

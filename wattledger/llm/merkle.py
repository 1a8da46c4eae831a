"""Merkle trees over a text's paragraphs and sections, using only built-in DataFrame functions.

Each line is a paragraph. Sections use content-defined chunking: a section ends at a blank line or after
any paragraph whose hash starts with 0 or 1, so inserting a paragraph leaves other sections unchanged.
All hashes are SHA-256, with the input prefixed by its tree level so a leaf cannot collide with an internal node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import evaluate_once, null_to_empty


def merkle_tree(text: Column | str) -> Column:
    """Return a struct of the ``root`` hash and the ``sections``, each with ``hash``, ``first`` and ``paragraphs``.

    ``first`` is the zero-based index of the section's first paragraph, and ``paragraphs`` holds the paragraph hashes.
    Roots are equal if and only if the texts are. Null is treated as empty text, which has one empty paragraph.
    """

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _hash_children("document", sections["hash"]).alias("root"),
            sections.alias("sections"),
        )

    leaves = F.transform(
        _split_paragraphs(text), lambda paragraph: _hash("paragraph", paragraph)
    )
    return evaluate_once(evaluate_once(leaves, _build_sections), build_tree)


def likeness(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct paragraph and root hashes. Only equal texts score 1."""
    left, right = (
        F.array_distinct(F.array_append(_get_leaf_hashes(side), side["root"]))
        for side in (tree, other)
    )
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def changed_sections(tree: Column, other: Column) -> Column:
    """Return the section hashes that are in ``tree`` but not in ``other``."""
    return F.array_except(tree["sections"]["hash"], other["sections"]["hash"])


def first_difference(tree: Column, other: Column) -> Column:
    """Descend both trees and return the index of the first differing paragraph, or null if the texts are equal."""

    def find_first_mismatch(left: Column, right: Column) -> Column:
        return (
            F.array_position(
                F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
            ).cast("int")
            - 1
        )

    def find_paragraph_index(section_idx: Column) -> Column:
        left = F.get(tree["sections"], section_idx)
        right = F.get(other["sections"], section_idx)
        offset = F.zeroifnull(
            find_first_mismatch(left["paragraphs"], right["paragraphs"])
        )
        return F.coalesce(left["first"], right["first"]) + offset

    section_idx = find_first_mismatch(
        tree["sections"]["hash"], other["sections"]["hash"]
    )
    return F.when(
        tree["root"] != other["root"], evaluate_once(section_idx, find_paragraph_index)
    )


def fingerprint_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add each row's ``merkle_tree`` as ``tree``, and its root hash as ``fingerprint``."""
    return docs.withColumn("tree", merkle_tree(text_column)).withColumn(
        "fingerprint", F.col("tree.root")
    )


def diff_paragraphs(
    versions_df: DataFrame, old_column: str, new_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return the paragraphs present in only one of the two text columns. Moved paragraphs are not reported.

    Each output row has the input row's id, ``change`` (added or removed) and ``paragraph``, its index
    in the text that contains it. Rows are compared independently, so ids may repeat or be null.
    Subtrees with equal root or section hashes are skipped.
    """

    def diff_trees(tree: Column, other: Column, change_type: str) -> Column:
        def get_section_edits(section: Column, unmatched_leaves: Column) -> Column:
            def build_edit(leaf: Column, offset: Column) -> Column:
                edit = F.struct(
                    F.lit(change_type).alias("change"),
                    (section["first"] + offset).alias("paragraph"),
                )
                return F.when(_sorted_array_contains(unmatched_leaves, leaf), edit)

            return F.array_compact(F.transform(section["paragraphs"], build_edit))

        def find_edits(unmatched: Column) -> Column:
            sections = F.filter(
                tree["sections"],
                lambda section: _sorted_array_contains(unmatched[0], section["hash"]),
            )
            return F.flatten(
                F.transform(
                    sections, lambda section: get_section_edits(section, unmatched[1])
                )
            )

        unmatched_hashes = (
            changed_sections(tree, other),
            F.array_except(_get_leaf_hashes(tree), _get_leaf_hashes(other)),
        )
        return evaluate_once(F.array(*map(F.sort_array, unmatched_hashes)), find_edits)

    trees_df = versions_df.select(
        F.col(id_column).alias("id"),
        merkle_tree(old_column).alias("old"),
        merkle_tree(new_column).alias("new"),
    )
    old_tree, new_tree = F.col("old"), F.col("new")
    edits = F.concat(
        diff_trees(old_tree, new_tree, "removed"),
        diff_trees(new_tree, old_tree, "added"),
    )
    return trees_df.select(
        F.col("id").alias(id_column),
        F.inline(F.when(old_tree["root"] != new_tree["root"], edits)),
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains ``value``. Binary search avoids quadratic time when many lines change."""

    def advance(idx: Column, step: Column) -> Column:
        return F.when(F.get(sorted_array, idx + step) <= value, idx + step).otherwise(
            idx
        )

    steps = F.lit([1 << bit for bit in reversed(range(31))])
    return F.get(sorted_array, F.aggregate(steps, F.lit(0), advance)).eqNullSafe(value)


def _split_paragraphs(text: Column | str) -> Column:
    return F.split(null_to_empty(text), "\n")


def _hash(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _hash_children(level: str, children: Column) -> Column:
    return _hash(level, F.array_join(children, ""))


def _get_leaf_hashes(tree: Column) -> Column:
    return F.flatten(tree["sections"]["paragraphs"])


def _build_sections(leaves: Column) -> Column:
    blank_hash = _hash("paragraph", F.lit(""))

    def get_section_end(leaf: Column, idx: Column) -> Column:
        return F.when(
            (leaf < "2") | (leaf == blank_hash) | (idx == F.size(leaves) - 1), idx + 1
        )

    def split_into_sections(ends: Column) -> Column:
        def build_section(end: Column, section_idx: Column) -> Column:
            start = F.zeroifnull(F.get(ends, section_idx - 1))
            section_leaves = F.slice(leaves, start + 1, end - start)
            return F.struct(
                _hash_children("section", section_leaves).alias("hash"),
                start.alias("first"),
                section_leaves.alias("paragraphs"),
            )

        return F.transform(ends, build_section)

    return evaluate_once(
        F.array_compact(F.transform(leaves, get_section_end)), split_into_sections
    )

"""Near-duplicate detection using similarity sketches, LSH banding and verification on the full shingle sets.

Rows with identical shingle sets collapse into one *node*, and nodes that match on a band share a
*bucket*. Buckets are never expanded into candidate pairs. Instead, nodes are partitioned into
*blocks* of bounded size. Each task verifies one *tile* (a pair of blocks) at a time and returns
only a spanning forest of the matches.

The first pass compares the blocks of a neighbourhood along the edges of a tree, at linear cost.
The second pass takes the buckets that still span multiple components and compares all their
cross-component pairs. The result is equivalent to verifying every pair in every bucket.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.components import connected_components
from wattledger.llm.frames import (
    add_group_aggregates,
    prepare_skew_join,
    unique_column_name,
)
from wattledger.llm.sketches import (
    compute_band_keys,
    compute_sketches,
    intersection_sizes,
    build_shingle_sets,
)
from wattledger.llm.words import make_text_udf
from wattledger.session import checkpoint_to_shared_dir

SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and block size settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their word shingles is at least ``threshold``. The
    number of bands, each of ``band_width`` bins, is chosen to keep the false negative rate below
    ``miss_rate`` at the threshold; the rate drops steeply above it. A block holds about
    ``block_nodes`` texts or ``block_shingles`` shingles, whichever is reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 7
    miss_rate: float = 1e-5
    block_nodes: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and shingle_words be positive"
            )

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_width
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))
            if band_miss_rate
            else 1
        )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared as 64-bit
    hashes. A text shorter than the shingle size forms a single shingle; null or blank text matches
    nothing. Rows are matched on text alone, so ids may be duplicated or null. Nulls sort last, a
    hash of the text breaks ties for ``kept``, and duplicate rows get the same result.
    """
    texts = docs.select(
        _document_key(id_column, text_column).alias("identity"),
        F.col(text_column).alias("text"),
    )
    sketched = texts.select(
        "identity", _compute_sketch(F.col("text"), config).alias("sketch")
    )
    doc_sketches = checkpoint_to_shared_dir(
        sketched.select(
            "identity", "sketch.*", F.monotonically_increasing_id().alias("node")
        )
    )
    by_digest = doc_sketches.filter("n_shingles > 0").groupBy("digest")

    members = _find_candidate_buckets(
        by_digest.agg(F.min("node").alias("node"), F.first("buckets").alias("buckets"))
    )
    nodes = checkpoint_to_shared_dir(
        _assign_neighbourhood_groups(members).join(
            doc_sketches.select("node", "identity", "n_shingles"), "node"
        )
    )
    node_texts = _checkpoint_and_release(
        nodes.join(texts, "identity").select("node", "text").dropDuplicates(["node"])
    )
    roots = _verify_buckets(members, nodes.drop("identity"), node_texts, config)

    distinct_sets = by_digest.agg(
        F.min("node").alias("node"), F.min("identity").alias("first")
    )
    distinct_sets = checkpoint_to_shared_dir(_add_component_roots(distinct_sets, roots))
    canonical_docs = add_group_aggregates(
        distinct_sets, "root", F.min("first").alias("keeper")
    ).select("digest", "keeper")
    canonical_key = F.coalesce("keeper", "identity")
    return doc_sketches.join(canonical_docs, "digest", "left").select(
        F.col("identity.id").alias(id_column),
        "n_shingles",
        canonical_key["id"].alias("component_id"),
        (canonical_key == F.col("identity")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one row per ``group_near_duplicates`` group, with all its columns, even if that row is duplicated."""
    key_column = unique_column_name(docs, "identity")
    keyed_docs = docs.withColumn(key_column, _document_key(id_column, text_column))
    canonical_docs = group_near_duplicates(
        keyed_docs, config, key_column, text_column
    ).filter("kept")
    return (
        keyed_docs.dropDuplicates([key_column])
        .join(canonical_docs, key_column, "left_semi")
        .drop(key_column)
    )


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that sorts by id, with nulls last."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def _checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint the small result of a large shuffle and eagerly delete the shuffle files to free disk space."""
    checkpointed = checkpoint_to_shared_dir(df)
    df.rdd.cleanShuffleDependencies()
    return checkpointed


def _compute_sketch(text: Column, config: SimilarityConfig) -> Column:
    def sketch_batch(texts: list[bytes]) -> list[tuple]:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        buckets = compute_band_keys(
            compute_sketches(shingle_sets, config.bands * config.band_width),
            config.bands,
        )
        return [
            (len(shingles), hashlib.sha256(shingles).digest()[:16], keys)
            for shingles, keys in zip(shingle_sets, buckets)
        ]

    return make_text_udf(sketch_batch, SKETCH_TYPE)(text)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``hub`` (the bucket's minimum node hash) for buckets with at least two nodes."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    with_bucket_stats = add_group_aggregates(
        members,
        "bucket",
        F.min(F.xxhash64("node")).alias("hub"),
        F.count("*").alias("size"),
    )
    return _checkpoint_and_release(with_bucket_stats.filter("size > 1").drop("size"))


def _assign_neighbourhood_groups(members: DataFrame) -> DataFrame:
    """Set each node's ``group`` to the minimum hub within two bucket hops, so that similar texts share blocks."""
    one_hop = add_group_aggregates(members, "node", F.min("hub").alias("near"))
    two_hop = add_group_aggregates(one_hop, "bucket", F.min("near").alias("far"))
    return two_hop.groupBy("node").agg(F.min("far").alias("group"))


def _verify_buckets(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidates and return the component ``root`` of every ``node`` connected to a lower-numbered one."""
    blocks = checkpoint_to_shared_dir(_assign_blocks(nodes, config))
    roots = connected_components(
        _verify_tiles(_build_tree_tiles(blocks), texts, config)
    )

    unresolved = checkpoint_to_shared_dir(
        _get_unresolved_members(
            members.drop("hub").join(_add_component_roots(blocks, roots), "node")
        )
    )
    if unresolved.count() == 0:
        return roots
    edges = _verify_tiles(
        _build_cross_component_tiles(unresolved, config), texts, config
    )
    return connected_components(roots.unionByName(edges))


def _add_component_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _count_required_blocks(config: SimilarityConfig) -> Column:
    """Return the fractional number of blocks the aggregated nodes fill. Summing integers keeps retries deterministic."""
    min_node_weight = math.ceil(config.block_shingles / config.block_nodes)
    return (
        F.sum(F.greatest("n_shingles", F.lit(min_node_weight))) / config.block_shingles
    )


def _assign_blocks(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash-partition each group, adding its block count (``blocks``) and each node's ``block`` index."""
    with_block_counts = add_group_aggregates(
        nodes, "group", F.ceil(_count_required_blocks(config)).alias("blocks")
    )
    return with_block_counts.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def _build_tree_tiles(blocks: DataFrame) -> DataFrame:
    """Pair each block with its parent in a binary tree over the blocks of its group."""
    assignments = blocks.withColumn(
        "host", F.explode(F.expr("array(block, 2 * block + 1, 2 * block + 2)"))
    )
    return assignments.filter("host < blocks").selectExpr(
        "xxhash64(group, host) as tile", "node", "node as root"
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components and were not verified within a single block."""
    block_key = F.xxhash64("group", "block")
    is_unresolved = (F.min("root") != F.max("root")) & (
        F.min(block_key) != F.max(block_key)
    )
    return add_group_aggregates(members, "bucket", is_unresolved.alias("open")).filter(
        "open"
    )


def _build_cross_component_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each node with the blocks of every group that has a node from another component in a shared bucket.

    A large component becomes its own group, so its nodes are not compared with each other again.
    """
    nodes = members.select("node", "root", "group", "n_shingles").distinct()
    flagged_nodes = add_group_aggregates(
        nodes, "root", (_count_required_blocks(config) >= 0.5).alias("large")
    )
    regrouped = flagged_nodes.withColumn("group", F.expr("if(large, -1 - root, group)"))
    blocks = checkpoint_to_shared_dir(_assign_blocks(regrouped, config))
    members = members.select("bucket", "node").join(blocks, "node")

    target_groups = members.groupBy(
        "bucket",
        F.col("group").alias("host_group"),
        F.col("blocks").alias("host_blocks"),
    ).agg(F.min("root").alias("least_root"), F.max("root").alias("greatest_root"))
    assignments = (
        members.join(prepare_skew_join(target_groups, "bucket"), "bucket")
        .filter("root != least_root or root != greatest_root")
        .select("node", "root", "group", "block", "host_group", "host_blocks")
        .distinct()
        .withColumn("host", F.explode(F.expr("sequence(0L, host_blocks - 1)")))
    )
    block_pair = F.array(F.xxhash64("group", "block"), F.xxhash64("host_group", "host"))
    return assignments.select(
        F.xxhash64(F.sort_array(block_pair)).alias("tile"), "node", "root"
    )


def _verify_tiles(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from each ``root`` in a tile to the minimum root it is connected to within that tile."""
    threshold = Fraction(config.threshold).limit_denominator()

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(
            tile["text"].cast(pa.large_binary()).to_pylist(), config.shingle_words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        roots, root_indices, counts = np.unique(
            tile["root"].to_numpy(), return_inverse=True, return_counts=True
        )
        probes = np.flatnonzero(root_indices != counts.argmax())
        overlaps = intersection_sizes(shingle_sets, probes)
        is_match = (
            overlaps * threshold.denominator
            >= (sizes[probes, None] + sizes - overlaps) * threshold.numerator
        )
        merged_roots = roots.copy()
        for match_mask in is_match:
            matched_roots = merged_roots[root_indices[match_mask]]
            if matched_roots.min() != matched_roots.max():
                merged_roots[np.isin(merged_roots, matched_roots)] = matched_roots.min()
        return pa.table({"node": roots, "root": merged_roots}).filter(
            merged_roots != roots
        )

    tile_texts = tiles.join(texts, "node").select("tile", "root", "text")
    return tile_texts.groupBy("tile").applyInArrow(
        find_spanning_edges, "node long, root long"
    )

"""Benchmark decontamination: detect exact and near-duplicate benchmark items in documents.

Every document shingle is looked up in an inverted index of item shingles. A passage can reach the
threshold only if its document contains that fraction of the item's shingle weight, so verifying all
such candidates gives no false negatives. The scan runs within each partition of documents.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wattledger.llm.frames import add_lookup_columns, filter_by_text
from wattledger.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    slice_by_weight,
    expand_run_lengths,
    hash_shingles,
    make_text_udf,
)
from wattledger.session import checkpoint_to_shared_dir

log = logging.getLogger(__name__)

WEIGHT_BITS = 18
MAX_WEIGHT = 8
FILTER_BITS = 21
WINDOW_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 18

# Latin-1, general, CJK and full-width punctuation and spaces.
UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
# Characters from scripts written without spaces. Each counts as UNSPACED_LETTERS letters.
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
UNSPACED_LETTERS = 3
LETTER_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    A passage is a leak if the weighted Jaccard similarity between its ``shingle_words``-word shingles
    and an item's is at least ``threshold``. In scripts without spaces, each character is treated as a
    word. Items with fewer than ``min_item_words`` words require an exact match.

    Items with fewer than ``min_item_words`` tokens (delimited by spaces or punctuation) and fewer than
    ``min_item_letters`` letters are skipped because they can match by chance. An unspaced character
    counts as three letters. A benchmark larger than ``index_bytes`` is split into shards that are
    scanned in one pass each, which does not affect the result.
    """

    shingle_words: int = 3
    threshold: float = 0.5
    min_item_words: int = 5
    min_item_letters: int = 30
    index_bytes: int = 1 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``leaks`` and ``contaminated`` columns, given a ``benchmark`` with ``item_id`` and ``text``.

    ``leaks`` lists the best match for each detected item: ``item_id``, ``first_word``, ``n_words`` and
    ``similarity``. Case, punctuation and spacing are ignored. Words are weighted by their IDF across
    items. Null and empty texts never match. Items are deduplicated by text, keeping the smallest id.
    The number of items skipped for being too short is logged as a warning.
    """
    items_df = (
        benchmark.where("text is not null")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    items_df = items_df.withColumn("text", F.make_valid_utf8("text"))
    is_long_enough = make_text_udf(
        lambda texts: _meets_min_length(texts, config), pa.bool_()
    )("text")
    sizes_df = items_df.select(
        F.octet_length("text").alias("size"), is_long_enough.alias("is_evidence")
    )
    num_items, total_bytes, num_skipped = sizes_df.agg(
        F.count("*"), F.sum("size"), F.count_if(~F.col("is_evidence"))
    ).first()
    if num_skipped:
        log.warning(
            "%d of %d distinct benchmark items are too short to be evidence and are left out",
            num_skipped,
            num_items,
        )
    weights = _compute_idf_weights(items_df, num_items)
    id_type = to_arrow_type(items_df.schema["item_id"].dataType)
    leak_type = pa.struct(
        {
            "item_id": id_type,
            "first_word": pa.int64(),
            "n_words": pa.int64(),
            "similarity": pa.float64(),
        }
    )
    num_shards = max(1, math.ceil((total_bytes or 0) / config.index_bytes))

    def scan_shard(shard: int) -> Column:
        rows = items_df.where(F.pmod(F.xxhash64("text"), num_shards) == shard).collect()
        scanner = _LeakScanner(
            [row.item_id for row in rows],
            [row.text.encode() for row in rows],
            weights,
            config,
        )
        return make_text_udf(scanner.scan, pa.list_(leak_type))(
            F.make_valid_utf8(text_column)
        )

    result_df = docs.withColumn("leaks", scan_shard(0))
    # Checkpoint only the matches of the remaining shards, so two shards are never in memory at once.
    digest = F.md5(text_column)
    if match_dfs := [
        checkpoint_to_shared_dir(docs.select(digest, F.explode(scan_shard(shard))))
        for shard in range(1, num_shards)
    ]:
        leaks_df = (
            reduce(DataFrame.union, match_dfs).toDF("digest", "leak").groupBy("digest")
        )
        leaks_df = leaks_df.agg(F.collect_set("leak").alias("leaks"))
        result_df = add_lookup_columns(
            result_df,
            digest,
            leaks_df,
            lambda match: {
                "leaks": F.concat("leaks", F.nvl(match["leaks"], F.array()))
            },
        )
    return result_df.withColumn("leaks", F.sort_array("leaks")).withColumn(
        "contaminated", F.size("leaks") > 0
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving the input columns."""
    return filter_by_text(
        docs,
        text_column,
        lambda df: find_leaks(df, benchmark, config).where("not contaminated"),
    )


def _normalize_texts(texts: Sequence[bytes]) -> pa.Array:
    casefolded = pa.array(
        [text.decode().casefold() for text in texts], pa.large_string()
    )
    return pc.replace_substring_regex(casefolded, UNICODE_PUNCTUATION_PATTERN, " ")


def _tokenize_words(texts: Sequence[bytes]) -> Words:
    spaced = pc.replace_substring_regex(
        _normalize_texts(texts), UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return Words.split(spaced.cast(pa.large_binary()).to_pylist(), NON_ALPHANUMERIC)


def _meets_min_length(texts: Sequence[bytes], config: LeakSearchConfig) -> np.ndarray:
    """Return a mask of the items with enough words or letters to make a chance match unlikely."""
    expanded = pc.replace_substring_regex(
        _normalize_texts(texts), UNSPACED_SCRIPT_PATTERN, "x" * UNSPACED_LETTERS
    )
    num_words, num_letters = (
        pc.count_substring_regex(expanded, pattern).to_numpy()
        for pattern in (f"{LETTER_PATTERN}+", LETTER_PATTERN)
    )
    return (num_words > 0) & (
        (num_words >= config.min_item_words) | (num_letters >= config.min_item_letters)
    )


def _weight_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - WEIGHT_BITS)).view(np.int64)


def _compute_idf_weights(items_df: DataFrame, num_items: int) -> np.ndarray:
    """Return a fixed-size table of inverse document frequency (IDF) weights, indexed by word hash bucket."""

    def get_distinct_buckets(texts: list[bytes]) -> list[np.ndarray]:
        words = _tokenize_words(texts)
        return [
            np.unique(buckets)
            for buckets in words.by_text(_weight_indices(words.hashes()))
        ]

    buckets_df = items_df.select(
        F.explode(
            make_text_udf(get_distinct_buckets, pa.list_(pa.int64()))("text")
        ).alias("slot")
    )
    bucket_counts = buckets_df.groupBy("slot").count().toArrow()
    doc_freqs = np.ones(1 << WEIGHT_BITS)
    doc_freqs[bucket_counts["slot"].to_numpy()] = bucket_counts["count"].to_numpy()
    return np.clip(np.log2(1 + num_items / doc_freqs), 1, MAX_WEIGHT).astype(np.int8)


def _filter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FILTER_BITS)).view(np.int64)


def _find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    is_repeat = values[order[1:]] == values[order[:-1]]
    previous = np.full(len(values), -1)
    previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


class _ShingleIndex:
    """Inverted index from ``width``-word shingles to items, built from each item's distinct shingles and weights."""

    def __init__(self, items: dict[int, tuple[np.ndarray, np.ndarray]], width: int):
        self.numbers = np.array(list(items))
        self.width = width
        hashes, weights = map(np.concatenate, zip(*items.values()))
        item_indices, _ = expand_run_lengths(
            np.array([len(shingles) for shingles, _ in items.values()])
        )
        order = np.argsort(hashes)
        self.owners = item_indices[order]
        self.weights = weights[order]
        self.totals = np.bincount(item_indices, weights)
        self.hashes, self.firsts, self.counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self.occupied = np.zeros(1 << FILTER_BITS, bool)
        self.occupied[_filter_indices(self.hashes)] = True

    def search(
        self, words: Words, hashes: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield (text, item) index pairs where the text contains at least ``threshold`` of the item's shingle weight."""
        text_ids, shingle_ids = self._known_shingles(words, hashes)
        for batch in slice_by_weight(
            np.bincount(text_ids, self.counts[shingle_ids]).astype(np.int64),
            PAIR_BATCH_SIZE,
        ):
            batch_slice = slice(*np.searchsorted(text_ids, [batch.start, batch.stop]))
            hit_indices, offsets = expand_run_lengths(
                self.counts[shingle_ids[batch_slice]]
            )
            postings = self.firsts[shingle_ids[batch_slice]][hit_indices] + offsets
            pair_keys, pair_indices = np.unique(
                text_ids[batch_slice][hit_indices] * len(self.numbers)
                + self.owners[postings],
                return_inverse=True,
            )
            pair_texts, pair_items = np.divmod(pair_keys, len(self.numbers))
            is_candidate = (
                np.bincount(pair_indices, self.weights[postings])
                / self.totals[pair_items]
                >= threshold
            )
            yield from zip(
                pair_texts[is_candidate], self.numbers[pair_items[is_candidate]]
            )

    def _known_shingles(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text, shingle) index pairs for indexed shingles, as two parallel arrays."""
        pair_keys = [np.zeros(0, np.int64)]
        for start in range(0, len(hashes) - self.width + 1, WINDOW_BATCH_SIZE):
            shingles = hash_shingles(
                hashes[start : start + WINDOW_BATCH_SIZE + self.width - 1], self.width
            )
            positions = np.flatnonzero(self.occupied.take(_filter_indices(shingles)))
            shingle_ids = np.searchsorted(self.hashes[:-1], shingles[positions])
            text_ids = words.text_of(start + positions)
            in_bounds = start + positions + self.width <= words.bounds[text_ids + 1]
            pair_keys.append(
                (text_ids * len(self.hashes) + shingle_ids)[
                    in_bounds & (self.hashes[shingle_ids] == shingles[positions])
                ]
            )
        return np.divmod(np.unique(np.concatenate(pair_keys)), len(self.hashes))


class _LeakScanner:
    """Scans texts against one benchmark shard. Indexes are built lazily in each task."""

    def __init__(
        self,
        ids: list,
        texts: list[bytes],
        weights: np.ndarray,
        config: LeakSearchConfig,
    ):
        self.ids = ids
        self.texts = texts
        self.weights = weights
        self.search = config

    @cached_property
    def items(self) -> list[np.ndarray]:
        words = _tokenize_words(self.texts)
        return words.by_text(words.hashes())

    @cached_property
    def indexes(self) -> list[_ShingleIndex]:
        items_by_width = defaultdict(dict)
        for item_idx in np.flatnonzero(_meets_min_length(self.texts, self.search)):
            item = self.items[item_idx]
            items_by_width[self._width(item)][item_idx] = self._distinct_shingles(item)
        return [_ShingleIndex(items, width) for width, items in items_by_width.items()]

    def scan(self, texts: list[bytes]) -> list[list[tuple]]:
        words = _tokenize_words(texts)
        hashes = words.hashes()
        leaks = [[] for _ in texts]
        for index in self.indexes:
            for text_idx, item_idx in index.search(
                words, hashes, self.search.threshold
            ):
                match = self._best_match(
                    self.items[item_idx],
                    hashes[slice(*words.bounds[text_idx : text_idx + 2])],
                )
                if match[-1] >= self.search.threshold:
                    leaks[text_idx].append((self.ids[item_idx], *match))
        return leaks

    def _width(self, item: np.ndarray) -> int:
        """Return the item's shingle width. A short item is a single shingle, so it only matches exactly."""
        return (
            len(item)
            if len(item) < self.search.min_item_words
            else min(self.search.shingle_words, len(item))
        )

    def _shingles(
        self, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes in order, and the sum of word weights for each shingle."""
        weights = np.convolve(
            self.weights[_weight_indices(hashes)], np.ones(width, np.int64), "valid"
        )
        return hash_shingles(hashes, width), weights

    def _distinct_shingles(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shingles, weights = self._shingles(item, self._width(item))
        distinct, first_indices = np.unique(shingles, return_index=True)
        return distinct, weights[first_indices]

    def _best_match(self, item: np.ndarray, text: np.ndarray) -> tuple[int, int, float]:
        """Return (word offset, length, similarity) for the passage of any length most similar to the item.

        A shared shingle never lowers the similarity and an unshared one never raises it, so only passages
        that start a run of shared shingles are scored. The result is optimal if the best passage meets the threshold.
        """
        exact_offset = text.tobytes().find(item.tobytes())
        if exact_offset >= 0 and exact_offset % item.itemsize == 0:
            return exact_offset // item.itemsize, len(item), 1.0

        item_shingles, item_weights = self._distinct_shingles(item)
        shingles, weights = self._shingles(text, self._width(item))
        is_shared = np.isin(shingles, item_shingles)
        previous = _find_previous_occurrences(shingles)
        item_total = item_weights.sum()
        best = (0.0, 0, 0)
        positions = np.zeros(0, np.int64)
        end = len(shingles)
        for start in np.flatnonzero(is_shared & ~np.append(False, is_shared[:-1]))[
            ::-1
        ]:
            # Track each shingle's first occurrence from start onward. Iterating in reverse avoids rescanning repetitive text.
            positions = np.append(np.arange(start, end), positions)
            positions = positions[previous[positions] < start]
            intersection = np.cumsum(weights[positions] * is_shared[positions])
            union = item_total + np.cumsum(weights[positions]) - intersection
            best_idx = np.argmax(intersection / union)
            best = min(
                best,
                (
                    -intersection[best_idx] / union[best_idx],
                    positions[best_idx] + self._width(item) - start,
                    start,
                ),
            )
            positions = positions[item_total / union >= self.search.threshold]
            end = start
        neg_similarity, length, start = best
        return start, length, -neg_similarity

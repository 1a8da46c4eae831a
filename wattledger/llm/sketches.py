"""Shingle sets, fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and exact intersection sizes."""

from collections.abc import Sequence

import numpy as np

from wattledger.llm.words import WHITESPACE, Words, splitmix64, hash_shingles

EMPTY_BIN = np.iinfo(np.uint64).max
VALUE_BITS = 40
COLUMN_BATCH_SIZE = 2048


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes."""
    words = Words.split(texts, WHITESPACE)
    return [
        _deduplicate_sorted(hash_shingles(hashes, width))
        for hashes in words.by_text(words.hashes())
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _flatten(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(elements) for elements in sets]
    )


def compute_sketches(sets: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Return one sketch row per set. Two sets match in a bin with probability equal to their Jaccard similarity.

    Each round hashes every element into a bin, which keeps the minimum value from the earliest round.
    Round ``num_bins + i`` assigns all elements to bin i, so even a single element fills the sketch. The
    fraction of matching bins satisfies the same Chernoff bounds as independent MinHashes, but a set of n
    elements needs only about n + num_bins * log(num_bins) hashes.
    """
    sketches = np.full((len(sets), num_bins), EMPTY_BIN, np.uint64)
    (elements, set_ids), next_round = _flatten(sets), 0
    while len(elements):
        # Extra rounds cannot change a full sketch, so it is safe to double the round count on each iteration.
        rounds = np.arange(
            next_round, min(max(2 * next_round, 1), 2 * num_bins), dtype=np.uint64
        )[:, None]
        hashes = splitmix64(elements ^ splitmix64(rounds))
        bins = np.where(
            rounds < num_bins,
            (hashes >> VALUE_BITS) * num_bins >> (64 - VALUE_BITS),
            rounds - num_bins,
        )
        values = (rounds << VALUE_BITS) | (hashes & (2**VALUE_BITS - 1))
        np.minimum.at(
            sketches.reshape(-1),
            (set_ids * num_bins + bins.view(np.int64)).ravel(),
            values.ravel(),
        )
        unfilled = (sketches == EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[unfilled]
        set_ids = set_ids[unfilled]
        next_round = next_round + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of adjacent bins to a signed 64-bit key."""
    salted = splitmix64(
        sketches ^ splitmix64(np.arange(sketches.shape[1], dtype=np.uint64))
    )
    return salted.reshape(len(sketches), num_bands, -1).sum(axis=2).view(np.int64)


def intersection_sizes(sets: Sequence[np.ndarray], query_ids: np.ndarray) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets at indices ``query_ids`` and all sets."""
    elements, set_ids = _flatten(sets)
    order = np.argsort(elements)
    counts = np.unique(elements[order], return_counts=True)[1]
    # Elements unique to one set cannot be shared, so omit them from the incidence matrix.
    rows = set_ids[order][np.repeat(counts > 1, counts)]
    shared_counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(shared_counts)), shared_counts)

    sizes = np.zeros((len(query_ids), len(sets)), np.int64)
    for start in range(0, len(shared_counts), COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(COLUMN_BATCH_SIZE, len(shared_counts) - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        sizes += (incidence[query_ids] @ incidence.T).astype(np.int64)
    sizes[np.arange(len(query_ids)), query_ids] = [
        len(sets[query_id]) for query_id in query_ids
    ]
    return sizes

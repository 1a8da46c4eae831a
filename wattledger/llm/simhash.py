"""SimHash fingerprints of sliding windows, and multi-index Hamming search (Norouzi et al., 2012)."""

from collections.abc import Collection

import numpy as np

from wattledger.llm.words import expand_run_lengths

NUM_BLOCKS = 4
BLOCK_VALUES = 1 << 16
# Sized so that one batch's vote matrix fits in the CPU cache.
FEATURE_BATCH_SIZE = 2048

# Lookup table from a byte to its per-bit votes: +1 if the bit is set, otherwise -1.
_BYTE_VOTES = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int16) * 2
    - 1
)


def cumulative_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the weighted votes for each of the 64 bits. Row i covers the first i features.

    The sums may overflow, but wraparound does not affect the difference between two rows.
    """
    votes = np.zeros((len(hashes) + 1, 64), np.int16)
    np.multiply(
        _BYTE_VOTES.take(hashes.view(np.uint8), axis=0).reshape(-1, 64),
        weights[:, None],
        out=votes[1:],
    )
    return np.cumsum(votes, axis=0, dtype=np.int16, out=votes)


def window_fingerprints(votes: np.ndarray, window_size: int) -> np.ndarray:
    """Fingerprint every window of ``window_size`` features, given their ``cumulative_votes``."""
    return np.packbits((votes[window_size:] - votes[:-window_size]).ravel() > 0).view(
        np.uint64
    )


def sliding_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Return sliding-window fingerprints keyed by window size. Votes are computed once and reused for all sizes."""
    batches_by_size = {size: [] for size in sizes}
    for start in range(0, len(hashes), FEATURE_BATCH_SIZE):
        batch = slice(start, start + FEATURE_BATCH_SIZE + max(sizes, default=0))
        votes = cumulative_votes(hashes[batch], weights[batch])
        for size in sizes:
            batches_by_size[size].append(
                window_fingerprints(votes[: FEATURE_BATCH_SIZE + size], size)
            )
    return {size: np.concatenate(batches) for size, batches in batches_by_size.items()}


def fingerprint(hashes: np.ndarray, weights: np.ndarray) -> np.uint64:
    return window_fingerprints(cumulative_votes(hashes, weights), len(hashes))[0]


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    A match differs from the query by at most ``radius // 4`` bits in at least one of the four blocks. Each
    block has a lookup table that indexes a fingerprint under every key within that distance of its block value.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        masks = values[np.bitwise_count(values) <= radius // NUM_BLOCKS]
        self.tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ masks).ravel()
            order = np.argsort(keys)
            keys = keys[order]
            # Entries with the same key form a contiguous bucket; has_next is false for its last entry.
            starts = np.searchsorted(keys, values).astype(np.int32)
            has_next = np.append(np.diff(keys) == 0, False)
            self.tables.append(
                (
                    np.isin(values, keys),
                    starts,
                    has_next,
                    (order // len(masks)).astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all matches. A pair appears once per matching block."""
        matches = [np.zeros((2, 0), int)]
        for block, (occupied, starts, has_next, entries) in zip(
            _split_into_blocks(queries), self.tables
        ):
            query_ids = np.flatnonzero(occupied.take(block))
            positions = starts.take(block[query_ids])
            while len(query_ids):
                entry_ids = entries.take(positions)
                is_match = (
                    np.bitwise_count(
                        queries.take(query_ids) ^ self.fingerprints.take(entry_ids)
                    )
                    <= self.radius
                )
                matches.append((query_ids[is_match], entry_ids[is_match]))
                remaining = np.flatnonzero(has_next.take(positions))
                query_ids = query_ids[remaining]
                positions = positions[remaining] + 1
        return tuple(np.concatenate(id_arrays) for id_arrays in zip(*matches))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T

"""Cutting batches of texts into words and hashed shingles inside a task."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

BATCH_BYTES = 1 << 20
# What a row counts for besides its text, so that a batch of tiny texts is bounded too.
ROW_BYTES = 1 << 10


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths laid end to end: each element's run, and its place in that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return (
        runs,
        np.arange(len(runs)) - (np.cumsum(counts, dtype=np.int64) - counts)[runs],
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit`` or hold one heavier entry alone."""
    totals = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(totals):
        stop = max(
            start + 1,
            int(
                np.searchsorted(totals, totals[start] - weights[start] + limit, "right")
            ),
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    compute: Callable[[list[bytes]], Sequence], result: pa.DataType
) -> Callable[[Column], Column]:
    """Make a column function of ``compute``, which gets about a megabyte of UTF-8 texts at a time.

    A null text is passed as an empty one.
    """

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        batches = slice_by_weight(
            pc.binary_length(texts).to_numpy() + ROW_BYTES, BATCH_BYTES
        )
        results = [
            pa.array(compute(texts[batch].to_pylist()), result) for batch in batches
        ]
        return pa.chunked_array(results, result).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(result))


@dataclass(frozen=True)
class Words:
    """The words of several texts, as byte ranges of ``data``. Text i has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], separators: bytes) -> "Words":
        """Lower-case A to Z and cut at the ``separators``, which include the line feed."""
        data = b"\n".join([b"", *texts, b"\n" * 7]).lower()
        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def text_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, words, "right") - 1

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Cut one value for each word into one array for each text."""
        return [values[first:end] for first, end in pairwise(self.bounds)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word, which are read eight at a time."""
        lengths = self.ends - self.starts
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        word, chunk = expand_run_lengths((lengths + 7) >> 3)
        unread = (lengths[word] - 8 * chunk).view(np.uint64)
        chunks = eights[self.starts[word] + 8 * chunk] << (
            64 - 8 * np.minimum(unread, 8)
        )
        hashes = np.zeros(len(lengths), np.uint64)
        np.add.at(hashes, word, splitmix64(chunks + splitmix64(unread)))
        return hashes

    def places_in(self, vocabulary: Sequence[bytes]) -> np.ndarray:
        """Each word's place in ``vocabulary``, or -1."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        places = pc.index_in(words_and_gaps, pa.array(vocabulary, pa.large_binary()))
        return places.fill_null(-1).to_numpy()[::2].astype(np.int64)


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words. Fewer words make one shingle, and no words make none."""
    width = min(width, len(word_hashes))
    count = len(word_hashes) - width + 1
    shingles = word_hashes[:count].copy()
    for offset in range(1, width):
        shingles *= np.uint64(0xD1342543DE82EF95)
        shingles += word_hashes[offset : offset + count]
    return shingles

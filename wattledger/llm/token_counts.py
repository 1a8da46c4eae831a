"""Count tokens per document using a SentencePiece ``.model`` or a tokenizers ``.json`` file."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattledger.llm.frames import null_to_empty
from wattledger.llm.words import slice_by_weight

# Whitespace and punctuation that can end a word, including in scripts written without spaces.
SEPARATORS = ' \t\r\n,.;:!?/|<+")]}。、，；！？'
ALPHANUMERIC_PATTERN = r"[^\W_]"
# Edge-case word endings: digits, non-Latin scripts, a letter that lowercases to two code points, and a rare letter.
PROBE_WORDS = (
    "One of the 12 cats in a hat né à Köln 3 4 日本 語 İ 𐌰 and it is so".split()
)
# Placeholder for the word before a split, so the tokenizer does not treat a later chunk as the start of a text.
CHUNK_PREFIX = "a"

MAX_VOCABULARY_BYTES = 256 << 20


class _TokenizerAdapter(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    spell_tokens: Callable[[], list[str]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 4096,
    text_column: str = "text",
    piece_chars: int = 4096,
    batch_bytes: int = 1 << 19,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns without a shuffle. Null text is treated as empty.

    Special tokens, truncation and padding are disabled. To bound memory use, long texts are split at
    the first safe boundary after every ``piece_chars`` characters, and chunks are encoded in batches of
    ``batch_bytes``. A safe boundary is between a word and a whitespace or punctuation character that
    no token merges with a word. Chunking and batching do not affect the counts, because a span
    with no safe boundary is never split.
    The tokenizer file is read on the driver and shipped to executors in the task closure.
    """
    path = Path(tokenizer_path)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    suffix = path.suffix
    model_bytes = path.read_bytes()
    boundary_pattern = _compile_boundary_pattern(
        _find_safe_separators(_load_tokenizer(suffix, model_bytes))
    )

    def count_batch_tokens(
        tokenizer: _TokenizerAdapter, texts: list[str]
    ) -> np.ndarray:
        chunks_by_text = [
            list(_split_into_chunks(text, piece_chars, boundary_pattern))
            for text in texts
        ]
        inputs = [
            CHUNK_PREFIX,
            *(chunk for chunks in chunks_by_text for chunk in chunks),
        ]
        batches = slice_by_weight(
            np.array([len(chunk.encode()) for chunk in inputs]), batch_bytes
        )
        prefix_length, *lengths = (
            len(tokens)
            for batch in batches
            for tokens in tokenizer.encode(inputs[batch])
        )
        chunk_counts = np.array([len(chunks) for chunks in chunks_by_text])
        return np.add.reduceat(
            lengths, np.cumsum(chunk_counts) - chunk_counts
        ) - prefix_length * (chunk_counts - 1)

    @F.arrow_udf("long")
    def token_count(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(suffix, model_bytes)
        for texts in text_batches:
            counts = np.zeros(len(texts), np.int64)
            for rows in slice_by_weight(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                counts[rows] = count_batch_tokens(tokenizer, texts[rows].to_pylist())
            yield pa.array(counts)

    text = null_to_empty(text_column)
    docs_with_counts = docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": token_count(F.make_valid_utf8(text)),
        }
    )
    return docs_with_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _load_tokenizer(suffix: str, model_bytes: bytes) -> _TokenizerAdapter:
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        return _TokenizerAdapter(
            lambda texts: processor.encode(texts, num_threads=1),
            lambda: [
                processor.id_to_piece(token).replace("▁", " ")
                for token in range(processor.vocab_size())
            ],
        )
    if suffix == ".json":
        tokenizer = Tokenizer.from_buffer(model_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return _TokenizerAdapter(
            lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            lambda: [
                tokenizer.decode([token], skip_special_tokens=False)
                for token in tokenizer.get_vocab().values()
            ],
        )
    raise ValueError(f"a tokenizer file ends in .model or .json, not {suffix!r}")


def _compile_boundary_pattern(separators: str) -> re.Pattern:
    return re.compile(
        f"(?<={ALPHANUMERIC_PATTERN})[{re.escape(separators)}]"
        if separators
        else "(?!)"
    )


def _split_into_chunks(
    text: str, piece_chars: int, boundary_pattern: re.Pattern
) -> Iterator[str]:
    """Yield chunks of ``text``, prepending ``CHUNK_PREFIX`` to all but the first."""
    start, prefix = 0, ""
    while match := boundary_pattern.search(text, start + max(1, piece_chars)):
        yield prefix + text[start : match.start()]
        start, prefix = match.start(), CHUNK_PREFIX
    yield prefix + text[start:]


def _find_safe_separators(tokenizer: _TokenizerAdapter) -> str:
    """Return the separators that never follow a letter or digit within a token and that pass a trial split.

    The vocabulary check rules out merges across a split, treating a partial character as a possible letter.
    The trial split catches normalisers and pre-tokenizers that depend on context across the boundary.
    """
    merge_pattern = re.compile(f"(?<={ALPHANUMERIC_PATTERN}|\ufffd).", re.DOTALL)
    unsafe_chars = {
        char
        for token in tokenizer.spell_tokens()
        for char in merge_pattern.findall(token)
    }

    def is_split_safe(separator: str) -> bool:
        probe = separator.join(PROBE_WORDS)
        prefix, expected, first, *rest = tokenizer.encode(
            [
                CHUNK_PREFIX,
                probe,
                *_split_into_chunks(probe, 1, _compile_boundary_pattern(separator)),
            ]
        )
        return expected == first + [
            token for tokens in rest for token in tokens[len(prefix) :]
        ]

    return "".join(
        separator
        for separator in SEPARATORS
        if separator not in unsafe_chars and is_split_safe(separator)
    )

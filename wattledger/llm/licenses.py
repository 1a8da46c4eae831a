"""Detect licence notices with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. A block matches a template if its containment of the template's tokens
meets the threshold. Tokens are ordered by ascending corpus frequency, and the join uses the prefix,
length and positional filters of PPJoin (Xiao et al., 2008), none of which causes false negatives.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import create_broadcast_df
from wattledger.llm.license_templates import LICENSE_PHRASE_LABELS, LICENSE_TEMPLATES
from wattledger.llm.words import NON_ALPHANUMERIC, Words, make_text_udf
from wattledger.session import checkpoint_to_shared_dir

# A line break ends a block only after a sentence or before a blank line, so wrapped sentences are not split.
BLOCK_END_PATTERN = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))")

PHRASE_MATCH_TYPE = pa.struct({"first_word": pa.int64(), "label": pa.string()})
BLOCK_TYPE = pa.struct(
    {"first_word": pa.int64(), "n_words": pa.int64(), "tokens": pa.list_(pa.int32())}
)
PARSED_DOCUMENT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": pa.list_(PHRASE_MATCH_TYPE),
        "blocks": pa.list_(BLOCK_TYPE),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASE_LABELS,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``phrases`` and ``notices``, with both arrays sorted by position.

    ``phrases`` holds the ``first_word`` and ``label`` of every exact phrase match. For every block
    that contains at least ``threshold`` of a template's tokens, ``notices`` holds the block's
    ``first_word`` and ``n_words``, the ``template`` index and ``label``, and the ``containment``.
    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0, with A-Z
    lowercased. Null text is treated as empty. Rows are scanned independently, so ids may repeat or be null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    vocabulary = _TemplateVocabulary([text for _, text in templates], phrases)
    parsed_doc = make_text_udf(vocabulary.outline, PARSED_DOCUMENT_TYPE)(
        F.col(text_column)
    )
    parsed_df = docs.select(F.col(id_column).alias("id"), parsed_doc.alias("outline"))
    parsed_df = checkpoint_to_shared_dir(
        parsed_df.select(
            F.monotonically_increasing_id().alias("row"), "id", "outline.*"
        )
    )

    matches_df = _containment_join(
        parsed_df.select("row", F.inline("blocks")), vocabulary.templates, threshold
    )
    label = F.lit([label for label, _ in templates]).cast("array<string>")[
        F.col("template")
    ]
    notice = F.struct(
        "first_word", "n_words", "template", label.alias("label"), "containment"
    )
    notices_df = matches_df.groupBy("row").agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )
    return parsed_df.join(notices_df, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def format_labels(*labels: Column) -> Column:
    """Merge the label arrays into a sorted, deduplicated, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(F.concat(*labels))), ",")


def _containment_join(
    blocks_df: DataFrame, templates: Sequence[Sequence[int]], threshold: float
) -> DataFrame:
    """Return one row per (block, template) pair whose token containment is at least ``threshold``."""
    token_counts = dict(
        blocks_df.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    vocabulary = sorted({token for tokens in templates for token in tokens})
    token_ranks = np.argsort(
        sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
    ).tolist()

    # Prefix filter: a matching block must contain at least one of the template's prefix tokens.
    prefixes = []
    for template_idx, tokens in enumerate(templates):
        ranks = sorted(token_ranks[token] for token in tokens)
        min_overlap = math.ceil(Fraction(threshold).limit_denominator() * len(ranks))
        prefixes += [
            (rank, template_idx, min_overlap, ranks)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    index_df = create_broadcast_df(
        blocks_df.sparkSession,
        prefixes,
        "rank int, template int, needed int, wanted array<int>",
    )

    rank_lookup = F.lit(token_ranks).cast("array<int>")
    eligible_df = blocks_df.filter(
        F.size("tokens")
        >= min((min_overlap for _, _, min_overlap, _ in prefixes), default=0)
    )
    ranked_df = eligible_df.withColumn(
        "ranks", F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    )
    probes_df = ranked_df.select("*", F.posexplode("ranks").alias("position", "rank"))
    # Length and positional filter: enough tokens must remain from this position to reach the minimum overlap.
    candidates_df = probes_df.join(index_df, "rank").filter(
        "size(ranks) - position >= needed"
    )
    overlap = F.array_intersect("ranks", "wanted")
    verified_df = candidates_df.filter(
        (F.size(overlap) >= F.col("needed")) & (F.array_min(overlap) == F.col("rank"))
    )
    return verified_df.withColumn("containment", F.size(overlap) / F.size("wanted"))


class _TemplateVocabulary:
    """Reduces texts to the tokens that appear in a template, since other tokens cannot affect containment."""

    def __init__(self, templates: Sequence[str], phrases: Mapping[str, str]):
        words = Words.split(
            [text.encode() for text in (*templates, *phrases)], NON_ALPHANUMERIC
        )
        self.vocabulary = sorted(
            {words.data[start:end] for start, end in zip(words.starts, words.ends)}
        )
        encoded_texts = words.by_text(words.places_in(self.vocabulary))
        bigrams = [
            np.unique(self._pairs(template))
            for template in encoded_texts[: len(templates)]
        ]
        if not all(map(len, [*encoded_texts, *bigrams])):
            raise ValueError("a phrase needs a word, and a template two")
        self.known_pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *bigrams]))
        self.templates = [
            np.searchsorted(self.known_pairs, template_bigrams).tolist()
            for template_bigrams in bigrams
        ]
        self.phrases = list(zip(encoded_texts[len(templates) :], phrases.values()))

    def outline(self, texts: list[bytes]) -> list[tuple]:
        """Return each text's word count, phrase matches, and blocks that contain a template token."""
        words = Words.split(texts, NON_ALPHANUMERIC)
        word_ids = words.places_in(self.vocabulary)
        return list(
            zip(
                np.diff(words.bounds),
                self._find_phrases(words, word_ids),
                self._find_blocks(words, word_ids),
            )
        )

    def _pairs(self, word_ids: np.ndarray) -> np.ndarray:
        return (word_ids[:-1] + 1) * (len(self.vocabulary) + 1) + word_ids[1:] + 1

    def _find_phrases(self, words: Words, word_ids: np.ndarray) -> list[list[tuple]]:
        matches_by_text = [[] for _ in words.bounds[1:]]
        for phrase, label in self.phrases:
            starts = np.flatnonzero(word_ids == phrase[0])
            starts = starts[
                starts + len(phrase) <= words.bounds[words.text_of(starts) + 1]
            ]
            for offset, word_id in enumerate(phrase):
                starts = starts[word_ids[starts + offset] == word_id]
            for start, text_idx in zip(starts, words.text_of(starts)):
                matches_by_text[text_idx].append(
                    (start - words.bounds[text_idx], label)
                )
        return [sorted(matches) for matches in matches_by_text]

    def _find_blocks(self, words: Words, word_ids: np.ndarray) -> list[list[tuple]]:
        breaks = [match.start() for match in BLOCK_END_PATTERN.finditer(words.data)]
        bounds = np.union1d(words.bounds, np.searchsorted(words.starts, breaks))
        bigrams = self._pairs(word_ids)
        hits = np.flatnonzero(np.isin(bigrams, self.known_pairs))
        hits = hits[~np.isin(hits + 1, bounds)]
        tokens_by_block = {}
        for block_idx, token in zip(
            np.searchsorted(bounds, hits, "right") - 1,
            self.known_pairs.searchsorted(bigrams[hits]),
        ):
            tokens_by_block.setdefault(block_idx, set()).add(token)

        blocks_by_text = [[] for _ in words.bounds[1:]]
        for (block_idx, tokens), text_idx in zip(
            tokens_by_block.items(), words.text_of(bounds[list(tokens_by_block)])
        ):
            blocks_by_text[text_idx].append(
                (
                    bounds[block_idx] - words.bounds[text_idx],
                    bounds[block_idx + 1] - bounds[block_idx],
                    sorted(tokens),
                )
            )
        return blocks_by_text

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from tests.llm.corpus import EDGE_CASE_ROWS, create_df, preserves_extra_columns
from tests.support import collect_sorted_tuples
from wattledger.llm import queries, token_counts
from wattledger.llm.token_counts import SEPARATORS, count_tokens, resolve_tokenizer_path

TOKENIZER_EDGE_CASES = [
    "a  b   c ",
    " a b",
    "a ▁b ▁ c",
    "<s> a </s> <|endoftext|> b it's 1 2",
    "a\n b\r\n c",
]
TOKENIZER_EDGE_CASES += ["x" * 9000, "語" * 5000]
FRAGMENTS = [
    *SEPARATORS,
    *"the a s 's I 7 ½ İ ß é \u0301 語 の 𐌰 🙂 ▁ _ <s> </s> <|endoftext|> http".split(),
]
TOKENIZER_EDGE_CASES += [
    "".join(random.Random(seed).choices(FRAGMENTS, k=60)) for seed in range(500)
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TOKENIZER_EDGE_CASES, 100)]


def make_reference_counter(path: str):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    path = resolve_tokenizer_path(name)
    count = make_reference_counter(path)
    rows = count_tokens(
        create_df(spark, ROWS).coalesce(2),
        path,
        limit=3,
        piece_chars=1,
        batch_bytes=500,
    ).collect()
    expected = [
        (len(text.encode()), n_tokens := count(text), n_tokens > 3)
        for text in (text or "" for _, text in ROWS)
    ]
    assert [(row.n_bytes, row.n_tokens, row.over_limit) for row in rows] == expected
    assert preserves_extra_columns(rows)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_long_texts_are_split_into_small_chunks_even_without_spaces(name):
    path = Path(resolve_tokenizer_path(name))
    separators = token_counts._find_safe_separators(
        token_counts._load_tokenizer(path.suffix, path.read_bytes())
    )
    for fragment in (
        "word ",
        "word  ",
        "word\n",
        "word\r\n",
        "12\t",
        "12,",
        "日本語です。",
    ):
        chunks = token_counts._split_into_chunks(
            fragment * 1000, 100, token_counts._compile_boundary_pattern(separators)
        )
        assert max(map(len, chunks)) < 110, fragment


def test_text_is_not_split_or_truncated_when_tokens_span_words(spark, tmp_path):
    # Synthetic vocabulary in which "e o" is a single token.
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["?", "e", " ", "o", "e ", "e o"])
    }
    tokenizer = Tokenizer(
        models.BPE(vocabulary, [("e", " "), ("e ", "o")], unk_token="?")
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(path := str(tmp_path / "spanning.json"))
    assert (
        count_tokens(create_df(spark, [(1, "e oe oe o")]), path, piece_chars=1)
        .first()
        .n_tokens
        == 3
    )


def test_rare_token_spanning_a_space_disables_splitting_on_spaces(spark, tmp_path):
    # Synthetic vocabulary whose only merge would not be triggered by any probe text.
    vocabulary = {
        token: token_id for token_id, token in enumerate(["?", "q", " ", "q "])
    }
    Tokenizer(models.BPE(vocabulary, [("q", " ")], unk_token="?")).save(
        path := str(tmp_path / "rare.json")
    )
    assert (
        count_tokens(create_df(spark, [(1, "q q q ")]), path, piece_chars=1)
        .first()
        .n_tokens
        == 3
    )


def test_sample_corpus_counts_match_reference_tokenizer(spark, sample):
    count = make_reference_counter(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    docs = pq.read_table(f"{sample.folder}/documents.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            n_tokens := count(doc["text"]),
            n_tokens > 4096,
        )
        for doc in docs
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, sample.folder)) == sorted(
        expected
    )

"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    create_df,
    preserves_extra_columns,
    prose,
)
from tests.support import collect_sorted_tuples
from wattledger.llm import decontamination, queries
from wattledger.llm.decontamination import (
    WINDOW_BATCH_SIZE,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from wattledger.llm.simhash import HammingIndex, cumulative_votes, window_fingerprints

BENCHMARK_ITEMS = {
    item_id: prose(1000 + item_id, num_words)
    for item_id, num_words in enumerate((8, 14, 23, 37, 40, 61, 300))
}


@pytest.fixture(scope="module")
def benchmark(spark):
    edge_case_items = [
        (50, None),
        (51, ""),
        (52, "the of"),
        (53, BENCHMARK_ITEMS[1]),
        (None, prose(2000, 30)),
    ]
    return create_df(
        spark, [*BENCHMARK_ITEMS.items(), *edge_case_items], "item_id long, text string"
    )


def collect_leaks(docs, benchmark, **settings) -> dict:
    rows = find_leaks(docs, benchmark, LeakSearchConfig(**settings)).collect()
    return {
        row.doc_id: [tuple(leak) for leak in row.leaks]
        for row in rows
        if row.contaminated
    }


def make_brute_force_scorer(benchmark):
    """Return a function that scores an item's similarity to every passage of a text, keyed by word offset and length."""
    items_df = benchmark.select("text").dropna().distinct()
    idf_weights = decontamination._compute_idf_weights(items_df, items_df.count())

    def build_weighted_shingles(text: str) -> list[tuple]:
        hashes = decontamination._tokenize_words([text.encode()]).hashes()
        word_hashes = hashes.tolist()
        weights = idf_weights[decontamination._weight_indices(hashes)].tolist()
        return [
            (tuple(word_hashes[n : n + 3]), sum(weights[n : n + 3]))
            for n in range(len(word_hashes) - 2)
        ]

    def score_passages(item_text: str, text: str) -> dict:
        item_shingles = dict(build_weighted_shingles(item_text))
        doc_shingles = build_weighted_shingles(text)
        scores = {}
        for start in range(len(doc_shingles)):
            seen = set()
            intersection = 0
            union = sum(item_shingles.values())
            for length, (shingle, weight) in enumerate(doc_shingles[start:], 3):
                if shingle not in seen:
                    seen.add(shingle)
                    intersection, union = (
                        (intersection + weight, union)
                        if shingle in item_shingles
                        else (intersection, union + weight)
                    )
                scores[start, length] = intersection / union
        return scores

    return score_passages


def test_window_fingerprints_match_weighted_bit_majority():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 40, dtype=np.uint64)
    weights = rng.integers(1, 9, 40, dtype=np.int16)

    def reference_simhash(start: int) -> int:
        window = list(
            zip(hashes[start : start + 9].tolist(), weights[start : start + 9].tolist())
        )
        return sum(
            1 << bit
            for bit in range(64)
            if sum(w if h >> bit & 1 else -w for h, w in window) > 0
        )

    assert window_fingerprints(cumulative_votes(hashes, weights), 9).tolist() == list(
        map(reference_simhash, range(32))
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 200, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, count % 14, replace=False))
        for count in range(4000)
    ]
    query_hashes = np.tile(indexed_hashes, 20) ^ np.array(flip_masks, np.uint64)
    expected = set(
        zip(
            *np.nonzero(
                np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
            )
        )
    )
    assert (
        set(zip(*HammingIndex(indexed_hashes, radius).search(query_hashes)))
        == expected
        != set()
    )


def test_finds_every_item_at_correct_offset_even_in_long_texts(spark, benchmark):
    offsets = (0, 7, WINDOW_BATCH_SIZE - 3)
    cases = [
        (offset, item_id, suffix_length)
        for offset in offsets
        for item_id in BENCHMARK_ITEMS
        for suffix_length in (0, 50)
    ]
    docs = create_df(
        spark,
        [
            (n, f"{prose(n, a)} {BENCHMARK_ITEMS[item_id]} {prose(n, b)}")
            for n, (a, item_id, b) in enumerate(cases)
        ],
    )
    expected = {
        n: [(item_id, offset, len(BENCHMARK_ITEMS[item_id].split()), 1.0)]
        for n, (offset, item_id, _) in enumerate(cases)
    }
    assert collect_leaks(docs, benchmark) == expected
    assert collect_leaks(docs, benchmark, index_bytes=1000) == expected


def test_detects_leaks_despite_case_punctuation_and_small_edits(spark, benchmark):
    words = BENCHMARK_ITEMS[3].split()
    variants = [
        "!! ".join(words).upper(),
        f"“{BENCHMARK_ITEMS[3]}”",
        " ".join(words[:20] + words[21:]),
    ]
    variants += [
        f"{prose(seed)} {replace_random_words(BENCHMARK_ITEMS[5], 2, seed)} {prose(-seed)}"
        for seed in range(40)
    ]
    assert len(collect_leaks(create_df(spark, enumerate(variants)), benchmark)) == len(
        variants
    )


def test_detects_every_window_at_or_above_threshold(spark, benchmark):
    # Deliberately corrupted synthetic items: a contiguous span of 15% to 45% of the words is replaced.
    cases = []
    for item_id, text in BENCHMARK_ITEMS.items():
        for seed in range(16):
            words = text.split()
            span_length = len(words) * (15 + 2 * seed) // 100
            start = 7 * seed % (len(words) - span_length + 1)
            words[start : start + span_length] = prose(seed, span_length).split()
            cases.append(
                (
                    item_id,
                    f"{prose(50 + seed, 9)} {' '.join(words)} {prose(70 + seed, 9)}",
                )
            )

    leaks_by_doc = collect_leaks(
        create_df(spark, enumerate(text for _, text in cases)), benchmark
    )
    score_passages = make_brute_force_scorer(benchmark)
    expected_scores = {}
    for n, (item_id, text) in enumerate(cases):
        item_length = len(BENCHMARK_ITEMS[item_id].split())
        best_score = max(
            score
            for (_, length), score in score_passages(
                BENCHMARK_ITEMS[item_id], text
            ).items()
            if length == item_length
        )
        if best_score >= 0.5:
            expected_scores[n, item_id] = best_score
    actual_scores = {
        (n, leak[0]): leak[-1] for n, leaks in leaks_by_doc.items() for leak in leaks
    }
    assert {item_id for _, item_id in expected_scores} == set(BENCHMARK_ITEMS)
    assert [
        case
        for case, best_score in expected_scores.items()
        if actual_scores.get(case, 0) < best_score
    ] == []


def test_detects_short_item_with_inserted_words(spark):
    # A synthetic question with an answer label inserted in the middle.
    words = [f"w{i}" for i in range(20)]
    benchmark = create_df(spark, [(1, " ".join(words))], "item_id long, text string")
    text = " ".join(
        [prose(1, 30), *words[:10], "Answer: A B C D", *words[10:], prose(2, 30)]
    )
    assert collect_leaks(create_df(spark, [(0, text)]), benchmark) == {
        0: [(1, 30, 25, 16 / 25)]
    }


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_returns_best_matching_passage_of_any_length(spark, benchmark, threshold):
    # Deliberately corrupted synthetic items with insertions, deletions, duplicated spans and long repetitive runs.
    rng, cases = np.random.default_rng(0), []
    for item_id in list(BENCHMARK_ITEMS) * 12:
        words = BENCHMARK_ITEMS[item_id].split()
        for _ in range(rng.integers(1, 3 + len(words) // 15)):
            position, span_length, num_deleted = rng.integers(
                (len(words), 7, 3)
            ).tolist()
            insertions = (
                prose(position, span_length).split(),
                ["ha", "ho"] * 5 * span_length,
                words[span_length : 2 * span_length + 1] * 2,
            )
            words[position : position + num_deleted] = insertions[rng.integers(3)]
        cases.append(
            (item_id, f"{prose(item_id, 9)} {' '.join(words)} {prose(len(words), 9)}")
        )

    leaks_by_doc = collect_leaks(
        create_df(spark, enumerate(text for _, text in cases)),
        benchmark,
        threshold=threshold,
    )
    score_passages = make_brute_force_scorer(benchmark)
    for n, (item_id, text) in enumerate(cases):
        scores = score_passages(BENCHMARK_ITEMS[item_id], text)
        best_score = max(scores.values())
        matches = [
            (scores[leak[1:3]], leak[3])
            for leak in leaks_by_doc.get(n, [])
            if leak[0] == item_id
        ]
        assert matches == (
            [(best_score, best_score)] if best_score >= threshold else []
        )
    assert 0 < len(leaks_by_doc) < len(cases)


def test_detects_long_items_with_few_words_and_logs_short_item_count(spark, caplog):
    # Synthetic questions and answers.
    items = [
        "小镇的图书馆每天借出四十本书，那么一周一共借出多少本？",
        "赤い箱の中にりんごはいくつ入っていますか",
        "Kraftfahrzeughaftpflichtversicherung ohne jede Selbstbeteiligung",
        "none of the above",
        "以上都不正确",
    ]
    texts = [
        f"请回答{items[0]}谢谢",
        f"問題{items[1]}答え",
        f"Thema: {items[2].upper()}!",
    ]
    texts += [
        items[0].replace("四", "五"),
        items[2].replace("Selbstbeteiligung", "Frist"),
        *items[3:],
    ]
    leaks_by_doc = collect_leaks(
        create_df(spark, enumerate(texts)),
        create_df(spark, enumerate(items), "item_id long, text string"),
    )
    assert [leak[:3] for leak in leaks_by_doc.pop(3, [])] == [(0, 0, 25)]
    assert leaks_by_doc == {
        0: [(0, 3, 25, 1.0)],
        1: [(1, 2, 20, 1.0)],
        2: [(2, 1, 4, 1.0)],
    }
    assert "2 of 5 distinct benchmark items are too short" in caplog.text


def test_ignores_items_reordered_or_split_across_documents(spark, benchmark):
    words = BENCHMARK_ITEMS[4].split()
    texts = [
        " ".join(sorted(words)),
        " ".join(words[:20]),
        " ".join(words[20:]),
        *map(prose, range(200)),
    ]
    assert (
        collect_leaks(create_df(spark, enumerate(texts)).coalesce(1), benchmark) == {}
    )


def test_keeps_edge_case_rows_and_drops_nothing_with_empty_benchmark(spark, benchmark):
    docs = create_df(
        spark, [*EDGE_CASE_ROWS, (None, BENCHMARK_ITEMS[2]), (40, prose(2000, 30))]
    ).withColumnRenamed("key", "leaks")
    clean_df = drop_contaminated(docs, benchmark)
    rows = clean_df.withColumnRenamed("leaks", "key").collect()
    assert clean_df.columns == docs.columns and preserves_extra_columns(rows)
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert (
        drop_contaminated(docs, benchmark.limit(0)).count() == len(EDGE_CASE_ROWS) + 2
    )


def test_sample_corpus_leaks_match_substring_search(spark, sample):
    docs, items = (
        pq.read_table(f"{sample.folder}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    counts = {
        doc["doc_id"]: sum(
            item["text"].casefold() in doc["text"].casefold() for item in items
        )
        for doc in docs
    }
    actual = collect_sorted_tuples(
        queries.benchmark_leaks(spark, sample.folder),
        "doc_id",
        "contaminated",
        "n_items",
        "similarity",
    )
    assert actual == sorted(
        (doc_id, count > 0, count, 1.0 if count else None)
        for doc_id, count in counts.items()
    )
    assert any(counts.values())

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, preserves_extra_columns
from tests.support import collect_sorted_tuples
from wattledger.llm.flow import STEPS_PER_EPOCH, compute_capped_targets, allocate_tokens
from wattledger.llm.mixing import mix_sources, repeat_documents

SCHEMA = "doc_id long, sources array<string>, size long"


def run_mix(docs, weights, **settings):
    return mix_sources(docs, F.col("sources"), F.col("size"), weights, **settings)


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    weights = {"a": 3, "b": 2, "c": 1, None: 1}
    caps = {"a": 10, "b": 40, "c": 500, None: 500, "unweighted": 9}
    assert compute_capped_targets(weights, caps, 100) == {
        "a": 10,
        "b": 40,
        "c": 25,
        None: 25,
        "unweighted": 0,
    }
    assert compute_capped_targets(weights, caps, 10**6) == caps | {"unweighted": 0}


@pytest.mark.parametrize("seed", range(12))
def test_flow_cost_matches_brute_force_minimum(seed):
    rng = random.Random(seed)
    quotas = {source: rng.randint(0, 26) for source in "abc"}
    capacities = {
        pattern: STEPS_PER_EPOCH * rng.randint(1, 2)
        for pattern in ("a", "ab", "bc", "c")
    }

    def compute_cost(tokens_used: dict) -> int:
        return sum(
            1 + token * STEPS_PER_EPOCH // capacities[p]
            for p in capacities
            for token in range(tokens_used[p])
        )

    a, b, c = quotas.values()
    splits = product(range(a + 1), range(b + 1), range(c + 1))
    min_cost = min(
        compute_cost({"a": x, "ab": a - x + y, "bc": b - y + z, "c": c - z})
        for x, y, z in splits
    )
    allocation = allocate_tokens(capacities, quotas, epochs=4)
    assert {
        source: patterns.total() for source, patterns in allocation.items()
    } == quotas
    assert compute_cost(sum(allocation.values(), Counter())) == min_cost


def test_allocates_shared_tokens_to_source_without_exclusive_tokens():
    allocation = allocate_tokens(
        {("a", "b"): 100, ("a",): 100}, {"a": 100, "b": 150}, epochs=1
    )
    assert allocation == {"a": {("a",): 100}, "b": {("a", "b"): 100}}


def test_reallocates_tokens_along_chain_of_overlapping_sources():
    chain_capacities = dict.fromkeys([*pairwise("abcdef"), ("a",)], 160)
    allocation = allocate_tokens(
        chain_capacities, dict.fromkeys("abcdef", 160), epochs=1
    )
    assert allocation == {pattern[-1]: {pattern: 160} for pattern in chain_capacities}


def test_upsamples_thousands_of_overlapping_patterns_evenly():
    sources = "abcdefghijklmnopqrst"
    capacities = dict.fromkeys(combinations(sources, 4), 2240)
    quotas = {
        source: 16 * len(capacities) * weight
        for weight, source in enumerate(sources, 1)
    }
    allocation = allocate_tokens(capacities, quotas, epochs=3)
    assert {
        source: patterns.total() for source, patterns in allocation.items()
    } == quotas
    assert all(
        source in pattern
        for source, patterns in allocation.items()
        for pattern in patterns
    )
    assert sum(allocation.values(), Counter()) == dict.fromkeys(capacities, 1.5 * 2240)


def test_overlapping_sources_meet_targets_and_sampling_is_deterministic_per_seed(spark):
    rng = random.Random(0)
    patterns = (
        ["web"],
        ["web"],
        ["web", "news"],
        ["news", "web", "web"],
        ["books"],
        ["books", "news"],
        ["spam"],
    )
    docs = create_df(
        spark,
        [(n, rng.choice(patterns), rng.randint(1, 100)) for n in range(4000)],
        SCHEMA,
    )
    weights = {"web": 1, "news": 4, "books": 4}
    mix = run_mix(docs, weights, share=1.2)
    rows = mix.documents.collect()
    tokens_by_source = Counter()
    for row in rows:
        assert sum(draw.copies for draw in row.draws) == row.copies <= 3
        assert {draw.source for draw in row.draws} <= set(row.sources)
        tokens_by_source.update(
            {draw.source: draw.copies * row.size for draw in row.draws}
        )
    total_tokens = sum(row.size for row in rows)
    assert tokens_by_source == pytest.approx(
        {source: 1.2 * total_tokens * weight / 9 for source, weight in weights.items()},
        abs=5,
    )
    assert preserves_extra_columns(rows)

    copy_counts = sorted((row.doc_id, row.copies) for row in rows)
    assert (
        collect_sorted_tuples(
            run_mix(docs.repartition(5), weights, share=1.2).documents,
            "doc_id",
            "copies",
        )
        == copy_counts
    )
    assert (
        collect_sorted_tuples(
            run_mix(docs, weights, share=1.2, seed=1).documents, "doc_id", "copies"
        )
        != copy_counts
    )
    assert collect_sorted_tuples(repeat_documents(mix).groupBy("doc_id").count()) == [
        pair for pair in copy_counts if pair[1]
    ]


def test_token_ranges_shorter_than_a_document_respect_copy_limit(spark):
    sources = list("abcdefgh")
    mix = run_mix(
        create_df(spark, [(n, sources, 10**n) for n in range(4)], SCHEMA),
        dict.fromkeys(sources, 1),
        share=3,
    )
    assert [
        (row.copies, sum(draw.copies for draw in row.draws))
        for row in mix.documents.collect()
    ] == [(3, 3)] * 4


def test_assigns_copy_counts_to_edge_case_rows(spark):
    rows = [
        (1, [None], 10),
        (1, [None], 10),
        (None, [None], 5),
        (2, None, 25),
        (3, [], 25),
        (4, ["empty"], None),
    ]
    mix = run_mix(create_df(spark, rows, SCHEMA), {None: 1, "empty": 1})
    assert collect_sorted_tuples(mix.documents, "doc_id", "copies") == [
        (None, 3),
        (1, 3),
        (1, 3),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert collect_sorted_tuples(mix.quotas) == [(None, 25, 75, 75), ("empty", 0, 0, 0)]

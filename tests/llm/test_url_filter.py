"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import create_df, preserves_extra_columns
from tests.support import collect_sorted_tuples
from wattledger.llm.queries import URL_RULES
from wattledger.llm.url_filter import (
    NUM_SYMBOLS,
    UrlRule,
    UrlModel,
    _fit_platt_scaling,
    apply_rules,
    filter_urls,
)

SCHEMA = "page_id long, url string"
EXPECTED_RULE_MATCHES = {
    "HTTP://WWW.Example.COM/en/a?x=/y#z": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?to=http://a.net/es/": ("example.com", "", None, None),
    "x://net/es/\nrest": ("net", "/es/\nrest", "net/es/", "block"),
    "http://É.com:80/": ("É.com:80", "/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        create_df(spark, enumerate(EXPECTED_RULE_MATCHES), SCHEMA), URL_RULES
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            result_df, "url", "host", "path", "rule", "verdict"
        )
    } == EXPECTED_RULE_MATCHES


def test_scores_match_reference_witten_bell_model(spark):
    examples = {
        "allowed": ["abab", "abba/0", "baba"],
        "blocked": ["aaab", "cab*", "cacac"],
    }
    transitions = {label: defaultdict(Counter) for label in examples}

    def extract_ngrams(url: str) -> list[tuple[str, str]]:
        return [(f"^^{url}"[i : i + 2], symbol) for i, symbol in enumerate(f"{url}$")]

    for label, urls in examples.items():
        for context, symbol in (ngram for url in urls for ngram in extract_ngrams(url)):
            for suffix in ("", context[1:], context):
                transitions[label][suffix][symbol] += 1

    def log_prob(label: str, context: str, symbol: str) -> float:
        prob = 1 / NUM_SYMBOLS
        for counts in (
            transitions[label][suffix] for suffix in ("", context[1:], context)
        ):
            if counts.total() >= 2:
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    ngrams = {
        context + symbol
        for model in transitions.values()
        for context, counts in model.items()
        for symbol in counts
    }
    ngram_counts = [
        (ngram, *(transitions[label][ngram[:-1]][ngram[-1]] for label in examples))
        for ngram in ngrams
    ]
    model = UrlModel(
        spark.createDataFrame(ngram_counts, "gram string, allowed long, blocked long"),
        order=2,
        min_context=2,
    )
    normalized_urls = {"ABab/7": "abab/0", "cabé": "cab*", "zzz": "zzz", None: ""}
    expected = {
        url: sum(
            log_prob("blocked", *ngram) - log_prob("allowed", *ngram)
            for ngram in extract_ngrams(text)
        )
        / (len(text) + 1)
        for url, text in normalized_urls.items()
    }
    scored_df = model.score(create_df(spark, enumerate(normalized_urls), SCHEMA))
    assert dict(collect_sorted_tuples(scored_df, "url", "log_ratio")) == pytest.approx(
        expected
    )


def test_platt_scaling_recovers_known_parameters_and_stays_finite():
    probs = {
        score / 10: 1 / (1 + math.exp(1 - 0.3 * score)) for score in range(-20, 21)
    }
    histogram = [
        (s, label, round(1e6 * (p if label else 1 - p)))
        for s, p in probs.items()
        for label in (False, True)
    ]
    assert _fit_platt_scaling(histogram) == pytest.approx((3, -1), abs=0.001)
    separable = [(-1, False, 10**13), (1, True, 10**13)]
    assert _fit_platt_scaling(separable) == pytest.approx(
        (math.log(1e13), 0), abs=0.001
    )
    assert _fit_platt_scaling([(2, False, 5), (2, True, 5)]) == pytest.approx((0, 0))


def test_model_generalizes_rules_to_unmatched_urls_without_python_udfs(spark):
    rng = random.Random(0)
    words = {
        True: "casino pills cheap win bonus free".split(),
        False: "library news science garden city wiki".split(),
    }

    def make_url(is_spam: bool, domain: str) -> str:
        host, path = ("-".join(rng.sample(words[is_spam], 2)) for _ in range(2))
        return f"https://{host}.{domain}/{path}/{rng.randrange(9999)}"

    rows = [
        (n, make_url(n % 2 == 1, ("test", "invalid")[n % 2] if n < 600 else "example"))
        for n in range(900)
    ]
    rows += [
        (None, None),
        (None, None),
        (901, ""),
        (902, make_url(False, "example") + "/wiki" * 20_000),
    ]
    classified_df = filter_urls(
        create_df(spark, rows, SCHEMA),
        [UrlRule("allow", "test"), UrlRule("block", "invalid")],
    )
    results = classified_df.collect()
    assert len(results) == len(rows) and preserves_extra_columns(results)
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in results
    )
    assert all(
        (row.verdict == "block") == row.page_id % 2 for row in results if row.url
    )
    assert not re.search(
        "Python|Arrow", classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_allows_all_urls_without_blocked_examples(spark):
    classified_df = filter_urls(
        create_df(spark, enumerate(EXPECTED_RULE_MATCHES), SCHEMA),
        [UrlRule("allow", "com")],
    )
    assert set(
        collect_sorted_tuples(classified_df, "verdict", "block_probability")
    ) == {("allow", 0.5)}

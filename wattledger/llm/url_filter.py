"""Classify URLs by rule, falling back to the likelihood ratio of two character-level language models.

One Markov model is trained on the URLs that the rules allow, another on those they block. Both are
stored as n-gram counts, and fitting and scoring use only built-in DataFrame functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import add_lookup_columns, lower_ascii, null_to_empty
from wattledger.session import broadcast_if_small, checkpoint_to_shared_dir

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# The vocabulary is these characters plus an unknown symbol and an end marker. All digits are normalised to 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./:?=&#%_~-"
NUM_SYMBOLS = len(ALPHABET) + 2

CLASSES = ("allowed", "blocked")
CALIBRATION_FOLDS = 5
SCORE_DECIMALS = 2


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (both null if no rule matches).

    A URL that is null or has no ``://`` gets an empty host and path. Ties go to the rule listed first.
    """
    host, path = (
        F.regexp_extract(null_to_empty(url_column), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": lower_ascii(host), "path": path})
    rule_name = verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.host + rule.path)
        verdict = verdict.when(is_match, rule.verdict)
    return pages.withColumns({"rule": rule_name, "verdict": verdict})


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 0.5,
    url_column: str = "url",
    **fit_kwargs,
) -> DataFrame:
    """Run ``apply_rules`` and ``UrlModel.score`` on every row, using the rule verdicts as training labels.

    A URL that matches no rule is blocked if its ``block_probability`` exceeds ``threshold``. Null URLs are
    scored as empty strings. If either class has no examples, the probability is 0.5.
    """
    labelled = apply_rules(pages.select(F.col(url_column).alias("url")), rules).filter(
        "rule is not null"
    )
    model = UrlModel.fit(
        labelled.select("url", F.expr("verdict = 'block'").alias("blocked")),
        **fit_kwargs,
    )
    scored = apply_rules(model.score(pages, url_column), rules, url_column)
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


@dataclass(frozen=True)
class UrlModel:
    """Two variable-order Markov models with Witten-Bell smoothing and a Platt-scaled log-likelihood ratio.

    ``counts`` holds per-class counts of every ``gram`` of up to ``order`` + 1 characters. Contexts
    seen fewer than ``min_context`` times back off to shorter ones.
    """

    counts: DataFrame
    order: int
    min_context: int
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, examples: DataFrame, order: int = 4, min_context: int = 3
    ) -> "UrlModel":
        """Fit on distinct (``url``, ``blocked``) pairs, using 80% for n-gram counts and 20% for calibration."""
        examples = examples.select(
            null_to_empty("url").alias("url"), "blocked"
        ).dropna()
        examples = checkpoint_to_shared_dir(examples.distinct())
        is_holdout = F.pmod(F.xxhash64("url"), CALIBRATION_FOLDS) == 0
        max_order_counts = (
            examples.filter(~is_holdout)
            .select(
                F.explode(_char_ngrams(_normalize_url("url"), order)).alias("gram"),
                "blocked",
            )
            .groupBy("gram")
            .agg(
                F.count_if(~F.col("blocked")).alias("allowed"),
                F.count_if("blocked").alias("blocked"),
            )
        )
        suffixes = max_order_counts.withColumn(
            "gram", F.explode(_ngram_suffixes("gram", order))
        )
        counts = checkpoint_to_shared_dir(
            suffixes.groupBy("gram").agg(
                *(F.sum(label).alias(label) for label in CLASSES)
            )
        )

        scored = cls(counts, order, min_context).score(examples.filter(is_holdout))
        histogram = scored.groupBy(
            F.round("log_ratio", SCORE_DECIMALS), "blocked"
        ).count()
        return cls(
            counts, order, min_context, *_fit_platt_scaling(sorted(histogram.collect()))
        )

    def score(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Add ``log_ratio`` (mean per-character blocked/allowed log-likelihood ratio) and ``block_probability``."""
        urls = pages.select(_normalize_url(url_column).alias("folded")).distinct()
        ngrams = urls.select(
            F.xxhash64("folded").alias("key"),
            F.explode(_char_ngrams("folded", self.order)).alias("gram"),
        )
        ratios = broadcast_if_small(
            checkpoint_to_shared_dir(self._log_ratios(ngrams.select("gram").distinct()))
        )
        scores = (
            ngrams.join(ratios, "gram")
            .groupBy("key")
            .agg(F.round(F.avg("log_ratio"), 9).alias("log_ratio"))
        )

        def build_score_columns(match: Column) -> dict[str, Column]:
            log_odds = self.slope * match["log_ratio"] + self.intercept
            return {
                "log_ratio": match["log_ratio"],
                "block_probability": 1 / (1 + F.exp(-log_odds)),
            }

        return add_lookup_columns(
            pages, F.xxhash64(_normalize_url(url_column)), scores, build_score_columns
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the blocked/allowed log-likelihood ratio of each n-gram's last character given its context."""
        context = F.expr("left(gram, length(gram) - 1)").alias("context")
        context_stats = self.counts.groupBy(context).agg(
            *(F.sum(label).alias(f"{label}_total") for label in CLASSES),
            *(
                F.count_if(F.col(label) > 0).alias(f"{label}_kinds")
                for label in CLASSES
            ),
        )
        levels = ngrams.select(
            F.col("gram").alias("whole"),
            F.explode(_ngram_suffixes("gram", self.order)).alias("gram"),
        )
        levels = (
            levels.select("*", context)
            .join(self.counts, "gram", "left")
            .join(context_stats, "context", "left")
        )
        level = F.struct(F.length("gram"), *CLASSES, *context_stats.columns[1:])
        backoff_chains = (
            levels.fillna(0)
            .groupBy("whole")
            .agg(F.sort_array(F.collect_list(level)).alias("levels"))
        )

        def estimate_probability(label: str) -> Column:
            def interpolate(backoff: Column, stats: Column) -> Column:
                total = stats[f"{label}_total"]
                distinct = stats[f"{label}_kinds"]
                is_frequent = total >= max(1, self.min_context)
                return F.when(
                    is_frequent,
                    (stats[label] + distinct * backoff) / (total + distinct),
                ).otherwise(backoff)

            return F.aggregate("levels", F.lit(1 / NUM_SYMBOLS), interpolate)

        log_ratio = F.log(estimate_probability("blocked")) - F.log(
            estimate_probability("allowed")
        )
        return backoff_chains.select(
            F.col("whole").alias("gram"), log_ratio.alias("log_ratio")
        )


def _normalize_url(url_column: str) -> Column:
    return F.regexp_replace(
        F.regexp_replace(lower_ascii(null_to_empty(url_column)), "[1-9]", "0"),
        f"[^{ALPHABET}]",
        "*",
    )


def _char_ngrams(url: Column | str, order: int) -> Column:
    """Return the character n-grams of length ``order`` + 1 of a normalised URL padded with start and end markers."""
    return F.regexp_extract_all(
        F.concat(F.lit("^" * order), url, F.lit("$")),
        F.lit(f"(?=(.{{{order + 1}}}))"),
        1,
    )


def _ngram_suffixes(ngram_column: str, order: int) -> Column:
    return F.array(
        *(F.right(ngram_column, F.lit(length)) for length in range(1, order + 2))
    )


def _fit_platt_scaling(
    histogram: Sequence[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit a logistic curve to (score, label, count) rows with Newton's method and return its slope and intercept.

    Targets are smoothed away from 0 and 1, as Platt proposed, so separable classes still give a finite slope.
    """
    allowed, blocked = (
        sum(count for _, label, count in histogram if label == target)
        for target in (False, True)
    )
    if not allowed or not blocked:
        return 0.0, 0.0
    scores, labels, counts = zip(*histogram)
    signs = [1 if label else -1 for label in labels]
    smoothing = {-1: 1 / (allowed + 2), 1: 1 / (blocked + 2)}
    slope = intercept = 0.0
    while True:
        margins = (
            sign * (slope * score + intercept) for sign, score in zip(signs, scores)
        )
        error_probs = [1 / (1 + math.exp(min(margin, 700))) for margin in margins]
        residuals = [
            sign * count * (prob - smoothing[sign])
            for sign, count, prob in zip(signs, counts, error_probs)
        ]
        weights = [
            count * prob * (1 - prob) + 1e-9 for count, prob in zip(counts, error_probs)
        ]
        mean_score = math.sumprod(weights, scores) / sum(weights)
        deviations = [score - mean_score for score in scores]
        slope_step = math.sumprod(residuals, deviations) / (
            math.sumprod(weights, [x**2 for x in deviations]) + 1e-6
        )
        bias_step = sum(residuals) / sum(weights)
        max_change = max(abs(bias_step + slope_step * x) for x in deviations)
        if max_change < 1e-6:
            return slope, intercept
        # Damp large changes in the log-odds so that the method converges from any starting point.
        damping = math.log1p(max_change) / max_change
        slope, intercept = slope + damping * slope_step, intercept + damping * (
            bias_step - slope_step * mean_score
        )

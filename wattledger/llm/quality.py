"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. A label model estimates their
accuracy from vote pattern counts, and its posteriors are used to train a logistic scorer on hashed
words and word shapes. Only the scorer classifies documents; it does not use the heuristics as features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import evaluate_once, filter_by_text
from wattledger.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel
from wattledger.llm.linear_scorer import (
    NUM_FEATURES,
    hashed_features,
    predict_probability,
    train_weights,
)
from wattledger.llm.words import make_text_udf

SPARSE_VECTOR_TYPE = pa.struct(
    {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)


class LabellingFunction(NamedTuple):
    """Labels a text as junk if its ``signal`` exceeds ``limit``, and abstains below ``min_words`` words."""

    signal: str
    limit: float
    min_words: int


# Most kinds of junk trigger about three of these, which provides the agreement the label model learns from.
LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", 0.25, 2),
    LabellingFunction("marks", 0.11, 8),
    LabellingFunction("capitals", 0.4, 4),
    LabellingFunction("long_words", 0.85, 20),
    LabellingFunction("monotony", 0.27, 10),
    LabellingFunction("stutter", 0.3, 8),
    LabellingFunction("echo", 0.25, 12),
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the scorer weights trained on its labels. Weights are all 0 if the corpus has no words."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_training_texts: int = 20_000,
        text_column: str = "text",
    ) -> "QualityClassifier":
        """Fit the label model on all documents, and the scorer on up to ``max_training_texts`` distinct texts.

        The texts with the smallest hashes are sampled, so the sample is independent of row order and ids.
        """
        texts = docs.select(F.col(text_column).alias("text")).filter(
            F.col("text").rlike(r"\S")
        )
        votes = F.array(*map(_apply_labelling_function, labellers))
        pattern_counts = sorted(
            _extract_signals(texts).groupBy(votes).count().collect()
        )
        label_model = LabelModel.fit(
            np.array([pattern for pattern, _ in pattern_counts]).reshape(
                -1, len(labellers)
            ),
            np.array([count for _, count in pattern_counts]),
        )
        if not pattern_counts:
            return cls(label_model, np.zeros(NUM_FEATURES + 1))
        sample = _extract_signals(_sample_by_hash(texts, max_training_texts))
        return cls(
            label_model,
            _train(
                sample.select("text", _posterior(label_model, labellers).alias("good"))
            ),
        )

    def classify(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Add ``quality_score`` (the probability that the text is good) and ``kept``. Null or blank text scores 0."""

        def score_batch(texts: list[bytes]) -> list[float]:
            vectors = hashed_features(texts)
            return [
                predict_probability(self.weights, vector) if text.strip() else 0.0
                for text, vector in zip(texts, vectors)
            ]

        scored = docs.withColumn(
            "quality_score", make_text_udf(score_batch, pa.float64())(text_column)
        )
        return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, threshold: float = 0.5, text_column: str = "text", **settings
) -> DataFrame:
    """Fit a classifier on ``docs`` and drop rows scoring below ``threshold``, returning only the input columns."""
    classifier = QualityClassifier.fit(docs, text_column=text_column, **settings)
    return filter_by_text(
        docs, text_column, lambda df: classifier.classify(df, threshold).filter("kept")
    )


def compute_quality_signals(text: Column) -> Column:
    """Return a struct of ``n_words`` and the quality signals, each ranging from 0 (plain prose) to 1 (junk)."""

    def capped_ratio(numerator: Column, denominator: Column) -> Column:
        return F.least(F.zeroifnull(F.try_divide(numerator, denominator)), F.lit(1.0))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_signals(words: Column) -> Column:
        n_words = F.size(words)
        n_chars = F.length(text) - F.size(words) + 1
        short_words = F.filter(
            words,
            lambda word: (F.octet_length(word) <= 4) & word.rlike(r"^\p{L}+[.,]?$"),
        )
        lexical_diversity = F.try_divide(
            F.log(F.size(F.array_distinct(words))), F.log(n_words)
        )
        return F.struct(
            n_words.alias("n_words"),
            capped_ratio(count_matches(r"[#$%&*<=>\\^`{|}~]|[!?]{2}"), n_words).alias(
                "symbols"
            ),
            capped_ratio(count_matches(r"\p{Punct}"), n_chars).alias("marks"),
            capped_ratio(count_matches(r"\p{Lu}"), n_chars).alias("capitals"),
            capped_ratio(n_words - F.size(short_words), n_words).alias("long_words"),
            F.zeroifnull(1 - lexical_diversity).alias("monotony"),
            capped_ratio(_count_repeated_words(words, 1), n_words).alias("stutter"),
            capped_ratio(_count_repeated_words(words, 2), n_words).alias("echo"),
        )

    return evaluate_once(F.array_remove(F.split(text, r"\s+"), ""), build_signals)


def _count_repeated_words(words: Column, lag: int) -> Column:
    return F.size(
        F.filter(words, lambda word, index: word == F.get(words, index - lag))
    )


def _extract_signals(texts: DataFrame) -> DataFrame:
    return texts.select(
        "text", F.inline(F.array(compute_quality_signals(F.col("text"))))
    )


def _apply_labelling_function(labeller: LabellingFunction) -> Column:
    vote = F.when(F.col(labeller.signal) > labeller.limit, JUNK).otherwise(GOOD)
    return F.when(F.col("n_words") < labeller.min_words, ABSTAIN).otherwise(vote)


def _posterior(model: LabelModel, labellers: Sequence[LabellingFunction]) -> Column:
    log_odds = F.lit(model.prior_log_odds)
    for vote, good_evidence, junk_evidence in zip(
        map(_apply_labelling_function, labellers),
        model.evidence(GOOD),
        model.evidence(JUNK),
    ):
        log_odds += (
            F.when(vote == GOOD, float(good_evidence))
            .when(vote == JUNK, float(junk_evidence))
            .otherwise(0.0)
        )
    return 1 / (1 + F.exp(-log_odds))


def _sample_by_hash(texts: DataFrame, sample_size: int) -> DataFrame:
    hashes = texts.select(F.xxhash64("text").alias("hash")).distinct()
    (max_hash,) = hashes.orderBy("hash").limit(sample_size).agg(F.max("hash")).first()
    return texts.filter(F.xxhash64("text") <= max_hash).distinct()


def _train(sample: DataFrame) -> np.ndarray:
    """Compute hashed features in parallel, then fit the scorer in a single task, as the vectors have bounded length."""

    def fit_scorer(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("hash")
        vectors = list(
            zip(examples["features"].to_numpy(), examples["values"].to_numpy())
        )
        return pa.table(
            {"weights": [train_weights(vectors, examples["good"].to_numpy())]}
        )

    vector = make_text_udf(hashed_features, SPARSE_VECTOR_TYPE)("text").alias("vector")
    examples = sample.select(F.xxhash64("text").alias("hash"), "good", vector).select(
        "hash", "good", "vector.*"
    )
    ((weights,),) = (
        examples.groupBy().applyInArrow(fit_scorer, "weights array<double>").collect()
    )
    return np.array(weights)

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_df, preserves_extra_columns, prose
from wattledger.llm import quality, queries
from wattledger.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel
from wattledger.llm.linear_scorer import hashed_features
from wattledger.llm.quality import QualityClassifier, _sample_by_hash, drop_low_quality

# Deliberate corruptions used to generate synthetic low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word}***" for word in words),
    lambda words: "!! ".join(words[:25] * 5).upper(),
    lambda words: " | ".join(word for word in words if len(word) > 5),
    lambda words: " ".join(word for word in words[:3] for _ in range(40)),
)


def generate_corpus(seeds: range) -> list[tuple[int, str]]:
    """Generate one (doc_id, text) row per seed, corrupting every fifth text."""
    return [
        (
            seed,
            (
                prose(seed)
                if seed % 5
                else TEXT_CORRUPTIONS[seed // 5 % 4](prose(seed).split())
            ),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(
        create_df(spark, generate_corpus(range(100, 900)) + EDGE_CASE_ROWS),
        max_training_texts=500,
    )


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    good_accuracy = np.array([0.98, 0.92, 0.95, 0.93, 0.97])
    junk_accuracy = np.array([0.9, 0.4, 0.7, 0.85, 0.55])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, GOOD, JUNK)
    votes = np.where(
        rng.random((100_000, 5))
        < np.where(true_labels == GOOD, good_accuracy, junk_accuracy),
        true_labels,
        -true_labels,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    fitted_params = [model.good_share, *model.good_accuracy, *model.junk_accuracy]
    assert fitted_params == pytest.approx(
        [0.7, *good_accuracy, *junk_accuracy], abs=0.02
    )
    is_good = true_labels[:, 0] == GOOD
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) >= 0) == is_good
    ).mean()


def test_classifies_unseen_texts_correctly(spark, classifier):
    rows = classifier.classify(
        create_df(spark, generate_corpus(range(2000, 2400)))
    ).collect()
    assert [row.kept for row in rows] == [row.doc_id % 5 != 0 for row in rows]


def test_keeps_out_of_vocabulary_text(spark, classifier):
    oov_text = " ".join(f"w{i}" for i in range(300))
    assert classifier.classify(create_df(spark, [(1, oov_text)])).first().kept


def test_rejects_blank_texts_and_scores_other_edge_case_rows(spark, classifier):
    rows = classifier.classify(create_df(spark, EDGE_CASE_ROWS)).collect()
    assert [row.quality_score for row in rows[:3]] == [
        0,
        0,
        0,
    ] and preserves_extra_columns(rows)
    assert [row.kept for row in rows] == [
        bool((text or "").strip()) for _, text in EDGE_CASE_ROWS
    ]


@pytest.mark.parametrize(("is_clean", "kept"), [(True, 160), (False, 0)])
def test_single_class_corpus_is_not_split_into_two_classes(spark, is_clean, kept):
    docs = create_df(
        spark,
        [row for row in generate_corpus(range(200)) if (row[0] % 5 != 0) == is_clean],
    )
    filtered_df = drop_low_quality(docs.withColumnRenamed("key", "kept"))
    assert filtered_df.filter("kept = 'mine'").count() == kept


def test_training_sample_respects_size_limit_with_many_duplicates(spark):
    texts_df = create_df(spark, [(n, str(min(n, 100))) for n in range(1000)]).select(
        "text"
    )
    assert [_sample_by_hash(texts_df, limit).count() for limit in (50, 500)] == [
        50,
        101,
    ]


def test_default_training_sample_size_is_twenty_thousand(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        quality, "_train", lambda sample_df: sample_sizes.append(sample_df.count())
    )
    QualityClassifier.fit(spark.range(21_000).selectExpr("concat('text ', id) as text"))
    assert sample_sizes == [20_000]


def test_feature_hashing_has_few_collisions_on_large_vocabulary():
    ((features, _),) = hashed_features(
        [" ".join(f"w{i}" for i in range(10_000)).encode()]
    )
    assert len(features) > 9_000


def test_sample_corpus_predictions_match_held_out_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample.folder}/labels.parquet")
    scored_df = queries.quality_scores(spark, sample.folder).join(labels_df, "doc_id")
    assert scored_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.95

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    create_df,
    preserves_extra_columns,
    prose,
)
from wattledger.llm.queries import TABLE_SCHEMAS
from wattledger.session import checkpoint_to_shared_dir

BENCHMARK_ITEM = prose(9000, 40)
CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(100, 400)}
# Synthetic low-quality, duplicate and contaminated documents.
LOW_QUALITY_DOCS = {
    doc_id: " | ".join(word * 2 for word in prose(doc_id).split())
    for doc_id in range(400, 440)
}
DUPLICATE_DOCS = {
    500: CLEAN_DOCS[100],
    501: replace_random_words(CLEAN_DOCS[101], 1, 0),
    502: replace_random_words(CLEAN_DOCS[101], 2, 1),
}
CONTAMINATED_DOCS = {600: f"{prose(600)} {BENCHMARK_ITEM} {prose(601)}"}


def test_each_stage_drops_exactly_the_expected_documents(spark, write_corpus):
    rows = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[7:],
    ]
    rows_with_source = [
        (*row, None, ("a", "b", None)[i % 3]) for i, row in enumerate(rows)
    ]
    docs = create_df(spark, rows_with_source, TABLE_SCHEMAS["documents"])
    columns = docs.columns
    corpus_dir = write_corpus(benchmark=[(1, BENCHMARK_ITEM)])
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == columns
        docs = checkpoint_to_shared_dir(stage(spark, docs, corpus_dir))
        stage_outputs.append(docs.collect())

    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )
    assert decontaminated == Counter([*CLEAN_DOCS, 20, 21, 21, None])
    assert deduplicated == decontaminated + Counter(list(CONTAMINATED_DOCS))
    assert filtered == deduplicated + Counter([*DUPLICATE_DOCS, 20])
    assert (
        mixed == sharded != decontaminated
        and set(mixed) <= set(decontaminated)
        and preserves_extra_columns(stage_outputs[-1])
    )

    words_by_source = Counter()
    for row in stage_outputs[-1]:
        words_by_source[row.source] += len(row.text.split())
    total_words = 120 * decontaminated.total()
    assert words_by_source == pytest.approx(
        {"a": total_words / 6, "b": total_words / 3, None: total_words / 2}, abs=120
    )
    assert len({(row.shard, row.slot) for row in stage_outputs[-1]}) == sharded.total()


def test_every_stage_handles_all_null_rows(spark, write_corpus):
    docs = create_df(spark, [(None,) * 5] * 2, TABLE_SCHEMAS["documents"])
    corpus_dir = write_corpus()
    assert [
        len(stage(spark, docs, corpus_dir).collect())
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ] == [0, 1, 2, 0, 2]


def test_sample_corpus_produces_eight_shards(spark, sample):
    sharded_df = corpus_pipeline.run(spark, sample.folder)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert {row.shard for row in sharded_df.collect()} == set(range(8))


def test_empty_corpus_produces_no_shards(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus()).collect() == []

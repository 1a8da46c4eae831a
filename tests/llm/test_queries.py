from collections import Counter

import duckdb
import pytest

from tests.support import assert_tables_equal
from wattledger.llm import queries, queries_sql
from wattledger.session import run_concurrently

REFERENCE_SQL = {
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
    queries.archive_inventory: queries_sql.ARCHIVED_PAYLOADS,
    queries.license_labels: queries_sql.LICENSE_PHRASE_MATCHES,
}


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample, odd_corpus) -> str:
    return sample.folder if request.param == "sample" else odd_corpus


def sql(folder: str, statement: str):
    connection = duckdb.connect()
    for name in queries.TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_shared_columns(spark, folder, query):
    expected = sql(folder, REFERENCE_SQL[query])
    assert_tables_equal(
        query(spark, folder).toArrow().select(expected.column_names), expected
    )


def test_source_mix_meets_reference_targets_within_half_a_document(spark, folder):
    result = queries.source_mix(spark, folder).toArrow()
    expected = sql(folder, queries_sql.SOURCE_TARGETS)
    assert_tables_equal(result.select(expected.column_names), expected)
    for _, rows in result.to_pandas().groupby("source", dropna=False):
        assert abs(rows.taken.sum() - rows.target.max()) <= rows["size"].max() / 2 + 0.5
        assert (rows.taken <= 3 * rows["size"]).all()


def test_shard_layout_assigns_each_document_once_with_contiguous_slots(spark, folder):
    result = queries.shard_layout(spark, folder).toArrow()
    expected = sql(
        folder, "select doc_id, strlen(ifnull(text, '')) + 1 as size from documents"
    )
    assert_tables_equal(result.select(["doc_id", "size"]), expected)
    assignments = sorted(zip(result["shard"].to_pylist(), result["slot"].to_pylist()))
    row_counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in range(queries.MIN_SHARDS)
        for slot in range(row_counts[shard])
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(None,) * 5] * 3, [(7, "the same row")] * 9],
    ids=["none", "null", "repeated"],
)
def test_queries_preserve_row_count_for_empty_null_and_duplicate_input(
    spark, write_corpus, rows
):
    folder = write_corpus(**dict.fromkeys(queries.TABLE_SCHEMAS, rows))
    all_queries = [
        *REFERENCE_SQL,
        queries.source_mix,
        queries.quality_scores,
        queries.token_counts,
    ]
    all_queries += [
        queries.benchmark_leaks,
        queries.near_duplicate_groups,
        queries.shard_layout,
    ]
    jobs = (
        lambda query=query: len(query(spark, folder).collect()) for query in all_queries
    )
    assert run_concurrently(spark, *jobs) == [len(rows)] * len(all_queries)

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from wattledger.llm.queries import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    """Return a function that writes the corpus tables (empty unless provided) and returns their directory."""

    def write_tables(**tables) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                table(tables.get(name, []), schema), corpus_dir / f"{name}.parquet"
            )
        return str(corpus_dir)

    return write_tables


@pytest.fixture(scope="session")
def odd_corpus(write_corpus) -> str:
    """Write synthetic documents and pages with duplicates and with nulls in every column except the ID."""
    rng = random.Random(0)
    notices = [
        "under the MIT\nlicense. CC-BY-NC, cc by nc",
        "Apache License, Version 2.0",
        "apache license version 20",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *notices,
        *(prose(n % 70, 20 + n % 70) for n in range(150)),
        None,
        "one",
    ]
    sources = ["a", "B", "é", "", None, *["hot"] * 12]
    urls = [
        None,
        "",
        "a.com/",
        "http://A.Example.com/en/1",
        "http://www.example.com/en/",
        "x://net/fr/#",
        "x://org",
    ]
    docs = [
        (3 * n - 9, text, rng.choice(("en", None)), rng.choice(sources))
        for n, text in enumerate(texts)
    ]
    return write_corpus(
        documents=docs,
        pages=[(500 - n, rng.choice(urls), text) for n, text in enumerate(texts)],
        benchmark=[(1, prose(5, 25)), (None, None)],
    )

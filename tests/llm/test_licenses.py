import random

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_df, prose
from wattledger.llm.licenses import scan_licenses


def word_bigrams(words: list[str]) -> set:
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def random_sentence(min_words: int, max_words: int) -> list[str]:
        return rng.choices(
            "abcdef", (9, 6, 4, 2, 1, 1), k=rng.randint(min_words, max_words)
        )

    templates = [random_sentence(3, 14) for _ in range(12)]
    docs = [[random_sentence(1, 30) for _ in range(4)] for _ in range(80)]
    expected = [
        (
            doc_id,
            sum(map(len, blocks[:block_index])),
            len(block),
            template_id,
            f"t{template_id}",
            containment,
        )
        for doc_id, blocks in enumerate(docs)
        for block_index, block in enumerate(blocks)
        for template_id, words in enumerate(templates)
        if (
            containment := len(word_bigrams(block) & word_bigrams(words))
            / len(word_bigrams(words))
        )
        >= threshold
    ]
    docs_df = create_df(
        spark, enumerate(".\n".join(map(" ".join, blocks)) for blocks in docs)
    )
    labelled_templates = [
        (f"t{template_id}", " ".join(words))
        for template_id, words in enumerate(templates)
    ]
    rows = scan_licenses(docs_df, labelled_templates, {}, threshold).collect()
    assert (
        sorted((row.doc_id, *notice) for row in rows for notice in row.notices)
        == expected
        != []
    )


def test_wrapped_and_reworded_notices_are_labelled(spark):
    notices = {
        "Permission is hereby granted, free of charge, to any\nperson getting a copy of this software and\n"
        "associated documentation files.": {"mit"},
        "This work is licensed under the GNU General Public License, version 3.": {
            "gpl"
        },
        "(c) 2020. ALL RIGHTS RESERVED!": {"all-rights-reserved"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "All seats are reserved, and rights are for the general public.": set(),
    }
    docs = create_df(
        spark,
        [(doc_id, f"{prose(doc_id)}\n{text}") for doc_id, text in enumerate(notices)],
    )
    rows = scan_licenses(docs).orderBy("doc_id").collect()
    assert [{notice.label for notice in row.notices} for row in rows] == list(
        notices.values()
    )


def test_phrases_match_across_lines_but_not_across_documents(spark):
    docs = create_df(
        spark, enumerate(["x cc.\n\nBY_nc cc by nc", "cc by", "nc", "écc by nc"])
    ).coalesce(1)
    rows = scan_licenses(docs).orderBy("doc_id").collect()
    assert [[match.first_word for match in row.phrases] for row in rows] == [
        [1, 4],
        [],
        [],
        [],
    ]


def test_scans_edge_case_rows_independently(spark):
    rows = scan_licenses(
        create_df(spark, [*EDGE_CASE_ROWS, *[(None, "All rights reserved")] * 2])
    ).collect()
    assert sorted(len(row.notices) for row in rows) == [0] * len(EDGE_CASE_ROWS) + [
        1,
        1,
    ]
    assert {row.doc_id: row.n_words for row in rows}.items() >= {
        0: 0,
        1: 0,
        2: 0,
        3: 1,
        4: 5,
        6: 60_000,
    }.items()
    assert scan_licenses(
        create_df(spark, EDGE_CASE_ROWS), templates=(), phrases={}
    ).count() == len(EDGE_CASE_ROWS)

"""Tests for license detection. The modified license notices are synthetic."""

import re

import pytest
from pyspark.sql.functions import lit

from jobweave.llm import licenses, queries
from jobweave.llm.license_templates import NOTICES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    plain_words,
    generate_prose,
    read_rows,
    write_corpus,
)
from tests.tables import to_multiset, get_physical_plan

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def compute_expected_phrase_stats(text):
    words = plain_words(text)
    matches = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_tokenize_splits_only_on_non_alphanumeric_ascii(spark):
    texts = [
        f"A{chr(code_point)}z"
        for code_point in (*range(0x180), 0x2028, 0x212A, 0x1F600)
    ]
    docs_df = make_documents_df(spark, texts)

    result_df = docs_df.select(
        "doc_id", licenses.tokenize(docs_df.text), licenses.word_count(docs_df.text)
    )

    expected = [(words, len(words)) for words in map(plain_words, texts)]
    assert [row[1:] for row in collect_sorted(result_df)] == expected


def test_key_phrase_stats_match_brute_force(spark, tmp_path, small_dir):
    texts = [
        *(row["text"] for row in read_rows(small_dir, "documents")),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "cc",
        "CC_BY",
        "cc by cc by cc by-sa",
        "all rights",
        "écc by all\xa0rights reserved",
    ]
    texts.append(
        generate_prose(1, 40_000)
        + " General\nPublic--License. ALL RIGHTS RESERVED" * 500
    )

    result_df = queries.license_findings(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )

    for row, text in zip(collect_sorted(result_df), texts, strict=True):
        assert row[1:6] == compute_expected_phrase_stats(text)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert ("mit" in row.labels) == ("MIT License" in (text or ""))
        assert row.score == bool(row.labels)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(result_df)
    )


def test_rows_with_duplicate_or_null_ids_keep_separate_findings(spark, tmp_path):
    texts = ["All rights reserved", "under CC BY", "under CC BY", "neither", None]
    rows = [(doc_id, text) for doc_id in (None, 7) for text in texts]

    result_df = queries.license_findings(spark, write_corpus(tmp_path, documents=rows))

    expected = [(doc_id, *compute_expected_phrase_stats(text)) for doc_id, text in rows]
    assert to_multiset(result_df.select(result_df.columns[:6])) == to_multiset(expected)


def test_merges_and_verifies_adjacent_alignment_diagonals(spark):
    words = [f"w{n}" for n in range(40)]
    cases = [
        ["x", "y", *words, *words],
        [*words[:10], "added", "twice", *words[10:25], *words[26:]],
        [*words[:20], "changed", *words[21:]],
        words[:20],
        [*words[:20], *["far"] * 30, *words[20:]],
        [*words[20:], *words[:20]],
    ]
    docs_df = make_documents_df(spark, map(" ".join, cases))
    docs_df = docs_df.union(docs_df).withColumns(
        dict.fromkeys(("id", "hash", "label"), lit("clash"))
    )

    templates = [Template("none", "..."), Template("own", " ".join(words))]
    matches_df = licenses.find_licenses(docs_df, templates)

    assert sorted(matches_df.collect()) == [
        (0, 1, "own", 2, 42, 1.0),
        (0, 1, "own", 42, 82, 1.0),
        (1, 1, "own", 0, 41, pytest.approx(39 / 41)),
        (2, 1, "own", 0, 40, pytest.approx(39 / 40)),
    ]


def test_repeated_fragments_do_not_mask_adjacent_fuzzy_matches(spark):
    words = [f"w{n}" for n in range(40)]
    edited = [*words[:20], "changed", *words[21:]]
    fragments = words[:3] * 30
    cases = [
        [*fragments, *edited],
        [*edited, *words[-3:] * 30],
        [*edited, *words[-3:] * 15, *fragments, *edited],
        [*words[:20], *words[16:]],
        fragments,
    ]

    docs_df = make_documents_df(spark, map(" ".join, cases))
    matches_df = licenses.find_licenses(docs_df, [Template("own", " ".join(words))])

    assert sorted(matches_df.select("doc_id", "first_word", "end_word").collect()) == [
        (0, 90, 130),
        (1, 0, 40),
        (2, 0, 40),
        (2, 175, 215),
        (3, 0, 44),
    ]


def test_edited_notices_match_only_their_own_label(spark):
    edited = [
        text.replace(" of ", " OF THE ", 1).replace(", ", ",\n * ")
        for _, text in NOTICES
    ]
    matches_df = licenses.find_licenses(make_documents_df(spark, edited), NOTICES)
    assert [(row.doc_id, row.label) for row in collect_sorted(matches_df)] == [
        (n, notice.label) for n, notice in enumerate(NOTICES)
    ]

"""The corrupted texts are synthetic test data."""

import zlib

import pytest
from pyspark.sql.functions import expr, lit

from jobweave.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_prose,
    read_rows,
    write_corpus,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    texts = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    flipped_labels = [
        (i, 1 - label if is_held_out(i) else label or None)
        for i, label in labels.items()
    ]

    rows = collect_sorted(queries.quality_scores(spark, medium_dir))

    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    flipped_dir = write_corpus(tmp_path, documents=texts, labels=flipped_labels)
    assert collect_sorted(queries.quality_scores(spark, flipped_dir)) == rows


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark):
    def make_corrupted_text(n):
        words = generate_prose(n, 150).split()
        return (" | ".join(words), " ".join(words).upper(), " ".join(words[:1] * 150))[
            n % 3
        ]

    texts = [
        generate_prose(n, 40 + n % 300) if n < 700 else make_corrupted_text(n)
        for n in range(1000)
    ]
    texts += [
        *[make_corrupted_text(0)] * 500,
        *EDGE_CASE_TEXTS,
        generate_prose(0, 60_000),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"features": lit(0), "score": lit("clash")}
    )
    features_df = quality.with_quality_features(docs_df)

    model = quality.fit_quality_model(
        features_df, expr("doc_id < 700 AND doc_id % 3 = 0"), max_rows=900
    )
    scores = [
        row.score
        for row in collect_sorted(quality.with_quality_scores(features_df, model))
    ]

    assert model.prior == pytest.approx(0.7, abs=0.04)
    assert (
        sum((score >= 0.3) == (n < 700) for n, score in enumerate(scores[:1000])) >= 980
    )
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)


def test_scores_default_to_half_without_positive_labels(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=enumerate(EDGE_CASE_TEXTS), labels=[(1, 0), (2, None)]
    )
    assert {row.score for row in queries.quality_scores(spark, data_dir).collect()} == {
        0.5
    }

import math
import random
import zlib
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit

from jobweave.llm import language, queries
from jobweave.llm.model_sets import BroadcastModels, JoinedModels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_prose,
    read_rows,
    table,
    write_corpus,
)

SYLLABLES = {
    "one": "ta ko mi ren sol du ve lan ir os",
    "two": "schü ber ung ta äch zen pf ig",
}


def extract_ngrams(text, order):
    letters = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")[1:]
    padded = " " * (order - 1) + letters
    return [padded[start : start + order] for start in range(len(letters))]


def kneser_ney_entropy(training, text, order):
    """Compute reference cross-entropy with a dict-based version of the Kneser-Ney recursion."""
    counts = {
        order: Counter(
            ngram for doc in training for ngram in extract_ngrams(doc, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def compute_probability(ngram):
        if not ngram:
            return 1 / 65536
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        backoff_mass = discount * len(successor_counts) * compute_probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    ngrams = extract_ngrams(text, order)
    return -sum(math.log(compute_probability(ngram)) for ngram in ngrams) / len(ngrams)


@pytest.fixture(scope="module")
def training():
    return [
        (n, generate_prose(n, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    edge_cases = [
        (-1, None, "one"),
        (-2, "123", "digits"),
        (-3, "unlabelled words", None),
    ]
    return language.fit_language_model(
        spark.createDataFrame(table("documents", training + edge_cases))
    )


def test_cross_entropy_matches_reference_implementation(spark, training, model):
    texts = [
        generate_prose(-1, 12, SYLLABLES["one"]),
        generate_prose(-2, 12, SYLLABLES["two"]),
        "Tako, xyz 日本!",
        "a",
    ]

    rows = collect_sorted(
        language.identify_language(make_documents_df(spark, texts), model)
    )

    for row, text in zip(rows, texts, strict=True):
        entropies = {
            lang: kneser_ney_entropy(
                [t for _, t, label in training if label == lang], text, model.order
            )
            for lang in SYLLABLES
        }
        assert row.lang_pred == min(entropies, key=entropies.get)
        assert row.cross_entropy == pytest.approx(entropies[row.lang_pred])


def test_rejects_unknown_languages_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    known = [
        generate_prose(-n, num_words, SYLLABLES["two"])
        for n, num_words in enumerate((3, 20, 200, 60_000), 1)
    ]
    unknown = [
        generate_prose(1, 60, "qwy xx jh brr fl"),
        "Это предложение написано на другом языке.",
    ]
    texts = [*known, *unknown, "12 + 34 = 😀", *EDGE_CASE_TEXTS]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"score": lit("clash"), "lang": lit("one")}
    )

    rows = collect_sorted(language.identify_language(docs_df, model))

    assert [(row.lang_pred, row.rejected) for row in rows[:4]] == [("two", False)] * 4
    assert all(row.rejected and row.score < 0.5 for row in rows[4:10])
    for row, text in zip(rows, texts, strict=True):
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= row.score <= 1


def test_small_model_identifies_languages_including_single_document_language(
    spark, training
):
    docs_df = spark.createDataFrame(
        table("documents", [*training, (999, "αβγ αβδ γδα", "three")])
    )
    small_model = language.fit_language_model(docs_df, order=3, broadcast_limit=600)
    predictions = language.identify_language(docs_df, small_model).collect()
    assert all(row.lang == row.lang_pred for row in predictions)


def test_many_low_resource_languages_do_not_degrade_high_resource_language(spark):
    # Use synthetic text of random letters to get many distinct n-grams.
    long_text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=6000))
    rows = [(0, long_text, "large"), *((n, "αβγ", f"small{n}") for n in range(1, 300))]
    fitted_model = language.fit_language_model(
        spark.createDataFrame(table("documents", rows))
    )

    row = language.identify_language(
        make_documents_df(spark, [long_text[:60]]), fitted_model
    ).first()

    assert row.lang_pred == "large"
    assert row.cross_entropy == pytest.approx(
        kneser_ney_entropy([long_text], long_text[:60], fitted_model.order)
    )


def test_join_fallback_matches_broadcast_models(spark, training, model, monkeypatch):
    monkeypatch.setattr("jobweave.llm.model_sets.BLOCK_BYTES", 2000)
    training_df = spark.createDataFrame(table("documents", training))
    texts = [text for _, text, _ in training[:30]] * 2 + [
        "Tako, xyz 日本!",
        *EDGE_CASE_TEXTS,
    ]

    joined_model = language.fit_language_model(training_df, broadcast_limit=0)

    assert isinstance(joined_model.models, JoinedModels) and isinstance(
        model.models, BroadcastModels
    )
    assert (joined_model.usual, joined_model.margin) == (model.usual, model.margin)
    for input_texts in (texts, [None], []):
        docs_df = make_documents_df(spark, input_texts).withColumns(
            {"score": lit("clash"), "block": lit(1)}
        )
        expected = collect_sorted(language.identify_language(docs_df, model))
        assert (
            collect_sorted(language.identify_language(docs_df, joined_model))
            == expected
        )


def test_held_out_documents_are_predicted_but_excluded_from_training(
    spark, small_dir, tmp_path
):
    def is_held_out(doc):
        return zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2

    docs = sorted(read_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    masked = [
        (d["doc_id"], d["text"], "hidden" if is_held_out(d) else d["lang"])
        for d in docs
    ]

    rows = collect_sorted(
        queries.language_predictions(spark, write_corpus(tmp_path, documents=masked))
    )

    assert [row.held_out for row in rows] == list(map(is_held_out, docs))
    is_correct = [
        row.lang_pred == doc["lang"] for row, doc in zip(rows, docs) if row.held_out
    ]
    assert (
        sum(is_correct) >= 0.95 * len(is_correct)
        and sum(row.rejected for row in rows) <= 2
    )

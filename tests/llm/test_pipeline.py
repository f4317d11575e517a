"""Corpus pipeline tests. The injected duplicates, passages and credentials are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from jobweave.llm import bpe, queries
from jobweave.llm.tables import read_corpus_table
from jobweave.scratch import materialize
from tests.llm.corpus import generate_prose, write_corpus


def test_each_stage_removes_only_its_target_records(spark, tmp_path):
    benchmark_text = generate_prose("item", 30)
    long_text = generate_prose("long", 30_000)
    clean_texts = dict(enumerate(generate_prose(n, 200) for n in range(100))) | {
        100: long_text
    }
    rejects_by_stage = {
        "language_id": {
            200: None,
            201: "",
            202: "12 34",
            203: "Совсем другой язык. " * 20,
        },
        "simhash_near_dedup": {
            210: clean_texts[0],
            211: clean_texts[0].upper(),
            212: long_text + " Tako.",
        },
        "benchmark_decontamination": {
            220: f"{generate_prose('a', 80)} {benchmark_text} {generate_prose('b', 80)}"
        },
    }
    texts_with_secrets = {230: f'{generate_prose("c", 300)} token = "{"9f3a07c1" * 4}"'}
    texts = (
        clean_texts
        | texts_with_secrets
        | {i: text for cases in rejects_by_stage.values() for i, text in cases.items()}
    )
    rows = [
        (i, text, "one" if i in clean_texts else None, None, None)
        for i, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[5]], benchmark=[(1, benchmark_text)]
    )
    conflicting_columns = (
        "score",
        "rejected",
        "fingerprint",
        "n_hit",
        "secrets",
        "document",
        "token_ids",
    )
    docs_df = read_corpus_table(spark, data_dir, "documents")
    docs_df = docs_df.withColumns(dict.fromkeys(conflicting_columns, lit("mine")))
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        remaining_ids -= rejects_by_stage.get(name, {}).keys()
        output_rows = docs_df.collect()
        duplicate_ids = [5] if name == "language_id" else []
        assert sorted(row.doc_id for row in output_rows) == sorted(
            [*remaining_ids, *duplicate_ids]
        ), name
        assert docs_df.dtypes == expected_dtypes and {
            row[c] for row in output_rows for c in conflicting_columns
        } == {"mine"}

    redacted = f'{generate_prose("c", 300)} token = "[SECRET]"'
    assert {row.doc_id: row.text for row in output_rows} == clean_texts | {
        230: redacted
    }
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded_rows = bpe.decode(
        tokens_df, bpe.load_vocabulary(spark), readable=True
    ).collect()
    assert {row.doc_id: "".join(row.decoded.split()) for row in decoded_rows} == {
        row.doc_id: "".join(row.text.lower().split()) for row in output_rows
    }


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.page_texts,
        queries.similar_vectors,
        queries.license_findings,
        queries.quality_scores,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_conversation_digests_handles_empty_input(spark):
    turns_df = spark.createDataFrame(
        [], "conv_id long, turn long, role string, text string"
    )
    assert queries.conversation_digests(turns_df).collect() == []

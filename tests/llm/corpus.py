"""Test data and helpers for the corpus operators. All content is synthetic."""

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's 42%, DON'T... 'll''re",
    "ΟΔΟΣ İstanbul Straße ǅ K ﬁn é é Å",
    "no\xa0break thin\x85next\x1cunit​zero﻿mark",
    "日本語のテキスト 😀👍🏽 ٣ ½",
    "nul\x00byte <|endoftext|><|ENDOFTEXT|>a<|startoftext|>",
    "repeated row",
    "repeated row",
]


def generate_prose(seed, num_words, syllables="ta ko mi ren sol du ve lan ir os"):
    """Generate sentences in a synthetic language where short words are the most frequent."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    sentences = []
    while num_words > 0:
        length = min(rng.randint(4, 14), num_words)
        syllable_counts = (rng.choice((1, 1, 2, 3, 4)) for _ in range(length))
        sentence = [
            "".join(rng.choices(syllable_pool, k=count)) for count in syllable_counts
        ]
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice((". ", ". ", ", ", ".\n"))
        )
        num_words -= length
    return "".join(sentences).rstrip(", .\n") + "."


def table(name, rows):
    """Build the named corpus table in Arrow from tuples; missing trailing columns are null."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark, texts):
    return spark.createDataFrame(table("documents", enumerate(texts))).select(
        "doc_id", "text"
    )


def write_corpus(data_dir, **rows_by_table):
    """Write all corpus tables as Parquet files; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_sorted(df):
    """Collect a DataFrame and sort its rows by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def plain_words(text):
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from jobweave.llm import decontamination, queries
from jobweave.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    plain_words,
    generate_prose,
    read_rows,
    sha256,
    table,
    write_corpus,
)


def compute_expected_overlaps(texts, items, ngram_size):
    """Yield the word count, matched word count and sorted benchmark item IDs for each text."""
    ngram_index = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                str(item_id)
            )
    for text in texts:
        words = plain_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "length, letters", [(0, 1), (1, 1), (63, 1), (127, 2), (700, 3), (700, 300)]
)
def test_fm_index_finds_all_occurrences(length, letters):
    rng = np.random.default_rng(length)
    text = rng.integers(1, letters + 1, length).tolist()
    query = np.array(
        [*text[:40], -1, *rng.integers(1, max(text, default=0) + 1, 40 * bool(text))]
    )
    phrases = [(pos, n) for n in (1, 2, 5) for pos in range(len(query) - n + 1)]

    index = FMIndex(np.array(text, np.int32))
    rows, counts = index.search(query, *np.array(phrases).T)

    assert build_suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(length + 1), key=lambda pos: text[pos:]
    )
    for (start, n), row, count in zip(phrases, rows, counts):
        phrase = query[start : start + n].tolist()
        expected_positions = [
            pos for pos in range(length) if text[pos : pos + n] == phrase
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected_positions


def test_benchmark_overlap_matches_brute_force(spark, tmp_path, small_dir):
    items = [tuple(row.values()) for row in read_rows(small_dir, "benchmark")]
    items += [
        (100, "Repeated, ROW"),
        (100, "one"),
        (9, "repeated row"),
        (101, None),
        (102, "..."),
    ]
    texts = [
        *(row["text"] for row in read_rows(small_dir, "documents")),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "repeated",
        "row",
        f"{generate_prose(1, 50_000)} {items[3][1].upper()} {items[4][1]}",
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts), benchmark=items)

    rows = collect_sorted(queries.benchmark_overlap(spark, data_dir))

    assert [row[1:] for row in rows] == [
        (num_words, num_matched, len(ids), sha256(",".join(ids)), num_matched > 0)
        for num_words, num_matched, ids in compute_expected_overlaps(texts, items, 10)
    ]
    assert 5 < sum(row.contaminated for row in rows) < 30
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert rows == sorted(conn.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall())


def test_small_shards_and_chunked_benchmark_match_brute_force(spark):
    rng = random.Random(7)

    def sample_text(max_words):
        return " ".join(rng.choices(["a", "B", "é", "d"], k=rng.randint(0, max_words)))

    texts = [sample_text(25) for _ in range(150)]
    items = [(n % 9, f"d {sample_text(7)} a") for n in range(12)]
    benchmark_df = spark.createDataFrame(table("benchmark", items))

    contamination_df = decontamination.find_contamination(
        make_documents_df(spark, texts),
        benchmark_df,
        window_words=5,
        shard_bytes=300,
        benchmark_bytes=70,
    )

    rows = [
        (row.n_words, row.n_hit, row.item_ids)
        for row in collect_sorted(contamination_df)
    ]
    assert rows == list(compute_expected_overlaps(texts, items, 5))


def test_removes_merged_passages_by_code_point_offsets(spark):
    texts = ["😀 é One two, three FOUR! ñ two three end", None, "clean"]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"passages": lit(1), "n_hit": lit("clash")}
    )
    benchmark_df = spark.createDataFrame(
        table("benchmark", [(None, "one two three four")])
    )

    contamination_df = decontamination.find_contamination(
        docs_df, benchmark_df, window_words=2
    )
    rows = collect_sorted(decontamination.remove_passages(contamination_df))

    assert [row.text for row in rows] == ["😀 é ! ñ  end", None, "clean"]
    assert (rows[0].passages, rows[0].item_ids) == (
        [(2, 6, 4, 23), (7, 9, 27, 36)],
        [""],
    )

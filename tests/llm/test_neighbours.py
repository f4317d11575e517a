import numpy as np
import pytest
from pyspark.sql.functions import lit

from jobweave.llm import neighbours, queries
from jobweave.llm.prefix_forest import HASH_BITS, PrefixForest
from tests.llm.corpus import read_rows, table


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(8)
    centroids = rng.standard_normal((count // 20, 32))
    return np.repeat(centroids, 20, axis=0) + 0.3 * rng.standard_normal((count, 32))


def test_ascent_visits_rows_in_longest_common_prefix_order():
    vectors = normalize_vectors(generate_clustered_vectors(400))
    forest = PrefixForest(vectors[1:], trees=4)
    query_hashes, *indexed_hashes = forest.hashes(vectors)
    prefix_lengths = np.array(
        [
            HASH_BITS - int((query_hashes ^ row).min()).bit_length()
            for row in indexed_hashes
        ]
    )

    stages = {tuple(np.flatnonzero(visited)) for visited in forest.ascent(query_hashes)}

    assert stages == {
        tuple(np.flatnonzero(prefix_lengths >= length)) for length in prefix_lengths
    }
    [candidates] = forest.candidates(query_hashes[None], wanted=50)
    assert tuple(candidates) == min(
        (stage for stage in stages if len(stage) >= 50), key=len
    )


def test_clustered_vectors_need_few_candidates():
    vectors = normalize_vectors(generate_clustered_vectors(4000))
    forest = PrefixForest(vectors, neighbours.NUM_TREES)
    for query_idx in range(0, 4000, 200):
        [candidates] = forest.candidates(forest.hashes(vectors[[query_idx]]), wanted=30)
        assert len(candidates) < 100 and set(
            np.argsort(-vectors @ vectors[query_idx])[:6]
        ) <= set(candidates)


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, small_dir):
    rows = sorted(read_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = normalize_vectors(np.array([row["embedding"] for row in rows]))
    similarities = vectors @ vectors.T - 3 * np.eye(len(rows))

    actual = queries.similar_vectors(spark, small_dir).collect()

    expected = {
        (q, v)
        for q in range(0, len(rows), 50)
        for v in np.argsort(-similarities[q])[:5]
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-12
        for row in actual
    )


def test_search_handles_duplicate_vectors_across_shards_and_blocks(spark):
    matrix = np.random.default_rng(9).standard_normal((1800, 24))
    matrix[::3] = matrix[0]
    vectors_df = spark.createDataFrame(table("embeddings", enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    neighbours_df = neighbours.nearest_neighbours(
        vectors_df, queries_df, shard_size=700, block_size=50
    )

    rows = neighbours_df.collect()
    assert [row.vec_id for row in sorted(rows) if row.query_id == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]
    exact_df = neighbours.exact_neighbours(vectors_df, queries_df)
    assert neighbours.compute_recall(spark.createDataFrame(rows), exact_df) >= 0.9


def test_excludes_invalid_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [0.0, 1e-200]),
        (12, [3e200, 4e200]),
        (12, [3e200, 4e200]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("id", "shard", "score", "rank"), lit("clash"))
    )

    neighbours_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 10")
    )

    assert sorted(neighbours_df.collect()) == [
        (10, 1, 12, pytest.approx(0.6)),
        (10, 2, 11, 0.0),
    ]

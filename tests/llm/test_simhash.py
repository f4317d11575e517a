import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit

from jobweave.llm import queries, simhash
from jobweave.llm.vantage import VantagePointTree, build_field_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_prose,
    read_rows,
    write_corpus,
)
from tests.tables import to_multiset, get_physical_plan


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's component, using all-pairs Hamming distances."""
    points = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    labels = np.arange(len(points))
    while (
        (new_labels := np.where(adjacency, labels, len(points)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_clustered_fingerprints():
    """Generate random fingerprints, chains with 3- to 6-bit steps, a dense cluster and duplicates."""
    rng = random.Random(3)

    def flip_bits(point, n_bits, bit_width=64):
        return point ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    points = [rng.getrandbits(64) for _ in range(500)]
    for _ in range(900):
        points.append(flip_bits(rng.choice(points), rng.randint(3, 6)))
    points += [
        flip_bits(points[0], rng.randint(0, 9), bit_width=30) for _ in range(700)
    ]
    return [*points, 0, 0, 2**64 - 1]


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_every_near_pair_is_found_by_at_least_one_tree(max_distance):
    points = np.array(generate_clustered_fingerprints(), np.uint64)
    is_candidate = np.zeros((len(points), len(points)), bool)
    for metric in build_field_metrics(max_distance):
        tree = VantagePointTree(points, metric, max_distance, leaf_size=8)
        leaf_ids = tree.homes(points)
        for leaf, query_indices in tree.reachable(points):
            is_candidate[np.ix_(query_indices, leaf_ids == leaf)] = True
            assert len(np.unique(points[leaf_ids == leaf])) <= 8

    assert is_candidate[
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    ].all()
    assert is_candidate[1:500, 1:500].mean() < 0.25


def test_sharded_clustering_matches_brute_force(spark):
    points = generate_clustered_fingerprints()
    fingerprints = pa.table(
        {"id": range(len(points)), "fingerprint": np.array(points, "u8").view("i8")}
    )

    clusters_df = simhash.cluster_fingerprints(
        spark.createDataFrame(fingerprints), 4, shard_size=100
    )

    assert [
        row.component_id for row in collect_sorted(clusters_df)
    ] == find_connected_components(points, 4)


def test_near_duplicates_query_matches_brute_force(spark, tmp_path, small_dir):
    texts = [row["text"] for row in read_rows(small_dir, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 70_000),
        generate_prose(1, 70_000).upper() + " and a few more words",
    ]
    points = [fingerprint(text) for text in texts]

    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    rows = collect_sorted(queries.near_duplicates(spark, data_dir))

    assert [row.fingerprint for row in rows] == [f"{point:016x}" for point in points]
    assert [row.component_id for row in rows] == find_connected_components(points, 4)
    assert rows[-1].component_id == rows[-2].doc_id


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (8, None),
        (9, ""),
        (None, "lone"),
        (1, "other"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    conflicting_columns = dict.fromkeys(
        ("fingerprint", "component_id", "id", "row"), lit("mine")
    )

    deduplicated_df = simhash.drop_near_duplicates(
        docs_df.withColumns(conflicting_columns)
    )

    expected = [(3, "A  b"), (8, None), (None, "lone"), (1, "other")]
    assert to_multiset(deduplicated_df) == to_multiset(
        [(*row, *["mine"] * 4) for row in expected]
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_deduplication_keeps_every_cluster_with_null_or_duplicate_ids(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    originals = [(1, "one"), (1, "two"), (None, "three"), (None, "four"), (2, "five")]
    duplicates = [(None, "one"), (2, "two")]
    docs_df = spark.createDataFrame(originals + duplicates, "doc_id long, text string")

    deduplicated_df = simhash.drop_near_duplicates(docs_df)

    assert ("Exchange hashpartitioning" in get_physical_plan(deduplicated_df)) == (
        broadcast_limit == "-1"
    )
    assert to_multiset(deduplicated_df) == to_multiset(originals)

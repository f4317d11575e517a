"""Approximate nearest neighbour search by cosine similarity, using one LSH forest per shard.

Vectors are hash-partitioned by id, so identical vectors are spread across shards. Query blocks are
replicated to every shard, and neither side is broadcast or collected. Each forest tunes its
candidate count by measuring recall against a brute-force scan for a sample of its rows: clustered
embeddings need few candidates, noisy ones more. Candidates are then scored exactly.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
)

from jobweave.llm.prefix_forest import PrefixForest
from jobweave.operators.ranking import top_per_group

NUM_TREES = 128
TARGET_RECALL = 0.98
NUM_PROBES = 128
SHARD_SIZE = 16_384
BLOCK_SIZE = 16_384

# Maps (shard unit vectors, query unit vectors, neighbours per shard) to each query's candidates.
_SearchFn = Callable[[np.ndarray, np.ndarray, int], Iterable[np.ndarray]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    trees: int = NUM_TREES,
    target_recall: float = TARGET_RECALL,
    probes: int = NUM_PROBES,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to `count` approximate nearest neighbours for each query.

    Output columns are `query_id`, `rank`, the id and `score` (double-precision cosine similarity).
    Ties go to the smaller integer id. A query never matches its own id or vectors of a different
    dimension. Rows are skipped if the id is null, or the vector is null, zero or has a null or
    non-finite component. Duplicate rows count once, other columns are ignored, and the result is
    empty if either input is empty.

    Each shard indexes all its rows and tunes its search to `target_recall` on `probes` of them.
    """

    def search(
        unit_vectors: np.ndarray, query_vectors: np.ndarray, k: int
    ) -> Iterable[np.ndarray]:
        forest = PrefixForest(unit_vectors, trees)
        num_candidates = _tune_candidate_count(
            forest, unit_vectors, k, target_recall, probes
        )
        return forest.candidates(
            forest.hashes(query_vectors), max(num_candidates, count + 1)
        )

    inputs = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    neighbours = _find_nearest(*inputs, count, search, shard_size, block_size)
    return neighbours.withColumnRenamed("id", id_column)


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return exact neighbours by brute force, with the same semantics as `nearest_neighbours`."""

    def scan(
        unit_vectors: np.ndarray, query_vectors: np.ndarray, _k: int
    ) -> Iterable[np.ndarray]:
        return [np.arange(len(unit_vectors))] * len(query_vectors)

    inputs = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    return _find_nearest(
        *inputs, count, scan, SHARD_SIZE, BLOCK_SIZE
    ).withColumnRenamed("id", id_column)


def compute_recall(
    approximate: DataFrame, exact: DataFrame, id_column: str = "vec_id"
) -> float:
    """Return the fraction of `exact` neighbours in `approximate`, or 1 if `exact` is empty."""
    hits = approximate.select("query_id", id_column, lit(1).alias("hit"))
    pairs = exact.select("query_id", id_column).join(
        hits, ["query_id", id_column], "left"
    )
    return pairs.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(col(id_column).cast("long"), col(vector_column)).toDF("id", "vector")
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _find_nearest(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    search: _SearchFn,
    shard_size: int,
    block_size: int,
) -> DataFrame:
    shards = vectors.count() // shard_size + 1
    blocks = queries.count() // block_size + 1
    # The global top-k are at least as close as k neighbours taken evenly from the shards.
    k_per_shard = math.ceil(count / shards)

    def assign_cells(
        df: DataFrame,
        bucket_column: str,
        buckets: int,
        replica_column: str,
        replicas: int,
    ) -> DataFrame:
        df = df.withColumn(bucket_column, pmod(F.hash("id"), lit(buckets)))
        return df.withColumn(
            replica_column, explode(sequence(lit(0), lit(replicas - 1)))
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_cell(
            cell, count, lambda shard, block: search(shard, block, k_per_shard)
        )

    index_df = assign_cells(vectors, "shard", shards, "block", blocks).withColumn(
        "asks", lit(False)
    )
    query_df = assign_cells(queries, "block", blocks, "shard", shards).withColumn(
        "asks", lit(True)
    )
    cells = index_df.unionByName(query_df).withColumns(
        {"cell": col("shard") * blocks + col("block"), "width": size("vector")}
    )
    # Cells are small but compute-heavy, so partition them round-robin rather than by hash or size.
    neighbours = (
        cells.repartitionById(
            min(shards * blocks, _get_shuffle_partitions(cells)), "cell"
        )
        .groupBy("cell", "width")
        .applyInArrow(search_cell, "query_id long, id long, score double")
    )
    top_k = top_per_group(neighbours, ["query_id"], [desc("score"), "id"], count)
    return top_k.select("query_id", col("rank").cast("int"), "id", "score")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _search_cell(cell: pa.Table, count: int, search: Callable) -> pa.Table:
    cell = cell.sort_by("id")
    ids = cell["id"].to_numpy()
    is_query = cell["asks"].to_numpy()
    components = cell["vector"].combine_chunks().flatten().to_numpy()
    matrix = components.astype(float).reshape(len(ids), -1)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    index_rows = _deduplicate_vectors(ids, matrix, ~is_query)
    query_rows = _deduplicate_vectors(ids, matrix, is_query)

    results = [(ids[:0], ids[:0], norms[:0])]
    if len(index_rows) and len(query_rows):
        unit_vectors = (matrix / norms[:, None]).astype(np.float32)
        for query, candidates in zip(
            query_rows, search(unit_vectors[index_rows], unit_vectors[query_rows])
        ):
            rows = index_rows[candidates]
            rows = _shortlist_candidates(
                unit_vectors, rows[ids[rows] != ids[query]], query, count
            )
            # Unlike matmul, einsum gives identical rows identical results regardless of position.
            dot_products = np.einsum("ij,j->i", matrix[rows], matrix[query])
            scores = dot_products / (norms[rows] * norms[query])
            top_k = np.argsort(-scores, kind="stable")[:count]
            results.append(
                (np.full(len(top_k), ids[query]), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(part) for part in zip(*results)], ["query_id", "id", "score"]
    )


def _deduplicate_vectors(
    ids: np.ndarray, matrix: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    rows = {(ids[row], matrix[row].tobytes()): row for row in np.flatnonzero(mask)}
    return np.fromiter(rows.values(), np.int64)


def _shortlist_candidates(
    unit_vectors: np.ndarray, rows: np.ndarray, query: int, count: int
) -> np.ndarray:
    """Return the rows that could be in the top `count`, allowing for float32 rounding error."""
    if len(rows) <= count:
        return rows
    approx_scores = unit_vectors.take(rows, axis=0) @ unit_vectors[query]
    tolerance = 2 * (unit_vectors.shape[1] + 2) * np.finfo(np.float32).eps
    return rows[
        approx_scores >= np.partition(approx_scores, -count)[-count] - tolerance
    ]


def _tune_candidate_count(
    forest: PrefixForest,
    unit_vectors: np.ndarray,
    k: int,
    target_recall: float,
    probes: int,
) -> int:
    """Return the smallest candidate count whose recall@k on probe rows meets `target_recall`."""
    probe_rows = np.arange(0, len(unit_vectors), math.ceil(len(unit_vectors) / probes))
    required_counts = []
    for probe, signatures in zip(probe_rows, forest.hashes(unit_vectors[probe_rows])):
        nearest = np.argpartition(
            unit_vectors @ -unit_vectors[probe], min(k, len(unit_vectors) - 1)
        )[: k + 1]
        missing = nearest[nearest != probe]
        min_candidates = 1
        for visited in forest.ascent(signatures):
            required_counts += [min_candidates] * np.count_nonzero(visited[missing])
            missing = missing[~visited[missing]]
            min_candidates = np.count_nonzero(visited) + 1
            if not len(missing):
                break
    return int(np.quantile(required_counts or [1], target_recall, method="higher"))

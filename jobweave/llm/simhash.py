"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated before comparison. The upper levels of each tree, fitted on a sample,
partition the distinct fingerprints into shards. Each fingerprint is indexed in one shard and
probes other shards within its search radius. Each shard searches a local tree and emits only
enough edges to connect its matches. The sample affects shard balance but never the result.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from jobweave.llm.blocks import with_computed
from jobweave.llm.expressions import document_key, sanitize_text
from jobweave.llm.vantage import HammingMetric, VantagePointTree, build_field_metrics
from jobweave.operators.graphs import connected_components
from jobweave.operators.joins import lookup
from jobweave.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 8192
MAX_SAMPLE = 2_000_000

_SEED = 42
_SAMPLES_PER_SHARD = 64
_LEAF_SIZE = 128
_SHINGLE_BATCH_SIZE = 1 << 15
_ROUTING_BATCH_SIZE = 1 << 19
_SHARD_CHUNK_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 8192
_EDGE_BATCH_SIZE = 1 << 20


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a SimHash `fingerprint` column: the bits set in over half the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than `shingle_words`
    words forms a single shingle. Null text and text without words have fingerprint 0.
    """

    def compute(texts: pa.Array):
        fingerprints = [
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [np.frombuffer(b"".join(fingerprints), np.int64)]

    return with_computed(
        docs, [sanitize_text(text_column)], "fingerprint long", compute
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with only its id, `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum id in the connected component. Null texts and texts without words count as duplicates
    of each other. A row with a null id can connect other rows but never supplies the component id.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    fingerprints = with_fingerprints(docs, text_column, shingle_words)
    fingerprints = materialize(
        fingerprints.select(col(id_column).alias("id"), "fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each component, with all its columns unchanged.

    Exact duplicates are reduced to one row. Null ids sort last, and different texts with the same
    id are treated separately, so no component is lost. Text is shuffled only if the keys of the
    dropped rows exceed Spark's broadcast threshold.
    """
    keyed = docs.select(
        document_key(id_column, text_column), sanitize_text(text_column), struct("*")
    )
    keyed = keyed.toDF("key", "text", "row")
    groups = find_near_duplicate_groups(
        keyed, "key", "text", shingle_words, max_distance
    )
    key_counts = groups.groupBy(
        "key", (col("key") == col("component_id")).alias("stays")
    ).count()
    duplicates = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))

    unique_docs = lookup(keyed, duplicates.select("key"), "key", "anti").select("row.*")
    keys_to_dedupe = duplicates.filter("stays").select("key")
    if keys_to_dedupe.isEmpty():
        return unique_docs
    return unique_docs.union(
        lookup(keyed, keys_to_dedupe, "key", "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Add `component_id` to a DataFrame of `id` and `fingerprint`. The input is read twice.

    Shards hold up to about `shard_size` fingerprints. They are larger only if reaching that size
    would require sampling more than `max_sample` fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    edges = _find_spanning_edges(
        distinct.select("fingerprint"), max_distance, shard_size, max_sample
    )
    members = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct.join(members, "fingerprint", "left"))

    connected = members.filter(col("component").isNotNull())
    component_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup(connected, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    singletons = members.filter(col("component").isNull()).select(
        "fingerprint", "first_id"
    )
    return lookup(fingerprints, labelled.union(singletons), "fingerprint")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_spanning_edges(
    distinct: DataFrame, max_distance: int, shard_size: int, max_sample: int
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same components as all pairs within `max_distance`."""
    fraction = min(
        _SAMPLES_PER_SHARD / shard_size, max_sample / max(distinct.count(), 1)
    )
    sampled = distinct.filter(
        pmod(xxhash64("fingerprint"), lit(2**40)) < fraction * 2**40
    )
    sample = _to_uint64(sampled.toArrow()["fingerprint"])
    metrics = build_field_metrics(max_distance)
    trees = [
        VantagePointTree(sample, metric, max_distance, _SAMPLES_PER_SHARD)
        for metric in metrics
    ]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["tree", "shard", "visiting", "points"]
        arrays = (_to_uint64(batch["fingerprint"]) for batch in batches)
        for points in _rebatch_arrays(arrays, _ROUTING_BATCH_SIZE):
            for chunks in batched(
                _route_to_shards(points, trees), _SHARD_CHUNK_BATCH_SIZE
            ):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*chunks)], column_names
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        for (tree_id, _), group in groupby(rows, lambda row: row[:2]):
            chunks = (
                (is_probe.as_py(), _to_uint64(points.values))
                for *_, is_probe, points in group
            )
            for endpoints in _find_shard_edges(
                chunks, metrics[tree_id.as_py()], max_distance
            ):
                yield pa.record_batch(
                    [nodes.view(np.int64) for nodes in endpoints], ["a", "b"]
                )

    return (
        distinct.mapInArrow(
            route_batches, "tree long, shard long, visiting boolean, points array<long>"
        )
        .repartition("tree", "shard")
        .sortWithinPartitions("tree", "shard", "visiting")
        .mapInArrow(search_shards, "a long, b long")
    )


def _route_to_shards(
    points: np.ndarray, trees: list[VantagePointTree]
) -> Iterator[tuple]:
    """Yield points by tree and shard. Cross-shard probes go only to higher-numbered shards."""
    for tree_id, tree in enumerate(trees):
        shard_ids = tree.homes(points)
        for shard, indices in tree.reachable(points):
            for is_probe, mask in (
                (False, shard_ids[indices] == shard),
                (True, shard_ids[indices] < shard),
            ):
                if mask.any():
                    yield tree_id, shard, is_probe, points[indices[mask]].view(np.int64)


def _find_shard_edges(
    chunks: Iterable[tuple[bool, np.ndarray]], metric: HammingMetric, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the edges for one shard.

    The shard's own points must come first and are indexed in memory. Probes from other shards are
    then streamed against the index.
    """
    index = None
    for is_probe, group in groupby(chunks, lambda chunk: chunk[0]):
        arrays = (points for _, points in group)
        if not is_probe:
            index = _ShardIndex(np.concatenate(list(arrays)), metric, max_distance)
            yield index.links(index.residents)
        elif index:
            yield from map(
                index.links,
                _rebatch_arrays(arrays, max(len(index.residents), SHARD_SIZE)),
            )


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= batch_size:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.concatenate(buffer)


class _ShardIndex:
    def __init__(self, points: np.ndarray, metric: HammingMetric, max_distance: int):
        self._tree = VantagePointTree(points, metric, max_distance, _LEAF_SIZE)
        leaf_ids = self._tree.homes(points)
        self.residents = points[np.argsort(leaf_ids)]
        self._leaf_starts = np.searchsorted(
            np.sort(leaf_ids), np.arange(self._tree.leaf_count + 1)
        )
        self._max_distance = max_distance

    def links(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per point, connecting each probe to its indexed neighbours."""
        points = np.concatenate((self.residents, probes))
        roots = np.arange(len(points))
        for pairs in _rebatch_arrays(self._near_pairs(probes), _EDGE_BATCH_SIZE):
            roots = _union_find(roots, pairs[:, 0] + len(self.residents), pairs[:, 1])
        has_edge = points != points[roots]
        return points[has_edge], points[roots[has_edge]]

    def _near_pairs(self, probes: np.ndarray) -> Iterator[np.ndarray]:
        for leaf, indices in self._tree.reachable(probes):
            leaf_start, leaf_end = self._leaf_starts[leaf : leaf + 2]
            for start in range(0, len(indices), _PROBE_BATCH_SIZE):
                batch = indices[start : start + _PROBE_BATCH_SIZE]
                distances = np.bitwise_count(
                    probes[batch, None] ^ self.residents[leaf_start:leaf_end]
                )
                probe_idx, point_idx = np.nonzero(distances <= self._max_distance)
                yield np.column_stack((batch[probe_idx], point_idx + leaf_start))


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorised union-find, and return the minimum node in each node's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)

"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Distances between unrelated fingerprints cluster around 32, so a search of radius 4 would cross
two thirds of all split boundaries. The bits are therefore partitioned into fields, each with its
own tree and a small radius. Fingerprints within the overall radius are guaranteed to be within
the field radius for at least one field.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ALL_BITS = 2**64 - 1
_VANTAGE_TRIALS = 4
_MIN_SPLIT_FRACTION = 0.2


class HammingMetric(NamedTuple):
    """Hamming distance restricted to the bits in `mask`, with its search `radius`."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


def build_field_metrics(max_distance: int) -> list[HammingMetric]:
    """Build metrics over disjoint bit fields.

    A pair that exceeds the radius in every field differs in more than `max_distance` bits.
    """
    radii = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    bit_offsets = [64 * field // len(radii) for field in range(len(radii) + 1)]
    return [
        HammingMetric(2**high - 2**low, r)
        for low, high, r in zip(bit_offsets, bit_offsets[1:], radii)
    ]


class _Fork(NamedTuple):
    metric: HammingMetric
    vantage: np.uint64
    boundary: int
    inner: "_Fork | int"
    outer: "_Fork | int"


class VantagePointTree:
    """Partitions the fingerprint space into numbered leaves of about `leaf_size` points each.

    Internal nodes split on `field_metric`, falling back to all 64 bits where near-duplicates are
    identical in that field.
    """

    def __init__(
        self,
        points: np.ndarray,
        field_metric: HammingMetric,
        max_distance: int,
        leaf_size: int,
    ):
        self._metrics = (field_metric, HammingMetric(_ALL_BITS, max_distance))
        self._leaf_size = leaf_size
        self.leaf_count = 0
        self._root = self._grow(np.unique(points))

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf that contains each point."""
        leaf_ids = np.empty(len(points), np.int64)
        for leaf_id, indices in self._descend(points, widen=False):
            leaf_ids[indices] = leaf_id
        return leaf_ids

    def reachable(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf ID with the indices of points not pruned by the triangle inequality."""
        return self._descend(points, widen=True)

    def _descend(
        self, points: np.ndarray, widen: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
                continue
            distances = node.metric.distances(points[indices], node.vantage)
            radius = node.metric.radius if widen else 0
            stack.append((node.outer, indices[distances + radius > node.boundary]))
            stack.append((node.inner, indices[distances <= node.boundary + radius]))

    def _grow(self, points: np.ndarray) -> _Fork | int:
        if len(points) <= self._leaf_size:
            self.leaf_count += 1
            return self.leaf_count - 1
        for metric in self._metrics:
            candidates = points[:: -(-len(points) // _VANTAGE_TRIALS)]
            split_fraction, boundary, vantage = max(
                _find_median_split(points, metric, v) for v in candidates
            )
            if split_fraction >= _MIN_SPLIT_FRACTION:
                break
        is_inside = metric.distances(points, vantage) <= boundary
        inner = self._grow(points[is_inside])
        outer = self._grow(points[~is_inside])
        return _Fork(metric, vantage, boundary, inner, outer)


def _find_median_split(
    points: np.ndarray, metric: HammingMetric, vantage: np.uint64
) -> tuple:
    """Return (fraction of points on the smaller side, median distance, vantage point)."""
    cumulative_counts = np.cumsum(np.bincount(metric.distances(points, vantage)))
    smaller_side_counts = np.minimum(cumulative_counts, len(points) - cumulative_counts)
    return (
        smaller_side_counts.max() / len(points),
        int(smaller_side_counts.argmax()),
        vantage,
    )

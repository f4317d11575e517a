"""An LSH forest for cosine similarity (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a signature with one bit per random hyperplane. Similar vectors share
long prefixes. A tree is stored as its sorted signatures, so each prefix is a contiguous range.
Prepending the tree index to each signature lets all trees share one array.
"""

from collections.abc import Iterator

import numpy as np

from jobweave.llm.blocks import concat_ranges

HASH_BITS = 48

_BATCH_SIZE = 512


class PrefixForest:
    """An LSH index of unit vectors in which every vector is reachable from any query."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], trees * HASH_BITS)
        )
        self._planes = planes.astype(np.float32)
        self._trees, self._size = trees, len(vectors)
        signatures = self.hashes(vectors).ravel()
        order = np.argsort(signatures)
        self._strings = signatures[order]
        self._rows = (order // trees).astype(np.int32)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the signature of each vector in each tree."""
        signatures = np.zeros((len(vectors), self._trees, 8), np.uint8)
        for start in range(0, len(vectors), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            bits = np.packbits(
                vectors[batch].astype(np.float32) @ self._planes > 0, axis=1
            )
            signatures[batch, :, -HASH_BITS // 8 :] = bits.reshape(
                len(bits), self._trees, -1
            )
        return (
            signatures.view(">u8")[..., 0]
            | np.arange(self._trees, dtype=np.uint64) << HASH_BITS
        )

    def candidates(
        self, query_signatures: np.ndarray, wanted: int
    ) -> Iterator[np.ndarray]:
        """For each query, yield all rows under the longest prefix with at least `wanted` rows."""
        for start in range(0, len(query_signatures), _BATCH_SIZE):
            batch = query_signatures[start : start + _BATCH_SIZE]
            for signatures, length in zip(batch, self._descend(batch, wanted).tolist()):
                for visited in self._ascend(signatures, length):
                    if np.count_nonzero(visited) >= wanted:
                        break
                yield np.flatnonzero(visited)

    def ascent(self, signatures: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative mask of visited rows, from a query's longest match to the root."""
        return self._ascend(signatures, int(self._descend(signatures[None], 1)[0]))

    def _descend(self, query_signatures: np.ndarray, min_entries: int) -> np.ndarray:
        """Binary search for each query's longest prefix with `min_entries` across all trees."""
        lengths = np.zeros(len(query_signatures), np.uint64)
        for step in reversed(range(HASH_BITS.bit_length())):
            next_lengths = np.minimum(lengths + 2**step, HASH_BITS)
            low, high = self._range(
                np.ascontiguousarray(query_signatures.T), next_lengths
            )
            lengths = np.where(
                (high - low).sum(axis=0) >= min_entries, next_lengths, lengths
            )
        return lengths

    def _ascend(self, signatures: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """Shorten the prefix in all trees synchronously, skipping lengths that add no entries."""
        visited = np.zeros(self._size, bool)
        while length >= 0:
            low, high = self._range(signatures, np.uint64(length))
            visited[self._rows[concat_ranges(low, high - low)]] = True
            yield visited
            adjacent = np.stack((low - 1, high))
            differences = self._strings.take(adjacent, mode="clip") ^ signatures
            in_bounds = (adjacent >= 0) & (adjacent < len(self._strings))
            length = (
                HASH_BITS
                - int(differences[in_bounds].min(initial=2**HASH_BITS)).bit_length()
            )

    def _range(
        self, signatures: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the [low, high) ranges of entries matching each prefix of `lengths` bits."""
        suffix_masks = (np.uint64(1) << HASH_BITS - lengths) - 1
        low = np.searchsorted(self._strings, signatures & ~suffix_masks)
        return low, np.searchsorted(self._strings, signatures | suffix_masks, "right")

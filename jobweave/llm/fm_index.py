"""An FM-index over a sequence of word IDs, with vectorized batch search."""

import numpy as np

from jobweave.llm.blocks import lengths_to_offsets

SAMPLE_STEP = 8


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        return self._ones_before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with the nodes of each level concatenated into one bit vector.

    Branching on the least significant bit first leaves the symbols sorted at the leaf level. A
    traversal therefore ends at the symbol's rank plus the number of smaller symbols, which is the
    LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)).astype(bool)
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    def sorted_rank(
        self, indices: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping: the count of all smaller symbols plus the rank at each index.

        `symbols` defaults to the symbol stored at each index.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.at(indices) if symbols is None else symbols >> bit & 1
            ranks = level.rank(indices)
            indices = np.where(is_set, level.zeros + ranks, indices - ranks)
        return indices


class FMIndex:
    """A phrase search index over a sequence of positive integers.

    Stores neither the original sequence nor its full suffix array.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = SAMPLE_STEP):
        with_sentinel = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(with_sentinel)
        self._size = len(with_sentinel)
        self._preceding = WaveletTree(with_sentinel[suffix_array - 1])
        is_sampled = suffix_array % sample_step == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Each phrase is a slice of `symbols`, where -1 marks a symbol that is not in the index.
        """
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.arange(len(starts))
        cursors = starts + lengths - 1
        while len(active):
            is_present = symbols[cursors] >= 0
            bounds[:, active[~is_present]] = 0
            active = active[is_present]
            cursors = cursors[is_present]
            low, high = self._preceding.sorted_rank(bounds[:, active], symbols[cursors])
            bounds[:, active] = low, high
            can_extend = (low < high) & (cursors > starts[active])
            active = active[can_extend]
            cursors = cursors[can_extend] - 1
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix start position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end with a unique 0 sentinel.

    Each pass sorts only the suffixes whose ranks are still tied.
    """
    ranks = symbols.astype(np.int32)
    suffix_array = np.arange(len(symbols), dtype=np.int32)
    tied_rows, prefix_len = suffix_array.copy(), 1
    while len(tied_rows):
        suffixes = suffix_array.take(tied_rows)
        keys = ranks.take(suffixes).astype(np.int64) << 32
        keys |= ranks.take(suffixes + prefix_len, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffixes.take(sort_order)
        keys = keys.take(sort_order)
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_boundary[:-1])
        tied_rows = tied_rows.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_len = prefix_len * 2
    return suffix_array

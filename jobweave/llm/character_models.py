"""Interpolated Kneser-Ney character models, stored in sorted arrays of n-gram hashes."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from jobweave.llm.blocks import lengths_to_offsets

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The lowest order backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 16


class Grams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts, one ending at each character."""

    distinct: np.ndarray
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        """Extract character n-grams from normalised texts.

        Letters are lowercased, and each run of characters other than letters and combining marks
        is collapsed to a single space.
        """
        code_points, starts = _to_padded_code_points(texts, order - 1)
        windows = sliding_window_view(np.pad(code_points, (0, order - 1)), order)
        in_bounds = np.ones(len(windows), bool)
        in_bounds[starts[1:, None] - np.arange(1, order)] = False
        indices, hashes = pd.factorize(
            hash_ngrams(windows)[in_bounds], size_hint=1 << 15
        )
        unique_rows = np.empty(len(hashes), np.int64)
        unique_rows[indices] = np.flatnonzero(in_bounds)
        return cls(
            windows[unique_rows], indices, starts - np.arange(len(starts)) * (order - 1)
        )

    def spellings(self) -> np.ndarray:
        return (
            np.ascontiguousarray(self.distinct)
            .view(f"<U{self.distinct.shape[1]}")
            .ravel()
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average `values` (one per distinct n-gram) over each text, or 0 if it has no n-grams."""
        totals = np.add.reduceat(
            np.append(values.take(self.indices), 0), self.offsets[:-1]
        )
        lengths = np.diff(self.offsets)
        return np.where(lengths > 0, totals, 0) / np.maximum(lengths, 1)


class _Table(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> "_Table":
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel:
    """An interpolated character n-gram model.

    P(c | h) = weight(hc) + backoff(h) * P(c | h without its first character).

    Each entry is an n-gram weight or a context's backoff weight. Pruning the model to the entries
    that a set of texts looks up does not change the probabilities of those texts.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray, is_context: np.ndarray):
        hashes = hashes.view(np.uint64)
        self._weights = _Table.of(hashes[~is_context], values[~is_context])
        self._backoffs = _Table.of(hashes[is_context], values[is_context])

    def probabilities(self, keys: "GramKeys") -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(1, 1 / _ALPHABET_SIZE)
        for hashes, context_hashes, lower_order_indices in keys.levels:
            backoff_probs = (
                self._backoffs.get(context_hashes, 1.0) * probs[lower_order_indices]
            )
            probs = self._weights.get(hashes, 0.0) + backoff_probs
        return probs[keys.places]


class GramKeys:
    """Lookup hashes for a set of n-grams, computed once and shared across models."""

    def __init__(self, ngrams: np.ndarray):
        self.levels = []
        self.places = np.zeros(len(ngrams), np.int64)
        for length in range(1, ngrams.shape[1] + 1):
            suffixes = ngrams[:, -length:]
            hashes, indices, inverse = np.unique(hash_ngrams(suffixes), True, True)
            self.levels.append(
                (hashes, hash_ngrams(suffixes[indices, :-1]), self.places[indices])
            )
            self.places = inverse

    def hashes(self) -> np.ndarray:
        """Return the distinct n-gram and context hashes across all orders."""
        return pd.unique(
            np.concatenate([keys for level in self.levels for keys in level[:2]])
        )


def hash_ngram_strings(ngrams: Sequence[str], order: int) -> np.ndarray:
    """Apply `hash_ngrams` to strings of up to `order` characters."""
    code_points = (
        np.array(ngrams, f"<U{order}").view(np.uint32).reshape(len(ngrams), order)
    )
    lengths = np.count_nonzero(code_points, axis=1)
    hashes = np.empty(len(ngrams), np.uint64)
    for length in np.unique(lengths):
        hashes[lengths == length] = hash_ngrams(code_points[lengths == length, :length])
    return hashes


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of code points."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes


def _to_padded_code_points(
    texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalised code points and the start offset of each text.

    Each text is left-padded with `padding` spaces.
    """
    padded = [f"{' ' * padding}{text} " for text in texts.to_pylist()]
    starts = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    translation_table = np.full(len(counts), _SPACE, np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    code_points = translation_table.take(code_points)
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts[:-1, None] + np.arange(padding)] = True
    return code_points[keep_mask], starts - np.searchsorted(
        np.flatnonzero(~keep_mask), starts
    )

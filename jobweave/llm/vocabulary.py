"""Byte-level BPE tokenization with an end-of-word suffix, loaded from a `tokenizer.json`."""

import heapq
import json
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from jobweave.llm.blocks import flatten_bytes, group_into_lists

MAX_ORDINARY_WORD_LENGTH = 64

# Printable Latin characters, whose casing and character classes are stable across Unicode versions.
_PLAIN_CHUNK_PATTERN = r"^[\x21-\x7E\xA1-\x{17F}]*$"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else one from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_codes)) for byte in range(256)
    ]


class Vocabulary:
    """Splits text into words and merges each word's bytes into tokens.

    The tokenizer must lowercase, drop whitespace and use an end-of-word suffix. This allows
    whitespace-delimited chunks to be processed independently, and each distinct chunk only once.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        normalizer_types = [
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        ]
        if (
            not model.get("end_of_word_suffix")
            or normalizer_types != _NORMALIZERS
            or spec["decoder"]
        ):
            raise ValueError(
                "expected a lower-casing BPE tokenizer with word ends and no decoder"
            )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or ' '})"
        )

        token_to_id = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        self._inner_ids = np.array([token_to_id[c] for c in _bytes_to_unicode()])
        self._final_ids = np.array(
            [token_to_id[c + self._word_end] for c in _bytes_to_unicode()]
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            token_to_id[a] << 32 | token_to_id[b]: rank
            for rank, (a, b) in enumerate(merges)
        }
        self._pairs_by_rank = pd.Index(list(self._ranks), dtype=np.int64)
        self._merged_ids = np.array([token_to_id[a + b] for a, b in merges], np.int64)
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | self._special_ids).items()
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token ID, with a space after word-final and special tokens."""
        char_to_byte = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }

        def decode_token(token: str) -> bytes:
            if token in self._special_ids:
                return token.encode() + b" "
            stem = token.removesuffix(self._word_end)
            return bytes(map(char_to_byte.get, stem)) + b" " * (stem != token)

        return pa.array(
            [token and decode_token(token) for token in self.tokens.to_pylist()]
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into normalized words, treating each special token as its own word."""
        plain_mask = pc.and_not(
            pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN),
            pc.match_substring_regex(chunks, self._special.pattern),
        )
        words = [
            self._plain_words(chunk) if is_plain else self._any_words(chunk)
            for chunk, is_plain in zip(
                chunks.to_numpy(False), plain_mask.to_numpy(False).tolist()
            )
        ]
        return pa.array(words, pa.list_(pa.string()))

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token IDs by repeatedly merging the leftmost lowest-rank pair."""
        data, offsets = flatten_bytes(words)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        lengths = np.diff(offsets)
        is_special = pc.is_in(words, pa.array(self._special_ids, pa.string())).to_numpy(
            False
        )
        is_unbatched = is_special | (lengths > MAX_ORDINARY_WORD_LENGTH)

        word_indices, ids = self._merge_together(
            symbols, offsets, np.where(is_unbatched, 0, lengths)
        )
        for i in np.flatnonzero(is_unbatched):
            if is_special[i]:
                ids.append([self._special_ids[words[i].as_py()]])
            else:
                ids.append(
                    self._merge_long(symbols[offsets[i] : offsets[i + 1]].tolist())
                )
            word_indices.append(np.full(len(ids[-1]), i))
        word_indices = np.concatenate(word_indices)
        ids = np.concatenate(ids).astype(np.int32)
        return group_into_lists(
            ids[np.argsort(word_indices, kind="stable")], word_indices, len(words)
        )

    def _plain_words(self, chunk: str) -> list[str]:
        lowered = chunk.lower()
        return [lowered] if lowered.isalpha() else self._word.findall(lowered)

    def _any_words(self, chunk: str) -> list[str]:
        """Split a chunk using the tokenizer's Unicode tables, which differ from Python's."""
        words = []
        for segment in self._special.split(chunk):
            if segment in self._special_ids:
                words.append(segment)
            else:
                text = self._normalizer.normalize_str(segment)
                words += [
                    text[slice(*span)]
                    for _, span in self._splitter.pre_tokenize_str(text)
                ]
        return words

    def _merge_together(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[list, list]:
        """Apply vectorized BPE merges to a matrix with one row per word.

        Each step removes one column. Shorter words are added once the width matches their length.
        """
        max_length = int(lengths.max(initial=1))
        active_words = np.empty(0, np.int64)
        matrix = np.empty((0, max_length), np.int64)
        word_indices, ids = [], []
        for width in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            active_words = np.concatenate((active_words, new_words))
            matrix = np.vstack(
                (matrix, symbols[offsets[new_words, None] + np.arange(width)])
            )
            if width == 1:
                break
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            ranks = self._pairs_by_rank.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(active_words)), merge_pos]
            done = best_ranks < 0
            word_indices.append(np.repeat(active_words[done], width))
            ids.append(matrix[done].ravel())
            active_words = active_words[~done]
            matrix = matrix[~done]
            merge_pos = merge_pos[~done]
            matrix = np.where(
                np.arange(width - 1) < merge_pos[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(active_words)), merge_pos] = self._merged_ids[
                best_ranks[~done]
            ]
        return [*word_indices, active_words], [*ids, matrix.ravel()]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one word of any length in O(n log n), using a heap and linked list."""
        tombstone = -1
        pair_ranks = (
            (self._ranks.get(a << 32 | b), pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
        )
        heap = sorted(entry for entry in pair_ranks if entry[0] is not None)
        symbols.append(tombstone)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return (
                self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if pos >= 0
                else None
            )

        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = (
                int(self._merged_ids[rank]),
                tombstone,
            )
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [symbol for symbol in symbols if symbol != tombstone]

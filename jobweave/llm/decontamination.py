"""Detect and remove benchmark contamination in training text, using one FM-index per shard.

A shard is a batch of whole documents in scan order, so no text is shuffled and neither large
sources nor duplicate groups cause skew. Each task indexes the shard's words, runs a backward search
for every benchmark window, locates the matches and merges them into spans. Matching is exact rather
than hash-based.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    lit,
    octet_length,
    pmod,
    sort_array,
    transform,
    when,
    xxhash64,
)

from jobweave.llm.blocks import (
    flatten_bytes,
    group_into_lists,
    lengths_to_offsets,
    concat_ranges,
    with_computed,
)
from jobweave.llm.expressions import replace_spans, sanitize_text
from jobweave.llm.fm_index import FMIndex
from jobweave.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BYTES = 8 << 20

_PASSAGES_TYPE = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, passages {_PASSAGES_TYPE}"
)
_DOCUMENT_SEPARATOR = 1
_FIRST_WORD_SYMBOL = 2
# Lowercases A-Z and maps non-alphanumeric ASCII characters to 0.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0 for b in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against the `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the entire item if shorter. Adds:

    - `n_words` and `n_hit`: the total word count and the number of words covered by any match;
    - `item_ids`: distinct matching item IDs as sorted strings, with null as the empty string;
    - `passages`: maximal runs of matched words, as zero-based, end-exclusive offsets in words
      (`first_word`, `end_word`) and code points (`start`, `end`).

    Null and empty texts in either input have no words, and an empty benchmark matches nothing. A
    text larger than a shard is indexed without splitting. All rows are preserved, including
    duplicates, and only the output columns are overwritten. The benchmark is broadcast in
    partitions of about `benchmark_bytes`, each requiring one pass over the corpus.
    """
    result = docs.withColumns(
        {
            "passages": array().cast(_PASSAGES_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for partition_id, items in enumerate(
        _partition_benchmark(benchmark, benchmark_bytes)
    ):
        result = materialize(result) if partition_id else result
        result = _search_documents(
            result,
            sanitize_text(text_column),
            _build_windows(items, window_words),
            shard_bytes,
        )
    return result


def remove_passages(
    docs: DataFrame, text_column: str = "text", replacement: str = ""
) -> DataFrame:
    """Remove the `passages` detected by `find_contamination`, leaving other text unchanged."""
    spans = transform("passages", lambda p: p.dropFields("first_word", "end_word"))
    cleaned_text = replace_spans(sanitize_text(text_column), spans, replacement)
    return docs.withColumn(
        text_column, when(col(text_column).isNotNull(), cleaned_text)
    )


class _TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts, with their byte offsets."""

    words: pa.DictionaryArray
    first_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: np.ndarray


class _Windows(NamedTuple):
    """Sliding windows over the benchmark's words, each with its item's index in `item_ids`."""

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _partition_benchmark(
    benchmark: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    n_bytes = (
        items.agg(F.sum(octet_length("item_id") + octet_length("text"))).first()[0] or 0
    )
    n_partitions = n_bytes // partition_bytes + 1
    for i in range(n_partitions):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == i
        ).toArrow()


def _search_documents(
    docs: DataFrame, text: Column, windows: _Windows, shard_bytes: int
) -> DataFrame:
    def search_shard(texts: pa.Array, passages: pa.ListArray, item_ids: pa.ListArray):
        shard = _tokenize(texts)
        starts, ends, doc_indices, ids = _find_occurrences(shard, windows)

        prior_passages = passages.flatten()
        offsets = shard.first_words[passages.value_parent_indices().to_numpy()]
        starts = np.concatenate(
            (starts, prior_passages.field("first_word").to_numpy() + offsets)
        )
        ends = np.concatenate(
            (ends, prior_passages.field("end_word").to_numpy() + offsets)
        )
        hit_counts, passages = _merge_passages(shard, starts, ends)

        doc_indices = np.concatenate(
            (doc_indices, item_ids.value_parent_indices().to_numpy())
        )
        ids = pa.concat_arrays([ids, item_ids.flatten()]).take(np.argsort(doc_indices))
        return (
            np.diff(shard.first_words),
            hit_counts,
            group_into_lists(ids, doc_indices, len(texts)),
            passages,
        )

    inputs = [text, col("passages"), col("item_ids")]
    docs = with_computed(docs, inputs, _FINDINGS_SCHEMA, search_shard, shard_bytes)
    return docs.withColumn("item_ids", sort_array(array_distinct("item_ids")))


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    raw, text_starts = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    normalized = raw.tobytes().translate(_NORMALIZATION_TABLE)
    data = np.frombuffer(normalized, np.uint8)
    boundaries = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = normalized.translate(None, b"\0")
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return _TokenizedTexts(
        words, np.searchsorted(starts, text_starts), starts, ends, text_starts, data
    )


def _build_windows(items: pa.Table, window_words: int) -> _Windows:
    tokenized = _tokenize(items["text"].combine_chunks())
    word_counts = np.diff(tokenized.first_words)
    lengths = np.minimum(word_counts, window_words)
    window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    rows = np.repeat(np.arange(len(items)), window_counts)
    starts = concat_ranges(tokenized.first_words[:-1], window_counts)
    return _Windows(
        tokenized.words, starts, lengths[rows], rows, items["item_id"].combine_chunks()
    )


def _find_occurrences(shard: _TokenizedTexts, windows: _Windows) -> tuple:
    """Return each match's start and end word offsets, and the (document index, item ID) pairs."""
    shard_symbols = shard.words.indices.to_numpy() + _FIRST_WORD_SYMBOL
    index = FMIndex(
        np.insert(shard_symbols, shard.first_words[1:], _DOCUMENT_SEPARATOR)
    )

    word_ids = pc.index_in(windows.words.dictionary, shard.words.dictionary)
    query_symbols = (
        pc.add(word_ids, _FIRST_WORD_SYMBOL).fill_null(-1).take(windows.words.indices)
    )
    rows, counts = index.search(
        query_symbols.to_numpy(), windows.starts, windows.lengths
    )

    # Identical windows map to the same index rows, so deduplicate before locating them.
    matched_windows = np.flatnonzero(counts)
    keys = rows[matched_windows] << 32 | windows.lengths[matched_windows]
    _, unique_indices, window_to_phrase = np.unique(
        keys, return_index=True, return_inverse=True
    )
    phrases = matched_windows[unique_indices]
    positions = index.locate(concat_ranges(rows[phrases], counts[phrases]))
    match_to_phrase = np.repeat(np.arange(len(phrases)), counts[phrases])
    doc_starts = shard.first_words + np.arange(len(shard.first_words))
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1

    phrase_docs = pa.table({"phrase": match_to_phrase, "document": doc_indices})
    phrase_items = pa.table(
        {"phrase": window_to_phrase, "item": windows.items[matched_windows]}
    )
    pairs = _drop_duplicates(
        _drop_duplicates(phrase_docs).join(
            _drop_duplicates(phrase_items), "phrase", use_threads=False
        )
    )
    match_starts = positions - doc_indices
    return (
        match_starts,
        match_starts + windows.lengths[phrases][match_to_phrase],
        pairs["document"].to_numpy(),
        windows.item_ids.take(pairs["item"].to_numpy()),
    )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _merge_passages(
    shard: _TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Merge word ranges in a shard and return each document's matched word count and passages."""
    sort_order = np.argsort(starts)
    starts = starts[sort_order]
    ends = np.maximum.accumulate(ends[sort_order])
    doc_indices = np.searchsorted(shard.first_words, starts, "right") - 1
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    doc_indices = doc_indices[is_start]

    continuation_offsets = np.flatnonzero(shard.data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        (shard.text_starts[doc_indices], shard.starts[starts], shard.ends[ends - 1])
    )
    doc_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    offsets = shard.first_words[doc_indices]
    passages = pa.StructArray.from_arrays(
        [
            starts - offsets,
            ends - offsets,
            char_starts - doc_starts,
            char_ends - doc_starts,
        ],
        ["first_word", "end_word", "start", "end"],
    )
    n_docs = len(shard.first_words) - 1
    hit_counts = np.bincount(doc_indices, ends - starts, n_docs).astype(np.int64)
    return hit_counts, group_into_lists(passages, doc_indices, n_docs)

"""BPE encoding and decoding, using a precomputed lexicon of the corpus's frequent words.

The first pass counts words across all texts. The most frequent words are BPE-encoded once and
compiled into a minimal transducer that each executor memory-maps. The second pass looks up words
in this lexicon and applies BPE merges only on a miss. The lexicon affects performance, never the
token IDs. Document text is not shuffled.
"""

import os
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2, octet_length

from jobweave.folders import Folder
from jobweave.llm.blocks import (
    flatten_bytes,
    concat_lists,
    map_blocks,
    lengths_to_offsets,
    with_computed,
)
from jobweave.llm.expressions import sanitize_text
from jobweave.llm.lexicon import Lexicon, compile_lexicon
from jobweave.llm.vocabulary import MAX_ORDINARY_WORD_LENGTH, Vocabulary
from jobweave.scratch import materialize, create_scratch_folder

LEXICON_WORDS = 100_000

# Use large blocks, since each distinct chunk is processed only once per block.
_BLOCK_BYTES = 4 << 20


def load_vocabulary(
    spark: SparkSession, name: str = "word_bpe_49k.json", folder: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from a Spark-accessible `folder` (default: local TOKENIZER_DIR)."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Vocabulary(Folder(spark, folder).read_text(name))


def count_words(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Return the frequency `n` of each normalised `word` across all texts."""

    def count_block(texts: pa.Array):
        chunk_counts = pc.value_counts(pc.ascii_split_whitespace(texts).values)
        words = vocabulary.words(chunk_counts.field("values"))
        encoded = words.values.dictionary_encode()
        weights = chunk_counts.field("counts").take(words.value_parent_indices())
        yield encoded.dictionary, np.bincount(encoded.indices, weights).astype(np.int64)

    texts = docs.select(sanitize_text(text_column).alias("text"))
    partial_counts = map_blocks(texts, "word string, n long", count_block, _BLOCK_BYTES)
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(
    counts: DataFrame, vocabulary: Vocabulary, size: int = LEXICON_WORDS
) -> str:
    """Compile a lexicon of the `size` most frequent words and return its file name.

    Words that occur only once are excluded. The file is written to the shared scratch folder and
    fetched once by each executor, including executors that start later.
    """
    spark = counts.sparkSession
    words = _select_top_words(counts, size).toArrow()["word"].combine_chunks()
    content = compile_lexicon(
        zip(words.to_pylist(), vocabulary.merge(words).to_pylist())
    )
    folder = Folder(spark, create_scratch_folder(spark, outlive_scope=True))
    filename = f"{uuid.uuid4().hex}.lexicon"
    folder.write_bytes(filename, content)
    spark.sparkContext.addFile(folder.path(filename))
    return filename


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: str | None = None,
    text_column: str = "text",
    *,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding `token_ids` and `n_tokens` columns.

    IDs are returned as an array or, if `packed`, as the little-endian 32-bit integers that training
    jobs read. Special tokens in the text are encoded, but none are inserted. Null, empty and blank
    texts produce no IDs. All rows are preserved, including duplicates, and only the two output
    columns are overwritten. If no `lexicon` from `build_lexicon` is given, one is built from
    `docs`; empty input produces an empty lexicon.
    """
    lexicon = lexicon or build_lexicon(
        count_words(docs, vocabulary, text_column), vocabulary
    )

    def encode_block(texts: pa.Array):
        ids = _encode(texts, vocabulary, Lexicon(SparkFiles.get(lexicon)))
        return _pack_ids(ids) if packed else ids, pc.list_value_length(ids)

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed(
        docs, [sanitize_text(text_column)], schema, encode_block, _BLOCK_BYTES
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    *,
    readable: bool = False,
) -> DataFrame:
    """Decode packed or array IDs into a `decoded` column of space-separated vocabulary tokens.

    With `readable`, tokens are joined back into normalised words instead. Null and
    out-of-vocabulary IDs are skipped, and a null list decodes to an empty string.
    """
    id_to_token = vocabulary.token_bytes() if readable else vocabulary.tokens
    id_to_token = id_to_token.cast(pa.binary())

    def decode_block(ids: pa.Array):
        values, offsets = _unpack_ids(ids)
        tokens = id_to_token.take(
            pa.array(values, mask=(values < 0) | (values >= len(id_to_token)))
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not readable:
            return [pc.binary_join(token_lists, b" ")]
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return [[text.decode(errors="replace").removesuffix(" ") for text in texts]]

    return with_computed(df, [col(ids_column)], "decoded string", decode_block)


def _select_top_words(counts: DataFrame, size: int) -> DataFrame:
    """Select the top `size` words, using a frequency histogram to prune rows before sorting."""
    within_length_limit = octet_length("word") <= MAX_ORDINARY_WORD_LENGTH
    candidates = materialize(counts.filter((col("n") > 1) & within_length_limit))
    bucket = floor(log2("n") * 8)
    cutoff, running_total = 0, 0
    for cutoff, bucket_size in sorted(
        candidates.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + bucket_size) >= size:
            break
    return (
        candidates.filter(bucket >= cutoff)
        .orderBy(desc("n"), "word")
        .limit(size)
        .select("word")
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon) -> pa.ListArray:
    text_chunks = pc.ascii_split_whitespace(texts)
    chunks = text_chunks.values.dictionary_encode()
    chunk_words = vocabulary.words(chunks.dictionary)
    words = chunk_words.values.dictionary_encode()

    is_hit, hit_ids = lexicon.lookup(words.dictionary)
    ids = pa.concat_arrays(
        [hit_ids, vocabulary.merge(words.dictionary.filter(~is_hit))]
    )
    positions = (
        np.where(is_hit, np.cumsum(is_hit), len(hit_ids) + np.cumsum(~is_hit)) - 1
    )

    chunk_ids = concat_lists(
        ids.take(positions[words.indices.to_numpy()]), chunk_words.offsets
    )
    return concat_lists(chunk_ids.take(chunks.indices), text_chunks.offsets)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy() * 4
    values = ids.values.to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(ids.type):
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
    data, offsets = flatten_bytes(ids)
    return data.view("<i4"), offsets // 4

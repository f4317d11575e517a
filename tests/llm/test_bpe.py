import os
import random
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from jobweave.llm import bpe, queries
from jobweave.llm.lexicon import Lexicon, compile_lexicon
from jobweave.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_prose,
    read_rows,
    sha256,
    write_corpus,
)

TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(TOKENIZER_FILE.read_text())


@pytest.fixture
def lexicon_of(tmp_path):
    def build(entries):
        (tmp_path / "lexicon").write_bytes(compile_lexicon(entries.items()))
        return Lexicon(str(tmp_path / "lexicon"))

    return build


@pytest.mark.parametrize("size", [0, 1, 400])
def test_lexicon_lookup_matches_only_compiled_entries(lexicon_of, size):
    rng = random.Random(size)
    words = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(2000)}
    )
    entries = {
        word: rng.choices(range(3), k=rng.randint(1, 4))
        for word in rng.sample(words, size)
    }

    match_mask, ids = lexicon_of(entries).lookup(pa.array(words))

    assert (
        dict(zip(pa.array(words).filter(match_mask).to_pylist(), ids.to_pylist()))
        == entries
    )


def test_lexicon_shares_suffix_states(lexicon_of):
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"ing": 7, "ed": 8}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # One initial state, one per stem position, one each after "i", "in" and "e", and two final.
    assert lexicon_of(entries).state_count == 10


def test_unicode_token_ids_match_tokenizers_library(tokenizer, vocabulary):
    rng = random.Random(2)
    alphabets = [
        range(0x21, 0x7F),
        range(0x21, 0x400),
        range(0x21, 0xD800),
        range(0xE000, 0x1FB00),
    ]
    chunks = [
        "".join(map(chr, rng.choices(rng.choice(alphabets), k=rng.randint(1, 8))))
        for _ in range(20_000)
    ]
    chunks += [char * count for char in "a.é" for count in range(1, 140)]
    chunks.append("".join(rng.choices("etaoinshr", k=30_000)))

    words = vocabulary.words(pa.array(chunks)).values

    expected = tokenizer.encode(" ".join(chunks), add_special_tokens=False).ids
    assert vocabulary.merge(words).values.to_pylist() == expected


def test_token_digests_match_tokenizers_library(spark, tmp_path, small_dir, tokenizer):
    texts = [row["text"] for row in read_rows(small_dir, "documents")]
    texts += [*EDGE_CASE_TEXTS, generate_prose(1, 60_000)]

    result_df = queries.token_digests(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )

    for row, text in zip(collect_sorted(result_df), texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row[1:] == (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(decoded),
        )


def test_round_trip_normalises_text_and_preserves_other_columns(spark, vocabulary):
    texts = ["Héllo,  WORLD\n日本<|endoftext|>", None, "a a b", "a a b"]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"token_ids": lit("clash"), "input_0": lit(7)}
    )

    rows = collect_sorted(
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary, readable=True)
    )

    assert [row.decoded for row in rows] == [
        "héllo , world 日本 <|endoftext|>",
        "",
        *texts[2:],
    ]
    assert [(row.text, row.input_0) for row in rows] == [(text, 7) for text in texts]
    counts = Counter(word for row in rows for word in row.decoded.split())
    assert dict(bpe.count_words(docs_df, vocabulary).collect()) == counts


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    rows = [(0, None), (1, []), (2, [None, 320, 10**6, -1, 320])]
    tokens_df = spark.createDataFrame(rows, "id long, token_ids array<int>")
    decoded = [row.decoded for row in collect_sorted(bpe.decode(tokens_df, vocabulary))]
    assert decoded == ["", "", "a</w> a</w>"]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(TOKENIZER_FILE.with_name("byte_bpe_50k.json").read_text())

"""License detection by diagonal voting, using only native Spark expressions.

Each word n-gram of a document is hashed and joined to an index of template n-grams. A match at
document position i and template position j votes for diagonal i - j. An exact copy of a template
fills one diagonal; each inserted or deleted word shifts later votes to an adjacent one. Only
matches are shuffled, and they are grouped by document, so common licenses do not cause skew.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sort_array,
    translate,
    when,
    xxhash64,
)

from jobweave.llm.expressions import named_struct, sanitize_text
from jobweave.llm.license_templates import TEMPLATES, Template

NGRAM_SIZE = 3
MAX_SHIFT = 4
MIN_SCORE = 0.7
MAX_BROADCAST_WORDS = 200_000

# Non-alphanumeric ASCII characters. Java's regex engine uses a lookup table for individually
# listed characters but tests ranges sequentially, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# Shorter templates are license names, where changing one word can mean a different license.
_MIN_FUZZY_MATCH_WORDS = 10
# Notices starting within this many words of each other compete for the same passage.
_COMPETING_MATCH_WORDS = 8


def tokenize(text: Column) -> Column:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def word_count(text: Column) -> Column:
    """Return the number of tokens in `tokenize(text)`."""
    return regexp_count(text, lit(_WORD)).cast("long")


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram_size: int = NGRAM_SIZE,
    max_shift: int = MAX_SHIFT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per occurrence of any of the `templates` in a document.

    Output columns are the id, `template` (its index), `label`, `first_word` (zero-based),
    `end_word` (exclusive) and `score` (matched words divided by the greater of the span and
    template lengths).

    Templates under ten words must match exactly. Longer ones must reach `min_score`, tolerate up
    to `max_shift` inserted or deleted words at a time, and are dropped if another matches the
    passage better. All exact matches are reported, even if they overlap. Null or empty texts
    produce no rows, duplicate rows count once, and other columns are ignored. Rows with equal or
    null ids are treated as one document; use a `document_key` as the id to distinguish them.
    """
    lengths = [len(re.findall(_WORD, template.text.lower())) for template in templates]
    ngram_sizes = sorted(
        {min(ngram_size, length) for length in lengths if length} or {ngram_size}
    )
    template_index = _build_template_index(docs.sparkSession, templates, ngram_sizes)
    if sum(lengths) <= MAX_BROADCAST_WORDS:
        template_index = broadcast(template_index)

    texts = docs.select(
        col(id_column).alias("id"), tokenize(sanitize_text(text_column)).alias("words")
    )
    # Compare the words as well to rule out hash collisions.
    words_match = F.slice("gram", 1, col("k")) == col("template_gram")
    hits = (
        _extract_ngrams(texts, ngram_sizes)
        .join(template_index, "hash")
        .filter(words_match)
    )
    spans = _verify_matches(
        _group_into_bands(_group_by_diagonal(hits), max_shift), max_shift, min_score
    )
    labels = lit([template.label for template in templates]).cast("array<string>")
    return spans.select(
        col("id").alias(id_column),
        "template",
        labels[col("template")].alias("label"),
        col("first_word").cast("long"),
        col("end_word").cast("long"),
        "score",
    )


def _extract_ngrams(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode `words` into one `hash` per position (`place`) and size, with the longest `gram`."""
    other_columns = [column for column in texts.columns if column != "words"]
    shifts = range(sizes[-1])
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(f"word_{i}") for i in shifts
    )
    ngrams = texts.select(
        *other_columns, posexplode(arrays_zip(*shifted)).alias("place", "next")
    )
    words = [col("next")[f"word_{i}"] for i in shifts]
    hashes = array(*(xxhash64(lit(size), *words[:size]) for size in sizes))
    hashed = ngrams.select("*", posexplode(hashes).alias("size_index", "hash"))
    return hashed.select(
        *other_columns, "place", "size_index", "hash", array(*words).alias("gram")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], ngram_sizes: Sequence[int]
) -> DataFrame:
    text_array = lit([template.text for template in templates]).cast("array<string>")
    texts = spark.range(1, numPartitions=1).select(
        posexplode(text_array).alias("template", "text")
    )
    texts = texts.select("template", tokenize(col("text")).alias("words"))
    k = least(F.size("words"), lit(ngram_sizes[-1]))
    ngrams = _extract_ngrams(
        texts.withColumns({"length": F.size("words"), "k": k}), ngram_sizes
    )
    size_matches = lit(list(ngram_sizes))[col("size_index")] == col("k")
    return ngrams.filter(
        size_matches & (col("place") + col("k") <= col("length"))
    ).select(
        "hash",
        "template",
        "length",
        "k",
        col("place").alias("template_place"),
        F.slice("gram", 1, col("k")).alias("template_gram"),
    )


def _group_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect the `votes` for each diagonal. The array size is bounded by the template length."""
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    vote = named_struct(place=col("place"), template_place=col("template_place"))
    diagonals = hits.groupBy("id", "template", "length", "k", diagonal)
    diagonals = diagonals.agg(collect_set(vote).alias("votes"))
    diagonals = diagonals.withColumn(
        "full", F.size("votes") == col("length") - col("k") + 1
    )
    return diagonals.filter(col("full") | (col("length") >= _MIN_FUZZY_MATCH_WORDS))


def _group_into_bands(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Merge the votes of nearby diagonals into bands. Each exact match gets its own band."""
    window = Window.partitionBy("id", "template", "full").orderBy("diagonal")
    same_band = ~col("full") & (
        col("diagonal") - lag("diagonal").over(window) <= max_shift
    )
    flagged = diagonals.repartition("id").withColumn(
        "opens", when(same_band, 0).otherwise(1)
    )
    banded = flagged.withColumn("band", F.sum("opens").over(window))
    return banded.groupBy("id", "template", "full", "band", "length", "k").agg(
        flatten(collect_list("votes")).alias("votes")
    )


def _align_spans(votes: Column, max_shift: int, min_score: float) -> Column:
    """Align a band's sorted votes with the template and return spans that reach `min_score`.

    Repeated template fragments can chain distant diagonals into one band, so a vote that is past
    the current span and too far from its diagonal starts a new span.
    """

    def finalize_span(acc: Column) -> Column:
        extent = greatest(acc["end"] - acc["first"], col("length"))
        span = named_struct(
            first_word=acc["first"], end_word=acc["end"], score=acc["hit"] / extent
        )
        is_match = (acc["hit"] > 0) & (span["score"] >= min_score)
        return when(is_match, array_append(acc["spans"], span)).otherwise(acc["spans"])

    def merge_vote(acc: Column, vote: Column) -> Column:
        k = col("k")
        ends = {"end": vote["place"] + k, "template_end": vote["template_place"] + k}
        delta, template_delta = (end - acc[name] for name, end in ends.items())
        new_hits = least(k, delta, template_delta)
        starts_span = (acc["hit"] == 0) | (
            (delta >= k) & (F.abs(delta - template_delta) > max_shift)
        )
        restarted = named_struct(
            first=vote["place"], **ends, hit=k, spans=finalize_span(acc)
        )
        extended = named_struct(
            first=acc["first"], **ends, hit=acc["hit"] + new_hits, spans=acc.spans
        )
        return when(starts_span, restarted).when(new_hits > 0, extended).otherwise(acc)

    zeros = dict.fromkeys(("first", "end", "template_end", "hit"), lit(0))
    empty = array().cast("array<struct<first_word: int, end_word: int, score: double>>")
    return aggregate(
        sort_array(votes), named_struct(**zeros, spans=empty), merge_vote, finalize_span
    )


def _verify_matches(bands: DataFrame, max_shift: int, min_score: float) -> DataFrame:
    """Return the spans that reach `min_score`, unless a nearby notice scores higher."""
    spans = inline(_align_spans(col("votes"), max_shift, min_score))
    scored = bands.select("id", "template", "length", spans)

    by_start = Window.partitionBy("id").orderBy("first_word")
    window = by_start.rangeBetween(-_COMPETING_MATCH_WORDS, _COMPETING_MATCH_WORDS)
    best_score = F.max(
        when(col("length") >= _MIN_FUZZY_MATCH_WORDS, col("score"))
    ).over(window)
    scored = scored.withColumn("rival", best_score)
    return scored.filter(col("score") >= coalesce("rival", lit(0.0)))

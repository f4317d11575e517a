"""Substring matching between texts and terms without a cross join.

Spark runs `text contains term` as a nested loop join. This module provides two exact strategies
instead, and chooses between them based on the size of the term set:

* A small term set is broadcast as an Aho-Corasick automaton. Each text is scanned once within its
  partition, so there is no shuffle and no join skew.
* Otherwise each term is indexed by its rarest n-gram, the distinct texts are split into n-grams,
  and only the candidate pairs from an equi-join on the n-gram are checked. N-grams missing from
  the index, and rows that contain no term, are filtered out before the shuffles.

If individual term rows are too large to broadcast, only those use the n-gram strategy.

Matching is literal and case-sensitive; callers should normalize both sides as needed. The empty
string is contained in every text, and null matches nothing.
"""

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    desc,
    explode,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from jobweave.functions.text import matches_wildcards
from jobweave.operators.joins import lookup, lookup_sparse
from jobweave.operators.ranking import first_per_group
from jobweave.operators.sieve import apply_bloom_filter
from jobweave.operators.sizes import is_broadcastable, is_size_estimation_enabled
from jobweave.scratch import materialize

MAX_BROADCAST_TERMS_SETTING = "spark.jobweave.containment.maxBroadcastTerms"

_MAX_BROADCAST_TERMS = 100_000
_MAX_BYTES_PER_TERM_ROW = 2048
# An automaton takes up to 50 bytes per character in every Python worker.
_MAX_BROADCAST_CHARACTERS = 2_000_000

# Each term uses the largest of these n-gram sizes that does not exceed its length.
_NGRAM_SIZES = (0, 1, 2, 4, 8, 16, 32)


def with_contained_terms(
    df: DataFrame,
    text: Column,
    terms: DataFrame,
    output_column: str,
    *,
    row_id: str | None = None,
) -> DataFrame:
    """Add `output_column`, an array of the `terms` rows (as structs) whose term occurs in `text`.

    `terms` must be unique on its `term` column and may have other columns. The array is unordered,
    and is empty rather than null if nothing matches. For long texts, pass a unique column of `df`
    as `row_id`, so the n-gram strategy shuffles that ID with each n-gram instead of the text.
    """
    terms = terms.filter(col("term").isNotNull())
    return _with_terms(
        df, text, terms, _collect_if_broadcastable(terms), output_column, row_id
    )


def containment_join(
    left: DataFrame,
    text: Column,
    right: DataFrame,
    term: Column,
    *,
    texts_repeat: bool = True,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Inner-join `left` to `right` where `text` contains `term`.

    If `texts_repeat` is false, the n-gram strategy matches rows directly in one pass over `left`,
    instead of matching the distinct texts and joining them back. The result is the same. One pass
    is also enough given `summary`, a smaller DataFrame with the same distinct values of `text`.
    """
    keyed_right = right.withColumn("term", term)
    terms = keyed_right.select("term").dropna().distinct()
    collected_terms = _collect_if_broadcastable(terms)
    if collected_terms is None and not texts_repeat:
        candidates = _find_ngram_candidates(
            left.withColumn("_text", text), left.columns, terms
        )
        matches = candidates.filter(contains(text, "_term_row.term"))
        keyed_left = matches.select(*left.columns, "_term_row.term")
    else:
        if collected_terms is None:
            left_with_terms = _join_on_ngrams(
                left, text, terms, "_found", None, "inner", summary
            )
        else:
            left_with_terms = _with_terms(
                left, text, terms, collected_terms, "_found", None
            )
        keyed_left = left_with_terms.withColumn("term", explode("_found.term")).drop(
            "_found"
        )
    return lookup(keyed_left, keyed_right, "term", "inner").drop("term")


def pattern_join(
    left: DataFrame, text: Column, right: DataFrame, pattern: Column
) -> DataFrame:
    """Like `containment_join`, but % and _ in `pattern` are wildcards, as in SQL's LIKE.

    A text that matches a pattern contains all of its literal parts, so a containment join on the
    part shared by the fewest patterns finds all candidates.
    """
    keyed_right = right.withColumn("_pattern", pattern)
    literal_part = explode(array_distinct(split("_pattern", "[%_]")))
    parts = keyed_right.select("_pattern").distinct().withColumn("_part", literal_part)
    parts_with_counts = lookup(parts, parts.groupBy("_part").count(), "_part")
    # The empty part matches every text, so it is only chosen for wildcard-only patterns.
    order = [col("_part") == "", "count", desc(length("_part")), "_part"]
    rarest_parts = materialize(
        first_per_group(parts_with_counts, ["_pattern"], order).drop("count")
    )

    candidates = containment_join(left, text, rarest_parts, col("_part"))
    is_match = contains(text, "_pattern") | matches_wildcards(text, "_pattern")
    return lookup(candidates.filter(is_match), keyed_right, "_pattern", "inner").drop(
        "_pattern", "_part"
    )


def _with_terms(
    df: DataFrame,
    text: Column,
    terms: DataFrame,
    collected_terms: pa.StructArray | None,
    output_column: str,
    row_id: str | None,
) -> DataFrame:
    if collected_terms is None or 0 < collected_terms.null_count == len(
        collected_terms
    ):
        return _join_on_ngrams(df, text, terms, output_column, row_id)
    broadcast_matches = coalesce(
        _scan(text, terms, collected_terms.drop_null()), array()
    )
    if not collected_terms.null_count:
        return df.withColumn(output_column, broadcast_matches)
    joined = _join_on_ngrams(
        df, text, terms.filter(~_fits_term_row_limit(terms)), "_long_terms", row_id
    )
    return joined.withColumn(
        output_column, concat(broadcast_matches, "_long_terms")
    ).drop("_long_terms")


def _collect_if_broadcastable(terms: DataFrame) -> pa.StructArray | None:
    """Collect the term rows, or return None if they exceed the broadcast limits.

    Oversized rows are replaced with null. The amount of data sent to the driver is bounded.
    """
    if not is_size_estimation_enabled():
        return None
    setting = terms.sparkSession.conf.get(
        MAX_BROADCAST_TERMS_SETTING, str(_MAX_BROADCAST_TERMS)
    )
    max_terms = int(setting)
    row_or_null = when(
        _fits_term_row_limit(terms), struct("*").cast(terms.schema.toNullable())
    )
    collected_terms = (
        terms.select(row_or_null)
        .limit(max_terms + 1)
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    total_chars = sum(map(len, collected_terms.drop_null().field("term").to_pylist()))
    within_limits = (
        len(collected_terms) <= max_terms and total_chars <= _MAX_BROADCAST_CHARACTERS
    )
    return collected_terms if within_limits else None


def _fits_term_row_limit(terms: DataFrame) -> Column:
    return octet_length(to_json(struct(*terms.columns))) <= _MAX_BYTES_PER_TERM_ROW


def _scan(text: Column, terms: DataFrame, term_rows: pa.StructArray) -> Column:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    empty_term_indices = []
    for term_index, term in enumerate(term_rows.field("term").to_pylist()):
        if term:
            automaton.add_word(term, term_index)
        else:
            empty_term_indices.append(term_index)
    automaton.make_automaton()
    broadcast_terms = terms.sparkSession.sparkContext.broadcast(
        (automaton or None, term_rows)
    )

    @arrow_udf(ArrayType(terms.schema.toNullable()))
    def contained_terms(texts: pa.Array) -> pa.Array:
        matcher, rows = broadcast_terms.value
        encoded_texts = texts.dictionary_encode()
        term_indices, offsets = [], [0]
        for text_value in encoded_texts.dictionary.to_pylist():
            term_indices += empty_term_indices
            if matcher is not None:
                term_indices += {
                    term_index for _, term_index in matcher.iter(text_value)
                }
            offsets.append(len(term_indices))
        matches = pa.ListArray.from_arrays(
            offsets, rows.take(pa.array(term_indices, pa.int32()))
        )
        return matches.take(encoded_texts.indices)

    return contained_terms(text)


def _join_on_ngrams(
    df: DataFrame,
    text: Column,
    terms: DataFrame,
    output_column: str,
    row_id: str | None,
    how: str = "left",
    summary: DataFrame | None = None,
) -> DataFrame:
    join_key = row_id or "_text"
    keyed_df = df.withColumn("_text", text)
    texts = keyed_df if summary is None else summary.withColumn("_text", text)
    texts = texts.filter(col("_text").isNotNull())
    texts = (
        texts.select(row_id, "_text") if row_id else texts.select("_text").distinct()
    )

    candidates = _find_ngram_candidates(texts, [join_key], terms)
    if row_id:
        candidates = candidates.join(texts, row_id)
    # Each group only holds substrings of one text, so its size does not grow with the tables.
    matches = (
        candidates.filter(contains("_text", "_term_row.term"))
        .groupBy(join_key)
        .agg(collect_list("_term_row").alias(output_column))
    )
    if is_size_estimation_enabled():
        joined = lookup_sparse(keyed_df, materialize(matches), join_key, how)
    else:
        joined = lookup(keyed_df, matches, join_key, how)
    return joined.drop("_text").withColumn(
        output_column, coalesce(output_column, array())
    )


def _find_ngram_candidates(
    texts: DataFrame, passthrough_columns: list[str], terms: DataFrame
) -> DataFrame:
    """Pair `passthrough_columns` with each `_term_row` indexed by an n-gram of `_text`."""
    index, min_length_by_size = _index_by_rarest_ngram(terms), {
        size: size for size in _NGRAM_SIZES
    }
    if is_size_estimation_enabled():
        index = materialize(index)
        min_lengths = index.groupBy(length("_gram")).agg(
            F.min(length("_term_row.term"))
        )
        min_length_by_size = dict(min_lengths.collect()) or {0: 0}
    texts = texts.filter(length("_text") >= min(min_length_by_size.values()))
    ngrams = concat(
        *(_extract_ngrams("_text", size) for size in sorted(min_length_by_size))
    )
    text_ngrams = texts.select(*passthrough_columns, explode(ngrams).alias("_gram"))
    if is_size_estimation_enabled() and not is_broadcastable(index):
        text_ngrams = apply_bloom_filter(text_ngrams, index, ["_gram"])
    return text_ngrams.join(index, "_gram")


def _index_by_rarest_ngram(terms: DataFrame) -> DataFrame:
    """Index each term row by the n-gram it shares with the fewest other terms.

    Common prefixes such as 'forum de' would cause a many-to-many join explosion, whereas the
    rarest n-gram yields few candidates per occurrence. Any n-gram of a term gives the same result,
    so the selection uses 32-bit hashes and collisions are harmless.
    """
    longest_ngrams = coalesce(
        *(
            when(length("term") >= n, _extract_ngrams("term", n))
            for n in reversed(_NGRAM_SIZES)
        )
    )
    term_hash = xxhash64("term").alias("_term")
    hashes = terms.select(
        term_hash, explode(transform(longest_ngrams, _gram_hash)).alias("_hash")
    )
    hashes_with_counts = lookup(
        hashes, hashes.groupBy("_hash").count().filter("count > 1"), "_hash"
    )
    rarest_hashes = first_per_group(
        hashes_with_counts, ["_term"], [asc_nulls_first("count"), "_hash"]
    )
    term_rows = terms.select(term_hash, "term", struct("*").alias("_term_row"))
    rarest_ngrams = F.filter(
        longest_ngrams, lambda gram: _gram_hash(gram) == col("_hash")
    )
    gram = coalesce(get(rarest_ngrams, 0), get(longest_ngrams, 0))
    return rarest_hashes.join(term_rows, "_term").select(
        gram.alias("_gram"), "_term_row"
    )


def _gram_hash(gram: Column) -> Column:
    return F.hash(gram)


def _extract_ngrams(text_column: str, size: int) -> Column:
    """Extract the distinct n-grams of `size` characters in one pass over the text."""
    return array_distinct(
        regexp_extract_all(text_column, lit(f"(?s)(?=(.{{{size}}}))"), 1)
    )

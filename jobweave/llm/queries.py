"""Queries that run the corpus operators on full tables, given a session and a data directory.

Large outputs such as token ids are reported as SHA-256 digests, so that two runs or two tools can
be compared row by row.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from jobweave.llm import (
    bpe,
    chat,
    decontamination,
    language,
    licenses,
    neighbours,
    quality,
    secret_scan,
    simhash,
    site_style,
)
from jobweave.llm.expressions import document_key, named_struct, sanitize_text
from jobweave.llm.license_templates import KEY_PHRASES, TEMPLATES
from jobweave.llm.tables import read_corpus_table, read_with_full_parallelism
from jobweave.scratch import materialize

QUERY_ID_STEP = 50
QUALITY_THRESHOLD = 0.3


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(spark)
    encoded = bpe.encode(_read_documents(spark, data_dir), vocabulary, packed=True)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, their span digest, and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                           ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
windows AS (
    SELECT item_id::VARCHAR AS item, words[start:start + 9] AS phrase
    FROM (SELECT item_id, words, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
          FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, size, ahead[:size] AS phrase
          FROM places, (SELECT DISTINCT len(phrase) AS size FROM windows) WHERE len(ahead) >= size)
    JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    extracted = site_style.extract_main_text(
        read_with_full_parallelism(spark, data_dir, "pages")
    )
    num_chars = length("text").cast("long")
    return extracted.select("page_id", "url", "text", num_chars.alias("n_chars"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five cosine nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.nearest_neighbours(vectors, queries, count=5)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrase positions, license labels and highest match score.

    Each row gets the matches from its own text, even if its id is null or duplicated.
    """
    docs = _read_documents(spark, data_dir).withColumn(
        "doc_id", document_key("doc_id", "text")
    )
    is_key_phrase = col("template").isin(
        [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    )

    def concat_distinct(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    findings = licenses.find_licenses(docs).groupBy("doc_id")
    findings = findings.agg(
        count_if(is_key_phrase).alias("n_base"),
        F.min(when(is_key_phrase, col("first_word"))).alias("first_word"),
        F.max(when(is_key_phrase, col("first_word"))).alias("last_word"),
        concat_distinct(when(is_key_phrase, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts = docs.select(
        "doc_id", licenses.word_count(sanitize_text("text")).alias("n_words")
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    report = word_counts.join(findings, "doc_id", "left").fillna(defaults)
    return report.withColumn("doc_id", col("doc_id.id"))


def conversation_digests(
    turns: DataFrame, segment_turns: int = chat.SEGMENT_TURNS
) -> DataFrame:
    """Format conversations, parse the output, and return counts and digests per conversation.

    Partial digests cannot be merged, so the segments of a long conversation are reassembled here.
    Only those segments' text is shuffled a second time.
    """
    segments = chat.format_conversations(
        turns, segment_turns=segment_turns
    ).withColumns(
        {
            "parsed": chat.parse_turns(col("formatted")),
            "loss": chat.extract_loss_text(col("formatted"), col("loss_spans")),
        }
    )
    lines = transform(
        "parsed", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )

    def aggregate_digest(text: Column) -> Column:
        segment = when(
            ~col("is_whole"), named_struct(segment=col("segment"), text=text)
        )
        reassembled = array_join(sort_array(collect_list(segment))["text"], "")
        single_segment_digest = F.max(when(col("is_whole"), sha2(text, 256)))
        return coalesce(single_segment_digest, sha2(reassembled, 256))

    return segments.groupBy("conv_id").agg(
        F.sum(size("parsed")).alias("n_turns"),
        aggregate_digest(array_join(lines, "")).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        aggregate_digest(col("loss")).alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside a 20% holdout."""
    is_held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted_ids = (
        labels.filter((col("quality") == 1) & ~is_held_out).select("doc_id").distinct()
    )
    features = quality.with_quality_features(_read_documents(spark, data_dir))
    df = features.select("doc_id", "features")
    df = materialize(
        df.join(trusted_ids.withColumn("trusted", lit(True)), "doc_id", "left")
    )
    scored = quality.with_quality_scores(
        df, quality.fit_quality_model(df, col("trusted"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents outside a 25% holdout."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    model = language.fit_language_model(docs.filter(~is_held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_full_parallelism(spark, data_dir, "documents")

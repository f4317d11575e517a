"""Language identification using Kneser-Ney character models, with calibrated rejection.

Tasks count the n-grams of full texts, and Spark aggregates them and derives continuation counts,
discounts and context totals. Each text is assigned the language with the lowest per-character
cross-entropy, and is rejected if that value is too far above the language's baseline. Baselines
are measured on a held-out 10% of the training texts, using trial models fitted on the rest.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    crc32,
    create_map,
    explode,
    left,
    lit,
    percentile,
    right,
    sqrt,
    substr,
    when,
)

from jobweave.llm.blocks import map_blocks, with_computed
from jobweave.llm.character_models import (
    CharacterModel,
    GramKeys,
    Grams,
    hash_ngram_strings,
)
from jobweave.llm.expressions import sanitize_text
from jobweave.llm.model_sets import ModelSet, load_model_set
from jobweave.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDER = 4
# Number of model entries (weights and backoffs). Each takes 16 bytes in every Python worker.
BROADCAST_LIMIT = 2_000_000
FALSE_REJECTION_RATE = 0.001

_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 5
# Below this many characters, sampling noise dominates the variance of a text's cross-entropy.
_SHORT_TEXT_LENGTH = 200
# In nats per character. Without this floor, a very uniform corpus would reject any new topic.
_MIN_MARGIN = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Per-language models, baseline cross-entropies (`usual`) and the rejection `margin`."""

    order: int
    models: ModelSet
    usual: Mapping[str, float]
    margin: float


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    order: int = NGRAM_ORDER,
    broadcast_limit: int = BROADCAST_LIMIT,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModel:
    """Fit a model on all labelled documents that contain a letter. `docs` is read twice.

    N-grams are not pruned. `broadcast_limit` affects only the query plan, not the result: larger
    models stay in a scratch table and are valid only while it exists. In-distribution texts are
    rejected at about `false_rejection_rate` or less. With fewer than five calibration texts,
    rejection by cross-entropy is disabled.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    text = sanitize_text(text_column)
    labelled = docs.select(
        text.alias("text"),
        col(language_column).cast("string").alias("lang"),
        (crc32(text.cast("binary")) % _CALIBRATION_FOLDS == 0).alias("calibrates"),
    ).filter(col("lang").isNotNull())

    entries = materialize(
        _compute_kneser_ney_entries(_count_ngrams(labelled, order), order)
    )
    final_models, trial_models = (
        load_model_set(
            entries.filter(col("trial") == flag).drop("trial"), order, broadcast_limit
        )
        for flag in (False, True)
    )
    held_out = labelled.filter(
        col("calibrates") & col("lang").isin(trial_models.languages)
    )
    baselines, margin = _calibrate_rejection(
        held_out, trial_models, order, false_rejection_rate
    )
    fallback = max(baselines.values(), default=np.inf)
    baselines = {lang: baselines.get(lang, fallback) for lang in final_models.languages}
    return LanguageModel(order, final_models, baselines, margin)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` (nats per character) and `rejected` columns.

    Rejected texts still report their most likely language. The score, from 0 to 1, is that
    language's posterior probability times a goodness-of-fit factor, which is below 0.5 for
    rejected texts. Ties go to the first language in sorted order. If a text is null or has no
    letters, or the model has no languages, the text is labelled `und`, scores 0 and is rejected.
    Long texts are not truncated. All rows are preserved, including duplicates, and existing
    columns are overwritten only if they have one of the output names.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    identify = partial(
        _identify, order=model.order, usual_of=model.usual, margin=model.margin
    )
    return model.models.with_computed(
        docs, [sanitize_text(text_column)], schema, identify
    )


def _identify(
    models: Mapping[str, CharacterModel],
    texts: pa.Array,
    order: int,
    usual_of: Mapping[str, float],
    margin: float,
) -> tuple:
    if not models:
        return tuple([value] * len(texts) for value in (UNDETERMINED, 0.0, None, True))
    entropies, lengths = _compute_cross_entropies(texts, models, order)
    best_index = entropies.argmin(axis=0)
    min_entropy = entropies.min(axis=0)
    posterior = 1 / np.exp((min_entropy - entropies) * lengths).sum(axis=0)
    baseline = np.array([usual_of[language] for language in models])[best_index]
    excess = (min_entropy - baseline) / np.sqrt(
        1 + _SHORT_TEXT_LENGTH / np.maximum(lengths, 1)
    )
    fit = 0.5 + 0.5 * np.tanh(3 * (1 - excess / margin))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
    return (
        np.where(has_letter, np.array(list(models), object)[best_index], UNDETERMINED),
        np.where(has_letter, posterior * fit, 0.0),
        pa.array(min_entropy, mask=~has_letter),
        ~has_letter | (excess > margin),
    )


def _compute_cross_entropies(
    texts: pa.Array, models: Mapping[str, CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-entropies (nats per character) by model and text, and the text lengths."""
    ngrams = Grams.of(texts, order)
    keys = GramKeys(ngrams.distinct)
    entropies = [
        ngrams.means(-np.log(model.probabilities(keys))) for model in models.values()
    ]
    return np.array(entropies).round(9), np.diff(ngrams.offsets)


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Return highest-order n-gram counts (`n`) for both the final and the `trial` models."""

    def count_block(texts: pa.Array, languages: pa.Array, is_held_out: pa.Array):
        ngrams = Grams.of(texts, order)
        languages = languages.dictionary_encode()
        groups = languages.indices.to_numpy().astype(
            np.int64
        ) * 2 + is_held_out.to_numpy(False)
        freqs = pc.value_counts(
            np.repeat(groups << 32, np.diff(ngrams.offsets)) | ngrams.indices
        )
        group_ids, ngram_ids = np.divmod(freqs.field("values").to_numpy(), 1 << 32)
        ngram_strings = pa.array(ngrams.spellings().tolist(), pa.string()).take(
            ngram_ids
        )
        labels = languages.dictionary.take(group_ids // 2)
        yield labels, ngram_strings, group_ids % 2 == 1, freqs.field("counts")

    counts = map_blocks(
        labelled, "lang string, gram string, calibrates boolean, n long", count_block
    )
    counts = counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n_all"),
        F.sum(when(~col("calibrates"), col("n"))).alias("n_trial"),
    )
    unpivot = "stack(2, false, n_all, true, n_trial) AS (trial, n)"
    return (
        materialize(counts)
        .selectExpr("lang", "gram", unpivot)
        .filter(col("n").isNotNull())
    )


def _compute_kneser_ney_entries(counts: DataFrame, order: int) -> DataFrame:
    """Compute Kneser-Ney n-gram weights and context backoffs, keyed by `hash`.

    A weight is the n-gram's discounted count divided by its context total. A backoff is the
    probability mass removed from the context by discounting.
    """
    # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    suffixes = array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    exploded = counts.drop("n").withColumn(
        "gram", explode(suffixes.cast("array<string>"))
    )
    lower_order = exploded.distinct().groupBy(
        "trial", "lang", substr("gram", lit(2)).alias("gram")
    )
    ngrams = counts.unionByName(lower_order.agg(F.count("*").alias("n")))

    ngrams = ngrams.withColumn("length", F.length("gram"))
    context = left("gram", col("length") - 1)
    # Each window partition has at most one row per character. Only one row gets `followers`.
    window = Window.partitionBy("trial", "lang", context)
    followers = when(
        col("gram") == F.min("gram").over(window), F.count("*").over(window)
    )
    total = F.sum("n").over(window)
    ngrams = materialize(ngrams.withColumns({"total": total, "followers": followers}))

    discount_keys = ["trial", "lang", "length"]
    n1, n2 = (count_if(col("n") == n) for n in (1, 2))
    discounts = ngrams.groupBy(discount_keys).agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    unpivot = """stack(2, false, gram, (n - discount) / total,
        true, context, followers * discount / total) AS (is_context, spelling, value)"""
    discounted = ngrams.join(materialize(discounts), discount_keys).withColumn(
        "context", context
    )
    entries = discounted.selectExpr("trial", "lang", unpivot).filter(
        col("value").isNotNull()
    )

    def compute_hashes(ngram_strings: pa.Array) -> list[np.ndarray]:
        return [hash_ngram_strings(ngram_strings.to_pylist(), order).view(np.int64)]

    return with_computed(entries, [col("spelling")], "hash long", compute_hashes).drop(
        "spelling"
    )


def _calibrate_rejection(
    held_out: DataFrame, trial_models: ModelSet, order: int, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return per-language median cross-entropies and the margin for `false_rejection_rate`."""

    def score_texts(
        models: Mapping[str, CharacterModel], texts: pa.Array, languages: pa.Array
    ):
        entropies, lengths = _compute_cross_entropies(texts, models, order)
        label_indices = pc.index_in(languages, pa.array(models, pa.string())).to_numpy()
        return entropies[label_indices, np.arange(len(texts))], lengths

    inputs = [col("text"), col("lang")]
    scored = trial_models.with_computed(
        held_out, inputs, "h double, n long", score_texts
    )
    scored = materialize(scored.select("lang", "h", "n").filter(col("n") > 0))
    # Rounding bounds the number of distinct values that an exact percentile has to count.
    medians = (
        scored.groupBy("lang").agg(F.median(F.round("h", 3)), F.count("*")).collect()
    )
    if sum(count for *_, count in medians) < _MIN_CALIBRATION_TEXTS:
        return {}, _MIN_MARGIN
    baselines = {language: median for language, median, _ in medians}
    baseline_map = create_map(
        *(lit(item) for entry in baselines.items() for item in entry)
    )
    excess = (col("h") - baseline_map[col("lang")]) / sqrt(
        1 + _SHORT_TEXT_LENGTH / col("n")
    )
    margin = scored.agg(
        percentile(F.round(excess, 3), 1 - false_rejection_rate)
    ).first()[0]
    return baselines, max(margin, _MIN_MARGIN)

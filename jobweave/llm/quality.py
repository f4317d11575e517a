"""A text quality classifier trained with positive-unlabelled (PU) learning.

The corpus is a mixture of high-quality text, with class prior p, and low-quality text. The risk on
the negative class is the loss on the whole corpus minus p times the loss on trusted text. Training
minimises this unbiased risk with a non-negativity constraint to prevent overfitting (Kiryo et al.,
2017). The prior p is estimated from all documents by best-bin estimation (Garg et al., 2021).
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    posexplode,
    stddev_pop,
    xxhash64,
)

from jobweave.llm.blocks import with_computed
from jobweave.llm.expressions import sanitize_text
from jobweave.scratch import materialize

MAX_FIT_ROWS = 20_000

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"|/\\_=<>[]{}",
    b"#$%&*+@^~`",
    bytes(range(0xC0, 0x100)),
)
_NUM_WORD_FEATURES = 9
_NUM_FEATURES = len(_BYTE_CLASSES) + _NUM_WORD_FEATURES

_SCORE_BINS = 1000
_PRIOR_CONFIDENCE = 0.1
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on each feature's deviation above or below the trusted-text mean."""

    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        scaled = np.arcsinh((features - self.means) / self.deviations)
        hinge_features = np.maximum(np.hstack((scaled, -scaled)) - 1, 0)
        return np.hstack((np.ones((len(features), 1)), hinge_features))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((self.inputs(features) * self.weights).sum(axis=1))


def with_quality_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a `features` column of character, word and repetition statistics for each full text.

    Features depend only on the text, and are all zero for null, empty or blank text. All rows are
    preserved, including duplicates. Only an existing `features` column is overwritten.
    """
    class_mask = np.array(
        [[byte in chars for chars in _BYTE_CLASSES] for byte in range(256)], float
    )

    def compute(texts: pa.Array):
        return [
            [
                _extract_features(text, class_mask)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return with_computed(
        docs, [sanitize_text(text_column)], "features array<float>", compute
    )


def fit_quality_model(
    df: DataFrame,
    is_trusted: Column,
    max_rows: int = MAX_FIT_ROWS,
    prior: float | None = None,
) -> QualityModel:
    """Fit a quality model on the `features` column of `df`.

    All rows form the unlabelled set, and rows where `is_trusted` is true are the positives.
    Rows are deduplicated by features so that heavily duplicated text cannot dominate the corpus.
    The weights are fitted on at most `max_rows` from each set. The scaling and the `prior` (unless
    provided) are computed without sampling. With no trusted rows, the model always predicts 0.5.
    """
    deduplicated = df.groupBy("features").agg(
        F.max(is_trusted.eqNullSafe(True)).alias("trusted")
    )
    deduplicated = materialize(deduplicated)
    positives = deduplicated.filter("trusted")
    moments = positives.select(posexplode("features")).groupBy("pos")
    moments = sorted(moments.agg(avg("col"), stddev_pop("col")).collect())
    zero_weights = np.zeros(2 * _NUM_FEATURES + 1)
    if not moments:
        return QualityModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), zero_weights, 0.5
        )
    # Round so that the model does not depend on task completion order.
    _, means, stddevs = np.array(moments).round(6).T
    scaling = (means, stddevs + 0.01)

    transform = QualityModel(*scaling, zero_weights, 0.5).inputs
    x_pos, x_unlabelled = (
        transform(_sample_by_hash(subset, max_rows))
        for subset in (positives, deduplicated)
    )
    if prior is None:
        ranking_model = QualityModel(
            *scaling, _minimise_risk(x_pos, x_unlabelled, 0.5), 0.5
        )
        prior = estimate_prior(with_quality_scores(deduplicated, ranking_model))
    return QualityModel(*scaling, _minimise_risk(x_pos, x_unlabelled, prior), prior)


def with_quality_scores(df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column: the probability that the text is high quality, given `features`."""

    def compute(features: pa.Array):
        return [model.scores(_to_feature_matrix(features))]

    return with_computed(df, [col("features")], "score double", compute)


def estimate_prior(scored: DataFrame) -> float:
    """Estimate the positive class prior from the `score` and `trusted` columns.

    Above a threshold that no negative reaches, the fraction of all rows equals the prior times the
    fraction of trusted rows. The chosen threshold minimises that ratio's upper confidence bound.
    """
    score_bin = floor(col("score") * _SCORE_BINS)
    histogram = scored.groupBy(score_bin).agg(count_if("trusted"), count("*")).collect()
    _, cum_trusted, cum_total = np.cumsum(sorted(histogram, reverse=True), axis=0).T
    trusted_fraction = cum_trusted / cum_trusted[-1]
    total_fraction = cum_total / cum_total[-1]
    confidence_margin = math.sqrt(math.log(4 / _PRIOR_CONFIDENCE) / 2) * (
        cum_trusted[-1] ** -0.5 + cum_total[-1] ** -0.5
    )
    best_bin = np.argmin(
        (total_fraction + confidence_margin) / np.maximum(trusted_fraction, 1e-12)
    )
    return float(total_fraction[best_bin] / trusted_fraction[best_bin])


def _extract_features(text: bytes, class_mask: np.ndarray) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * _NUM_FEATURES
    word_counts = Counter(words)
    num_words = len(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    class_freqs = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ class_mask
        / len(text)
    )
    return [
        *np.sqrt(class_freqs),
        math.log(num_words),
        math.log(len(text) / num_words),
        math.log(num_words / len(word_counts)) / math.log(num_words + 1),
        (max(word_counts.values()) - 1) / num_words,
        sum(map(operator.eq, words, words[1:])) / num_words,
        sum(n for word, n in word_counts.items() if len(word) <= 3) / num_words,
        sum(n for word, n in word_counts.items() if word.isupper()) / num_words,
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
    ]


def _sample_by_hash(df: DataFrame, sample_size: int) -> np.ndarray:
    """Sample the features with the lowest hashes, sorting only about 2 * `sample_size` rows."""
    normalised_hash = xxhash64("features") / 2.0**64 + 0.5
    candidates = df.select("features").filter(
        normalised_hash <= 2 * sample_size / df.count()
    )
    sampled = candidates.orderBy(normalised_hash, "features").limit(sample_size)
    return _to_feature_matrix(sampled.toArrow()["features"].combine_chunks())


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().astype(float).reshape(-1, _NUM_FEATURES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _minimise_risk(
    x_pos: np.ndarray, x_unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk with logistic loss using Adam, and return the weights."""
    weights, first_moment, second_moment = np.zeros((3, x_pos.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        pos_logits = x_pos @ weights
        unlabelled_logits = x_unlabelled @ weights
        neg_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, pos_logits).mean()
        )
        pos_as_neg_grad = _sigmoid(pos_logits) @ x_pos / len(x_pos)
        neg_grad = (
            _sigmoid(unlabelled_logits) @ x_unlabelled / len(x_unlabelled)
            - prior * pos_as_neg_grad
        )
        pos_grad = prior * (pos_as_neg_grad - x_pos.mean(axis=0))
        grad = pos_grad + neg_grad if neg_risk >= 0 else -neg_grad
        grad[1:] += _L2_PENALTY * weights[1:]
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * min(1, 2 - 2 * step / _TRAINING_STEPS) * update
    return weights

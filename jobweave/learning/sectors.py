"""Impute missing sectors from offer text.

Each word votes for its most frequent sector, weighted by how specific it is to that sector. Both
the sector count and the vocabulary grow with the data, so the model is a table with one row per
word that is joined to the offers, rather than a sector-by-word matrix in one machine's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    explode,
    lit,
    lower,
    nullif,
    struct,
)

from jobweave.functions.text import tokenize
from jobweave.learning.holdout import PredictionResult, is_held_out
from jobweave.operators.joins import lookup
from jobweave.scratch import materialize

# Votes are weighted by purity to this power, so one distinctive word outweighs many generic ones.
_VOTE_WEIGHT_EXPONENT = 4


def predict_sectors(offers: DataFrame) -> PredictionResult:
    """Predict (`id`, `predicted_secteur`, `confidence`) for offers with no sector."""
    text = concat_ws(" ", "intitule", "description", "entreprise_nom")
    # Add an empty token to every offer as a weak prior for the most frequent sector.
    tokens = array_union(tokenize(text), lit([""]))
    label = nullif(lower("secteur"), lit(""))
    offer_tokens = materialize(
        offers.select("id", label.alias("label"), tokens.alias("words"))
    )
    offer_tokens = offer_tokens.select("id", "label", explode("words").alias("word"))

    labelled = offer_tokens.filter("label IS NOT NULL")
    held_out = is_held_out("id")
    word_counts = labelled.groupBy("word", "label").agg(
        count("*").alias("in_all"), count_if(~held_out).alias("in_trial")
    )
    word_counts = materialize(word_counts)
    predictions = _predict_by_vote(
        offer_tokens.filter("label IS NULL"), fit_word_sectors(word_counts, "in_all")
    ).drop("label")
    holdout_predictions = _predict_by_vote(
        labelled.filter(held_out), fit_word_sectors(word_counts, "in_trial")
    )
    report = holdout_predictions.agg(
        count("*").alias("n_held_out"),
        avg(equal_null("label", "predicted_secteur").cast("int")).alias("accuracy"),
    )
    return PredictionResult(predictions, report)


def fit_word_sectors(word_counts: DataFrame, count_col: str) -> DataFrame:
    """Return each word's most frequent label as `sector`, given counts per `word` and `label`.

    `purity` is that label's share of the word's occurrences, with one added to the denominator to
    downweight rare words.
    """
    by_word = word_counts.filter(col(count_col) > 0).groupBy("word")
    return by_word.agg(
        F.max(struct(count_col, "label"))["label"].alias("sector"),
        (F.max(count_col) / (F.sum(count_col) + 1)).alias("purity"),
    )


def _predict_by_vote(offer_tokens: DataFrame, model: DataFrame) -> DataFrame:
    votes = lookup(offer_tokens, model, "word")
    sector_scores = votes.groupBy("id", "label", "sector").agg(
        F.sum(F.pow("purity", _VOTE_WEIGHT_EXPONENT)).alias("weight"),
        F.max("purity").alias("purity"),
    )
    top_sectors = sector_scores.groupBy("id", "label").agg(
        F.max(struct("weight", "sector", "purity")).alias("best"),
        F.sum("weight").alias("total"),
    )
    return top_sectors.selectExpr(
        "id",
        "label",
        "best.sector AS predicted_secteur",
        "coalesce(best.purity * best.weight / total, 0) AS confidence",
    )

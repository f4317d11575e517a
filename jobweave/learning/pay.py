"""Estimate pay for offers that do not specify it.

Trade, seniority and location affect pay multiplicatively, so log pay is regressed on the title and
sector tokens, the experience and contract codes, and the cost of living. Feature hashing keeps the
model size fixed regardless of data volume, and the model is fitted in a single pass.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    transform,
)

from jobweave.functions.pay import yearly_pay
from jobweave.functions.text import tokenize
from jobweave.learning.holdout import PredictionResult, is_held_out
from jobweave.plans.economy import with_living_cost
from jobweave.scratch import materialize
from jobweave.session import run_concurrently

_TEXT_COLUMNS = ("intitule", "secteur", "experience_exige", "type_contrat")
_NUM_HASH_FEATURES = 1024
_L2_PENALTY = 1e-4


def estimate_pay(
    offers: DataFrame, living_costs: DataFrame, fence: float | None = 3.0
) -> PredictionResult:
    """Estimate annual pay in euros for offers with no stated pay, as (`id`, `estimated_pay`).

    Outliers more than `fence` interquartile ranges beyond the quartiles of log pay are excluded
    from training, and estimates are clipped to the same bounds. If `fence` is None or the quartiles
    are equal, all stated values are used and estimates are clipped to their range.
    """
    dataset = with_living_cost(offers, living_costs).select(
        "id",
        log(yearly_pay()).alias("label"),
        concat(*map(_prefix_tokens, _TEXT_COLUMNS)).alias("words"),
        coalesce(log(col("indice") / 100), lit(0.0)).alias("log_cost"),
    )
    dataset = materialize(dataset)
    labelled = dataset.filter("label IS NOT NULL")
    held_out = is_held_out("id")
    fit_steps = [
        partial(_fit, examples, fence)
        for examples in (labelled, labelled.filter(~held_out))
    ]
    predict, predict_holdout = run_concurrently(offers.sparkSession, fit_steps)

    predictions = predict(dataset.filter("label IS NULL")).select("id", "estimated_pay")
    relative_error = F.abs(col("estimated_pay") / exp("label") - 1)
    report = predict_holdout(labelled.filter(held_out)).agg(
        count("*").alias("n_held_out"),
        percentile_approx(relative_error, 0.5).alias("median_relative_error"),
        avg((relative_error <= 0.1).cast("int")).alias("share_within_10_percent"),
    )
    return PredictionResult(predictions, report)


def _fit(examples: DataFrame, fence: float | None) -> Callable[[DataFrame], DataFrame]:
    """Fit the model and return a function that adds `estimated_pay` (null with no examples)."""
    quartiles = percentile_approx("label", [0.25, 0.75])
    low, high, quartiles = examples.agg(
        F.min("label"), F.max("label"), quartiles
    ).first()
    if low == high:
        return lambda df: df.withColumn("estimated_pay", exp(lit(low).cast("double")))

    q1, q3 = quartiles
    if fence is not None and q1 < q3:
        low, high = q1 - fence * (q3 - q1), q3 + fence * (q3 - q1)
    inliers = examples.filter(col("label").between(low, high))
    # Each task produces a 4 MB matrix; a deep tree aggregation sums them on the executors.
    regression = LinearRegression(
        solver="normal", regParam=_L2_PENALTY, aggregationDepth=4
    )
    model = regression.fit(_with_features(inliers))
    estimate = exp(least(greatest("prediction", lit(low)), lit(high)))
    return lambda df: model.transform(_with_features(df)).withColumn(
        "estimated_pay", estimate
    )


def _prefix_tokens(column: str) -> Column:
    tokens = coalesce(tokenize(column), lit(["(missing)"]))
    return transform(tokens, lambda token: concat(lit(f"{column}:"), token))


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, binary=True, inputCol="words", outputCol="bag"
    )
    assembler = VectorAssembler(inputCols=["bag", "log_cost"], outputCol="features")
    return assembler.transform(hashing_tf.transform(df))

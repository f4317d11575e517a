"""Shared result type and holdout split for model evaluation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

HOLDOUT_FRACTION = 0.1


class PredictionResult(NamedTuple):
    """Predictions from a model trained on all examples, and a single row of holdout metrics."""

    predictions: DataFrame
    report: DataFrame


def is_held_out(key_col: str) -> Column:
    """Flag about 10% of keys as holdout. Hashing keeps the split stable across task retries."""
    return xxhash64(key_col) < int((HOLDOUT_FRACTION - 0.5) * 2**64)

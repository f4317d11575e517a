"""Publish model predictions along with their holdout evaluation metrics."""

import sys
from functools import partial

from pyspark.sql import DataFrame

from jobweave.learning.holdout import PredictionResult
from jobweave.session import run_concurrently
from jobweave.store import Store


def publish_predictions(
    store: Store, table: str, result: PredictionResult
) -> DataFrame:
    """Write the predictions to `table` and the holdout report to `<table>_report`.

    The report is also printed to standard error. Returns the predictions.
    """
    outputs = {table: result.predictions, f"{table}_report": result.report}
    with store.update() as update:
        run_concurrently(
            store.spark, (partial(update.replace, *item) for item in outputs.items())
        )
    print(
        f"{table}, held out: {update.read(f'{table}_report').first().asDict()}",
        file=sys.stderr,
    )
    return update.read(table)

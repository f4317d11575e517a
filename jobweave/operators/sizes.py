"""Input size estimation during plan construction."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

_size_estimation_enabled: ContextVar[bool] = ContextVar("may_measure", default=True)


@contextmanager
def unmeasured_plans() -> Iterator[None]:
    """Disable size estimation so that building a plan triggers no Spark jobs.

    Intended for views that may never be queried.
    """
    token = _size_estimation_enabled.set(False)
    try:
        yield
    finally:
        _size_estimation_enabled.reset(token)


def is_size_estimation_enabled() -> bool:
    return _size_estimation_enabled.get()


def estimate_broadcast_fraction(df: DataFrame) -> float:
    """Estimate the fraction of `df` that fits the broadcast threshold, using plan statistics."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    threshold = max(df.sparkSession._jconf.autoBroadcastJoinThreshold(), 0)
    return 1.0 if size_bytes <= threshold else threshold / size_bytes


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast `df` automatically. Does not trigger a job."""
    return estimate_broadcast_fraction(df) == 1

"""Entry points for all jobs and reports, each taking a SparkSession and a data directory.

The data directory is read-only. Jobs write their output to a temporary store; to persist results,
call the functions in `jobweave.jobs` and `jobweave.streaming` with your own store.

Queries that can be expressed in plain SQL have unoptimized reference SQL, in the DuckDB dialect,
defined above the function. It documents the query and provides the expected results for tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobweave.queries import (
    changes,
    companies,
    learning,
    loading,
    offers,
    operations,
    seekers,
    streams,
    views,
)

_MODULES = (
    loading,
    views,
    changes,
    operations,
    companies,
    offers,
    seekers,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

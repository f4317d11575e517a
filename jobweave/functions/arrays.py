"""Row-level aggregations over small array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_compact, lit, sort_array


def array_sum(values: Column | str) -> Column:
    """Sum the non-null integers in an array, returning 0 if there are none."""
    return aggregate(array_compact(values), lit(0).cast("long"), lambda acc, x: acc + x)


def array_smallest(values: Column | str, count: int) -> Column:
    """Return the `count` smallest values of an array in ascending order."""
    return F.slice(sort_array(values), 1, count)

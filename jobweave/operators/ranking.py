"""Top-N selection per group and distributed row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from jobweave.operators.joins import lookup
from jobweave.scratch import materialize

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
LARGEST_EARLY_LIMIT = 1000
# monotonically_increasing_id() stores the partition id above this many low-order bits.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based `rank`.

    Spark also applies the rank filter before the shuffle, so a skewed group sends at most `count`
    rows per input partition. Large counts do not get this optimization and use `with_rank`
    instead. `order` must be a total order, or task retries may select different rows.
    """
    if count > LARGEST_EARLY_LIMIT:
        ranked = with_rank(df, keys, order)
    else:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = df.withColumn("rank", row_number)
    return ranked.filter(col("rank") <= count).withColumn(
        "rank", col("rank").cast("long")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, keys, order, 1).drop("rank")


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `rank` within each group, or across all rows if `keys` is empty.

    The data is range-partitioned, sorted and materialized, so large groups span many tasks.
    A row's global position is its position in its partition plus the sizes of earlier partitions.
    """
    indexed = df.orderBy(*keys, *order).withColumn(
        "rank", monotonically_increasing_id()
    )
    indexed = materialize(indexed).withColumn("_part", shiftright("rank", _ROW_BITS))
    partition_stats = indexed.groupBy("_part").agg(
        F.count("*").alias("size"), F.max("rank").alias("last")
    )
    # This unpartitioned window is small: it has one row per input partition.
    offset = F.sum("size").over(Window.orderBy("_part")) - col("last")
    offsets = partition_stats.select("_part", offset.alias("_shift"))
    ranked = indexed.join(offsets, "_part").withColumn(
        "rank", col("rank") + col("_shift")
    )
    if keys:
        ranked = lookup(
            ranked,
            ranked.groupBy(*keys).agg(F.min("rank").alias("_first")),
            keys,
            nulls_match=True,
        ).withColumn("rank", col("rank") - col("_first") + 1)
    return ranked.drop("_part", "_shift", "_first")

"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).select().limit(0).to(schema.toNullable())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (`name`, `n_rows`) row per DataFrame, including empty ones."""
    return union_all(
        df.agg(lit(name).alias("name"), count("*").alias("n_rows"))
        for name, df in dfs.items()
    )


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row processing.

    A small input may have only a few row groups, regardless of how it is split. An input with more
    partitions than cores is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, partition_key)
    )

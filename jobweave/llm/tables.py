"""Readers for text corpus tables stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from jobweave.folders import Folder

_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_with_full_parallelism(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row processing.

    A table too small to split across all cores is repartitioned by its key (the first column).
    """
    df = read_corpus_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        Folder(spark, f"{data_dir}/{name}.parquet").size()
        >= parallelism * _MIN_SPLIT_BYTES
    ):
        return df
    return df.repartition(parallelism, df.columns[0])

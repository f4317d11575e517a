"""Readers for Parquet tables at `<folder>/<name>.parquet`, either a file or a folder of files.

A store root is also a valid data folder. Its integrated tables and change log are then read as of
the latest commit, while inputs and reference data come from the plain tables alongside them.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from jobweave.schemas import STORED_TABLES, TABLE_SCHEMAS
from jobweave.store import Store


def make_table_reader(spark: SparkSession, data_dir: str) -> Callable[[str], DataFrame]:
    """Return a function that reads tables by name, with declared schemas, from one snapshot."""
    store = Store(spark, data_dir)
    snapshot = store.snapshot() if store.has_commits() else None

    @cache
    def read(name: str) -> DataFrame:
        if snapshot is not None and name in STORED_TABLES:
            return snapshot.read(name)
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )

    return read


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table by name."""
    return make_table_reader(spark, data_dir)(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the requested order."""
    return list(map(make_table_reader(spark, data_dir), names))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read table `name` as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default the file source skips files over a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The streaming file source rejects a path to a single file, but accepts a glob matching it.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")

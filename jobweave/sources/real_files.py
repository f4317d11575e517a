"""Whole-file and line-based readers for raw files on disk or in an object store.

Spark's readers skip empty files and files whose names start with `_` or `.`. Each such file gets a
placeholder row whose body names the file and matches no source format, so that it is quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rtrim,
    timestamp_millis,
    unix_seconds,
)

from jobweave.folders import Folder
from jobweave.operators.joins import lookup
from jobweave.operators.ranking import with_rank
from jobweave.operators.running import agg_preceding, with_running_aggregates
from jobweave.scratch import materialize

_COMPLETION_MARKER = "_SUCCESS"


def read_loose_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files under a path or glob into a file table with an extra `path` column.

    `file_id` is ordered by modification time, truncated to the second, then by path. IDs are
    assigned from the file listing alone, which keeps file contents out of the sort.
    """
    raw_files = spark.read.format("binaryFile").load(path)
    body = make_valid_utf8(col("content").cast("string"))
    files = raw_files.select(
        "path", col("modificationTime").alias("changed"), body.alias("body")
    )
    files = files.union(_list_skipped_files(spark, path))
    listing = files.select("path", unix_seconds("changed").alias("second"))
    file_id = col("second") * 1_000_000_000 + col("rank")
    file_ids = with_rank(listing, ["second"], ["path"]).select(
        "path", file_id.alias("file_id")
    )
    fetched_at = col("changed").cast("timestamp_ntz").alias("fetched_at")
    return files.join(materialize(file_ids), "path").select(
        "file_id", fetched_at, "body", "path"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files into a file table, treating each line as a separate file.

    `file_id` is the 1-based line number, continuing across files in `path` order. Blank lines
    are counted but produce no row. Files are read in splits, so only a single line has to fit
    in memory.
    """
    raw_lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("changed"),
        rtrim(make_valid_utf8("value"), lit("\r")).alias("body"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    skipped_files = _list_skipped_files(spark, path).selectExpr(
        "*", "0L AS split", "0L AS place"
    )
    # Materialize so that both reads below see the same generated row IDs.
    lines = materialize(raw_lines.union(skipped_files))

    split_aggs = F.min("place").alias("start"), count("*").alias("n")
    splits = lines.groupBy("path", "split").agg(*split_aggs)
    splits = materialize(with_rank(splits, [], ["path", "split"]))
    offset_aggs = {"earlier": agg_preceding(F.sum, col("n"))}
    splits = materialize(
        with_running_aggregates(splits, [], "rank", offset_aggs, order_bits=40)
    )
    index_in_split = col("place") - col("start")
    return lookup(
        lines.filter(col("body").rlike(r"\S")), splits, ["path", "split"]
    ).select(
        (coalesce("earlier", lit(0)) + index_in_split + 1).alias("file_id"),
        col("changed").cast("timestamp_ntz").alias("fetched_at"),
        "body",
        "path",
    )


def _list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path`, modification time and a placeholder body for each file Spark skips."""
    rows = [
        (file.path, file.changed_millis)
        for file in Folder(spark, path).files()
        if file.name != _COMPLETION_MARKER
        and (not file.size or file.name.startswith(("_", ".")))
    ]
    listing = spark.createDataFrame(rows, "path string, millis long").limit(len(rows))
    placeholder_body = concat(lit("empty or hidden file: "), "path")
    return listing.select("path", timestamp_millis("millis"), placeholder_body)

"""The common record format produced by all source parsers.

A *records* DataFrame has one row per record, with its lineage (`source`, `source_rank`, `file_id`
and the 1-based `record_no`) and the columns of its target table. An unreadable file produces a
single row instead, with a null `record_no` and the raw text in `unreadable_body`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer, when

# In order of precedence: deduplication by key keeps the record from the source listed first.
SOURCES = ("board", "agency", "events", "stations")

LINEAGE_COLUMNS = ("source_rank", "file_id", "record_no")


def explode_records(files: DataFrame, source: str) -> DataFrame:
    """Explode `files.records` into one `record` per row. A null array marks an unreadable file."""
    is_unreadable = col("records").isNull()
    flagged_files = files.withColumns(
        {
            "unreadable": is_unreadable,
            "unreadable_body": when(is_unreadable, col("body")),
        }
    )
    exploded = flagged_files.select(
        lit(source).alias("source"),
        lit(SOURCES.index(source)).alias("source_rank"),
        "file_id",
        "unreadable",
        "unreadable_body",
        posexplode_outer("records").alias("record_no", "record"),
    )
    return (
        exploded.filter(col("unreadable") | is_record())
        .drop("unreadable")
        .withColumn("record_no", col("record_no").cast("long") + 1)
    )


def is_record() -> Column:
    """Return a predicate that is false for rows representing unreadable files."""
    return col("record_no").isNotNull()

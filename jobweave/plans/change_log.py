"""Build change log entries from a change feed and compute daily entry counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from jobweave.operators.running import agg_preceding, with_running_aggregates

OFFER_TABLE = "offres"


def find_unlogged_changes(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes whose `change_id` is not in the log."""
    return changes.join(log.select("change_id").dropna(), "change_id", "anti")


def build_log_entries(changes: DataFrame, order: str, last_id: int) -> DataFrame:
    """Build one log entry per change.

    Ids are assigned sequentially after `last_id`, sorted by the unique integer column `order`.
    """
    increment = lit(1).cast("long")
    entries = changes.withColumn("table_name", lit(OFFER_TABLE))
    return with_running_aggregates(
        entries, [], order, {"earlier": agg_preceding(F.sum, increment)}
    ).select(
        "change_id",
        (coalesce("earlier", lit(0)) + last_id + 1).alias("id"),
        "table_name",
        "action",
        col("changed_at").alias("trigger_time"),
    )


def count_daily_entries(log: DataFrame) -> DataFrame:
    """Return the entry count and id range per calendar day, table and action."""
    day = col("trigger_time").cast("date").alias("log_day")
    return log.groupBy(day, "table_name", "action").agg(
        count("*").alias("n_entries"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )

"""Stateful streaming helpers for deduplication and incremental aggregation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from jobweave.operators.joins import lookup
from jobweave.scratch import materialize
from jobweave.store import Store, Update
from jobweave.streaming.sink import (
    ensure_table_exists,
    build_store_writer,
    create_empty_batch,
)


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each `key` once, in the first batch containing it, with `aggregates` over that batch.

    `dropDuplicates` would shuffle every duplicate of a key to one task, whereas an aggregation in
    update mode combines duplicates before the shuffle. Keys stay in state indefinitely, because a
    duplicate can arrive arbitrarily late.
    """
    # In a stream this is the batch timestamp, which is logged and reused if the batch is replayed.
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    aggregated = timestamped.groupBy(*key).agg(is_new.alias("_is_new"), *aggregates)
    return aggregated.filter("_is_new").drop("_is_new")


def build_upsert_writer(
    totals: DataFrame, store: Store, table: str, key: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation into `table`."""
    ensure_table_exists(store, table, totals)
    return build_store_writer(
        totals, store, table, lambda update, batch: update.merge(table, batch, key)
    )


def build_incremental_aggregate_writer(
    stream: DataFrame,
    store: Store,
    table: str,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    combiners: Mapping[str, Callable[[str], Column]],
) -> DataStreamWriter:
    """Build a writer that runs `aggregate_batch` on each batch and merges the result into `table`.

    Use this for aggregations that a streaming plan cannot express. `combiners` maps each column to
    the aggregate function that combines a key's existing value with the new one.
    """

    def merge_batch(update: Update, batch: DataFrame) -> None:
        # Spark disables adaptive query execution in stateful streams; the store's session keeps it.
        batch_totals = aggregate_batch(materialize(batch, update.spark))
        existing_totals = lookup(
            update.read(table), batch_totals.select(*key), key, "semi", nulls_match=True
        )
        grouped = existing_totals.unionByName(batch_totals).groupBy(*key)
        totals = grouped.agg(
            *(combine(name).alias(name) for name, combine in combiners.items())
        )
        update.merge(table, totals, key)

    ensure_table_exists(store, table, aggregate_batch(create_empty_batch(stream)))
    return build_store_writer(stream, store, table, merge_batch)

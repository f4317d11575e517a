"""A streaming sink that writes each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from jobweave.operators.frames import empty_frame
from jobweave.scratch import scratch_scope
from jobweave.store import Store, Update

# State grows with the number of distinct keys, so keep it on disk and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_store_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Update, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that commits the writes of `process_batch` atomically with the batch ID.

    Spark may replay the last batch after a restart. If that batch was committed, it is skipped;
    otherwise none of its writes became visible. The stream's checkpoint is kept in the store,
    under `name`. For a streaming aggregation, each batch contains only the updated rows.

    The caller sets a trigger and starts the writer, or calls `drain`. State is kept in RocksDB
    unless the session configures another state store provider.
    """
    conf = stream.sparkSession.conf
    for setting, default in _STATE_SETTINGS.items():
        conf.set(setting, conf.get(setting, default))

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.update() as update:
            last_committed_id = update.marks.get(name, -1)
            if batch_id == last_committed_id + 1:
                process_batch(update, batch)
                update.marks[name] = batch_id
            elif batch_id == last_committed_id:
                # Stateful operators only save their state if the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {name!r} is at batch {batch_id}, its store at {last_committed_id}"
                )

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode("update")
    return writer.option("checkpointLocation", store.root.path(f"streams/{name}"))


def ensure_table_exists(store: Store, table: str, template_df: DataFrame) -> None:
    """Create an empty `table` if missing, so it can be read before the first batch is written."""
    with store.update() as update:
        update.declare(table, template_df.schema)


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the stream's schema."""
    return empty_frame(stream.sparkSession, stream.schema)


def drain(writer: DataStreamWriter) -> None:
    """Process all available input, then stop. A later call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()

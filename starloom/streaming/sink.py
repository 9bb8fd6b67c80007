"""A streaming sink that publishes each micro-batch as one warehouse version."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.staging import temporary_staging
from starloom.session import WIDE_ROW_SETTINGS, default_settings
from starloom.sources.warehouse import Draft, Warehouse

BatchWriter = Callable[[Draft, DataFrame, int], None]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stream, calling ``write_batch(draft, batch_df, batch_id)`` for each micro-batch.

    A writer that uses the batch more than once should stage it, as each action recomputes it.

    Writes are idempotent: the batch ID is published with the tables, so a batch that Spark
    replays after a crash is detected and applied only once. The checkpoint is stored in the
    warehouse, under ``name``, because the two must stay in sync.

    With an ``interval`` such as '1 minute' the query keeps running; without one it stops once
    all available data is processed.
    """
    spark = stream_df.sparkSession
    load_name = f"stream/{name}"

    @temporary_staging()
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        if draft.has_load(load_name, batch_id):
            # Spark only commits a batch's state if all rows are evaluated, so run a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            with default_settings(spark, WIDE_ROW_SETTINGS):
                write_batch(draft, batch_df, batch_id)
            draft.publish(load_name, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    with default_settings(spark, {**_ROCKSDB_STATE_SETTINGS, **WIDE_ROW_SETTINGS}):
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")

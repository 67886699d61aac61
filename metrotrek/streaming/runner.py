"""Read a landing folder as a stream and run queries with the ``availableNow`` trigger.

A run stops once all available data is processed, and the next run resumes from the checkpoint. After a failure,
the incomplete micro-batch is replayed with the same batch ID, which ``BatchTable`` applies idempotently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metrotrek.session import temporary_settings
from metrotrek.sources.batch_table import BatchTable
from metrotrek.sources.schemas import SHEET_SCHEMAS, to_ddl
from metrotrek.sources.sheets import conform
from metrotrek.sources.storage import RollingTable

_FILES_PER_BATCH = 10_000
# Use RocksDB because keys are never evicted, so state can outgrow the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, int], None]


def read_stream(spark: SparkSession, landing: str, table_name: str) -> DataFrame:
    """Stream Parquet files from ``landing/table_name`` using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(SHEET_SCHEMAS[table_name])).option(
        "maxFilesPerTrigger", _FILES_PER_BATCH
    )
    return conform(reader.parquet(f"{landing}/{table_name}"), table_name)


def stream_to_table(
    stream_df: DataFrame, table: BatchTable, checkpoint_path: str
) -> None:
    """Apply each micro-batch's new or updated rows to the table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch:
            table.apply(batch_df, batch_id)
        else:
            # Spark commits a batch's state only if its rows are computed, so evaluate replayed batches too.
            batch_df.write.format("noop").save(mode="append")

    _process_available_batches(stream_df, write_batch, checkpoint_path)


def stream_to_handler(
    stream_df: DataFrame, handler: BatchHandler, checkpoint_path: str
) -> None:
    """Materialize each micro-batch's new or updated rows and pass them to ``handler``, which may reread them."""
    staging_table = RollingTable(stream_df.sparkSession)
    _process_available_batches(
        stream_df,
        lambda df, batch_id: handler(staging_table.store(df), batch_id),
        checkpoint_path,
    )


def _process_available_batches(
    stream_df: DataFrame, handler: BatchHandler, checkpoint_path: str
) -> None:
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_path)
    )
    with temporary_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

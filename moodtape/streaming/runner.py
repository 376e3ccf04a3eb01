"""Helpers for reading landed files as a stream and writing micro-batches to keyed tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodtape.session import session_settings
from moodtape.sources import files
from moodtape.sources.keyed_table import KeyedTable
from moodtape.sources.literals import empty_dataframe

# Number of batches a table partition accumulates before it is compacted to keep reads cheap.
COMPACT_EVERY = 64
# Streaming state never expires, so store it on disk and use changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories using an explicit schema."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay_as_stream(
    df: DataFrame, landing_dir: str, partition_keys: Sequence[str], num_batches: int = 3
) -> DataFrame:
    """Replay a static DataFrame as a stream of about ``num_batches`` micro-batches, not ordered by event time.

    Rows with equal ``partition_keys`` are written to the same partition. Use this to bootstrap a stream's tables.
    """
    bucket = pmod(xxhash64(*partition_keys), lit(num_batches))
    df.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(landing_dir)
    spark = df.sparkSession
    # Files per batch, rounded up and excluding the _SUCCESS marker.
    return read_parquet_stream(
        spark,
        landing_dir,
        df.schema,
        max(
            (files.count_files(spark, landing_dir) + num_batches - 2) // num_batches, 1
        ),
    )


def start_foreach_batch_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    tables: Sequence[KeyedTable],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes ``process_batch`` each micro-batch and a label for writes to ``tables``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running; otherwise it stops after
    processing all available data. The checkpoint is stored under ``output``. On restart, Spark retries the
    unfinished batch with the same label and the tables skip already committed writes, making retries idempotent.
    State is stored in RocksDB unless the session configures another state store provider.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so labels from a new checkpoint never collide with old ones.
        batch_label = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )
        if any(table.has(batch_label) for table in tables):
            # Streaming state only advances when the batch is evaluated, so force it in case the writes are skipped.
            batch_df.write.format("noop").mode("append").save()
        # AQE is disabled in a stateful query's session. The union rebinds the batch to the caller's session.
        process_batch(
            empty_dataframe(spark, batch_df.schema).unionByName(batch_df), batch_label
        )
        for table in tables:
            table.compact_changed(COMPACT_EVERY)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_CONFIG.items()
        },
    ):
        return writer.foreachBatch(on_batch).trigger(**trigger).start()

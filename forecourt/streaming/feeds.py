"""Helpers for reading raw tables as streams and starting queries with exactly-once semantics."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.sizes import input_bytes, get_shuffle_partitions
from forecourt.session import session_defaults
from forecourt.sources.files import Folder
from forecourt.sources.raw import read_table, table_fingerprint
from forecourt.sources.schemas import RAW_SCHEMAS
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.store import TableStore

# Target number of micro-batches for the existing files. More are used if a batch would exceed the file limit.
BATCHES = 3
MAX_FILES_PER_BATCH = 1000

# Input bytes per task when choosing the per-batch parallelism for a single-file table that is split for replay.
MIN_TASK_BYTES = 4 * 2**20

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(data_dir: str, table: str, store: TableStore) -> DataFrame:
    """Read a raw table as a stream with its declared schema.

    A `<table>.parquet` folder is streamed in place, so files added later are picked up. Any other table is
    replayed from its current snapshot.
    """
    spark = store.spark
    source = Folder(spark, data_dir)
    path = (
        f"{source.path}/{table}.parquet"
        if source.is_folder(f"{table}.parquet")
        else _prepare_replay_folder(source, table, store)
    )
    num_files = Folder(spark, path).count("[^_.]*")
    files_per_batch = min(max(math.ceil(num_files / BATCHES), 1), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _prepare_replay_folder(source: Folder, table: str, store: TableStore) -> str:
    """Return a source folder that is stable across query restarts. A single-file table is repartitioned first."""
    spark, feed_table = store.spark, f"feed_{table}"
    feed_folder = Folder(spark, f"{store.root}/{feed_table}")
    fingerprint = table_fingerprint(spark, source.path, table)
    if not feed_folder.exists("origin.txt"):
        feed_folder.create_text("origin.txt", fingerprint)
    if feed_folder.read_text("origin.txt") != fingerprint:
        raise ValueError(
            f"{table} was replaced after {store.root} began to follow it; deliver it as a folder of files"
        )
    if not source.exists(f"{table}.parquet"):
        return TableStore(spark, source.path).locations(table)[0]
    if not store.exists(feed_table):
        raw_df = read_table(spark, source.path, table)
        tasks_per_batch = min(
            math.ceil(input_bytes(raw_df) / MIN_TASK_BYTES),
            get_shuffle_partitions(raw_df),
        )
        store.replace(feed_table, raw_df.repartition(BATCHES * tasks_per_batch))
    return store.locations(feed_table)[0]


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation combines them map-side.
    A row is new if it was first and last seen in the same batch. A replayed batch keeps its timestamp.
    """
    timestamped = stream_df.withColumn("_batch_time", current_timestamp())
    flagged = timestamped.groupBy(stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


def skip_batch(batch_df: DataFrame) -> None:
    """Send a replayed, already committed batch to the noop sink. It must still run for its state to be saved."""
    batch_df.write.format("noop").mode("append").save()


def start_query(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `table` by calling `process_batch` with each micro-batch and its name.

    After a restart, the unfinished batch is replayed under the same name, so `process_batch` must be idempotent. The
    query runs every `trigger_interval`, such as '5 minutes'; without one it processes the available data and stops.
    """
    if store.exists(table) and not Folder(store.spark, store.root).exists(
        f"checkpoints/{table}"
    ):
        raise ValueError(
            f"{table} in {store.root} has no checkpoint, so nothing tells which rows it already holds"
        )

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df, f"batch {batch_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{table}")
        .foreachBatch(process_with_cleanup)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    with session_defaults(store.spark, STATE_SETTINGS):
        return writer.start()

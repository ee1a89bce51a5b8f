"""Helpers for starting streaming jobs: checkpoints, triggers and ``foreachBatch`` writers."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtide.functions.clock import to_interval_string
from viewtide.session import (
    get_parallelism,
    settings,
    get_small_file_settings,
    filter_unset_settings,
)
from viewtide.sources.filesystem import FileSystem
from viewtide.sources.tables import KeyedTable, LoadId
from viewtide.workspace import cached, create_scratch_folder

TRIGGER_INTERVAL = timedelta(seconds=10)

_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FILE_NOT_EXIST_ERROR = "FAILED_READ_FILE.FILE_NOT_EXIST"


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. The state store is RocksDB, unless the session configures another.

    Attributes:
        checkpoint: A shared folder for the job's progress and state. Reuse it to resume the job.
        every: The trigger interval between micro-batches.
        until_drained: Process all currently available data and block until finished.
            Otherwise the job runs in the background until it is stopped.
        state_partitions: The number of state store partitions, fixed by the first run. Defaults to the session's
            number of shuffle partitions.
    """

    checkpoint: str
    every: timedelta = TRIGGER_INTERVAL
    until_drained: bool = False
    state_partitions: int | None = None

    @classmethod
    def fresh(cls, spark: SparkSession) -> "StreamRun":
        """Create an ``until_drained`` run with a new checkpoint and state partitioned across the whole cluster."""
        return cls(
            create_scratch_folder(spark),
            until_drained=True,
            state_partitions=get_parallelism(spark),
        )


@dataclass(frozen=True)
class MicroBatch:
    """The output of one micro-batch.

    A failed batch is retried with the same ``load`` ID, which tables use to make writes idempotent. The ID
    includes the checkpoint's query ID, so a job with a new checkpoint can keep writing to the same table.
    """

    rows: DataFrame
    load: LoadId
    started: float

    def elapsed_ms(self) -> int:
        """Return the milliseconds elapsed since the batch started processing."""
        return int((time.monotonic() - self.started) * 1000)


BatchWriter = Callable[[MicroBatch], None]


def start_stream(df: DataFrame, write: BatchWriter, run: StreamRun) -> StreamingQuery:
    """Start a stream that passes the new and updated rows of each micro-batch to ``write``.

    Wrap ``write`` in ``computed_once`` if the stream is stateful or the writer uses the rows more than once.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = LoadId(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        write(MicroBatch(batch_df, load_id, time.monotonic()))

    trigger = (
        {"availableNow": True}
        if run.until_drained
        else {"processingTime": to_interval_string(run.every)}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with settings(spark, _stream_settings(spark, run)):
        query = writer.start(checkpointLocation=run.checkpoint)
        if run.until_drained:
            query.awaitTermination()
    return query


def computed_once(write: BatchWriter, rows_per_task: int = 25_000) -> BatchWriter:
    """Wrap ``write`` so that each micro-batch is cached and empty batches are skipped.

    Fully computing the batch also commits the state of every partition, even if the writer then skips a
    duplicate load. Small batches are coalesced to avoid writing many small files. The write is retried
    once if an input file no longer exists, since another job may compact a table concurrently.
    """

    def write_cached(batch: MicroBatch) -> None:
        with cached(batch.rows) as cached_df:
            if row_count := cached_df.count():
                batch = replace(
                    batch, rows=cached_df.coalesce(math.ceil(row_count / rows_per_task))
                )
                try:
                    write(batch)
                except Py4JJavaError as error:
                    if _FILE_NOT_EXIST_ERROR not in str(error):
                        raise
                    write(batch)

    return write_cached


def start_upsert_stream(
    df: DataFrame, target: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start a stream that upserts the latest value of each group into ``target``."""
    return start_stream(df, computed_once(lambda batch: target.merge(batch.rows)), run)


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes for a file backlog: one standard input split per core."""
    return get_parallelism(spark) * 128 * 1024 * 1024


def _stream_settings(spark: SparkSession, run: StreamRun) -> dict[str, str]:
    """Return the settings for a stream to inherit from the session when it starts."""
    conf = {
        **get_small_file_settings(spark),
        # Updates are emitted immediately, so a no-data batch would only evict state that the next batch evicts anyway.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    if run.state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(run.state_partitions)
    # Changelogs are compacted into snapshots in the background, and a short-lived run would exit before that finishes.
    rocksdb_conf = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": str(
            not run.until_drained
        ),
    }
    conf.update(filter_unset_settings(spark, rocksdb_conf))
    if FileSystem(spark, run.checkpoint).qualified(run.checkpoint).startswith("file:"):
        # On a mounted file system, the default checkpoint file manager spawns several processes per rename.
        conf["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
    return conf

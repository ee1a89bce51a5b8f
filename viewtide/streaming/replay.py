"""Replay recorded messages through a streaming job to reprocess them.

A recording's files are unordered, so a watermark would drop the messages of an older file that is read after
a newer one. For jobs with a watermark, the recording is therefore split into time slices first.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtide.functions.clock import floor_timestamp, timestamp_or_now
from viewtide.session import get_parallelism, settings, get_small_file_settings
from viewtide.sources.filesystem import FileSystem
from viewtide.sources.topics import FolderTopic, Topic
from viewtide.streaming.runner import StreamRun, get_target_batch_bytes
from viewtide.workspace import temporary_folder

_MESSAGES_PER_TASK = 500_000
_MIN_MESSAGES_PER_FILE = 3_000
# Ensures that even a short replay carries window state across micro-batches, as a live run does.
_MIN_SLICES = 2

StartJob = Callable[[Topic, StreamRun], StreamingQuery]


def publish_slices(
    messages_df: DataFrame,
    topic: FolderTopic,
    slice_expr: Column,
    rows_per_file: int = _MESSAGES_PER_TASK,
) -> Iterator[int]:
    """Publish messages to ``topic`` unchanged, one slice per iteration, and yield each slice's ID."""
    spark = messages_df.sparkSession
    staging_path = f"{topic.path}/_waiting"
    with settings(spark, get_small_file_settings(spark)):
        sliced_df = messages_df.withColumn("slice", slice_expr.cast("long"))
        sliced_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "slice"
        ).parquet(staging_path)

    fs = FileSystem(spark, topic.path)
    for slice_id in sorted(
        int(name.removeprefix("slice=")) for name in fs.names(staging_path)
    ):
        fs.publish(f"{staging_path}/slice={slice_id}", f"{topic.path}/slice-{slice_id}")
        yield slice_id


def replay(
    messages_df: DataFrame, start_job: StartJob, split_times: Sequence[datetime] = ()
) -> None:
    """Run a streaming job over recorded messages in arrival order.

    The recording is split into enough slices of roughly equal size to keep each micro-batch within the
    cluster's capacity. It is also split at the arrival times in ``split_times``.
    """
    count = messages_df.count()
    arrival_micros = F.unix_micros("arrived_at")
    num_slices = max(
        _MIN_SLICES - len(split_times),
        math.ceil(
            count / (get_parallelism(messages_df.sparkSession) * _MESSAGES_PER_TASK)
        ),
    )
    boundaries = [
        F.unix_micros(timestamp_or_now(split_time)) for split_time in split_times
    ]
    if count and num_slices > 1:
        quantiles = [i / num_slices for i in range(1, num_slices)]
        boundaries += map(
            F.lit,
            messages_df.agg(
                F.percentile_approx(arrival_micros, quantiles, 100 * num_slices)
            ).first()[0],
        )
    slice_expr = F.size(
        F.filter(F.array(*boundaries), lambda boundary: boundary <= arrival_micros)
    )
    _run_slices(messages_df, start_job, slice_expr, count // (len(boundaries) + 1))


def replay_by_period(
    messages_df: DataFrame, start_job: StartJob, period: timedelta
) -> None:
    """Like ``replay``, but with exactly one micro-batch per clock-aligned ``period`` in which messages arrived."""
    slice_start = floor_timestamp("arrived_at", period)
    max_slice_size = (
        messages_df.groupBy(slice_start).count().agg(F.max("count")).first()[0]
    )
    _run_slices(messages_df, start_job, F.unix_micros(slice_start), max_slice_size or 0)


def replay_unordered(
    spark: SparkSession, recording_path: str, start_job: StartJob
) -> None:
    """Run an order-independent streaming job over a recording's Parquet files, reading them in place."""
    start_job(
        FolderTopic(recording_path, get_target_batch_bytes(spark)),
        StreamRun.fresh(spark),
    )


def _run_slices(
    messages_df: DataFrame, start_job: StartJob, slice_expr: Column, slice_size: int
) -> None:
    """Run the job to completion after publishing each slice, so it never sees a partial slice on any file system."""
    spark = messages_df.sparkSession
    run = StreamRun.fresh(spark)
    # One file per task in each slice lets every micro-batch use the whole cluster.
    rows_per_file = max(
        _MIN_MESSAGES_PER_FILE, math.ceil(slice_size / get_parallelism(spark))
    )
    with temporary_folder(spark) as folder:
        topic = FolderTopic(folder)
        for _ in publish_slices(messages_df, topic, slice_expr, rows_per_file):
            start_job(topic, run)

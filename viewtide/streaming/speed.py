"""The speed layer job: aggregates messages into running totals per minute and video in the speed table."""

from dataclasses import replace
from datetime import timedelta
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtide.functions.clock import (
    ALLOWED_LATENESS,
    MINUTE,
    timestamp_or_now,
    is_late,
    message_event_time,
    utc_day,
)
from viewtide.operators.cleaning import get_valid_messages
from viewtide.operators.layers import split_by_serving_constraints
from viewtide.operators.search import union_results
from viewtide.operators.windows import (
    SPEED_GROUP_KEYS,
    AggregateFunction,
    get_latest_revisions,
    compute_window_totals,
)
from viewtide.schemas import TOTAL_COLUMNS
from viewtide.sources.tables import LoadId, Table
from viewtide.sources.topics import Topic
from viewtide.streaming.runner import MicroBatch, StreamRun, computed_once, start_stream


class Clock(Enum):
    """The timestamp used to assign a message to a window."""

    WALL = "wall"
    """Processing time: when the micro-batch runs. No message is late, but a replay produces different windows."""
    ARRIVAL = "arrival"
    """Ingestion time: when the consumer got the message. No message is late, and a replay produces the same windows."""
    POLL = "poll"
    """Event time: when the record was polled. A message is dropped if its window closed before it arrived."""


def aggregate_window_totals(
    messages_df: DataFrame,
    clock: Clock,
    size: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    combine: AggregateFunction = F.sum,
) -> DataFrame:
    """Compute window totals over the valid messages (JSON objects with an ID)."""
    if clock is Clock.POLL:
        # This filter is stricter than the watermark, so the watermark only serves to evict state.
        messages_df = messages_df.filter(~is_late(size, lateness))
    time_expr = {
        Clock.WALL: timestamp_or_now(),
        Clock.ARRIVAL: F.col("arrived_at"),
        Clock.POLL: message_event_time(),
    }[clock]
    return compute_window_totals(
        get_valid_messages(messages_df).withColumn("time", time_expr),
        "time",
        size,
        lateness,
        combine,
    )


def append_revisions(
    totals_df: DataFrame, load_id: LoadId, speed: Table, rejects: Table | None
) -> None:
    """Append one micro-batch's totals, adding the write timestamp and batch ID."""
    revisions_df = totals_df.withColumns(
        {"updated_at": timestamp_or_now(), "batch_id": F.lit(load_id.number)}
    )
    if rejects is not None:
        revisions_df, rejected_df = split_by_serving_constraints(revisions_df)
        if rejected_df.count():
            rejects.append(rejected_df, load_id)
    speed.append(revisions_df, load_id)


def start_speed(
    spark: SparkSession,
    source: Topic,
    run: StreamRun,
    speed: Table,
    rejects: Table | None,
    clock: Clock = Clock.WALL,
    size: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    combine: AggregateFunction = F.sum,
) -> StreamingQuery:
    """Start the speed job.

    Each micro-batch appends the running totals of every updated group to ``speed``; read them with
    ``get_latest_revisions``. Groups that violate the serving constraints go to ``rejects`` instead. Pass
    ``rejects=None`` if the target has no constraints. With ``combine=F.max``, each total is the counter's maximum
    value, so polling a video twice in a window does not inflate it.
    """
    write_batch = computed_once(
        lambda batch: append_revisions(batch.rows, batch.load, speed, rejects)
    )
    messages_df = source.stream(spark, any_order=clock is Clock.WALL)
    return start_stream(
        aggregate_window_totals(messages_df, clock, size, lateness, combine),
        write_batch,
        run,
    )


def start_unordered_speed(
    spark: SparkSession, source: Topic, run: StreamRun, speed: Table, rejects: Table
) -> StreamingQuery:
    """Start the speed job, windowed by arrival minute, for sources with out-of-order arrival times, such as files.

    A watermark would drop older messages, so this job has none and is stateless. Each micro-batch adds its totals to
    the latest stored revisions of its windows, reading only the matching day partitions. If all its windows are newer
    than the stored ones, there is nothing to merge and its totals are appended directly.
    """
    tables = speed, rejects
    write_revisions = computed_once(
        lambda batch: append_revisions(batch.rows, batch.load, *tables)
    )

    @computed_once
    def accumulate_totals(batch: MicroBatch) -> None:
        min_starts_df = batch.rows.groupBy(utc_day("window_start").cast("string")).agg(
            F.unix_seconds(F.min("window_start"))
        )
        min_start_by_day = dict(min_starts_df.collect())
        revisions_df = union_results(
            *(
                table.read(batch.rows.sparkSession, min_start_by_day.__contains__)
                for table in tables
            )
        )
        recent_df = revisions_df.filter(
            F.col("window_start")
            >= F.timestamp_seconds(F.lit(min(min_start_by_day.values())))
        )
        if recent_df.isEmpty():
            append_revisions(batch.rows, batch.load, *tables)
            return
        existing_df = get_latest_revisions(
            recent_df.join(batch.rows, ["window_start", "video_id"], "left_semi")
        )
        grouped = union_results(
            existing_df, batch.rows.withColumn("touched", F.lit(True))
        ).groupBy(*SPEED_GROUP_KEYS)
        totals_df = grouped.agg(
            *(F.sum(column).alias(column) for column in TOTAL_COLUMNS),
            F.max("touched").alias("touched")
        )
        write_revisions(replace(batch, rows=totals_df.filter("touched")))

    def write_batch(batch: MicroBatch) -> None:
        accumulate_totals(
            replace(batch, rows=aggregate_window_totals(batch.rows, Clock.ARRIVAL))
        )

    return start_stream(source.stream(spark, any_order=True), write_batch, run)

"""Plans for the speed job and its safeguards. Each replays the recorded messages through a real streaming job."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.clock import MINUTE, floor_timestamp
from viewtide.operators.cleaning import get_valid_messages
from viewtide.operators.search import union_results
from viewtide.operators.windows import SPEED_GROUP_KEYS, get_latest_revisions
from viewtide.plans import sql
from viewtide.plans.inputs import create_folder_table
from viewtide.schemas import COUNTER_COLUMNS, NAME_COLUMNS, TOTAL_COLUMNS
from viewtide.sources.dataset import read_for_parsing, read_table, table_path
from viewtide.sources.tables import SPEED, SPEED_REJECTS
from viewtide.streaming import hygiene, metrics
from viewtide.streaming.replay import replay, replay_by_period, replay_unordered
from viewtide.streaming.speed import Clock, start_speed


def _run_speed_job(
    spark: SparkSession,
    data_dir: str,
    limits: bool = True,
    stops: Sequence[datetime] = (),
    **options: Any,
) -> DataFrame:
    """Run the speed job with ``options`` over all messages and return the latest revisions from a new speed table."""
    speed = create_folder_table(spark, SPEED)
    rejects = create_folder_table(spark, SPEED_REJECTS) if limits else None
    job = partial(start_speed, spark, speed=speed, rejects=rejects, **options)
    replay(read_table(spark, data_dir, "messages"), job, stops)
    return get_latest_revisions(speed.read(spark)).select(
        *SPEED_GROUP_KEYS, *TOTAL_COLUMNS
    )


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, flatten and cast the valid messages that the speed layer aggregates."""
    valid_messages = get_valid_messages(read_for_parsing(spark, data_dir, "messages"))
    return valid_messages.select(
        "msg_offset",
        "arrived_at",
        "event_time",
        "video_id",
        *NAME_COLUMNS,
        *COUNTER_COLUMNS,
    )


CLEAN_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT msg_offset, arrived_at, event_time, video_id, title, channel_title, view_count, like_count, comment_count
FROM counted
"""


def stream_to_speed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed table's final totals by arrival minute, video, title and channel."""
    return _run_speed_job(spark, data_dir, clock=Clock.ARRIVAL)


STREAM_TO_SPEED_TABLE_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT arrival_minute AS window_start, arrival_minute + {sql.MINUTE} AS window_end, video_id, title,
       channel_title, {sql.COUNTER_SUMS}
FROM counted WHERE {sql.SERVABLE_PREDICATE} GROUP BY ALL
"""


def stream_counter_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the speed table with per-minute counter maximums instead of sums, which duplicates inflate."""
    return _run_speed_job(spark, data_dir, clock=Clock.ARRIVAL, combine=F.max)


STREAM_COUNTER_LEVELS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT arrival_minute AS window_start, arrival_minute + {sql.MINUTE} AS window_end, video_id, title, channel_title,
       max(view_count) AS total_views, max(like_count) AS total_likes, max(comment_count) AS total_comments
FROM counted WHERE {sql.SERVABLE_PREDICATE} GROUP BY ALL
"""


def speed_stream_restart(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 4, 3, 10, 30, 30),
) -> DataFrame:
    """Stop the speed job mid-window and resume from its checkpoint. The totals match an uninterrupted run."""
    return _run_speed_job(spark, data_dir, stops=[stop_at], clock=Clock.ARRIVAL).drop(
        "window_end"
    )


SPEED_STREAM_RESTART_SQL = (
    f"SELECT * EXCLUDE (window_end) FROM ({STREAM_TO_SPEED_TABLE_SQL})"
)


def speed_stream_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed job on processing time. Windows vary between runs, so their totals are summed per video."""
    speed = create_folder_table(spark, SPEED)
    job = partial(
        start_speed,
        spark,
        speed=speed,
        rejects=create_folder_table(spark, SPEED_REJECTS),
        clock=Clock.WALL,
    )
    replay_unordered(spark, table_path(data_dir, "messages"), job)
    return (
        get_latest_revisions(speed.read(spark))
        .groupBy("video_id", *NAME_COLUMNS)
        .agg(
            *(F.sum(column).alias(column) for column in TOTAL_COLUMNS),
            F.min("window_start").alias("first_window_start"),
        )
    )


# Omits the ``first_window_start`` column, which depends on when the job ran.
WALL_CLOCK_TOTALS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT video_id, title, channel_title, {sql.COUNTER_SUMS} FROM counted WHERE {sql.SERVABLE_PREDICATE} GROUP BY ALL
"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per minute of poll time. Late messages update their window until it closes, then are dropped."""
    return _run_speed_job(spark, data_dir, limits=False, clock=Clock.POLL)


STREAM_LATE_DATA_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT date_trunc('minute', polled_at) AS window_start, date_trunc('minute', polled_at) + {sql.MINUTE} AS window_end,
       video_id, title, channel_title, {sql.COUNTER_SUMS}
FROM counted WHERE NOT is_late GROUP BY ALL
"""


def stream_batch_metrics(
    spark: SparkSession, data_dir: str, batch_length: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return the speed job's metrics per micro-batch, each covering ``batch_length`` of arrival time."""
    speed = create_folder_table(spark, SPEED)
    batch_metrics = create_folder_table(spark, metrics.BATCH_METRICS)
    job = partial(
        metrics.start_metered_speed,
        spark,
        speed=speed,
        rejects=None,
        metrics=batch_metrics,
    )
    replay_by_period(read_table(spark, data_dir, "messages"), job, batch_length)
    batch_start = floor_timestamp("first_arrival", batch_length).alias("batch_start")
    return (
        batch_metrics.read(spark)
        .select(batch_start, "*")
        .drop("batch_id", "first_arrival")
    )


# Omits the ``duration_ms`` column, which is measured at runtime.
BATCH_COUNTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT time_bucket(INTERVAL 30 MINUTE, arrived_at) AS batch_start, count(*) AS input_rows,
       count(*) FILTER (video_id IS NULL) AS rejected_rows,
       count(video_id) FILTER (is_late) AS late_rows, count(video_id) FILTER (NOT is_late) AS accepted_rows
FROM parsed GROUP BY ALL
"""


def stream_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate poll-to-arrival latency percentiles per ten-minute arrival window."""
    delays = create_folder_table(spark, metrics.DELAYS)
    message_metadata = read_table(spark, data_dir, "messages").drop("value")
    replay(
        message_metadata, partial(metrics.start_delay_percentiles, spark, target=delays)
    )
    return delays.read(spark)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation status, read back from the valid and quarantine tables."""
    valid = create_folder_table(spark, hygiene.VALID_RECORDS)
    quarantine = create_folder_table(spark, hygiene.QUARANTINE)
    job = partial(hygiene.start_quarantine, spark, valid=valid, quarantine=quarantine)
    replay_unordered(spark, table_path(data_dir, "messages"), job)
    all_messages = union_results(
        valid.read(spark).withColumn("status", F.lit("valid")), quarantine.read(spark)
    )
    return all_messages.select(
        "msg_offset", "status", F.col("id").alias("video_id"), "byte_count"
    )


QUARANTINE_MESSAGES_SQL = rf"""
WITH {sql.MESSAGES_CTE},
judged AS (
    SELECT *, CASE WHEN value IS NULL OR regexp_full_match(try(decode(value)), '\s*') THEN 'missing_id'
                   WHEN json_type(record) IS DISTINCT FROM 'OBJECT'
                     OR json_type(record, '$.snippet') NOT IN ('OBJECT', 'NULL')
                     OR json_type(record, '$.statistics') NOT IN ('OBJECT', 'NULL') THEN 'malformed_json'
                   WHEN video_id IS NULL THEN 'missing_id' ELSE 'valid' END AS status
    FROM parsed)
SELECT msg_offset, status, CASE WHEN status = 'valid' THEN video_id END AS video_id,
       octet_length(value) AS byte_count
FROM judged
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages and compute totals per video and minute of poll time."""
    increments = create_folder_table(spark, hygiene.DISTINCT_INCREMENTS)
    job = partial(hygiene.start_distinct_totals, spark, increments=increments)
    replay(read_table(spark, data_dir, "messages"), job)
    return hygiene.distinct_totals(increments.read(spark))


STREAM_DROP_REDELIVERIES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT date_trunc('minute', event_time) AS window_start, video_id, count(*) AS message_count, {sql.COUNTER_SUMS}
FROM (SELECT DISTINCT value, event_time, video_id, view_count, like_count, comment_count FROM counted
      WHERE event_time BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at + INTERVAL 10 MINUTE)
GROUP BY ALL
"""

"""Live dashboard plans. Each replays the recorded messages through a real streaming job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewtide.lake import Lake
from viewtide.plans import sql
from viewtide.plans.inputs import create_folder_table
from viewtide.sources.dataset import read_table, table_path
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.tables import GOLD
from viewtide.streaming import blending, dashboards
from viewtide.streaming.catalog import LIVE_STREAMS
from viewtide.streaming.replay import replay, replay_unordered
from viewtide.workspace import create_scratch_folder

_MAX_VIEWS_CTE = """levels AS (
    SELECT arrival_minute AS window_start, video_id, max(view_count) AS view_count
    FROM counted WHERE has_views GROUP BY ALL)"""


def stream_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute message count, exact distinct video count and total views written by the stream."""
    details = create_folder_table(spark, dashboards.VIDEO_MINUTES)
    summary = create_folder_table(spark, dashboards.MINUTE_SUMMARY)
    job = partial(
        dashboards.start_minute_summary, spark, details=details, summary=summary
    )
    replay(read_table(spark, data_dir, "messages"), job)
    return summary.read(spark)


STREAM_WINDOW_SUMMARY_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT arrival_minute AS window_start, arrival_minute + {sql.MINUTE} AS window_end, count(*) AS message_count,
       count(DISTINCT video_id) AS video_count, sum(view_count)::BIGINT AS total_views
FROM counted GROUP BY ALL
"""


def stream_rolling_channel_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's message count, video count and view gain over five-minute windows sliding every minute."""
    details = create_folder_table(spark, dashboards.VIEW_RANGES)
    gains = create_folder_table(spark, dashboards.CHANNEL_GAINS)
    job = partial(dashboards.start_channel_gains, spark, details=details, gains=gains)
    replay(read_table(spark, data_dir, "messages"), job)
    return gains.read(spark)


STREAM_ROLLING_CHANNEL_GAINS_SQL = f"""
WITH {sql.MESSAGES_CTE},
per_video AS (
    SELECT arrival_minute - back * {sql.MINUTE} AS window_start, channel_title, video_id,
           count(*) AS messages, max(view_count) - min(view_count) AS gain
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS back FROM counted WHERE has_views) GROUP BY ALL)
SELECT window_start, window_start + 5 * {sql.MINUTE} AS window_end, channel_title,
       sum(messages)::BIGINT AS message_count, count(*) AS video_count, sum(gain)::BIGINT AS view_gain
FROM per_video GROUP BY ALL
"""


def stream_trending_videos(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` videos by view gain per minute, as ranked and written by the stream."""
    lake, (start_stream, table_names) = (
        Lake.under(create_scratch_folder(spark)),
        LIVE_STREAMS["trending"],
    )
    tables = [lake.table(name) for name in table_names]
    replay(
        read_table(spark, data_dir, "messages"),
        lambda topic, run: start_stream(spark, topic, run, *tables, k),
    )
    return lake.table("trending_videos").read(spark)


STREAM_TRENDING_VIDEOS_SQL = f"""
WITH {sql.MESSAGES_CTE}, {_MAX_VIEWS_CTE}
{sql.TRENDING_FROM_MAX_VIEWS}
"""


def stream_viral_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts emitted by the stream, one for each five-minute window in which a video began to surge."""
    alerts = create_folder_table(spark, dashboards.SURGE_ALERTS)
    replay(
        read_table(spark, data_dir, "messages"),
        partial(dashboards.start_surge_alerts, spark, alerts=alerts),
    )
    return alerts.read(spark).select(
        "video_id", "window_start", "view_count", "view_gain"
    )


STREAM_VIRAL_ALERTS_SQL = f"""
WITH {sql.MESSAGES_CTE},
levels AS (
    SELECT video_id, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start, max(view_count) AS view_count
    FROM counted WHERE has_views GROUP BY ALL),
surges AS (
    SELECT b.*, b.view_count - a.view_count AS view_gain
    FROM levels a JOIN levels b ON b.video_id = a.video_id AND b.window_start = a.window_start + INTERVAL 5 MINUTE
    WHERE view_gain >= 100 AND view_gain::HUGEINT * 1000 >= a.view_count)
SELECT b.*
FROM surges b ANTI JOIN surges a ON b.video_id = a.video_id AND b.window_start = a.window_start + INTERVAL 5 MINUTE
"""


def stream_current_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into a table seeded from gold and return the latest row for each video."""
    current_counters = Lake.under(create_scratch_folder(spark)).table(
        "current_counters"
    )
    blending.merge_gold(read_table(spark, data_dir, "gold_videos"), current_counters)
    job = partial(blending.start_current_counters, spark, current=current_counters)
    replay_unordered(spark, table_path(data_dir, "messages"), job)
    return current_counters.read(spark).drop("msg_part", "msg_offset")


STREAM_CURRENT_COUNTERS_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.GOLD_CTE},
newest AS (
    SELECT video_id, title, channel_title, {sql.COUNTERS_AS_TOTALS}, polled_at AS updated_at
    FROM counted {sql.qualify_max_row("video_id", "polled_at, msg_offset")}),
fresher AS (SELECT n.* FROM newest n ANTI JOIN gold g ON g.video_id = n.video_id AND g.updated_at >= n.updated_at)
SELECT *, 'speed' AS layer FROM fresher
UNION ALL
SELECT *, 'batch' FROM gold WHERE video_id NOT IN (SELECT video_id FROM fresher)
"""


def stream_gain_since_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming view count, the gold view count and their difference per minute and video."""
    gold = FolderTable(table_path(data_dir, "gold_videos"), GOLD)
    gains = create_folder_table(spark, blending.GAINS_SINCE_BATCH)
    job = partial(blending.start_gains_since_batch, spark, gold=gold, target=gains)
    replay(read_table(spark, data_dir, "messages"), job)
    return gains.read(spark)


STREAM_GAIN_SINCE_BATCH_SQL = f"""
WITH {sql.MESSAGES_CTE}, {_MAX_VIEWS_CTE}
SELECT window_start, video_id, view_count, total_views AS gold_views, view_count - total_views AS view_gain
FROM levels LEFT JOIN gold_videos USING (video_id)
"""

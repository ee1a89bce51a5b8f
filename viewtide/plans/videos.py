"""Query plans over each video's poll history."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.layers import get_latest_records
from viewtide.plans import sql
from viewtide.plans.inputs import load_cleaned_observations, load_valid_view_counts
from viewtide.reports import history
from viewtide.schemas import COUNTER_COLUMNS, NAME_COLUMNS


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and cast all observations using the lenient rules shared by the batch and speed layers."""
    return load_cleaned_observations(spark, data_dir).drop("landed_at")


CLEAN_OBSERVATIONS_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT poll_id, snapshot_ts, video_id, title, channel_title, category_id, view_count, like_count, comment_count,
       published_at
FROM polls
"""


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each video in the poll history."""
    return get_latest_records(load_cleaned_observations(spark, data_dir)).select(
        "video_id", *NAME_COLUMNS, *COUNTER_COLUMNS, "published_at", "snapshot_ts"
    )


LATEST_OBSERVATIONS_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT video_id, title, channel_title, view_count, like_count, comment_count, published_at, snapshot_ts
FROM polls {sql.qualify_max_row("video_id", f"snapshot_ts, {sql.TIEBREAK_COLUMNS}, published_at")}
"""


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in a video's cumulative view count between consecutive polls."""
    return history.find_view_drops(load_valid_view_counts(spark, data_dir))


COUNTER_DROPS_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT video_id, snapshot_ts, lag(snapshot_ts) OVER timeline AS previous_ts, view_count,
       lag(view_count) OVER timeline AS previous_views, previous_views - view_count AS views_lost
FROM (SELECT video_id, snapshot_ts, max(view_count) AS view_count FROM readings GROUP BY ALL)
WINDOW timeline AS (PARTITION BY video_id ORDER BY snapshot_ts)
QUALIFY views_lost > 0
"""


def video_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each video's title and channel name."""
    return history.build_name_history(load_cleaned_observations(spark, data_dir))


VIDEO_NAME_HISTORY_SQL = f"""
WITH {sql.POLLS_CTE},
named AS (
    SELECT * FROM dated WHERE title IS NOT NULL AND channel_title IS NOT NULL
    {sql.qualify_max_row("video_id, snapshot_ts", "title, channel_title")}),
changes AS (
    SELECT * FROM named
    QUALIFY [title, channel_title] IS DISTINCT FROM
            lag([title, channel_title]) OVER (PARTITION BY video_id ORDER BY snapshot_ts))
SELECT video_id, row_number() OVER timeline::INTEGER AS version_no, title, channel_title,
       snapshot_ts AS valid_from, lead(snapshot_ts) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY video_id ORDER BY snapshot_ts)
"""


def tracking_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each video's observations, starting a new session after a gap of more than 48 hours."""
    return history.sessionize_observations(load_cleaned_observations(spark, data_dir))


TRACKING_SPELLS_SQL = f"""
WITH {sql.POLLS_CTE},
sightings AS (
    SELECT *, lag(snapshot_ts) OVER (PARTITION BY video_id ORDER BY snapshot_ts) AS previous_ts
    FROM (SELECT DISTINCT video_id, snapshot_ts FROM dated)),
numbered AS (
    SELECT *, count(*) FILTER (previous_ts IS NULL OR snapshot_ts > previous_ts + INTERVAL 48 HOUR)
                  OVER (PARTITION BY video_id ORDER BY snapshot_ts)::INTEGER AS spell_no
    FROM sightings)
SELECT video_id, spell_no, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS sighting_count
FROM numbered GROUP BY ALL
"""

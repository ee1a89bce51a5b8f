"""Data quality audit plans for the batch and speed paths."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.plans import sql
from viewtide.plans.inputs import load_cleaned_observations
from viewtide.reports import messages, quality
from viewtide.sources.dataset import read_for_parsing, read_table


def audit_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each landing file, to detect silent data loss or duplication."""
    return quality.audit_files(read_for_parsing(spark, data_dir, "landing_files"))


AUDIT_LANDING_FILES_SQL = rf"""
WITH {sql.FILES_CTE},
counts AS (
    SELECT file_name, count(*) AS records, count(*) - count(video_id) AS missing, count(DISTINCT video_id) AS videos
    FROM records GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN NOT is_finished THEN 'ignored' WHEN regexp_full_match(content, '\s*') THEN 'empty'
                   WHEN NOT is_array THEN 'malformed' WHEN records IS NULL THEN 'no_records' ELSE 'ok' END AS status
    FROM files LEFT JOIN counts USING (file_name))
SELECT file_name, status, coalesce(records, 0) AS record_count, coalesce(missing, 0) AS missing_id_count,
       coalesce(videos, 0) AS video_count,
       CASE WHEN status = 'ok' THEN nullif(first(file_name) OVER copies, file_name) END AS copy_of
FROM judged WINDOW copies AS (PARTITION BY status, content ORDER BY landed_at, file_name)
"""


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in the raw files, and when each was first and last seen."""
    return quality.build_field_inventory(
        read_for_parsing(spark, data_dir, "landing_files")
    )


RAW_SCHEMA_DRIFT_SQL = f"""
WITH {sql.FILES_CTE},
outer_fields AS (
    SELECT file_name, landed_at, field.key AS path, field.type AS kind, field.value AS value
    FROM elements, json_each(record) field WHERE json_type(record) = 'OBJECT'),
fields AS (
    SELECT file_name, landed_at, path, kind FROM outer_fields
    UNION ALL
    SELECT file_name, landed_at, o.path || '.' || field.key, field.type
    FROM outer_fields o, json_each(o.value) field WHERE o.kind = 'OBJECT')
SELECT path, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                  ELSE lower(kind) END AS json_type,
       count(*) AS record_count, count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM fields GROUP BY ALL
"""


def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per day and raw field, before cleaning masks them."""
    return quality.profile_field_quality(read_table(spark, data_dir, "observations"))


FIELD_QUALITY_REPORT_SQL = f"""
WITH {sql.POLLS_CTE},
checks AS (
    SELECT landed_at,
           unnest(['id', 'title', 'channelTitle', 'publishedAt', 'viewCount', 'likeCount', 'commentCount']) AS field,
           unnest([video_id, {sql.RECORD_TEXTS}]) AS text,
           unnest([video_id = '', title = '', channel_title = '', published_at IS NULL,
                   {sql.parse_counter("view_text")} IS NULL, {sql.parse_counter("like_text")} IS NULL,
                   {sql.parse_counter("comment_text")} IS NULL]) AS fails
    FROM polls)
SELECT landed_at::DATE AS day, field, count(*) AS record_count, count(*) FILTER (text IS NULL) AS missing_count,
       count(text) FILTER (fails) AS unreadable_count
FROM checks GROUP BY ALL
"""


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls, records, videos and late-arriving polls per hour, including hours with no data."""
    return quality.compute_hourly_coverage(read_table(spark, data_dir, "observations"))


POLL_COVERAGE_SQL = f"""
WITH {sql.POLLS_CTE},
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(snapshot_ts)), max(snapshot_ts), INTERVAL 1 HOUR))
               AS hour_start
    FROM polls)
SELECT hour_start, count(poll_id) AS record_count, count(DISTINCT poll_id) AS poll_count,
       count(DISTINCT video_id) AS video_count,
       count(DISTINCT poll_id) FILTER (landed_at > snapshot_ts + INTERVAL 1 HOUR) AS late_poll_count
FROM hours LEFT JOIN polls ON date_trunc('hour', snapshot_ts) = hour_start GROUP BY ALL
"""


def poll_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate video records within a poll, and conflicts among those duplicates, per day."""
    return quality.count_duplicates_within_polls(
        load_cleaned_observations(spark, data_dir)
    )


POLL_REPEATS_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT day, sum(records)::BIGINT AS record_count, record_count - count(*) AS repeat_count,
       count(*) FILTER (view_counts > 1) AS conflict_count
FROM (SELECT day, count(*) AS records, count(DISTINCT view_count) AS view_counts
      FROM dated GROUP BY day, poll_id, video_id)
GROUP BY day
"""


def silver_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos added, removed, changed and unchanged between consecutive batch runs."""
    return quality.count_run_changes(read_table(spark, data_dir, "silver_videos"))


SILVER_RUN_CHANGES_SQL = f"""
WITH {sql.SILVER_CTE},
members AS (
    SELECT ingestion_timestamp AS run, video_id, row({sql.TIEBREAK_COLUMNS}) AS state
    FROM silver WHERE video_id IS NOT NULL {sql.qualify_max_row("ingestion_timestamp, video_id", sql.TIEBREAK_COLUMNS)}),
runs AS (
    SELECT run, lag(run) OVER (ORDER BY run) AS previous_run, lag(count(*), 1, 0) OVER (ORDER BY run) AS previous_size
    FROM members GROUP BY run)
SELECT r.run AS ingestion_timestamp, previous_run, count(*) - count(a.video_id) AS added_count,
       previous_size - count(a.video_id) AS removed_count,
       count(a.video_id) FILTER (a.state IS DISTINCT FROM b.state) AS changed_count,
       count(a.video_id) FILTER (a.state IS NOT DISTINCT FROM b.state) AS unchanged_count
FROM runs r JOIN members b ON b.run = r.run LEFT JOIN members a ON a.run = previous_run AND a.video_id = b.video_id
GROUP BY r.run, previous_run, previous_size
"""


def serving_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each silver run that violate gold's key and length constraints."""
    return quality.count_constraint_violations(
        read_table(spark, data_dir, "silver_videos")
    )


SERVING_CONTRACT_VIOLATIONS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT ingestion_timestamp, video_id, violation, count(*) AS row_count
FROM (SELECT *, 'null_key' AS violation FROM silver WHERE video_id IS NULL
      UNION ALL SELECT *, 'id_too_long' FROM silver WHERE length(video_id) > 50
      UNION ALL SELECT *, 'channel_too_long' FROM silver WHERE length(channel_title) > 255
      UNION ALL SELECT *, 'duplicate_key' FROM silver WHERE video_id IS NOT NULL
                QUALIFY count(*) OVER (PARTITION BY ingestion_timestamp, video_id) > 1)
GROUP BY ALL
"""


def summed_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per minute, how much the speed job overcounts views by summing lifetime counters."""
    return messages.measure_counter_inflation(
        read_for_parsing(spark, data_dir, "messages")
    )


SUMMED_COUNTER_AUDIT_SQL = f"""
WITH {sql.MESSAGES_CTE},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY arrival_minute, video_id ORDER BY view_count DESC) = 1 AS is_level
    FROM counted)
SELECT arrival_minute AS window_start, count(*) AS message_count, count(DISTINCT video_id) AS video_count,
       sum(view_count)::BIGINT AS summed_views, (sum(view_count) FILTER (is_level))::BIGINT AS level_views,
       summed_views / nullif(level_views, 0) AS overcount
FROM marked GROUP BY arrival_minute
"""


def watermark_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages that a watermark delay of 1, 5, 10, 30 or 60 minutes could drop."""
    return messages.count_late_messages(read_table(spark, data_dir, "messages"))


WATERMARK_DELAY_AUDIT_SQL = f"""
WITH {sql.MESSAGES_CTE},
marked AS (
    SELECT event_time, max(event_time) OVER (ORDER BY arrived_at, msg_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM decoded WHERE event_time IS NOT NULL)
SELECT delay_minutes, (SELECT count(*) FROM marked) AS message_count,
       (SELECT count(*) FROM marked
        WHERE high_mark - delay_minutes * {sql.MINUTE} >= date_trunc('minute', event_time) + {sql.MINUTE})
           AS at_risk_count
FROM (SELECT unnest([1, 5, 10, 30, 60]) AS delay_minutes)
"""

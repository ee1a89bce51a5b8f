"""Plans for the historical dashboard's channel and category reports."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.cleaning import (
    clean_records,
    parse_snapshot_files,
    drop_null_rows,
)
from viewtide.operators.layers import (
    get_daily_latest_records,
    get_latest_records,
    get_latest_with_duration,
)
from viewtide.plans import sql
from viewtide.plans.inputs import load_cleaned_observations
from viewtide.reports import channels
from viewtide.schemas import COUNTER_COLUMNS, NAME_COLUMNS, RECORD_WITH_DURATION_SCHEMA
from viewtide.sources.dataset import read_for_parsing, read_table


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's video count and total views, likes and comments from gold."""
    return channels.compute_channel_totals(read_table(spark, data_dir, "gold_videos"))


CHANNEL_TOTALS_SQL = """
SELECT channel_title, count(*) AS video_count, sum(total_views)::BIGINT AS total_views,
       sum(total_likes)::BIGINT AS total_likes, sum(total_comments)::BIGINT AS total_comments
FROM gold_videos GROUP BY ALL
"""


def top_videos_per_channel(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each channel's ``k`` most viewed videos in gold, with their share of the channel's views."""
    return channels.rank_videos_per_channel(
        read_table(spark, data_dir, "gold_videos"), k
    )


TOP_VIDEOS_PER_CHANNEL_SQL = """
SELECT channel_title,
       row_number() OVER (PARTITION BY channel_title ORDER BY total_views DESC, video_id)::INTEGER AS video_rank,
       video_id, title, total_views,
       total_views / nullif(sum(total_views) OVER (PARTITION BY channel_title), 0) AS view_share
FROM gold_videos QUALIFY video_rank <= 5
"""


def executive_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's totals, view share, engagement rate and top video, using the latest poll per video."""
    return channels.build_executive_report(
        get_latest_records(
            drop_null_rows(load_cleaned_observations(spark, data_dir), "video_id"),
            NAME_COLUMNS,
        )
    )


EXECUTIVE_CHANNEL_REPORT_SQL = f"""
WITH {sql.POLLS_CTE},
newest AS (
    SELECT * FROM polls WHERE video_id IS NOT NULL {sql.qualify_max_row("video_id", f"snapshot_ts, {sql.TIEBREAK_COLUMNS}")})
SELECT channel_title, count(*) AS video_count, {sql.COUNTER_SUMS},
       sum(view_count) / nullif((SELECT sum(view_count) FROM newest), 0) AS view_share,
       sum(like_count + comment_count) / nullif(sum(view_count), 0) AS engagement_rate,
       first(video_id ORDER BY view_count DESC, video_id) AS top_video_id
FROM newest GROUP BY channel_title
"""


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most viewed categories, counting only the latest poll per video."""
    videos_df = get_latest_records(
        drop_null_rows(load_cleaned_observations(spark, data_dir), "video_id"),
        ["category_id"],
    )
    return channels.get_top_categories(videos_df, k=k)


TOP_CATEGORIES_SQL = f"""
WITH {sql.POLLS_CTE},
newest AS (
    SELECT * FROM polls WHERE video_id IS NOT NULL
    {sql.qualify_max_row("video_id", "snapshot_ts, view_count, like_count, comment_count, category_id")})
SELECT row_number() OVER (ORDER BY sum(view_count) DESC, category_id)::INTEGER AS category_rank, category_id,
       count(*) AS video_count, sum(view_count)::BIGINT AS total_views
FROM newest WHERE category_id IS NOT NULL GROUP BY category_id QUALIFY category_rank <= 10
"""


def category_channel_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalogue by category and channel, with subtotals for each and a grand total."""
    return channels.compute_subtotals(
        clean_records(read_table(spark, data_dir, "video_catalog"))
    )


CATEGORY_CHANNEL_SUBTOTALS_SQL = f"""
WITH {sql.CATALOG_CTE}
SELECT 'category_channel' AS grain, category_id, channel_title, count(*) AS video_count, {sql.COUNTER_SUMS}
FROM videos GROUP BY ALL
UNION ALL SELECT 'category', category_id, NULL, count(*), {sql.COUNTER_SUMS} FROM videos GROUP BY ALL
UNION ALL SELECT 'channel', NULL, channel_title, count(*), {sql.COUNTER_SUMS} FROM videos GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, count(*), {sql.COUNTER_SUMS} FROM videos HAVING count(*) > 0
"""


def engagement_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views and engagement rate by duration band, using each video's latest record in the landing files."""
    raw_df = parse_snapshot_files(
        read_for_parsing(spark, data_dir, "landing_files"), RECORD_WITH_DURATION_SCHEMA
    )
    return channels.compute_totals_by_duration(get_latest_with_duration(raw_df))


ENGAGEMENT_BY_LENGTH_SQL = rf"""
WITH {sql.FILES_CTE},
timed AS (
    SELECT *, CASE WHEN regexp_full_match(duration, 'P(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?') AND duration NOT LIKE '%T'
                   THEN list_sum([part[:-2]::BIGINT * MAP {{'D': 86400, 'H': 3600, 'M': 60, 'S': 1}}[part[-1]]
                                  FOR part IN regexp_extract_all(duration, '\d+[DHMS]')]) END AS seconds
    FROM (SELECT *, record ->> '$.contentDetails.duration' AS duration FROM records WHERE video_id IS NOT NULL))
SELECT CASE WHEN seconds < 60 THEN 'under_1_min' WHEN seconds < 240 THEN '1_to_4_min'
            WHEN seconds < 1200 THEN '4_to_20_min' WHEN seconds >= 1200 THEN '20_min_or_more'
            ELSE 'unknown' END AS length_band,
       count(*) AS video_count, {sql.COUNTER_SUMS}, (total_likes + total_comments) / nullif(total_views, 0) AS engagement_rate
FROM (SELECT * FROM timed
      {sql.qualify_max_row("video_id", "snapshot_ts, view_count, like_count, comment_count, seconds")})
GROUP BY 1
"""


def channel_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily views and engagement growth, forward-filling videos on days they were not polled."""
    return channels.compute_daily_growth(
        get_daily_latest_records(
            load_cleaned_observations(spark, data_dir),
            [*COUNTER_COLUMNS, "channel_title"],
        )
    )


CHANNEL_DAILY_GROWTH_SQL = f"""
WITH {sql.POLLS_CTE},
closes AS (
    SELECT * FROM dated
    {sql.qualify_max_row("video_id, day", "snapshot_ts, view_count, like_count, comment_count, channel_title")}),
video_days AS (
    SELECT video_id, unnest(generate_series(min(day), (SELECT max(day) FROM closes), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY video_id),
levels AS (
    SELECT channel_title, v.day, count(*) AS video_count, sum(view_count)::BIGINT AS total_views,
           sum(like_count + comment_count)::BIGINT AS engagement
    FROM video_days v ASOF JOIN closes c ON v.video_id = c.video_id AND v.day >= c.day GROUP BY ALL)
SELECT b.*, b.engagement - a.engagement AS engagement_growth
FROM levels b LEFT JOIN levels a ON a.channel_title IS NOT DISTINCT FROM b.channel_title AND a.day = b.day - 1
"""


def renamed_channel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each channel name to the channel's current name, with the channel's name and video counts."""
    return channels.group_channel_aliases(load_cleaned_observations(spark, data_dir))


RENAMED_CHANNEL_GROUPS_SQL = f"""
WITH RECURSIVE {sql.POLLS_CTE},
seen AS (
    SELECT video_id, channel_title AS name, max(snapshot_ts) AS last_seen
    FROM polls WHERE video_id <> '' AND channel_title <> '' GROUP BY ALL),
links AS (SELECT DISTINCT a.name, b.name AS other FROM seen a JOIN seen b USING (video_id)),
reached(channel_title, name) AS (
    SELECT name, other FROM links UNION SELECT channel_title, other FROM reached JOIN links USING (name))
SELECT channel_title, first(name ORDER BY last_seen DESC NULLS LAST, name DESC) AS current_title,
       count(DISTINCT name) AS name_count, count(DISTINCT video_id) AS video_count
FROM reached JOIN seen USING (name) GROUP BY ALL
"""

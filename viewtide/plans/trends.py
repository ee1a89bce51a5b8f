"""Query plans for hourly, daily and weekly video and category trends."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.functions.clock import HOUR
from viewtide.operators.layers import get_daily_latest_records
from viewtide.operators.windows import compute_max_views_per_window
from viewtide.plans import sql
from viewtide.plans.inputs import load_cleaned_observations, load_valid_view_counts
from viewtide.reports import trends

_DAILY_LATEST_CTE = f"""{sql.POLLS_CTE},
closes AS (
    SELECT * FROM dated {sql.qualify_max_row("video_id, day", "snapshot_ts, view_count, like_count, comment_count")})"""
_DAILY_LATEST_VIEWS_CTE = f"""{sql.POLLS_CTE},
closes AS (SELECT * FROM readings {sql.qualify_max_row("video_id, day", "snapshot_ts, view_count, category_id")})"""


def rolling_average_views(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Return each video's latest view count per day and its rolling average over ``days`` days."""
    return trends.rolling_average(
        get_daily_latest_records(
            load_cleaned_observations(spark, data_dir), ["view_count"]
        ),
        days=days,
    )


ROLLING_AVERAGE_VIEWS_SQL = f"""
WITH {_DAILY_LATEST_CTE}
SELECT b.video_id, b.day, b.view_count, count(*) AS days_observed, avg(a.view_count) AS avg_views
FROM closes b JOIN closes a ON a.video_id = b.video_id AND a.day BETWEEN b.day - 6 AND b.day
GROUP BY ALL
"""


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's daily engagement (likes plus comments) and its growth since the previous observed day."""
    return trends.engagement_changes(
        get_daily_latest_records(load_cleaned_observations(spark, data_dir))
    )


ENGAGEMENT_GROWTH_SQL = f"""
WITH {_DAILY_LATEST_CTE}
SELECT video_id, day, engagement, engagement - lag(engagement) OVER timeline AS growth,
       growth / nullif(lag(engagement) OVER timeline, 0) AS growth_rate,
       (day - lag(day) OVER timeline)::INTEGER AS days_elapsed
FROM (SELECT *, like_count + comment_count AS engagement FROM closes)
WINDOW timeline AS (PARTITION BY video_id ORDER BY day)
"""


def trending_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` videos by view gain for each hour of the poll history."""
    return trends.trending(
        compute_max_views_per_window(
            load_valid_view_counts(spark, data_dir), "snapshot_ts", HOUR
        ),
        k,
    )


TRENDING_VIDEOS_SQL = f"""
WITH {sql.POLLS_CTE},
levels AS (
    SELECT date_trunc('hour', snapshot_ts) AS window_start, video_id, max(view_count) AS view_count
    FROM readings GROUP BY ALL)
{sql.TRENDING_FROM_MAX_VIEWS}
"""


def viral_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a video gained at least 1,000 views and five times its prior 7-day average gain."""
    return trends.breakout_days(
        get_daily_latest_records(
            load_valid_view_counts(spark, data_dir), ["view_count"]
        )
    )


VIRAL_DAYS_SQL = f"""
WITH {_DAILY_LATEST_VIEWS_CTE},
gains AS (
    SELECT b.video_id, b.day, b.view_count, b.view_count - a.view_count AS view_gain
    FROM closes b JOIN closes a ON a.video_id = b.video_id AND a.day = b.day - 1)
SELECT b.video_id, b.day, b.view_count, b.view_gain, avg(a.view_gain) AS baseline_gain
FROM gains b JOIN gains a ON a.video_id = b.video_id AND a.day BETWEEN b.day - 7 AND b.day - 1
GROUP BY b.video_id, b.day, b.view_count, b.view_gain
HAVING count(*) >= 3 AND b.view_gain >= 1000 AND b.view_gain::HUGEINT * count(*) >= 5 * sum(a.view_gain)
"""


def category_weekly_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by weekly view gain and include the previous week's rank."""
    return trends.weekly_category_ranks(
        get_daily_latest_records(
            load_valid_view_counts(spark, data_dir), ["view_count", "category_id"]
        )
    )


CATEGORY_WEEKLY_GAINS_SQL = f"""
WITH {_DAILY_LATEST_VIEWS_CTE},
weekly AS (
    SELECT date_trunc('week', day)::DATE AS week_start, category_id, sum(gain)::BIGINT AS view_gain,
           count(DISTINCT video_id) AS video_count
    FROM (SELECT *, view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY day) AS gain FROM closes)
    WHERE gain IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY view_gain DESC, category_id)::INTEGER
                  AS category_rank
    FROM weekly)
SELECT b.*, a.category_rank AS previous_rank
FROM ranked b LEFT JOIN ranked a ON a.category_id = b.category_id AND a.week_start = b.week_start - 7
"""


def views_by_video_age(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute median views by category and video age for the first ``days`` days after publication."""
    return trends.launch_curves(load_valid_view_counts(spark, data_dir), days)


VIEWS_BY_VIDEO_AGE_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT category_id, age_days, count(*) AS video_count, median(views)::DOUBLE AS median_views
FROM (SELECT video_id, category_id, max(view_count) AS views,
             ((epoch_us(snapshot_ts) - epoch_us(published_at)) // 86400000000)::INTEGER AS age_days
      FROM readings WHERE category_id IS NOT NULL AND published_at <= snapshot_ts GROUP BY ALL)
WHERE age_days < 30 GROUP BY ALL
"""


def resample_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's view gain per calendar day, interpolating linearly between polls."""
    return trends.interpolated_daily_views(load_valid_view_counts(spark, data_dir))


RESAMPLE_DAILY_VIEWS_SQL = f"""
WITH {sql.POLLS_CTE},
points AS (SELECT video_id, day, snapshot_ts, max(view_count)::HUGEINT AS views FROM readings GROUP BY ALL),
lines AS (
    SELECT *, lead(snapshot_ts) OVER onward AS until, lead(views) OVER onward - views AS rise
    FROM points WINDOW onward AS (PARTITION BY video_id ORDER BY snapshot_ts) QUALIFY until IS NOT NULL),
pieces AS (
    SELECT *, epoch_us(until) - epoch_us(snapshot_ts) AS span,
           rise * (epoch_us(greatest(midnight, snapshot_ts)) - epoch_us(snapshot_ts)) AS at_start,
           rise * (epoch_us(least(midnight + INTERVAL 1 DAY, until)) - epoch_us(snapshot_ts)) AS at_end,
           CASE WHEN rise < 0 THEN span - 1 ELSE 0 END AS downward
    FROM (SELECT *, unnest(range(day::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM lines)),
days AS (
    SELECT video_id, midnight::DATE AS day, arg_max(views + (at_end - downward) // span, until)::BIGINT AS end_views,
           sum((at_end - downward) // span - (at_start - downward) // span)::BIGINT AS view_gain
    FROM pieces GROUP BY 1, 2)
SELECT days.*, coalesce(polled, 0) AS reading_count
FROM days LEFT JOIN (SELECT video_id, day, count(*) AS polled FROM points GROUP BY ALL) USING (video_id, day)
"""

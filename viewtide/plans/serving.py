"""Plans that read the two serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.windows import get_latest_revisions
from viewtide.plans import sql
from viewtide.reports import serving
from viewtide.sources.dataset import read_table, table_path
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.tables import SPEED, Table


def latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the speed table to the latest revision per group, with each group's revision count."""
    return get_latest_revisions(
        read_table(spark, data_dir, "speed_log"), revision_count=F.count("*")
    )


LATEST_REVISIONS_SQL = f"""
WITH {sql.SPEED_CTE}
SELECT *, count(*) OVER (PARTITION BY {sql.SPEED_GROUP_KEYS}) AS revision_count
FROM revisions {sql.qualify_max_row(sql.SPEED_GROUP_KEYS, "updated_at, total_views, total_likes, total_comments")}
"""


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total views and distinct video count per minute from the speed table."""
    return serving.summarize_windows(read_table(spark, data_dir, "speed_log"))


WINDOW_SUMMARY_SQL = f"""
WITH {sql.SPEED_CTE}
SELECT window_start, window_end, sum(total_views)::BIGINT AS total_views, count(DISTINCT video_id) AS video_count
FROM latest GROUP BY ALL
"""


def serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the gold table with the speed table's latest revisions, tagging each row with its layer."""
    return serving.union_serving_layers(
        read_table(spark, data_dir, "gold_videos"),
        read_table(spark, data_dir, "speed_log"),
    )


SERVING_VIEW_SQL = f"""
WITH {sql.SPEED_CTE}, {sql.GOLD_CTE}
SELECT 'speed' AS layer, * FROM latest
UNION ALL BY NAME
SELECT 'batch' AS layer, * FROM gold
"""


def capped_speed_report(
    spark: SparkSession,
    data_dir: str,
    limit: int = serving.DASHBOARD_ROW_LIMIT,
    speed: Table | None = None,
) -> DataFrame:
    """Return the first ``limit`` dashboard rows from ``speed`` (folder or database) or the dataset's speed table."""
    speed = speed or FolderTable(table_path(data_dir, "speed_log"), SPEED)
    return serving.get_latest_window_rows(speed.read(spark), limit)


CAPPED_SPEED_REPORT_SQL = f"""
WITH {sql.SPEED_CTE}
SELECT row_number() OVER (ORDER BY window_start DESC, total_views DESC, video_id, title NULLS FIRST,
                                   channel_title NULLS FIRST, window_end)::INTEGER AS row_pos,
       * EXCLUDE (updated_at)
FROM latest QUALIFY row_pos <= 5000
"""


def speed_freshness_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the speed table has data for each minute and whether it was written within 15 seconds."""
    return serving.compute_freshness(read_table(spark, data_dir, "speed_log"))


SPEED_FRESHNESS_TIMELINE_SQL = f"""
WITH {sql.SPEED_CTE},
minutes AS (
    SELECT unnest(generate_series(date_trunc('minute', min(window_start)), max(window_start), {sql.MINUTE}))
               AS minute_start
    FROM revisions)
SELECT *, CASE WHEN revision_count = 0 THEN 'no_data' WHEN delay_ms > 15000 THEN 'slow' ELSE 'ok' END AS status
FROM (SELECT minute_start, count(video_id) AS revision_count, count(DISTINCT video_id) AS video_count,
             floor(max(epoch_us(updated_at) - epoch_us(window_end)) / 1000)::BIGINT AS delay_ms
      FROM minutes LEFT JOIN revisions ON date_trunc('minute', window_start) = minute_start GROUP BY ALL)
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which serving layers contain each video and whether its title or channel differs between them."""
    return serving.reconcile_layers(
        read_table(spark, data_dir, "gold_videos"),
        read_table(spark, data_dir, "speed_log"),
    )


LAYER_RECONCILIATION_SQL = f"""
WITH {sql.SPEED_CTE}, {sql.GOLD_CTE},
newest AS (SELECT * FROM revisions {sql.qualify_max_row("video_id", "window_start, updated_at, title, channel_title")})
SELECT coalesce(g.video_id, s.video_id) AS video_id,
       CASE WHEN s.video_id IS NULL THEN 'batch_only' WHEN g.video_id IS NULL THEN 'speed_only' ELSE 'both' END
           AS presence,
       g.updated_at AS gold_updated_at, s.window_start AS last_window_start,
       CASE WHEN presence = 'both' THEN g.title IS DISTINCT FROM s.title END AS title_differs,
       CASE WHEN presence = 'both' THEN g.channel_title IS DISTINCT FROM s.channel_title END AS channel_differs
FROM gold g FULL JOIN newest s ON g.video_id = s.video_id
"""


def speed_total_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one-minute windows whose running totals reset after a restart, with the number of views lost."""
    return serving.detect_running_total_resets(read_table(spark, data_dir, "speed_log"))


SPEED_TOTAL_RESETS_SQL = f"""
WITH {sql.SPEED_CTE},
steps AS (
    SELECT *, lag(total_views) OVER (PARTITION BY {sql.SPEED_GROUP_KEYS} ORDER BY updated_at, total_views) AS earlier
    FROM revisions)
SELECT window_start, window_end, count(*) FILTER (earlier IS NULL) AS group_count,
       count(*) FILTER (earlier - total_views > 10) AS reset_count,
       (sum(earlier) FILTER (earlier - total_views > 10))::BIGINT AS views_lost
FROM steps GROUP BY ALL HAVING reset_count > 0
"""


def gold_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold with the catalog to flag untracked, deleted or renamed videos and stale view counts."""
    return serving.compute_staleness(
        read_table(spark, data_dir, "gold_videos"),
        read_table(spark, data_dir, "video_catalog"),
    )


GOLD_STALENESS_SQL = f"""
WITH {sql.CATALOG_CTE}
SELECT coalesce(g.video_id, v.video_id) AS video_id,
       CASE WHEN g.video_id IS NULL THEN 'untracked' WHEN v.video_id IS NULL THEN 'deleted'
            WHEN g.title IS DISTINCT FROM v.title
              OR nullif(g.channel_title, '') IS DISTINCT FROM nullif(v.channel_title, '') THEN 'renamed'
            WHEN NOT has_views THEN 'views_unknown'
            WHEN view_count > total_views THEN 'behind' ELSE 'current' END AS status,
       CASE WHEN has_views THEN view_count - total_views END AS views_behind
FROM gold_videos g FULL JOIN videos v ON g.video_id = v.video_id
"""

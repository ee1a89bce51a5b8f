"""Table maintenance plans: silver partitioning, compaction, backfill, incremental loads and purging."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.jobs import upkeep
from viewtide.jobs.batch import import_silver
from viewtide.jobs.history import DAILY_CLOSES, update_daily_closes
from viewtide.jobs.purge import ERASED, purge_videos
from viewtide.operators.groups import join_null_safe
from viewtide.operators.search import union_results
from viewtide.operators.timelines import split_by_time
from viewtide.operators.windows import SPEED_GROUP_KEYS
from viewtide.plans import sql
from viewtide.plans.inputs import create_silver_table, create_folder_table
from viewtide.reports.quality import build_channel_inventory
from viewtide.schemas import TOTAL_COLUMNS
from viewtide.sources.dataset import read_table, table_path
from viewtide.sources.silver import ROWS_PER_FILE, SilverTable
from viewtide.sources.tables import GOLD, SPEED, SPEED_REJECTS, UNTAGGED_SPEED


def silver_channel_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by channel, read it back and summarize each channel's rows, videos and runs."""
    silver = create_silver_table(spark)
    import_silver(read_table(spark, data_dir, "silver_videos"), silver)
    return build_channel_inventory(silver.read(spark))


SILVER_CHANNEL_INVENTORY_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT nullif(channel_title, '') AS channel_title, count(*) AS row_count, count(DISTINCT video_id) AS video_count,
       min(ingestion_timestamp) AS first_run, max(ingestion_timestamp) AS last_run
FROM silver GROUP BY 1
"""


def compact_silver(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Return a compacted copy of silver, dropping rows that are unchanged since the video's previous run."""
    compacted = create_silver_table(spark, rows_per_file)
    upkeep.compact_silver(
        spark, SilverTable(table_path(data_dir, "silver_videos")), compacted
    )
    return compacted.read(spark)


COMPACT_SILVER_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT *
FROM (SELECT * FROM silver {sql.qualify_max_row("video_id, ingestion_timestamp", f"{sql.TIEBREAK_COLUMNS}, published_at")})
QUALIFY row({sql.TIEBREAK_COLUMNS}, published_at) IS DISTINCT FROM
        lag(row({sql.TIEBREAK_COLUMNS}, published_at)) OVER (PARTITION BY video_id ORDER BY ingestion_timestamp)
"""


def compact_speed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the speed table with closed windows compacted to their latest revisions."""
    speed = create_folder_table(
        spark, UNTAGGED_SPEED, read_table(spark, data_dir, "speed_log")
    )
    upkeep.compact_speed(spark, speed)
    return speed.read(spark)


COMPACT_SPEED_LOG_SQL = f"""
WITH {sql.SPEED_CTE},
horizon AS (SELECT max(updated_at) - INTERVAL 10 MINUTE FROM revisions)
SELECT * FROM latest WHERE window_end <= (FROM horizon)
UNION ALL
SELECT * FROM revisions WHERE window_end > (FROM horizon)
"""


def replay_archive_to_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty speed table from all archived polls, windowed by poll time, and return its rows."""
    speed = create_folder_table(spark, SPEED)
    upkeep.backfill_speed(
        read_table(spark, data_dir, "observations"),
        speed,
        create_folder_table(spark, SPEED_REJECTS),
    )
    return speed.read(spark).select(*SPEED_GROUP_KEYS, *TOTAL_COLUMNS)


REPLAY_ARCHIVE_TO_SPEED_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT date_trunc('minute', snapshot_ts) AS window_start, window_start + {sql.MINUTE} AS window_end,
       video_id, title, channel_title, {sql.COUNTER_SUMS}
FROM dated WHERE {sql.SERVABLE_PREDICATE} GROUP BY ALL
"""


def incremental_daily_closes(
    spark: SparkSession,
    data_dir: str,
    load_times: Sequence[datetime] = (datetime(2025, 3, 11), datetime(2025, 3, 21)),
) -> DataFrame:
    """Incrementally load and return the daily closes table (the latest record per video and day).

    Polls are batched by landing time: one batch per entry in ``load_times``, then one for the remainder.
    """
    daily_closes = create_folder_table(spark, DAILY_CLOSES)
    for batch_df in split_by_time(
        read_table(spark, data_dir, "observations"), "landed_at", load_times
    ):
        update_daily_closes(batch_df, daily_closes)
    return daily_closes.read(spark)


INCREMENTAL_DAILY_CLOSES_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT video_id, day, snapshot_ts, view_count, like_count, comment_count
FROM dated {sql.qualify_max_row("video_id, day", "snapshot_ts, view_count, like_count, comment_count")}
"""


def purge_deleted_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge videos missing from the catalog from a copy of each layer.

    Return the row counts before and after the purge, per layer and video.
    """
    sources = {"silver": "silver_videos", "gold": "gold_videos", "speed": "speed_log"}
    source_dfs = {
        layer: read_table(spark, data_dir, name) for layer, name in sources.items()
    }
    layers = {
        "silver": create_silver_table(spark),
        "gold": create_folder_table(spark, GOLD),
        "speed": create_folder_table(spark, UNTAGGED_SPEED),
    }
    for layer, df in source_dfs.items():
        layers[layer].replace(df)
    purge_log = create_folder_table(spark, ERASED)
    keys = ["layer", "video_id"]
    purge_videos(read_table(spark, data_dir, "video_catalog"), layers, purge_log)

    def union_layers(layer_dfs: dict[str, DataFrame]) -> DataFrame:
        return union_results(
            *(df.withColumn("layer", F.lit(layer)) for layer, df in layer_dfs.items())
        )

    counts_before = (
        union_layers(source_dfs).groupBy(*keys).agg(F.count("*").alias("rows_before"))
    )
    counts_after = (
        union_layers({layer: table.read(spark) for layer, table in layers.items()})
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows_after"),
            F.max(F.coalesce("ingestion_timestamp", "updated_at")).alias(
                "last_written"
            ),
        )
    )
    summary = join_null_safe(
        join_null_safe(counts_before, counts_after, keys), purge_log.read(spark), keys
    ).fillna({"rows_after": 0})
    is_deleted = F.col("row_count").isNotNull().alias("deleted")
    return summary.select(
        *keys, is_deleted, "rows_before", "rows_after", "last_written"
    )


PURGE_DELETED_VIDEOS_SQL = f"""
WITH {sql.SILVER_CTE}, {sql.GOLD_CTE}, {sql.SPEED_CTE},
judged AS (
    SELECT *, video_id IS NOT NULL AND EXISTS (FROM video_catalog) AND video_id NOT IN (SELECT id FROM video_catalog)
                  AS deleted
    FROM (SELECT 'silver' AS layer, video_id, ingestion_timestamp AS written FROM silver
          UNION ALL SELECT 'gold', video_id, updated_at FROM gold
          UNION ALL SELECT 'speed', video_id, updated_at FROM revisions))
SELECT layer, video_id, deleted, count(*) AS rows_before, count(*) FILTER (NOT deleted) AS rows_after,
       max(written) FILTER (NOT deleted) AS last_written
FROM judged GROUP BY ALL
"""

"""Plans for the batch path: raw files to silver, silver to gold, and the end-to-end pipeline."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.clock import DAY
from viewtide.jobs.batch import (
    build_gold,
    build_silver,
    import_silver,
    load_new_files,
    preview_silver,
    refresh_batch,
    upsert_gold,
)
from viewtide.jobs.flow import run_flow
from viewtide.lake import Lake
from viewtide.operators.search import union_results
from viewtide.operators.timelines import split_by_time
from viewtide.plans import sql
from viewtide.plans.inputs import (
    RUN_TIME,
    create_silver_table,
    create_folder_table,
    unpacked_landing,
)
from viewtide.schemas import COUNTER_COLUMNS, NAME_COLUMNS, TOTAL_COLUMNS
from viewtide.sources.dataset import read_for_parsing, read_table, table_path
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.landing import LandingFolder, ParquetLandingZone
from viewtide.sources.silver import SilverTable
from viewtide.sources.tables import GOLD, GOLD_REJECTS
from viewtide.workspace import create_scratch_folder, temporary_folder

_RUN_TIME_LITERAL = f"TIMESTAMP '{RUN_TIME:%Y-%m-%d %H:%M:%S}'"
_SILVER_COLUMNS = "video_id, title, view_count, like_count, comment_count, published_at"
_LATEST_RECORD_ORDER = f"snapshot_ts, {sql.TIEBREAK_COLUMNS}, published_at"
_QUALIFY_LATEST_RUN = sql.qualify_max_row(
    "video_id", f"ingestion_timestamp, {sql.TIEBREAK_COLUMNS}"
)


def raw_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the landing files into an empty silver table and return it: the latest typed record per video."""
    silver = create_silver_table(spark)
    with unpacked_landing(spark, data_dir) as landing:
        build_silver(spark, landing, silver, run_time)
    return silver.read(spark)


RAW_TO_SILVER_SQL = f"""
WITH {sql.FILES_CTE}
SELECT {_SILVER_COLUMNS}, {_RUN_TIME_LITERAL} AS ingestion_timestamp, nullif(channel_title, '') AS channel_title
FROM (SELECT * FROM records {sql.qualify_max_row("video_id", _LATEST_RECORD_ORDER)})
"""


def silver_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first rows, ordered by id, that loading the landing files would append to silver."""
    return preview_silver(
        read_for_parsing(spark, data_dir, "landing_files"), rows
    ).drop("ingestion_timestamp")


SILVER_PREVIEW_SQL = f"SELECT * EXCLUDE (ingestion_timestamp) FROM ({RAW_TO_SILVER_SQL}) ORDER BY video_id LIMIT 5"


def incremental_silver_load(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (RUN_TIME - 2 * DAY, RUN_TIME - DAY, RUN_TIME),
) -> DataFrame:
    """Return silver after daily incremental runs, each loading only the files landed since the previous run.

    The last run loads all remaining files.
    """
    silver = create_silver_table(spark)
    checkpoint = create_scratch_folder(spark)
    file_batches = split_by_time(
        read_table(spark, data_dir, "landing_files"), "landed_at", run_times[:-1]
    )
    with temporary_folder(spark) as folder:
        landing = LandingFolder(folder)
        for files_df, run_time in zip(file_batches, run_times):
            landing.land(files_df)
            load_new_files(spark, landing, silver, checkpoint, run_time)
    return silver.read(spark)


INCREMENTAL_SILVER_LOAD_SQL = f"""
WITH {sql.FILES_CTE},
stamped AS (
    SELECT *, CASE WHEN landed_at < {_RUN_TIME_LITERAL} - INTERVAL 2 DAY THEN {_RUN_TIME_LITERAL} - INTERVAL 2 DAY
                   WHEN landed_at < {_RUN_TIME_LITERAL} - INTERVAL 1 DAY THEN {_RUN_TIME_LITERAL} - INTERVAL 1 DAY
                   ELSE {_RUN_TIME_LITERAL} END AS ingestion_timestamp
    FROM records)
SELECT {_SILVER_COLUMNS}, ingestion_timestamp, nullif(channel_title, '') AS channel_title
FROM (SELECT * FROM stamped {sql.qualify_max_row("video_id, ingestion_timestamp", _LATEST_RECORD_ORDER)})
"""


def silver_to_gold(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite a copy of gold with each video's latest row across all silver runs, and return it."""
    gold = create_folder_table(spark, GOLD, read_table(spark, data_dir, "gold_videos"))
    silver = SilverTable(table_path(data_dir, "silver_videos"))
    build_gold(spark, silver, gold, create_folder_table(spark, GOLD_REJECTS), run_time)
    return gold.read(spark)


SILVER_TO_GOLD_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT video_id, title, channel_title, {sql.COUNTERS_AS_TOTALS}, {_RUN_TIME_LITERAL} AS updated_at
FROM (SELECT * FROM silver {_QUALIFY_LATEST_RUN})
WHERE {sql.SERVABLE_PREDICATE}
"""


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer silver rows into a copy of gold and return its rows labelled 'inserted', 'updated' or 'kept'."""
    gold = create_folder_table(spark, GOLD, read_table(spark, data_dir, "gold_videos"))
    silver = SilverTable(table_path(data_dir, "silver_videos"))
    changes_df = upsert_gold(
        spark, silver, gold, create_folder_table(spark, GOLD_REJECTS)
    )
    return (
        gold.read(spark)
        .join(changes_df.select("video_id", "action"), "video_id", "left")
        .fillna({"action": "kept"})
    )


GOLD_UPSERT_SQL = f"""
WITH {sql.SILVER_CTE}, {sql.GOLD_CTE},
source AS (
    SELECT video_id, title, channel_title, {sql.COUNTERS_AS_TOTALS}, ingestion_timestamp AS updated_at
    FROM (SELECT * FROM silver {_QUALIFY_LATEST_RUN}) WHERE {sql.SERVABLE_PREDICATE}),
written AS (
    SELECT s.*, CASE WHEN g.video_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM source s LEFT JOIN gold g ON g.video_id = s.video_id
    WHERE g.video_id IS NULL OR (s.updated_at > g.updated_at AND (
        s.title IS DISTINCT FROM g.title OR s.channel_title IS DISTINCT FROM g.channel_title
        OR s.total_views <> g.total_views OR s.total_likes <> g.total_likes
        OR s.total_comments <> g.total_comments)))
SELECT * FROM written
UNION ALL
SELECT *, 'kept' FROM gold WHERE video_id NOT IN (SELECT video_id FROM written)
"""


def daily_batch_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return gold after the daily refresh appends the landing files to a copy of the existing silver table."""
    lake = Lake.under(create_scratch_folder(spark))
    import_silver(read_table(spark, data_dir, "silver_videos"), lake.silver)
    with unpacked_landing(spark, data_dir) as landing:
        refresh_batch(
            spark, landing, lake.silver, lake.gold, lake.gold_rejects, run_time
        )
    return lake.gold.read(spark)


DAILY_BATCH_REFRESH_SQL = f"""
WITH {sql.SILVER_CTE},
appended AS (
    SELECT * REPLACE (nullif(channel_title, '') AS channel_title) FROM silver
    UNION ALL BY NAME
    SELECT * FROM ({RAW_TO_SILVER_SQL}))
SELECT video_id, title, channel_title, {sql.COUNTERS_AS_TOTALS}, {_RUN_TIME_LITERAL} AS updated_at
FROM (SELECT * FROM appended {_QUALIFY_LATEST_RUN})
WHERE {sql.SERVABLE_PREDICATE}
"""


def landing_to_serving(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Route the landing files through the batch and speed paths, and return both serving layers."""
    lake = Lake.under(create_scratch_folder(spark))
    landing = ParquetLandingZone(table_path(data_dir, "landing_files"))
    run_flow(spark, landing, lake, run_time)
    return lake.served(spark).drop("window_end", "updated_at")


LANDING_TO_SERVING_SQL = f"""
WITH {sql.FILES_CTE}
SELECT 'batch' AS layer, NULL::TIMESTAMP AS window_start, video_id, title, channel_title, {sql.COUNTERS_AS_TOTALS}
FROM ({RAW_TO_SILVER_SQL}) WHERE {sql.SERVABLE_PREDICATE}
UNION ALL
SELECT 'speed', date_trunc('minute', landed_at), video_id, title, channel_title, {sql.COUNTER_SUMS}
FROM records WHERE {sql.SERVABLE_PREDICATE} GROUP BY ALL
"""


def publish_open_lake(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2025, 2, 22),
) -> DataFrame:
    """Run two loads and a retry, then read the silver and gold folders as plain Parquet."""
    lake = Lake.under(create_scratch_folder(spark))
    first_df, second_df = split_by_time(
        read_table(spark, data_dir, "silver_videos"),
        "ingestion_timestamp",
        [second_load_from],
    )
    for load_name, load_df in (
        ("first", first_df),
        ("second", second_df),
        ("second", second_df),
    ):
        import_silver(load_df, lake.silver, load_name)
        build_gold(spark, lake.silver, lake.gold, lake.gold_rejects, RUN_TIME)

    def read_as_parquet(table: FolderTable, layer: str) -> DataFrame:
        table_df = table.read(spark)
        return (
            spark.read.parquet(table.path) if table_df.inputFiles() else table_df
        ).withColumn("layer", F.lit(layer))

    gold_df = read_as_parquet(lake.gold, "gold").withColumnsRenamed(
        dict(zip(TOTAL_COLUMNS, COUNTER_COLUMNS))
    )
    combined_df = union_results(read_as_parquet(lake.silver, "silver"), gold_df)
    return combined_df.select(
        "layer",
        "video_id",
        *NAME_COLUMNS,
        *COUNTER_COLUMNS,
        "published_at",
        "ingestion_timestamp",
    )


PUBLISH_OPEN_LAKE_SQL = f"""
WITH {sql.SILVER_CTE},
stored AS (
    SELECT video_id, title, nullif(channel_title, '') AS channel_title, view_count, like_count, comment_count,
           published_at, ingestion_timestamp
    FROM silver)
SELECT 'silver' AS layer, * FROM stored
UNION ALL
SELECT 'gold', * REPLACE (NULL AS published_at, NULL AS ingestion_timestamp)
FROM (SELECT * FROM stored {_QUALIFY_LATEST_RUN}) WHERE {sql.SERVABLE_PREDICATE}
"""

"""Table maintenance jobs: compaction and backfill."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.clock import (
    ALLOWED_LATENESS,
    MINUTE,
    floor_timestamp,
    timestamp_or_now,
    shift_timestamp,
)
from viewtide.operators.cleaning import clean_records, drop_null_rows
from viewtide.operators.groups import get_max_row_per_group
from viewtide.operators.layers import split_by_serving_constraints
from viewtide.operators.windows import get_latest_revisions, compute_window_totals
from viewtide.schemas import COUNTER_COLUMNS, NAME_COLUMNS
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.tables import Table, read_since


def changed_rows(silver: DataFrame) -> DataFrame:
    """Deduplicate silver by video and run, then drop rows that are unchanged since the video's previous run."""
    cols = [*COUNTER_COLUMNS, *NAME_COLUMNS, "published_at"]
    deduped_df = get_max_row_per_group(
        silver, ["video_id", "ingestion_timestamp"], cols
    )
    previous = F.lag(F.struct(*cols)).over(
        Window.partitionBy("video_id").orderBy("ingestion_timestamp")
    )
    return (
        deduped_df.withColumn("_repeat", F.struct(*cols).eqNullSafe(previous))
        .filter("NOT _repeat")
        .drop("_repeat")
    )


def compact_silver(
    spark: SparkSession, silver: FolderTable, target: Table | None = None
) -> None:
    """Rewrite silver, in place or into ``target``, dropping the unchanged rows that each run appends.

    Readers see the old rows until the rewrite is complete. The target's settings limit the file size.
    """
    if target is None:
        silver.rewrite(spark, changed_rows)
    else:
        target.replace(changed_rows(silver.read(spark)))


def compact_files(spark: SparkSession, table: FolderTable) -> None:
    """Compact a table into well-sized files without changing its rows. Safe to run while a stream is appending."""
    table.rewrite(spark, lambda df: df.hint("rebalance"))


def compact_speed(
    spark: SparkSession,
    speed: Table,
    since: datetime | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Compact the speed table by keeping only the latest revisions of closed windows.

    A window is closed once the table's latest write is ``lateness`` past its end. Open windows keep every
    row, so a live speed job can run concurrently, but a job replaying old messages must finish first. Use ``since``
    to skip older windows that are already compacted.
    """
    speed_df = read_since(spark, speed, "window_start", since)
    latest_write = speed_df.agg(F.max("updated_at")).scalar()
    closed_df = speed_df.filter(
        F.col("window_end") <= shift_timestamp(latest_write, -lateness)
    )
    speed.replace_matching(get_latest_revisions(closed_df), "window_end")


def backfill_speed(
    observations_df: DataFrame,
    speed: Table,
    rejects: Table,
    since: datetime | None = None,
    until: datetime | None = None,
) -> None:
    """Rebuild the speed table's windows from archived polls by event time, regardless of how late they arrived.

    Only the rebuilt windows are overwritten, so the job is safe to rerun. ``since`` and ``until`` are
    rounded down to the minute so that no window is rebuilt from partial data.
    """
    polls_df = drop_null_rows(clean_records(observations_df), "video_id", "snapshot_ts")
    if since:
        polls_df = polls_df.filter(
            F.col("snapshot_ts") >= floor_timestamp(timestamp_or_now(since), MINUTE)
        )
    if until:
        polls_df = polls_df.filter(
            F.col("snapshot_ts") < floor_timestamp(timestamp_or_now(until), MINUTE)
        )
    # Polls rarely share a minute, so the totals are as large as the input and not worth caching. The constraints use
    # only grouping keys, so Spark pushes them down to the scan and aggregates each poll in just one of the two writes.
    totals_df = compute_window_totals(polls_df, "snapshot_ts").withColumns(
        {"updated_at": timestamp_or_now(), "batch_id": F.lit(None)}
    )
    valid_df, rejected_df = split_by_serving_constraints(totals_df)
    rejects.replace_matching(rejected_df, "window_start")
    speed.replace_matching(valid_df, "window_start")

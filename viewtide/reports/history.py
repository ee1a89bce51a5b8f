"""Reports on each video's poll history: view count decreases, name changes and tracking sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.clock import HOUR, floor_timestamp, to_micros, micros_between
from viewtide.operators.cleaning import drop_null_rows
from viewtide.operators.groups import get_max_row_per_group
from viewtide.operators.timelines import with_timeline_position, with_previous_row
from viewtide.schemas import NAME_COLUMNS


def get_max_views_per_poll_time(view_counts: DataFrame) -> DataFrame:
    """Return the maximum ``view_count`` per video and poll time."""
    return (
        drop_null_rows(view_counts, "snapshot_ts")
        .groupBy("video_id", "snapshot_ts")
        .agg(F.max("view_count").alias("view_count"))
    )


def find_view_drops(view_counts: DataFrame) -> DataFrame:
    """Find decreases in a video's cumulative view count between consecutive poll times."""
    views_lost = F.col("previous.view_count") - F.col("view_count")
    return with_previous_row(
        get_max_views_per_poll_time(view_counts),
        ["video_id"],
        "snapshot_ts",
        where=views_lost > 0,
    ).select(
        "video_id",
        "snapshot_ts",
        F.col("previous.snapshot_ts").alias("previous_ts"),
        "view_count",
        F.col("previous.view_count").alias("previous_views"),
        views_lost.alias("views_lost"),
    )


def build_name_history(cleaned_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title and channel name, with a validity interval per version."""
    keys = ["video_id", "snapshot_ts"]
    names = get_max_row_per_group(
        drop_null_rows(cleaned_df.select(*keys, *NAME_COLUMNS), *keys, *NAME_COLUMNS),
        keys,
        NAME_COLUMNS,
    )
    is_unchanged = F.struct(*NAME_COLUMNS) == F.struct(
        *(f"previous.{name}" for name in NAME_COLUMNS)
    )
    changes = with_previous_row(
        names, ["video_id"], "snapshot_ts", where=~is_unchanged
    ).drop("previous")
    return with_timeline_position(changes, ["video_id"], "snapshot_ts").select(
        "video_id",
        F.col("position").cast("int").alias("version_no"),
        *NAME_COLUMNS,
        F.col("snapshot_ts").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
    )


def sessionize_observations(
    cleaned_df: DataFrame, max_gap: timedelta = 48 * HOUR
) -> DataFrame:
    """Split each video's observations into sessions, numbered from 1, at gaps longer than ``max_gap``.

    A time bucket of length ``max_gap`` cannot contain such a gap, so each bucket is pre-aggregated to its
    first and last timestamps and only the aggregated rows are sorted.
    """
    time_buckets = (
        drop_null_rows(cleaned_df, "video_id", "snapshot_ts")
        .groupBy("video_id", floor_timestamp("snapshot_ts", max_gap))
        .agg(
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
            F.count_distinct("snapshot_ts").alias("sightings"),
        )
    )
    video_window = Window.partitionBy("video_id").orderBy("first_seen")
    is_same_session = micros_between(
        F.lag("last_seen").over(video_window), "first_seen"
    ) <= to_micros(max_gap)
    return (
        time_buckets.withColumn("starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn("spell_no", F.sum("starts").over(video_window).cast("int"))
        .groupBy("video_id", "spell_no")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sighting_count"),
        )
    )

"""Dashboard queries and reconciliation checks for the two serving tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.clock import (
    MILLISECOND,
    MINUTE,
    floor_timestamp,
    periods_between,
)
from viewtide.operators.cleaning import clean_records
from viewtide.operators.groups import get_max_row_per_group, get_top_k
from viewtide.operators.layers import nullify_empty_channels
from viewtide.operators.search import union_results
from viewtide.operators.timelines import generate_time_spine
from viewtide.operators.windows import SPEED_GROUP_KEYS, get_latest_revisions
from viewtide.schemas import NAME_COLUMNS, SPEED_SCHEMA, TOTAL_COLUMNS, WINDOW_COLUMNS

DASHBOARD_ROW_LIMIT = 5_000
FRESHNESS_SLO = timedelta(seconds=15)


def union_serving_layers(gold: DataFrame, speed_log: DataFrame) -> DataFrame:
    """Union gold with the speed table's latest revisions, tagging each row with its ``layer``.

    A video can appear in both layers, so counters must not be summed across them.
    """
    batch_df = gold.withColumn("layer", F.lit("batch"))
    speed_df = get_latest_revisions(speed_log).withColumn("layer", F.lit("speed"))
    return union_results(batch_df, speed_df).select("layer", *SPEED_SCHEMA.names)


def summarize_windows(speed_log: DataFrame) -> DataFrame:
    """Return total views and distinct video count per window. A video renamed within a window counts once."""
    return (
        get_latest_revisions(speed_log)
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            F.sum("total_views").alias("total_views"),
            F.count_distinct("video_id").alias("video_count"),
        )
    )


def get_latest_window_rows(
    speed_log: DataFrame, limit: int = DASHBOARD_ROW_LIMIT
) -> DataFrame:
    """Return the top ``limit`` latest revisions for a dashboard, ordered by newest window, then most views."""
    order_by = [
        F.desc("window_start"),
        F.desc("total_views"),
        "video_id",
        *NAME_COLUMNS,
        "window_end",
    ]
    revisions_df = get_latest_revisions(_prune_old_windows(speed_log, limit))
    return get_top_k(
        revisions_df.select(*SPEED_GROUP_KEYS, *TOTAL_COLUMNS),
        order_by,
        limit,
        "row_pos",
    )


def _prune_old_windows(speed_log: DataFrame, min_groups: int) -> DataFrame:
    """Filter to the newest windows guaranteed to hold ``min_groups`` groups, to avoid shuffling the full history.

    Each video is hashed into a 1,024-bit bitmap per window. The number of set bits is a lower bound on the
    window's group count.
    """
    slots_df = speed_log.select(
        "window_start",
        F.pmod(F.xxhash64("video_id"), F.lit(1_024)).cast("int").alias("slot"),
    )
    bits_df = slots_df.groupBy("window_start", F.expr("slot DIV 64")).agg(
        F.expr("bit_count(bit_or(shiftleft(1L, slot % 64)))").alias("bits")
    )
    order_by = F.desc("window_start")
    bounds_df = (
        bits_df.orderBy(order_by)
        .limit(min_groups)
        .withColumn("sure", F.sum("bits").over(Window.orderBy(order_by)))
    )
    cutoff = (
        bounds_df.filter(F.col("sure") >= min_groups)
        .agg(F.unix_micros(F.max("window_start")))
        .first()[0]
    )
    return (
        speed_log
        if cutoff is None
        else speed_log.filter(
            F.col("window_start") >= F.timestamp_micros(F.lit(cutoff))
        )
    )


def compute_freshness(
    speed_log: DataFrame, slo: timedelta = FRESHNESS_SLO
) -> DataFrame:
    """Report whether each minute's last revision was written within ``slo`` of its end. Includes empty minutes."""
    minute_stats_df = speed_log.groupBy(
        floor_timestamp("window_start", MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("revision_count"),
        F.count_distinct("video_id").alias("video_count"),
        F.max(periods_between("window_end", "updated_at", MILLISECOND)).alias(
            "delay_ms"
        ),
    )
    delay = F.col("delay_ms")
    status = (
        F.when(delay.isNull(), "no_data")
        .when(delay > slo // MILLISECOND, "slow")
        .otherwise("ok")
    )
    return (
        generate_time_spine(speed_log, "window_start", MINUTE, "minute_start")
        .join(minute_stats_df, "minute_start", "left")
        .fillna(0, ["revision_count", "video_count"])
        .withColumn("status", status)
    )


def reconcile_layers(gold: DataFrame, speed_log: DataFrame) -> DataFrame:
    """Report which layers contain each video and whether its latest speed row differs from gold in title or channel."""
    order_by = ["window_start", "updated_at", *NAME_COLUMNS]
    latest_df = get_max_row_per_group(
        speed_log.select("video_id", *order_by), ["video_id"], order_by
    )
    in_batch = F.col("batch.updated_at").isNotNull()
    in_speed = F.col("speed.window_start").isNotNull()

    def column_differs(name: str) -> Column:
        return F.when(
            in_batch & in_speed,
            ~F.col(f"batch.{name}").eqNullSafe(F.col(f"speed.{name}")),
        )

    return (
        gold.alias("batch")
        .join(latest_df.alias("speed"), "video_id", "full")
        .select(
            "video_id",
            F.when(~in_speed, "batch_only")
            .when(~in_batch, "speed_only")
            .otherwise("both")
            .alias("presence"),
            F.col("batch.updated_at").alias("gold_updated_at"),
            F.col("speed.window_start").alias("last_window_start"),
            column_differs("title").alias("title_differs"),
            column_differs("channel_title").alias("channel_differs"),
        )
    )


def detect_running_total_resets(speed_log: DataFrame, tolerance: int = 10) -> DataFrame:
    """Return the windows whose running totals were reset, as happens when a stream restarts without its checkpoint.

    A decrease in a group's views between consecutive revisions is a reset, and the previous total counts as lost.
    Decreases of at most ``tolerance`` are ignored: the service sends -1 for some counters, each lowering the sum
    by one. A restart is undetectable if the group has no earlier revision or its first total afterwards is no lower.
    """
    order_by = [
        name
        for name in ("updated_at", "batch_id", "total_views")
        if name in speed_log.columns
    ]
    # After deduplication, a group has one revision per micro-batch in which its window was open.
    revisions_df = speed_log.select(*SPEED_GROUP_KEYS, *order_by).distinct()
    previous_views = F.col("before")
    is_reset = previous_views - F.col("total_views") > tolerance
    return (
        revisions_df.withColumn(
            "before",
            F.lag("total_views").over(
                Window.partitionBy(*SPEED_GROUP_KEYS).orderBy(*order_by)
            ),
        )
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            F.count_if(previous_views.isNull()).alias("group_count"),
            F.count_if(is_reset).alias("reset_count"),
            F.sum(F.when(is_reset, previous_views)).alias("views_lost"),
        )
        .filter(F.col("reset_count") > 0)
    )


def compute_staleness(gold: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare gold with the video service's current catalog, per video.

    ``status`` is the first match among 'untracked' (not in gold), 'deleted' (only in gold), 'renamed',
    'views_unknown', 'behind' and 'current'. An empty channel name is treated as null, as in silver.
    ``views_behind`` is null unless both sides have a view count.
    """
    names = F.struct(*NAME_COLUMNS)
    stored_df = nullify_empty_channels(gold).select(
        "video_id", names.alias("stored_names"), "total_views"
    )
    cleaned_df = nullify_empty_channels(clean_records(catalog, fill_counters=False))
    current_df = cleaned_df.select("video_id", names.alias("names"), "view_count")
    views_behind = F.col("view_count") - F.col("total_views")
    status = (
        F.when(F.col("stored_names").isNull(), "untracked")
        .when(F.col("names").isNull(), "deleted")
        .when(F.col("names") != F.col("stored_names"), "renamed")
        .when(views_behind.isNull(), "views_unknown")
        .when(views_behind > 0, "behind")
        .otherwise("current")
    )
    return stored_df.join(current_df, "video_id", "full").select(
        "video_id", status.alias("status"), views_behind.alias("views_behind")
    )

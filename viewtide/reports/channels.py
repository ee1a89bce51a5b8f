"""Channel and category totals and rankings, computed from one row per video."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.operators.cleaning import drop_null_rows
from viewtide.operators.components import find_connected_components
from viewtide.operators.groups import join_null_safe, get_top_k, get_top_k_per_group
from viewtide.operators.windows import build_counter_aggregates
from viewtide.schemas import TOTAL_COLUMNS
from viewtide.workspace import materialize

# Exclusive upper bound of each duration bucket, in seconds.
_DURATION_BUCKETS = {"under_1_min": 60, "1_to_4_min": 240, "4_to_20_min": 1_200}


def _engagement_rate() -> Column:
    return F.try_divide(
        F.col("total_likes") + F.col("total_comments"), "total_views"
    ).alias("engagement_rate")


def compute_channel_totals(gold: DataFrame) -> DataFrame:
    """Compute each channel's video count and total views, likes and comments."""
    sums = (F.sum(col_name).alias(col_name) for col_name in TOTAL_COLUMNS)
    return gold.groupBy("channel_title").agg(F.count("*").alias("video_count"), *sums)


def rank_videos_per_channel(gold: DataFrame, k: int = 5) -> DataFrame:
    """Return each channel's top ``k`` videos by views, with their share of the channel's total views."""
    top_videos = get_top_k_per_group(
        gold, ["channel_title"], [F.desc("total_views"), "video_id"], k, "video_rank"
    )
    channel_totals = gold.groupBy("channel_title").agg(
        F.sum("total_views").alias("channel_views")
    )
    return join_null_safe(top_videos, channel_totals, ["channel_title"]).select(
        "channel_title",
        "video_rank",
        "video_id",
        "title",
        "total_views",
        F.try_divide("total_views", "channel_views").alias("view_share"),
    )


def build_executive_report(videos: DataFrame) -> DataFrame:
    """Return each channel's totals, share of all views, engagement rate and most viewed video.

    ``videos`` must have one cleaned record per video.
    """
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    top_video = F.min(F.struct(F.bitwise_not("view_count"), "video_id"))["video_id"]
    channel_totals = videos.groupBy("channel_title").agg(
        F.count("*").alias("video_count"),
        *build_counter_aggregates(),
        top_video.alias("top_video_id"),
    )
    all_views = videos.agg(F.sum("view_count")).scalar()
    return channel_totals.select(
        "channel_title",
        "video_count",
        *TOTAL_COLUMNS,
        F.try_divide("total_views", all_views).alias("view_share"),
        _engagement_rate(),
        "top_video_id",
    )


def get_top_categories(
    videos: DataFrame, category_col: str = "category_id", k: int = 10
) -> DataFrame:
    """Return the top ``k`` categories by views. ``videos`` must have one cleaned record per video."""
    totals = (
        drop_null_rows(videos, category_col)
        .groupBy(category_col)
        .agg(
            F.count("*").alias("video_count"), F.sum("view_count").alias("total_views")
        )
    )
    return get_top_k(totals, [F.desc("total_views"), category_col], k, "category_rank")


def compute_totals_by_duration(videos: DataFrame) -> DataFrame:
    """Compute totals and engagement rate per duration bucket.

    ``videos`` must have one row per video, with its duration in the ``seconds`` column.
    """
    bucket = F.when(F.col("seconds").isNull(), "unknown")
    for label, upper_bound in _DURATION_BUCKETS.items():
        bucket = bucket.when(F.col("seconds") < upper_bound, label)
    grouped = videos.groupBy(bucket.otherwise("20_min_or_more").alias("length_band"))
    return grouped.agg(
        F.count("*").alias("video_count"), *build_counter_aggregates()
    ).select("*", _engagement_rate())


def compute_subtotals(videos: DataFrame) -> DataFrame:
    """Compute totals by category and channel, subtotals for each dimension, and a grand total.

    ``grain`` identifies the grouping set, which distinguishes a subtotal from a null category or channel in the data.
    """
    group_cols = ["category_id", "channel_title"]
    metric_cols = ["video_count", *TOTAL_COLUMNS]
    # Pre-aggregate to the finest grain because the cube expands each input row into four.
    pre_aggregated = videos.groupBy(*group_cols).agg(
        F.count("*").alias("video_count"), *build_counter_aggregates()
    )
    grain = F.get(
        F.lit(["category_channel", "category", "channel", "all"]),
        F.grouping_id().cast("int"),
    )
    cube = pre_aggregated.cube(*group_cols).agg(
        grain.alias("grain"), *(F.sum(name).alias(name) for name in metric_cols)
    )
    return cube.select("grain", *group_cols, *metric_cols)


def compute_daily_growth(daily_latest: DataFrame) -> DataFrame:
    """Compute each channel's daily video count, views, engagement and day-over-day engagement growth.

    A video's latest daily record is forward-filled until its next record or the end of the data. To avoid
    generating a row per video per day, each record emits a positive delta on its own day and a negative
    delta on the day of the next record. Running sums of these deltas give the channel's totals.
    """
    metrics = {
        "video_count": F.lit(1),
        "total_views": F.col("view_count"),
        "engagement": F.col("like_count") + F.col("comment_count"),
    }
    next_observed_day = F.lead("day").over(
        Window.partitionBy("video_id").orderBy("day")
    )
    sign = F.when(F.col("edge") == 0, 1).otherwise(-1)
    deltas = (
        daily_latest.withColumn("until", next_observed_day)
        .select(
            "*",
            F.posexplode(F.array_compact(F.array("day", "until"))).alias(
                "edge", "since"
            ),
        )
        .groupBy("channel_title", "since")
        .agg(*(F.sum(sign * value).alias(name) for name, value in metrics.items()))
    )

    delta_window = Window.partitionBy("channel_title").orderBy("since")
    last_day = daily_latest.agg(F.max("day")).scalar()
    running_totals = deltas.select(
        "channel_title",
        "since",
        F.date_sub(F.lead("since").over(delta_window), 1).alias("through"),
        *(F.sum(name).over(delta_window).alias(name) for name in metrics),
    )
    daily_window = Window.partitionBy("channel_title").orderBy("day")
    is_consecutive_day = F.datediff("day", F.lag("day").over(daily_window)) == 1
    growth = F.when(
        is_consecutive_day, F.col("engagement") - F.lag("engagement").over(daily_window)
    )
    return (
        running_totals.filter(F.col("video_count") > 0)
        .withColumn("through", F.coalesce("through", last_day))
        .select(
            "channel_title",
            F.explode(F.sequence("since", "through")).alias("day"),
            *metrics,
        )
        .withColumn("engagement_growth", growth)
    )


def group_channel_aliases(cleaned_df: DataFrame) -> DataFrame:
    """Group channel names that share videos into connected components, one per channel.

    Return each name with its group's most recently seen name, name count and video count.
    """
    valid_df = cleaned_df.filter(
        (F.col("video_id") != "") & (F.col("channel_title") != "")
    )
    video_channels = materialize(
        valid_df.groupBy("video_id", "channel_title").agg(
            F.max("snapshot_ts").alias("seen")
        )
    )

    # Link each of a video's channel names to the one that sorts first. This connects them without generating all pairs.
    min_names = video_channels.groupBy("video_id").agg(
        F.min("channel_title").alias("first_name")
    )
    edges = materialize(
        join_null_safe(video_channels, min_names, ["video_id"])
        .groupBy("channel_title", "first_name")
        .agg(F.max("seen").alias("seen"), F.count("*").alias("videos"))
    )
    components = find_connected_components(
        edges, "channel_title", "first_name"
    ).withColumnRenamed("node", "channel_title")

    # Count each video only under the name that sorts first, to avoid double counting within a group.
    attributed_videos = F.when(
        F.col("channel_title") == F.col("first_name"), F.col("videos")
    ).otherwise(0)
    aliases = (
        edges.groupBy("channel_title")
        .agg(F.max("seen").alias("seen"), F.sum(attributed_videos).alias("videos"))
        .join(components, "channel_title", "left")
        .withColumn("root", F.coalesce("root", "channel_title"))
    )
    alias_groups = aliases.groupBy("root").agg(
        F.max(F.struct("seen", "channel_title"))["channel_title"].alias(
            "current_title"
        ),
        F.count("*").alias("name_count"),
        F.sum("videos").alias("video_count"),
    )
    return join_null_safe(aliases, alias_groups, ["root"]).select(
        "channel_title", "current_title", "name_count", "video_count"
    )

"""Reports on search term performance, computed from logged search responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.clock import utc_day
from viewtide.operators.cleaning import clean_records, drop_null_rows
from viewtide.operators.search import get_distinct_video_hits, extract_hit_video_ids
from viewtide.operators.timelines import as_of_join
from viewtide.operators.turnover import compute_period_churn
from viewtide.reports.history import get_max_views_per_poll_time
from viewtide.session import get_parallelism


def _get_distinct_term_videos(hits: DataFrame) -> DataFrame:
    """Return distinct (term, video) pairs. This limits skew, as even a popular video has at most one row per term."""
    return (
        drop_null_rows(extract_hit_video_ids(hits), "video_id")
        .select("term_pos", "video_id")
        .distinct()
    )


def compute_term_reach(
    terms: DataFrame, hits: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each term's search count, video count and total views.

    Also count the videos that are exclusive to the term and those that are missing from the catalog.
    """
    search_counts = hits.groupBy("term_pos").agg(
        F.count_distinct("search_id").alias("search_count")
    )
    video_stats = (
        _get_distinct_term_videos(hits)
        .withColumn("finders", F.count("*").over(Window.partitionBy("video_id")))
        .join(
            clean_records(catalog).select("video_id", "view_count"), "video_id", "left"
        )
        .groupBy("term_pos")
        .agg(
            F.count("*").alias("video_count"),
            F.count_if(F.col("finders") == 1).alias("exclusive_count"),
            F.count_if(F.col("view_count").isNull()).alias("unknown_count"),
            F.sum("view_count").alias("total_views"),
        )
    )
    return (
        terms.join(search_counts, "term_pos", "left")
        .join(video_stats, "term_pos", "left")
        .fillna(0)
    )


def generate_term_pairs(term_videos: DataFrame, block_size: int = 64) -> DataFrame:
    """Generate term pairs with partial counts in ``videos`` that sum to each pair's shared video count.

    Videos matched by the same set of terms are aggregated first. Each term list is then split into blocks and the
    block pairs are repartitioned, which limits the pairs per task even when a video matches every term.
    """
    term_lists = (
        term_videos.groupBy("video_id")
        .agg(F.sort_array(F.collect_list("term_pos")).alias("terms"))
        .filter(F.size("terms") > 1)
        .groupBy("terms")
        .agg(F.count("*").alias("videos"))
    )
    block_pairs = (
        term_lists.withColumn(
            "one", F.explode(F.sequence(F.lit(1), F.size("terms"), F.lit(block_size)))
        )
        .withColumn(
            "other", F.explode(F.sequence("one", F.size("terms"), F.lit(block_size)))
        )
        .select(
            "videos",
            *(
                F.slice("terms", F.col(block), block_size).alias(block)
                for block in ("one", "other")
            )
        )
        .repartition(get_parallelism(term_videos.sparkSession))
    )
    pairs = block_pairs.withColumn("term_a", F.explode("one")).withColumn(
        "term_b", F.explode("other")
    )
    return pairs.filter(F.col("term_a") < F.col("term_b")).select(
        "term_a", "term_b", "videos"
    )


def compute_term_overlap(hits: DataFrame) -> DataFrame:
    """Compute the shared video count and Jaccard similarity for each pair of terms with videos in common."""
    term_videos = _get_distinct_term_videos(hits)
    shared_counts = (
        generate_term_pairs(term_videos)
        .groupBy("term_a", "term_b")
        .agg(F.sum("videos").alias("shared_count"))
    )
    video_counts = term_videos.groupBy("term_pos").count()
    union_size = F.col("count_a") + F.col("count_b") - F.col("shared_count")
    return (
        shared_counts.join(video_counts.toDF("term_a", "count_a"), "term_a")
        .join(video_counts.toDF("term_b", "count_b"), "term_b")
        .select(
            "term_a",
            "term_b",
            "shared_count",
            (F.col("shared_count") / union_size).alias("overlap"),
        )
    )


def compute_daily_churn(hits: DataFrame) -> DataFrame:
    """Count the videos that entered and left each term's daily results since the previous day it was searched."""
    daily_term_videos = (
        extract_hit_video_ids(hits)
        .select("term_pos", utc_day("searched_at").alias("day"), "video_id")
        .distinct()
    )
    return compute_period_churn(
        daily_term_videos, ["term_pos"], "day", "video_id"
    ).select(
        "term_pos",
        "day",
        F.col("previous_period").alias("previous_day"),
        F.col("present").alias("video_count"),
        F.col("entered").alias("entered_count"),
        F.col("left").alias("left_count"),
    )


def get_views_at_search_time(hits: DataFrame, view_counts: DataFrame) -> DataFrame:
    """Join each hit to its video's latest view count polled at or before the search (an as-of join)."""
    hits_with_views = as_of_join(
        get_distinct_video_hits(hits),
        get_max_views_per_poll_time(view_counts),
        ["video_id"],
        "searched_at",
        "snapshot_ts",
    )
    return hits_with_views.select(
        "search_id", "hit_rank", "video_id", "searched_at", "snapshot_ts", "view_count"
    )

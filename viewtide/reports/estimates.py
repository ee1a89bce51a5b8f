"""Approximate reports built on mergeable sketches, for when exact queries over the poll history are too expensive."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.clock import utc_day
from viewtide.operators.cleaning import drop_null_rows
from viewtide.operators.quantiles import quantile_estimates
from viewtide.schemas import BYTES, DATE, LONG, columns
from viewtide.sources.tables import TableSpec

DAILY_SKETCHES_LAYOUT = TableSpec(columns(day=DATE, record_count=LONG, videos=BYTES))

# 2 ** 14 registers: about 8 kB per day and a standard error of 0.8%.
_HLL_PRECISION = 14


def build_daily_sketches(cleaned_df: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog sketch of video IDs (``videos``) for each poll day."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("video_id"), _HLL_PRECISION)
    return (
        drop_null_rows(cleaned_df, "video_id", "snapshot_ts")
        .groupBy(utc_day("snapshot_ts").alias("day"))
        .agg(F.count("*").alias("record_count"), sketch.alias("videos"))
    )


def estimate_distinct_videos(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Merge the sketches in an inclusive date range into one row with the approximate distinct count, ``videos``."""
    sketches_in_range = sketches.filter(F.col("day").between(first_day, last_day))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("videos")
    )


def estimate_daily_and_weekly_videos(sketches: DataFrame) -> DataFrame:
    """Estimate distinct video counts for each day and for the 7-day window ending on that day."""
    weekly_estimates = (
        sketches.withColumn("day", F.explode(F.sequence("day", F.date_add("day", 6))))
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("weekly_videos"))
    )
    daily_estimates = sketches.select(
        "day", "record_count", F.hll_sketch_estimate("videos").alias("daily_videos")
    )
    return daily_estimates.join(weekly_estimates, "day")


def estimate_view_percentiles(view_counts: DataFrame) -> DataFrame:
    """Estimate view count percentiles per day and category, counting each video once."""
    return (
        drop_null_rows(view_counts, "snapshot_ts")
        .groupBy(utc_day("snapshot_ts").alias("day"), "category_id", "video_id")
        .agg(F.max("view_count").alias("views"))
        .groupBy("day", "category_id")
        .agg(
            F.count("*").alias("video_count"),
            *quantile_estimates("views", p50_views=0.5, p90_views=0.9, p99_views=0.99),
        )
    )


def find_frequent_videos(
    cleaned_df: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return the videos that account for at least ``1 / inverse_support`` of all records, with their record counts.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false negatives. A second
    scan counts only those candidates, so neither scan shuffles the long tail of IDs.
    """
    ids = drop_null_rows(cleaned_df, "video_id").select("video_id")
    candidates = ids.freqItems(["video_id"], 0.5 / inverse_support).select(
        F.explode("video_id_freqItems").alias("candidate")
    )
    return (
        ids.join(
            F.broadcast(candidates), F.col("video_id") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("video_id"))
        .agg(F.count("*").alias("record_estimate"))
        .withColumn("all_records", F.sum("record_estimate").over(Window.partitionBy()))
        .filter(
            F.col("video_id").isNotNull()
            & (F.col("record_estimate") * inverse_support >= F.col("all_records"))
        )
    )

"""Plans that return estimates: approximate aggregations over the poll history, and ML model predictions."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.models.forecast import forecast_last_day
from viewtide.models.gaps import (
    estimate_likes,
    id_starts_with_digit,
    predict_categories,
)
from viewtide.models.segments import segment_videos
from viewtide.models.surges import score_recent_days
from viewtide.operators.cleaning import clean_records
from viewtide.operators.layers import get_daily_latest_records
from viewtide.plans.inputs import (
    create_folder_table,
    load_cleaned_observations,
    load_valid_view_counts,
)
from viewtide.reports import estimates
from viewtide.sources.dataset import read_table


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct videos polled per day and trailing week from stored daily sketches."""
    sketches = create_folder_table(
        spark,
        estimates.DAILY_SKETCHES_LAYOUT,
        estimates.build_daily_sketches(load_cleaned_observations(spark, data_dir)),
    )
    return estimates.estimate_daily_and_weekly_videos(sketches.read(spark))


def approx_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view count percentiles per day and category."""
    return estimates.estimate_view_percentiles(load_valid_view_counts(spark, data_dir))


def approx_frequent_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the videos that each account for at least 0.2% of the polls."""
    return estimates.find_frequent_videos(load_cleaned_observations(spark, data_dir))


def forecast_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's actual and forecast views for the last day, training on the preceding days."""
    return forecast_last_day(
        get_daily_latest_records(
            load_valid_view_counts(spark, data_dir), ["view_count"]
        )
    )


def predict_view_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the last week, return whether each video's view rate doubled the next day and the predicted probability."""
    return score_recent_days(load_valid_view_counts(spark, data_dir))


def predict_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalog video's category from its title. IDs that start with a digit are held out."""
    return predict_categories(
        clean_records(read_table(spark, data_dir, "video_catalog")),
        id_starts_with_digit(),
    )


def impute_hidden_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute like counts for catalog videos from other fields. IDs that start with a digit are held out."""
    videos = clean_records(
        read_table(spark, data_dir, "video_catalog"), fill_counters=False
    )
    return estimate_likes(videos, id_starts_with_digit())


def engagement_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster the gold table's videos by views, likes and comments."""
    return segment_videos(read_table(spark, data_dir, "gold_videos"), k)

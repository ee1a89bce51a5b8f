"""Reports for the historical, live and data quality dashboards, computed from the lake."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.clock import DAY, HOUR, timestamp_or_now, utc_day
from viewtide.lake import Lake
from viewtide.operators.cleaning import (
    clean_records,
    drop_null_rows,
    filter_valid_view_counts,
)
from viewtide.operators.layers import (
    get_daily_latest_records,
    get_latest_records,
    get_latest_with_duration,
)
from viewtide.operators.windows import compute_max_views_per_window
from viewtide.reports import channels, history, quality, serving, trends
from viewtide.schemas import COUNTER_COLUMNS, DATE, NAME_COLUMNS
from viewtide.sources.tables import PartitionFilter, day_partition_filter, read_since
from viewtide.streaming.hygiene import distinct_totals

Report = Callable[["Dashboards"], DataFrame]


def _with_time_filter_column(column: str) -> Callable[[Report], Report]:
    """Return a decorator that filters a report's output to ``column >= since`` when ``since`` is set."""

    def decorator(report: Report) -> Report:
        @wraps(report)
        def wrapper(self: "Dashboards") -> DataFrame:
            df = report(self)
            if self.since is None:
                return df
            start = timestamp_or_now(self.since)
            return df.filter(
                F.col(column)
                >= (utc_day(start) if df.schema[column].dataType == DATE else start)
            )

        return wrapper

    return decorator


@dataclass(frozen=True)
class Dashboards:
    """Dashboard reports, one per method. Each call reads the current state of the lake.

    ``since`` filters out earlier days or windows without changing any values. Older partitions are pruned only
    if they fall outside the report's lookback period. Reports without a day or window dimension are never filtered.
    """

    spark: SparkSession
    lake: Lake
    since: datetime | None = None

    @classmethod
    def reports(cls) -> dict[str, Report]:
        """Return the report methods, keyed by name."""
        return {
            name: value
            for name, value in vars(cls).items()
            if callable(value) and not name.startswith("_")
        }

    def channel_totals(self) -> DataFrame:
        """Return total videos, views, likes and comments per channel from gold."""
        return channels.compute_channel_totals(self.lake.gold.read(self.spark))

    def top_videos_per_channel(self) -> DataFrame:
        """Return the five most viewed videos per channel from gold."""
        return channels.rank_videos_per_channel(self.lake.gold.read(self.spark))

    def executive_channel_report(self) -> DataFrame:
        """Return each channel's totals, share of all views, engagement rate and top video."""
        return channels.build_executive_report(
            get_latest_records(self._polls(), NAME_COLUMNS)
        )

    def top_categories(self) -> DataFrame:
        """Return the top ten categories by views."""
        return channels.get_top_categories(
            get_latest_records(self._polls(), ["category_id"])
        )

    @_with_time_filter_column("day")
    def channel_daily_growth(self) -> DataFrame:
        """Return daily views and engagement growth per channel."""
        return channels.compute_daily_growth(
            get_daily_latest_records(self._polls(), [*COUNTER_COLUMNS, "channel_title"])
        )

    @_with_time_filter_column("day")
    def rolling_average_views(self) -> DataFrame:
        """Return the trailing seven-day average of views per video."""
        return trends.rolling_average(self._closes(look_back=6 * DAY))

    @_with_time_filter_column("day")
    def engagement_growth(self) -> DataFrame:
        """Return daily growth in likes plus comments per video."""
        return trends.engagement_changes(self._closes())

    @_with_time_filter_column("window_start")
    def trending_videos(self) -> DataFrame:
        """Return the top ten videos by views gained in each hour."""
        return trends.trending(
            compute_max_views_per_window(self._readings(), "snapshot_ts", HOUR)
        )

    @_with_time_filter_column("day")
    def resample_daily_views(self) -> DataFrame:
        """Return views gained per video and calendar day, linearly interpolated between polls."""
        return trends.interpolated_daily_views(self._readings())

    @_with_time_filter_column("day")
    def viral_days(self) -> DataFrame:
        """Return the days on which a video gained views much faster than in the preceding week."""
        return trends.breakout_days(
            get_daily_latest_records(self._readings(look_back=8 * DAY), ["view_count"])
        )

    @_with_time_filter_column("week_start")
    def category_weekly_gains(self) -> DataFrame:
        """Rank categories by views gained in each week."""
        return trends.weekly_category_ranks(
            get_daily_latest_records(self._readings(), ["view_count", "category_id"])
        )

    def engagement_by_length(self) -> DataFrame:
        """Return views and engagement rate by video duration bucket."""
        return channels.compute_totals_by_duration(
            get_latest_with_duration(self._records())
        )

    @_with_time_filter_column("valid_from")
    def video_name_history(self) -> DataFrame:
        """Return the change history of each video's title and channel name."""
        return history.build_name_history(self._polls())

    @_with_time_filter_column("window_start")
    def window_summary(self) -> DataFrame:
        """Return view and video counts per minute from the speed table."""
        return serving.summarize_windows(self._speed_log())

    @_with_time_filter_column("window_start")
    def stream_trending_videos(self) -> DataFrame:
        """Return the top ten videos by views gained in each minute. Requires the trending stream."""
        return self.lake.table("trending_videos").read(self.spark)

    @_with_time_filter_column("window_start")
    def stream_drop_redeliveries(self) -> DataFrame:
        """Return totals per minute and video, excluding redelivered messages. Requires the distinct totals stream."""
        return distinct_totals(self.lake.table("distinct_increments").read(self.spark))

    @_with_time_filter_column("window_start")
    def capped_speed_report(self) -> DataFrame:
        """Return the latest rows of the speed table, up to the dashboard's row limit."""
        return serving.get_latest_window_rows(self._speed_log())

    @_with_time_filter_column("minute_start")
    def speed_freshness_timeline(self) -> DataFrame:
        """Report whether each minute's data reached the speed table on time."""
        return serving.compute_freshness(self.lake.speed.read(self.spark))

    def serving_view(self) -> DataFrame:
        """Return the batch and speed layers combined into one table."""
        return self.lake.served(self.spark)

    def layer_reconciliation(self) -> DataFrame:
        """Report videos that are missing from one serving layer or whose names differ between the two."""
        return serving.reconcile_layers(
            self.lake.gold.read(self.spark), self.lake.speed.read(self.spark)
        )

    @_with_time_filter_column("window_start")
    def speed_total_resets(self) -> DataFrame:
        """Return the one-minute windows that need a backfill because their running totals were reset."""
        return serving.detect_running_total_resets(self._speed_log())

    def audit_landing_files(self) -> DataFrame:
        """Report which archived files are malformed, empty or duplicates."""
        return quality.audit_files(self.lake.archive.read(self.spark))

    def raw_schema_drift(self) -> DataFrame:
        """Return the fields observed in the archived files, and when each was first and last seen."""
        return quality.build_field_inventory(self.lake.archive.read(self.spark))

    @_with_time_filter_column("snapshot_ts")
    def counter_drops(self) -> DataFrame:
        """Report decreases in a video's cumulative view count between polls."""
        return history.find_view_drops(self._readings())

    @_with_time_filter_column("ingestion_timestamp")
    def silver_run_changes(self) -> DataFrame:
        """Count the videos added, removed and changed by each batch run."""
        return quality.count_run_changes(self.lake.silver.read(self.spark))

    @_with_time_filter_column("ingestion_timestamp")
    def serving_contract_violations(self) -> DataFrame:
        """Count the silver rows that violate gold's key and length constraints."""
        return quality.count_constraint_violations(self.lake.silver.read(self.spark))

    def _speed_log(self) -> DataFrame:
        return read_since(self.spark, self.lake.speed, "window_start", self.since)

    def _days(self, look_back: timedelta | None) -> PartitionFilter | None:
        """Return a report's day partition filter, or None if ``since`` is unset or the lookback is unbounded."""
        return (
            day_partition_filter(self.since - look_back)
            if self.since and look_back
            else None
        )

    def _closes(self, look_back: timedelta | None = None) -> DataFrame:
        return self.lake.closes.read(self.spark, self._days(look_back))

    def _records(self, look_back: timedelta | None = None) -> DataFrame:
        return self.lake.history.read(self.spark, self._days(look_back))

    def _readings(self, look_back: timedelta | None = None) -> DataFrame:
        return filter_valid_view_counts(self._records(look_back))

    def _polls(self) -> DataFrame:
        return drop_null_rows(clean_records(self._records()), "video_id")

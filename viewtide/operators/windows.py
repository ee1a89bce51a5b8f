"""Time window aggregations over cleaned records, and deduplication of their streaming revisions.

The aggregations support both batch and streaming DataFrames.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.clock import ALLOWED_LATENESS, MINUTE, to_interval_string
from viewtide.operators.groups import get_max_row_per_group
from viewtide.schemas import (
    COUNTER_COLUMNS,
    NAME_COLUMNS,
    TOTAL_COLUMNS,
    WINDOW_COLUMNS,
)

SPEED_GROUP_KEYS = (*WINDOW_COLUMNS, "video_id", *NAME_COLUMNS)

# A function that aggregates a counter column into a group total.
AggregateFunction = Callable[[str], Column]


def aggregate_by_window(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    window_size: timedelta = MINUTE,
    slide: timedelta | None = None,
    lateness: timedelta | None = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate by ``keys`` and by epoch-aligned windows from ``window_start`` to ``window_end`` (exclusive).

    Windows are tumbling unless ``slide`` is given, and ``aggregates`` may refer to ``window.start``. On a
    stream, a window's state is evicted once the maximum event time is ``lateness`` past its end; pass None
    if the stream already has a watermark.
    """
    if df.isStreaming and lateness is not None:
        df = df.withWatermark(time_col, to_interval_string(lateness))
    windowed_df = df.withColumn(
        "window",
        F.window(
            time_col,
            to_interval_string(window_size),
            to_interval_string(slide or window_size),
        ),
    )
    aggregated_df = windowed_df.groupBy("window", *keys).agg(*aggregates)
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return aggregated_df.select(*bounds, *aggregated_df.columns[1:])


def build_counter_aggregates(combine: AggregateFunction = F.sum) -> list[Column]:
    """Build the expressions that aggregate the three counters into the three ``total_*`` columns."""
    return [
        combine(counter).alias(total)
        for counter, total in zip(COUNTER_COLUMNS, TOTAL_COLUMNS)
    ]


def compute_window_totals(
    df: DataFrame,
    time_col: str,
    window_size: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
    combine: AggregateFunction = F.sum,
) -> DataFrame:
    """Compute the speed layer's metrics by summing the counters per window, video, title and channel.

    The counters are lifetime values, so a video seen twice in a window is double-counted. Pass
    ``combine=F.max`` to get each counter's maximum value instead.
    """
    return aggregate_by_window(
        df,
        time_col,
        ["video_id", *NAME_COLUMNS],
        build_counter_aggregates(combine),
        window_size,
        lateness=lateness,
    )


def compute_max_views_per_window(
    df: DataFrame, time_col: str, window_size: timedelta = MINUTE
) -> DataFrame:
    """Compute the maximum ``view_count`` per video and window, regardless of title or channel."""
    max_views = F.max("view_count").alias("view_count")
    return aggregate_by_window(
        df, time_col, ["video_id"], [max_views], window_size
    ).drop("window_end")


def get_latest_revisions(speed_log_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row written to the speed table for each window, video, title and channel.

    Every micro-batch appends running totals, so summing the table double-counts earlier revisions. The
    latest revision is not always the largest, as sums reset when a stream loses its checkpoint.
    """
    version_cols = [
        name for name in ("updated_at", "batch_id") if name in speed_log_df.columns
    ]
    return get_max_row_per_group(
        speed_log_df, SPEED_GROUP_KEYS, [*version_cols, *TOTAL_COLUMNS], **aggregates
    )

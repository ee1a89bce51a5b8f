"""Audits of the speed layer's counter aggregation and watermark assumptions, using recorded messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.clock import MINUTE, floor_timestamp
from viewtide.operators.cleaning import get_valid_messages, drop_null_rows
from viewtide.workspace import materialize


def measure_counter_inflation(messages: DataFrame) -> DataFrame:
    """Measure the overcount per arrival minute from summing cumulative views instead of counting each video once."""
    return (
        get_valid_messages(messages)
        .groupBy(
            floor_timestamp("arrived_at", MINUTE).alias("window_start"), "video_id"
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum("view_count").alias("summed"),
            F.max("view_count").alias("level"),
        )
        .groupBy("window_start")
        .agg(
            F.sum("messages").alias("message_count"),
            F.count("*").alias("video_count"),
            F.sum("summed").alias("summed_views"),
            F.sum("level").alias("level_views"),
        )
        .withColumn("overcount", F.try_divide("summed_views", "level_views"))
    )


def count_late_messages(
    messages: DataFrame, delays_in_minutes: Sequence[int] = (1, 5, 10, 30, 60)
) -> DataFrame:
    """For each watermark delay, count the messages that arrive after the watermark passes their one-minute window.

    A window closes at the first message whose event time is at least the delay past the window's end. These
    closing positions are stored in a lookup table with one row per event-time minute and joined to the
    messages, which avoids a running maximum over the whole topic.
    """
    events = drop_null_rows(messages, "event_time").select(
        F.floor(F.unix_seconds("event_time") / MINUTE.total_seconds()).alias("minute"),
        F.struct("arrived_at", "msg_offset").alias("position"),
    )
    latest_first = Window.orderBy(F.desc("minute"))
    closing_positions = F.array(
        *(
            F.min("first").over(
                latest_first.rangeBetween(Window.unboundedPreceding, -1 - delay)
            )
            for delay in delays_in_minutes
        )
    )
    # Materialize the lookup table so Spark knows its size and can broadcast it if it is small enough.
    minute_lookup = materialize(
        events.groupBy("minute")
        .agg(F.min("position").alias("first"))
        .withColumn("closing", closing_positions)
    )
    delay_stats = (
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.count("*").alias("message_count"),
            F.count_if(F.col("position") > F.col("closing")[index]).alias(
                "at_risk_count"
            ),
        )
        for index, delay in enumerate(delays_in_minutes)
    )
    return (
        events.join(minute_lookup, "minute")
        .agg(F.array(*delay_stats).alias("delays"))
        .select(F.inline("delays"))
    )

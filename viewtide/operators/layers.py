"""Row-level transformations for each layer: deduplication by video and serving table constraints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.clock import timestamp_or_now, utc_day
from viewtide.functions.parsing import parse_duration
from viewtide.operators.cleaning import clean_records, drop_null_rows
from viewtide.operators.groups import get_max_row_per_group
from viewtide.schemas import COUNTER_COLUMNS, NAME_COLUMNS, SILVER_SCHEMA, TOTAL_COLUMNS

# Maximum column lengths in the serving tables, in code points.
MAX_LENGTHS = {"video_id": 50, "channel_title": 255}


def get_latest_records(
    cleaned_df: DataFrame, extra_cols: Sequence[str] = (*NAME_COLUMNS, "published_at")
) -> DataFrame:
    """Return the latest record per video, with its poll time, counters and ``extra_cols``.

    All values come from that one record, since counters can decrease. Ties on poll time are broken by the
    counters, then by ``extra_cols``. Records with a null id are deduplicated to a single row.
    """
    order_cols = ["snapshot_ts", *COUNTER_COLUMNS, *extra_cols]
    return get_max_row_per_group(
        cleaned_df.select("video_id", *order_cols), ["video_id"], order_cols
    )


def get_latest_with_duration(raw_df: DataFrame) -> DataFrame:
    """Return each video's latest counters, with that record's ``contentDetails.duration`` as ``seconds``."""
    cleaned_df = drop_null_rows(clean_records(raw_df), "video_id")
    return get_latest_records(
        cleaned_df.withColumn(
            "seconds", parse_duration(F.col("contentDetails.duration"))
        ),
        ["seconds"],
    )


def get_daily_latest_records(
    cleaned_df: DataFrame, value_cols: Sequence[str] = COUNTER_COLUMNS
) -> DataFrame:
    """Return the latest record per video and UTC ``day``, with its poll time and ``value_cols``, which break ties."""
    order_cols = ["snapshot_ts", *value_cols]
    dated_df = drop_null_rows(cleaned_df, "video_id", "snapshot_ts").withColumn(
        "day", utc_day("snapshot_ts")
    )
    return get_max_row_per_group(
        dated_df.select("video_id", "day", *order_cols), ["video_id", "day"], order_cols
    )


def nullify_empty_channels(df: DataFrame) -> DataFrame:
    """Replace empty channel names with null, so silver represents unknown channels consistently."""
    return df.withColumn("channel_title", F.nullif(F.col("channel_title"), F.lit("")))


def build_silver_rows(raw_df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Build the rows one run appends to silver: the latest raw record per video, typed and timestamped."""
    return to_silver_schema(get_latest_records(clean_records(raw_df)), run_time)


def to_silver_schema(latest_df: DataFrame, run_time: datetime | None) -> DataFrame:
    """Conform the latest cleaned records to the silver schema, with ``run_time`` as the ingestion timestamp."""
    timestamped_df = nullify_empty_channels(latest_df).withColumn(
        "ingestion_timestamp", timestamp_or_now(run_time)
    )
    return timestamped_df.select(*SILVER_SCHEMA.names)


def build_gold_rows(silver_df: DataFrame) -> DataFrame:
    """Conform each video's latest silver row to the gold schema, with its ingestion timestamp as ``updated_at``.

    The ``total_*`` columns are aliases of that row's lifetime counters, not sums.
    """
    order_cols = ["ingestion_timestamp", *COUNTER_COLUMNS, *NAME_COLUMNS]
    return get_max_row_per_group(
        silver_df.select("video_id", *order_cols), ["video_id"], order_cols
    ).select(
        "video_id",
        *NAME_COLUMNS,
        *(
            F.col(counter).alias(total)
            for counter, total in zip(COUNTER_COLUMNS, TOTAL_COLUMNS)
        ),
        F.col("ingestion_timestamp").alias("updated_at"),
    )


def exceeds_max_length(col_name: str) -> Column:
    """Return whether the column exceeds its length limit in the serving tables. False for nulls."""
    return F.coalesce(F.length(col_name) > MAX_LENGTHS[col_name], F.lit(False))


def split_by_serving_constraints(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows that satisfy the serving constraints, and the rejected rows with their first ``violation``."""
    violation = (
        F.when(F.col("video_id").isNull(), "null_key")
        .when(exceeds_max_length("video_id"), "id_too_long")
        .when(exceeds_max_length("channel_title"), "channel_too_long")
    )
    return df.filter(violation.isNull()), drop_null_rows(
        df.withColumn("violation", violation), "violation"
    )

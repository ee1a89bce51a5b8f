"""Data quality audits for the batch layer: landing files, raw fields, polls and silver runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from viewtide.functions.clock import (
    HOUR,
    floor_timestamp,
    to_micros,
    micros_between,
    utc_day,
)
from viewtide.functions.parsing import parse_counter, parse_published
from viewtide.functions.payloads import (
    decode_text,
    is_blank,
    parse_records,
    parse_json_strict,
)
from viewtide.operators.cleaning import SNAPSHOT_SUFFIX, drop_null_rows
from viewtide.operators.groups import join_null_safe, get_max_row_per_group
from viewtide.operators.layers import exceeds_max_length
from viewtide.operators.shapes import field_types
from viewtide.operators.timelines import generate_time_spine
from viewtide.operators.turnover import compute_period_churn
from viewtide.schemas import COUNTER_COLUMNS, NAME_COLUMNS
from viewtide.session import settings
from viewtide.workspace import materialize


def audit_files(files: DataFrame) -> DataFrame:
    """Return each landing file's ``status``, record and video counts, and the file it duplicates, if any.

    The status is 'ignored' (incomplete), 'empty', 'malformed', 'no_records' or 'ok'. File contents are read once
    and never shuffled: duplicates are detected by SHA-256 digest, and the first file to land is the original.
    """
    content, ids = F.col("content"), F.col("ids")
    status = (
        F.when(~F.col("file_name").endswith(SNAPSHOT_SUFFIX), "ignored")
        .when(F.size(ids) > 0, "ok")
        .when(ids.isNotNull(), "no_records")
        .when(is_blank(content), "empty")
        .otherwise("malformed")
    )
    is_ok = F.col("status") == "ok"
    non_null_ids = F.array_compact(ids)
    counts = {
        "record_count": F.size(ids),
        "missing_id_count": F.size(ids) - F.size(non_null_ids),
        "video_count": F.size(F.array_distinct(non_null_ids)),
    }
    audited_files = materialize(
        files.withColumn("ids", parse_records(content)["id"])
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(is_ok, count).otherwise(0).cast("long")
                for name, count in counts.items()
            }
        )
        .withColumn("digest", F.when(is_ok, F.sha2(content, 256)))
        .drop("content", "ids")
    )
    originals = (
        drop_null_rows(audited_files, "digest")
        .groupBy("digest")
        .agg(
            F.min(F.struct("landed_at", "file_name"))["file_name"].alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    copy_of = F.nullif(F.col("original"), F.col("file_name")).alias("copy_of")
    return join_null_safe(audited_files, originals, ["digest"]).select(
        "file_name", "status", *counts, copy_of
    )


def build_field_inventory(files: DataFrame) -> DataFrame:
    """List every field path and JSON type in the records, two levels deep, with its first and last landing time."""
    # Without this setting, one duplicate key would exclude a whole file. Materialize while the setting is in effect.
    with settings(files.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        return materialize(
            _count_fields(files.filter(F.col("file_name").endswith(SNAPSHOT_SUFFIX)))
        )


def _count_fields(files: DataFrame) -> DataFrame:
    elements = F.posexplode(
        parse_json_strict(decode_text(F.col("content")), ArrayType(VariantType()))
    )
    records = files.select("file_name", "landed_at", elements.alias("place", "record"))
    # Field names containing dots can produce duplicate paths in a record. Use a bitmap to count each record once.
    field_keys = ["path", "json_type"]
    record_bit = F.expr("shiftleft(1L, place % 64)")
    return (
        field_types(records, "record")
        .groupBy(*field_keys, "file_name", "landed_at", F.expr("place DIV 64"))
        .agg(F.bit_count(F.bit_or(record_bit)).alias("records"))
        .groupBy(*field_keys)
        .agg(
            F.sum("records").alias("record_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )


def profile_field_quality(observations: DataFrame) -> DataFrame:
    """Count missing and unparseable values per landing day and raw field, before cleaning masks them."""

    def empty_to_null(text: Column) -> Column:
        return F.nullif(text, F.lit(""))

    parsers = {
        "id": empty_to_null,
        "snippet.title": empty_to_null,
        "snippet.channelTitle": empty_to_null,
        "snippet.publishedAt": parse_published,
        "statistics.viewCount": parse_counter,
        "statistics.likeCount": parse_counter,
        "statistics.commentCount": parse_counter,
    }
    field_stats = (
        F.struct(
            F.lit(path.rpartition(".")[2]).alias("field"),
            F.count("*").alias("record_count"),
            (F.count("*") - F.count(path)).alias("missing_count"),
            (F.count(path) - F.count(parse(F.col(path)))).alias("unreadable_count"),
        )
        for path, parse in parsers.items()
    )
    daily_stats = observations.groupBy(utc_day("landed_at").alias("day")).agg(
        F.array(*field_stats).alias("fields")
    )
    return daily_stats.select("day", F.inline("fields"))


def compute_hourly_coverage(
    observations: DataFrame, late_after: timedelta = HOUR
) -> DataFrame:
    """Count records, polls, videos and late-arriving polls per hour, zero-filling hours with no polls."""
    with_hour_df = drop_null_rows(observations, "snapshot_ts").withColumn(
        "hour_start", floor_timestamp("snapshot_ts", HOUR)
    )
    is_late = micros_between("snapshot_ts", "landed_at") > to_micros(late_after)
    poll_counts = (
        with_hour_df.groupBy("hour_start", "poll_id")
        .agg(F.count("*").alias("records"), F.bool_or(is_late).alias("is_late"))
        .groupBy("hour_start")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("poll_count"),
            F.count_if("is_late").alias("late_poll_count"),
        )
    )
    video_counts = with_hour_df.groupBy("hour_start").agg(
        F.count_distinct("id").alias("video_count")
    )
    return (
        generate_time_spine(observations, "snapshot_ts", HOUR, "hour_start")
        .join(poll_counts.join(video_counts, "hour_start"), "hour_start", "left")
        .select(
            "hour_start", "record_count", "poll_count", "video_count", "late_poll_count"
        )
        .fillna(0)
    )


def count_duplicates_within_polls(cleaned_df: DataFrame) -> DataFrame:
    """Count duplicate records of a video within the same poll, per day.

    Duplicates occur, for example, when several search terms match a video, and they inflate the speed layer's
    sums. ``conflict_count`` is the number of (poll, video) pairs with conflicting view counts.
    """
    return (
        drop_null_rows(cleaned_df, "video_id", "snapshot_ts")
        .groupBy(utc_day("snapshot_ts").alias("day"), "poll_id", "video_id")
        .agg(
            F.count("*").alias("records"),
            (F.min("view_count") < F.max("view_count")).alias("disagree"),
        )
        .groupBy("day")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum(F.col("records") - 1).alias("repeat_count"),
            F.count_if("disagree").alias("conflict_count"),
        )
    )


def build_channel_inventory(silver: DataFrame) -> DataFrame:
    """Return the row count, video count, and first and last run for each channel in silver."""
    return silver.groupBy("channel_title").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("video_id").alias("video_count"),
        F.min("ingestion_timestamp").alias("first_run"),
        F.max("ingestion_timestamp").alias("last_run"),
    )


def count_run_changes(silver: DataFrame) -> DataFrame:
    """Count the videos added, removed, changed and unchanged in each silver run relative to the previous run."""
    run_col = "ingestion_timestamp"
    value_cols = [*COUNTER_COLUMNS, *NAME_COLUMNS]
    run_videos = get_max_row_per_group(
        drop_null_rows(silver, "video_id").select(run_col, "video_id", *value_cols),
        [run_col, "video_id"],
        value_cols,
    )
    return compute_period_churn(run_videos, [], run_col, "video_id", value_cols).select(
        run_col,
        F.col("previous_period").alias("previous_run"),
        F.col("entered").alias("added_count"),
        F.col("left").alias("removed_count"),
        F.col("changed").alias("changed_count"),
        (F.col("stayed") - F.col("changed")).alias("unchanged_count"),
    )


def count_constraint_violations(silver: DataFrame) -> DataFrame:
    """Count the silver rows that would violate each of gold's key and length constraints, per run and video."""
    has_id = F.col("video_id").isNotNull()
    return (
        silver.groupBy("ingestion_timestamp", "video_id")
        .agg(
            F.count_if(~has_id).alias("null_key"),
            F.when(F.count_if(has_id) > 1, F.count("*")).alias("duplicate_key"),
            F.count_if(exceeds_max_length("video_id")).alias("id_too_long"),
            F.count_if(exceeds_max_length("channel_title")).alias("channel_too_long"),
        )
        .unpivot(["ingestion_timestamp", "video_id"], None, "violation", "row_count")
        .filter(F.col("row_count") > 0)
    )

"""Parse and clean raw records into flat, typed rows. Shared by the batch and speed layers."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide.functions.clock import poll_time
from viewtide.functions.parsing import (
    counter_or_zero,
    known_counter,
    parse_counter,
    parse_published,
)
from viewtide.functions.payloads import parse_record, parse_records
from viewtide.schemas import COUNTER_COLUMNS, NAME_COLUMNS, RAW_RECORD_SCHEMA

# Maps flat column names to their source paths in the raw record.
RAW_FIELDS = {
    "video_id": "id",
    "title": "snippet.title",
    "channel_title": "snippet.channelTitle",
    "category_id": "snippet.categoryId",
    "published_text": "snippet.publishedAt",
    "view_text": "statistics.viewCount",
    "like_text": "statistics.likeCount",
    "comment_text": "statistics.commentCount",
}
COUNTER_TEXT_COLUMNS = ("view_text", "like_text", "comment_text")

SNAPSHOT_SUFFIX = ".json"

# Metadata columns that identify the source of a raw record.
_LINEAGE_COLUMNS = ("poll_id", "snapshot_ts", "landed_at", "file_name")


# Building a large expression takes hundreds of JVM calls, so static expressions are cached.
@cache
def _explode_file_records(schema: StructType) -> Column:
    return F.inline(parse_records(F.col("content"), schema))


@cache
def _parse_message_fields() -> Column:
    # A generator stops filters from being pushed below the parse, so each message is parsed once.
    return F.inline(F.array(parse_record(F.col("value"))))


@cache
def _cast_fields(fill_counters: bool) -> tuple[Column, ...]:
    counter_parser = counter_or_zero if fill_counters else known_counter
    raw_cols = {name: F.col(path) for name, path in RAW_FIELDS.items()}
    return (
        *(
            raw_cols[name].alias(name)
            for name in ("video_id", *NAME_COLUMNS, "category_id")
        ),
        *(
            counter_parser(raw_cols[source]).alias(name)
            for name, source in zip(COUNTER_COLUMNS, COUNTER_TEXT_COLUMNS)
        ),
        parse_published(raw_cols["published_text"]).alias("published_at"),
    )


def _get_passthrough_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name not in RAW_RECORD_SCHEMA.names]


def record_to_json(records: DataFrame) -> Column:
    """Serialize each raw record to JSON, including fields outside the schema but excluding lineage columns."""
    return F.to_json(
        F.struct(
            *(f"`{name}`" for name in records.columns if name not in _LINEAGE_COLUMNS)
        )
    )


def parse_snapshot_files(
    files: DataFrame, schema: StructType = RAW_RECORD_SCHEMA
) -> DataFrame:
    """Explode each completed snapshot file into one raw record per array element, with its file name and poll time."""
    completed_files = files.filter(F.col("file_name").endswith(SNAPSHOT_SUFFIX))
    # Parse the file name before exploding; in the same select it would be parsed again for every record.
    timestamped_files = completed_files.withColumn(
        "snapshot_ts", poll_time("file_name")
    )
    return timestamped_files.select(
        "file_name", "snapshot_ts", _explode_file_records(schema)
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed raw record columns to each message. They are null if the message is not a JSON object."""
    return messages.select("*", _parse_message_fields())


def flatten_records(
    records: DataFrame, extra: Mapping[str, str] | None = None
) -> DataFrame:
    """Flatten the nested raw record into string columns. ``extra`` maps additional column names to paths."""
    fields = {**RAW_FIELDS, **(extra or {})}
    return records.select(
        *_get_passthrough_columns(records),
        *(F.col(path).alias(name) for name, path in fields.items()),
    )


def clean_records(records: DataFrame, fill_counters: bool = True) -> DataFrame:
    """Flatten and cast raw records, keeping all rows and passing other columns through.

    Missing or unparseable counters default to 0. With ``fill_counters=False``, missing, unparseable and
    negative counters are null.
    """
    return records.select(
        *_get_passthrough_columns(records), *_cast_fields(fill_counters)
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Empty strings are kept."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def get_valid_messages(messages: DataFrame) -> DataFrame:
    """Parse and clean messages for the speed layer, keeping only JSON objects with an id."""
    return drop_null_rows(clean_records(parse_messages(messages)), "video_id")


def filter_valid_view_counts(records: DataFrame) -> DataFrame:
    """Return cleaned records with an id and a non-negative view count, for computing view gains and drops."""
    has_valid_views = parse_counter(F.col(RAW_FIELDS["view_text"])) >= 0
    return clean_records(
        drop_null_rows(records, "id").filter(has_valid_views), fill_counters=False
    )

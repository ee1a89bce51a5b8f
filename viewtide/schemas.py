"""Schemas of the raw record, the input tables and the silver and serving layers."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
TIME = TimestampType()
DATE = DateType()
BYTES = BinaryType()


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


COUNTER_COLUMNS = ("view_count", "like_count", "comment_count")
TOTAL_COLUMNS = ("total_views", "total_likes", "total_comments")
NAME_COLUMNS = ("title", "channel_title")
WINDOW_COLUMNS = ("window_start", "window_end")

# One video record as returned by the video service. Counters are lifetime totals, sent as strings.
RAW_RECORD_SCHEMA = columns(
    id=TEXT,
    snippet=columns(title=TEXT, channelTitle=TEXT, publishedAt=TEXT, categoryId=TEXT),
    statistics=columns(viewCount=TEXT, likeCount=TEXT, commentCount=TEXT),
)

# The raw record plus the video's duration, which is present in files and messages but not in silver or gold.
RECORD_WITH_DURATION_SCHEMA = columns(
    RAW_RECORD_SCHEMA, contentDetails=columns(duration=TEXT)
)

OBSERVATION_SCHEMA = columns(
    columns(poll_id=LONG, snapshot_ts=TIME, landed_at=TIME), RAW_RECORD_SCHEMA
)
LANDING_FILE_SCHEMA = columns(file_name=TEXT, landed_at=TIME, content=TEXT)
MESSAGE_SCHEMA = columns(msg_offset=LONG, arrived_at=TIME, event_time=TIME, value=BYTES)
SEARCH_TERM_SCHEMA = columns(term_pos=LONG, term=TEXT)
SEARCH_HIT_SCHEMA = columns(
    search_id=LONG,
    searched_at=TIME,
    term_pos=LONG,
    hit_rank=IntegerType(),
    id=columns(kind=TEXT, videoId=TEXT),
)

SILVER_SCHEMA = columns(
    video_id=TEXT,
    title=TEXT,
    view_count=LONG,
    like_count=LONG,
    comment_count=LONG,
    published_at=TIME,
    ingestion_timestamp=TIME,
    channel_title=TEXT,
)
GOLD_SCHEMA = columns(
    video_id=TEXT,
    title=TEXT,
    channel_title=TEXT,
    total_views=LONG,
    total_likes=LONG,
    total_comments=LONG,
    updated_at=TIME,
)
SPEED_SCHEMA = columns(columns(window_start=TIME, window_end=TIME), GOLD_SCHEMA)

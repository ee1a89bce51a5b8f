"""Ingestion plans: snapshot files, the raw archive and the message topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from viewtide.functions.clock import DAY, HOUR, floor_timestamp, poll_time
from viewtide.functions.payloads import parse_record, split_records
from viewtide.jobs.ingest import poll_catalog, land_responses
from viewtide.lake import Lake
from viewtide.operators.cleaning import flatten_records
from viewtide.operators.search import HITS_PER_TERM
from viewtide.plans import sql
from viewtide.plans.inputs import (
    RECORD_TEXT_COLUMNS,
    RUN_TIME,
    create_folder_table,
    unpacked_landing,
)
from viewtide.schemas import RECORD_WITH_DURATION_SCHEMA, TEXT, columns
from viewtide.sources.dataset import read_for_parsing, read_table
from viewtide.sources.landing import LandingFolder
from viewtide.sources.topics import FolderTopic, records_to_messages
from viewtide.streaming.routing import ARCHIVE, start_archiving, start_routing
from viewtide.streaming.runner import StreamRun
from viewtide.workspace import create_scratch_folder


def harvest_snapshot(
    spark: SparkSession,
    data_dir: str,
    polled_at: datetime = RUN_TIME,
    hits_per_term: int = HITS_PER_TERM,
) -> DataFrame:
    """Run one poll, write each search term's most viewed matches to landing files, and return the hits."""
    catalog = read_table(spark, data_dir, "video_catalog")
    terms = read_table(spark, data_dir, "search_terms")
    hits = poll_catalog(
        catalog,
        terms,
        LandingFolder(create_scratch_folder(spark)),
        polled_at,
        hits_per_term,
    )
    return flatten_records(hits).select(
        "term_pos", "hit_rank", "video_id", *RECORD_TEXT_COLUMNS
    )


HARVEST_SNAPSHOT_SQL = f"""
WITH {sql.CATALOG_CTE}
SELECT term_pos, row_number() OVER (PARTITION BY term_pos ORDER BY view_count DESC, video_id)::INTEGER AS hit_rank,
       video_id, {sql.RECORD_TEXTS}
FROM search_terms JOIN videos ON contains(lower(title), lower(term))
QUALIFY hit_rank <= 5
"""


def write_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write timestamped observations as one snapshot of size-limited files per day, then read them back."""
    landing = LandingFolder(create_scratch_folder(spark))
    observations = read_table(spark, data_dir, "observations")
    landing.land_snapshots(
        observations.withColumn("snapshot_ts", floor_timestamp("snapshot_ts", DAY))
    )
    epoch = F.unix_seconds("snapshot_ts").alias("snapshot_epoch")
    return flatten_records(landing.records(spark)).select(
        epoch, "video_id", *RECORD_TEXT_COLUMNS
    )


WRITE_SNAPSHOT_FILES_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT epoch(day)::BIGINT AS snapshot_epoch, video_id, {sql.RECORD_TEXTS} FROM polls WHERE snapshot_ts IS NOT NULL
"""


def land_whole_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete JSON records to hourly snapshots and read them back, including fields dropped downstream."""
    landing = LandingFolder(create_scratch_folder(spark))
    messages = read_for_parsing(spark, data_dir, "messages")
    land_responses(
        messages.select(
            floor_timestamp("arrived_at", HOUR).alias("snapshot_ts"), "value"
        ),
        landing,
    )
    epoch = F.unix_seconds(poll_time("file_name")).alias("snapshot_epoch")
    records = landing.read(spark).select(
        epoch, F.explode(split_records(F.col("content"))).alias("record")
    )
    record_schema = columns(
        id=TEXT,
        snippet=columns(description=TEXT),
        contentDetails=columns(duration=TEXT),
        statistics=columns(viewCount=TEXT),
    )
    tags = F.from_json("record", "snippet struct<tags: array<string>>")["snippet"][
        "tags"
    ]
    return records.select(
        "*", F.inline(F.array(parse_record(F.col("record"), record_schema)))
    ).select(
        "snapshot_epoch",
        F.col("id").alias("video_id"),
        "snippet.description",
        "contentDetails.duration",
        F.col("statistics.viewCount").alias("view_text"),
        F.array_size(tags).alias("tag_count"),
        F.array_join(
            F.sort_array(F.array_distinct(F.json_object_keys("record"))), ","
        ).alias("field_names"),
        "record",
    )


# JSON whitespace is unspecified, so this query omits the ``record`` column.
LANDED_FIELDS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT epoch(date_trunc('hour', arrived_at))::BIGINT AS snapshot_epoch, video_id,
       record ->> '$.snippet.description' AS description, record ->> '$.contentDetails.duration' AS duration, view_text,
       CASE WHEN json_type(record, '$.snippet.tags') = 'ARRAY'
            THEN json_array_length(record, '$.snippet.tags')::INTEGER END AS tag_count,
       coalesce(array_to_string(list_sort(list_distinct(json_keys(record))), ','), '') AS field_names
FROM parsed WHERE json_type(record) = 'OBJECT'
"""


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from valid landing files as raw text fields, with file name and poll time."""
    landing = LandingFolder(create_scratch_folder(spark))
    landing.land(read_table(spark, data_dir, "landing_files"))
    return flatten_records(landing.records(spark))


READ_SNAPSHOT_FILES_SQL = f"""
WITH {sql.FILES_CTE}
SELECT file_name, snapshot_ts, video_id, title, channel_title, category_id, published_text, view_text,
       like_text, comment_text
FROM records
"""


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw landing files and return each file's poll time, size and checksum."""
    archive = create_folder_table(spark, ARCHIVE)
    run = StreamRun(create_scratch_folder(spark), until_drained=True)
    with unpacked_landing(spark, data_dir) as landing:
        start_archiving(spark, landing, run, archive)
    return archive.read(spark).select(
        "file_name",
        poll_time("file_name").alias("snapshot_ts"),
        F.octet_length("content").cast("long").alias("byte_count"),
        F.sha2("content", 256).alias("sha256"),
    )


ARCHIVE_RAW_FILES_SQL = f"""
WITH {sql.FILES_CTE}
SELECT file_name, snapshot_ts, strlen(content) AS byte_count, sha256(content) AS sha256
FROM files WHERE is_finished AND content <> ''
"""


def _parse_published_messages(messages: DataFrame) -> DataFrame:
    """Cast ``value`` to a string and extract the raw record fields and video duration from it."""
    record = F.from_json("value", RECORD_WITH_DURATION_SCHEMA)
    parsed = messages.withColumn("value", F.col("value").cast("string")).select(
        "*", F.inline(F.array(record))
    )
    return flatten_records(parsed, extra={"duration": "contentDetails.duration"})


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landing files to the topic and return one message per record, with its source and selected fields."""
    lake = Lake.under(create_scratch_folder(spark))
    run = StreamRun(lake.checkpoint("routing"), until_drained=True)
    with unpacked_landing(spark, data_dir) as landing:
        start_routing(spark, landing, run, lake.archive, lake.topic, lake.unsplit)
    parsed = _parse_published_messages(
        lake.topic.read(spark, file_name=TEXT, record_pos=IntegerType())
    )
    return parsed.select(
        "file_name", "record_pos", "video_id", "title", "view_text", "duration", "value"
    )


# JSON whitespace and key order are unspecified, so this query omits the ``value`` column.
ROUTED_FIELDS_SQL = f"""
WITH {sql.FILES_CTE}
SELECT file_name, record_pos, video_id, title, view_text, record ->> '$.contentDetails.duration' AS duration
FROM records
"""


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each observation as a JSON message, then read the topic back and parse the fields."""
    topic = FolderTopic(create_scratch_folder(spark))
    topic.publish(records_to_messages(read_table(spark, data_dir, "observations")))
    return _parse_published_messages(topic.read(spark)).select(
        "msg_key", "event_time", *RECORD_TEXT_COLUMNS, "value"
    )


# As above, this query omits the ``value`` column.
PUBLISHED_FIELDS_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT video_id AS msg_key, snapshot_ts AS event_time, {sql.RECORD_TEXTS} FROM polls
"""

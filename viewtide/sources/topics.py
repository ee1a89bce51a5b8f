"""Message topics backed by Kafka, or by a folder when no broker is available.

Producers supply ``msg_key``, ``event_time`` and ``value``. Consumers receive ``msg_offset``, ``arrived_at``,
``event_time``, ``value`` and ``msg_part`` (the Kafka partition, or a folder topic's batch number). Together,
``msg_part`` and ``msg_offset`` identify a message and give the publish order of each video's messages.
"""

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from viewtide.operators.cleaning import record_to_json
from viewtide.schemas import LONG, MESSAGE_SCHEMA, TEXT, columns
from viewtide.sources.dataset import stream_parquet
from viewtide.sources.filesystem import FileSystem, make_staging_path
from viewtide.sources.tables import LoadId

_EVENT_TIME_HEADER = "event_time_micros"
_DELIVERED_MESSAGE_SCHEMA = columns(MESSAGE_SCHEMA, msg_part=LONG)


class Topic(Protocol):
    """A message topic."""

    def stream(self, spark: SparkSession, any_order: bool = False) -> DataFrame:
        """Read the messages as a stream. Set ``any_order`` if the job's result does not depend on message order."""

    def publish(self, messages_df: DataFrame, load_id: LoadId | None = None) -> None:
        """Publish messages. Topics that support idempotent writes use ``load_id`` to skip duplicate batches."""


def records_to_messages(records_df: DataFrame) -> DataFrame:
    """Serialize each raw record as a UTF-8 JSON message, keyed by video ID, with the poll time as its event time."""
    return records_df.select(
        F.col("id").alias("msg_key"),
        F.col("snapshot_ts").alias("event_time"),
        record_to_json(records_df).cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` Spark package.

    Publishing has at-least-once semantics. ``options`` are passed to the connector, for example
    ``maxOffsetsPerTrigger``, or ``minPartitions`` to split a hot key's partition across several tasks.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession, any_order: bool = False) -> DataFrame:
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages_df: DataFrame, load_id: LoadId | None = None) -> None:
        to_kafka_rows(messages_df).write.format("kafka").options(
            **self.write_options()
        ).save()


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows. The sink cannot set record timestamps, so event time goes in a header."""
    encoded_time = F.unix_micros("event_time").cast("string").cast("binary")
    header = F.struct(
        F.lit(_EVENT_TIME_HEADER).alias("key"), encoded_time.alias("value")
    )
    return messages_df.select(
        F.col("msg_key").alias("key"), "value", F.array(header).alias("headers")
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. Event time falls back to the record timestamp if the header is missing."""
    header = F.get(
        F.filter("headers", lambda entry: entry["key"] == _EVENT_TIME_HEADER), 0
    )
    poll_time = F.timestamp_micros(header["value"].cast("string").try_cast("long"))
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.current_timestamp().alias("arrived_at"),
        F.coalesce(poll_time, "timestamp").alias("event_time"),
        "value",
        F.col("partition").cast("long").alias("msg_part"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Requires a file system with atomic folder renames.

    Each batch is published atomically and exactly once, including any extra columns. Its number is the
    producer's timestamp in microseconds. ``arrived_at`` defaults to the publish time if the column is missing.
    A stream tracks file names for only the last week, so batches must not be copied in with older modification times.

    ``batch_bytes`` limits the micro-batch size for jobs that read with ``any_order``. The limit can split a published
    batch at any point, so it does not apply to order-sensitive jobs.
    """

    path: str
    batch_bytes: int | None = None

    def stream(self, spark: SparkSession, any_order: bool = False) -> DataFrame:
        df = stream_parquet(
            spark,
            self.path,
            _DELIVERED_MESSAGE_SCHEMA,
            self.batch_bytes if any_order else None,
        )
        return df.fillna({"msg_part": 0})

    def read(self, spark: SparkSession, **extra_columns: DataType) -> DataFrame:
        """Read all published messages, including ``msg_key`` and any extra columns given by name and type."""
        FileSystem(spark, self.path).make_folder(self.path)
        schema = columns(_DELIVERED_MESSAGE_SCHEMA, msg_key=TEXT, **extra_columns)
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def publish(self, messages_df: DataFrame, load_id: LoadId | None = None) -> None:
        load_id = load_id or LoadId(uuid.uuid4().hex)
        fs = FileSystem(messages_df.sparkSession, self.path)
        batch_path = f"{self.path}/{load_id.writer}-{load_id.number}"
        if fs.exists(batch_path):
            return
        if "arrived_at" not in messages_df.columns:
            messages_df = messages_df.withColumn("arrived_at", F.current_timestamp())
        staging_path = make_staging_path(self.path)
        offset_columns = {
            "msg_part": F.lit(time.time_ns() // 1000),
            "msg_offset": F.monotonically_increasing_id(),
        }
        messages_df.withColumns(offset_columns).write.parquet(staging_path)
        fs.publish(staging_path, batch_path)

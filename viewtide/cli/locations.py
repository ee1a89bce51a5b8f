"""Resolve CLI locations to tables, topics and buckets. Credentials are read from environment variables."""

import os
from argparse import Namespace
from dataclasses import replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from viewtide.lake import Lake
from viewtide.sources.database import Database
from viewtide.sources.database_table import DatabaseTable
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.object_store import Bucket
from viewtide.sources.silver import SilverTable
from viewtide.sources.tables import (
    GOLD,
    SPEED,
    UNTAGGED_SPEED,
    TableSpec,
    Table,
    bucket_by_video,
)
from viewtide.sources.topics import FolderTopic, KafkaTopic, Topic


def open_database(url: str) -> Database:
    """Return the database for a JDBC URL."""
    credentials = {
        "user": os.environ.get("VIEWTIDE_DB_USER"),
        "password": os.environ.get("VIEWTIDE_DB_PASSWORD"),
    }
    return Database(url, {key: value for key, value in credentials.items() if value})


def open_table(location: str, spec: TableSpec) -> Table:
    """Return the table for a folder path or ``<jdbc url>#<table>``."""
    if not location.startswith("jdbc:"):
        return FolderTable(location, spec)
    url, separator, table_name = location.rpartition("#")
    if not separator:
        raise ValueError("A database table is given as <jdbc url>#<table>.")
    return DatabaseTable(open_database(url), table_name, spec)


def open_topic(location: str, starting_offsets: str = "latest") -> Topic:
    """Return the topic for a folder path or ``kafka://<servers>/<topic>?<option>=<value>&...``."""
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    parsed_url = urlsplit(location)
    if not (topic_name := parsed_url.path.strip("/")):
        raise ValueError("A Kafka topic is given as kafka://<servers>/<topic>.")
    return KafkaTopic(
        parsed_url.netloc,
        topic_name,
        starting_offsets,
        dict(parse_qsl(parsed_url.query)),
    )


def open_lake(args: Namespace) -> Lake:
    """Return the lake rooted at ``--lake``, applying any table and topic overrides from the CLI options."""
    return replace(
        Lake.under(args.lake),
        silver=SilverTable(
            args.silver or f"{args.lake}/silver", args.hash_digits, args.rows_per_file
        ),
        gold=open_table(
            args.gold or f"{args.lake}/gold", bucket_by_video(GOLD, args.gold_buckets)
        ),
        speed=open_table(
            args.speed or f"{args.lake}/speed",
            UNTAGGED_SPEED if args.no_batch_id else SPEED,
        ),
        topic=open_topic(args.topic or f"{args.lake}/topic", args.starting_offsets),
        live_database=args.live_database and open_database(args.live_database),
    )


def connect_buckets(spark: SparkSession, args: Namespace) -> None:
    """Configure the Spark session to access each ``--bucket``."""
    credentials = os.environ.get("AWS_ACCESS_KEY_ID"), os.environ.get(
        "AWS_SECRET_ACCESS_KEY"
    )
    for name in args.bucket:
        Bucket(
            name, args.endpoint, *credentials, path_style=not args.virtual_hosts
        ).connect(spark)

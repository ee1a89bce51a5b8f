"""Table interfaces used by the jobs, and the specs of the serving tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from viewtide.functions.clock import (
    MINUTE,
    as_utc,
    floor_timestamp,
    timestamp_or_now,
    utc_day,
)
from viewtide.operators.layers import MAX_LENGTHS
from viewtide.schemas import GOLD_SCHEMA, LONG, SPEED_SCHEMA, TEXT, TIME, columns

VIDEO_BUCKETS = 16
_LIVE_PARTITION_DURATION = 10 * MINUTE


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table stored in a folder or in a database.

    Attributes:
        schema: The stored columns. Writers ignore any others.
        key: The columns that identify a row in ``merge``.
        precedence: Non-null columns that resolve key conflicts. The row with the greater values is kept.
        hashed_key: In a database, use a hash of the key as the primary key, so that key columns can be null.
        max_lengths: Maximum lengths of text columns in a database.
        partition: Returns the partition expression, whose value determines a row's subfolder.
        partition_name: The name of the partition column, as seen by other readers.
        sort: The sort order within a folder table's files, which enables row group skipping.
        clustered: Range-partition each write by the sort order, which enables file skipping.
        file_options: Parquet writer options, such as the compression codec.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    hashed_key: bool = False
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition: Callable[[], Column] | None = None
    partition_name: str = "part"
    sort: tuple[str, ...] = ()
    clustered: bool = False
    file_options: Mapping[str, str | int] = field(default_factory=dict)


class LoadId(NamedTuple):
    """An idempotency key for a write, which lets a table skip a load that it has already committed."""

    writer: str
    number: int = 0


PartitionFilter = Callable[[str], bool]


class KeyedTable(Protocol):
    """A table with one row per key."""

    layout: TableSpec

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``, one per key. On a key conflict, keep the row with the higher precedence."""


class Table(KeyedTable, Protocol):
    """A table whose writes are all atomic."""

    def read(
        self, spark: SparkSession, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet.

        Folder tables prune partitions whose string value fails ``partition_filter``. This is only an optimization:
        the caller must still filter the rows.
        """

    def last_load(self, spark: SparkSession, writer: str) -> int:
        """Return the number of the last load committed by ``writer``, or -1 if there is none."""

    def version(self, spark: SparkSession) -> int:
        """Return a version number that changes whenever the data does, without scanning the table."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""

    def append(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``rows``, unless the same writer has already committed this load or a later one."""

    def replace_matching(self, rows: DataFrame, column: str) -> None:
        """Delete all existing rows that match ``rows`` on ``column``, and insert ``rows``."""

    def delete_matching(self, values_df: DataFrame, column: str) -> None:
        """Delete all existing rows that match ``values_df`` on ``column``."""


def day_partition_filter(
    since: datetime | None, until: datetime | None = None
) -> PartitionFilter:
    """Build a filter for the UTC day partitions that overlap a time range. Either bound may be None."""
    start_date = as_utc(since).date().isoformat() if since else "0"
    end_date = as_utc(until).date().isoformat() if until else "9999-12-31"
    return lambda day: start_date <= day <= end_date


def read_since(
    spark: SparkSession, table: Table, time_column: str, since: datetime | None
) -> DataFrame:
    """Read rows at or after ``since`` (all if None) from a table partitioned by the UTC day of ``time_column``."""
    if since is None:
        return table.read(spark)
    return table.read(spark, day_partition_filter(since)).filter(
        F.col(time_column) >= timestamp_or_now(since)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(*(f"NULL AS `{name}`" for name in schema.names))
        .to(schema)
        .limit(0)
    )


def live_window_spec(
    keys: Sequence[str], precedence_column: str, **column_types: DataType
) -> TableSpec:
    """Build the spec of a streaming sink table with one row per ``window_start`` and ``keys``.

    ``precedence_column`` must never decrease between revisions of a row. Folder tables are partitioned into
    ten-minute periods, in epoch seconds, so that a merge rewrites only recent windows.
    """
    return TableSpec(
        columns(window_start=TIME, **column_types),
        key=("window_start", *keys),
        precedence=(precedence_column,),
        hashed_key=True,
        partition=lambda: F.unix_seconds(
            floor_timestamp("window_start", _LIVE_PARTITION_DURATION)
        ),
        partition_name="period",
        sort=("window_start",),
    )


def read_windows_since(
    spark: SparkSession, table: Table, since_epoch: int
) -> DataFrame:
    """Read the windows of a ``live_window_spec`` table that start at or after ``since_epoch``, in epoch seconds."""
    recent_df = table.read(
        spark,
        lambda period: int(period) + _LIVE_PARTITION_DURATION.total_seconds()
        > since_epoch,
    )
    return recent_df.filter(
        F.col("window_start") >= F.timestamp_seconds(F.lit(since_epoch))
    )


def bucket_by_video(spec: TableSpec, num_buckets: int = VIDEO_BUCKETS) -> TableSpec:
    """Return ``spec`` keyed and hash-partitioned by ``video_id``, so that a merge rewrites only affected buckets.

    The partition name includes the bucket count, so a job with a different count fails instead of duplicating keys.
    """
    return replace(
        spec,
        key=("video_id",),
        partition=lambda: F.pmod(F.xxhash64("video_id"), F.lit(num_buckets)),
        partition_name=f"bucket_of_{num_buckets}",
        sort=("video_id",),
    )


GOLD = bucket_by_video(
    TableSpec(GOLD_SCHEMA, precedence=("updated_at",), max_lengths=MAX_LENGTHS)
)
GOLD_REJECTS = TableSpec(columns(GOLD_SCHEMA, violation=TEXT))

SPEED = TableSpec(
    columns(SPEED_SCHEMA, batch_id=LONG),
    max_lengths=MAX_LENGTHS,
    partition=lambda: utc_day("window_start"),
    partition_name="day",
)
# For an existing speed table that has no batch_id column.
UNTAGGED_SPEED = replace(SPEED, schema=SPEED_SCHEMA)
SPEED_REJECTS = TableSpec(columns(SPEED.schema, violation=TEXT))

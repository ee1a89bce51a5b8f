"""Landing zone access for snapshot files, each containing one JSON array of raw records.

Files are represented as rows of ``file_name``, ``landed_at`` and ``content``.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.cleaning import (
    SNAPSHOT_SUFFIX,
    parse_snapshot_files,
    record_to_json,
    drop_null_rows,
)
from viewtide.schemas import BYTES, LANDING_FILE_SCHEMA, LONG, TEXT, TIME, columns
from viewtide.session import get_parallelism, whole_file_read_settings
from viewtide.sources.filesystem import FileSystem, escape_glob
from viewtide.sources.named_files import (
    BatchSerializer,
    is_visible_to_arrow,
    get_file_sizes,
    read_named_files,
    write_named_files,
)
from viewtide.sources.tables import create_empty_df
from viewtide.workspace import cached

MAX_FILE_BYTES = 8 * 1024 * 1024

_TASK_BYTES = 128 * 1024 * 1024

# Bits left unused in a 64-bit integer by the epoch seconds of any timestamp.
_CHECKSUM_BITS = 19

_BINARY_FILE_SCHEMA = columns(
    path=TEXT, modificationTime=TIME, length=LONG, content=BYTES
)
_SNAPSHOT_READ_OPTIONS = {
    "pathGlobFilter": f"*{SNAPSHOT_SUFFIX}",
    "recursiveFileLookup": "true",
}

# Spark skips or cannot open files with certain names, so names outside this pattern are URL-encoded and prefixed.
_SAFE_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9_.-]*\z"
_ENCODED_PREFIX = "encoded~"


class ResolvedListing(NamedTuple):
    """A listing filtered to files that still exist, together with those files (None if none remain).

    Call ``close`` after their last use to unpersist any listing cached on the executors.
    """

    listed: DataFrame
    files: DataFrame | None
    close: Callable[[], object] = lambda: None


class LandingZone(Protocol):
    """A source of incoming snapshots: the files under ``path`` whose names end in ``suffix``."""

    path: str
    suffix: ClassVar[str]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all complete, non-empty files currently in the landing zone."""

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the complete, non-empty files at ``paths``."""

    def read_listed(self, listing_df: DataFrame) -> ResolvedListing:
        """Like ``read_files``, for the ``path`` column of a bounded listing. Skips files that no longer exist."""


@dataclass(frozen=True)
class LandingFolder:
    """Snapshot files in a folder and its subfolders. A file's modification time is used as its landing time.

    For reading, ``path`` can also be a glob pattern.
    """

    path: str
    suffix: ClassVar[str] = SNAPSHOT_SUFFIX

    def read(self, spark: SparkSession) -> DataFrame:
        if not FileSystem(spark, self.path).has_match(self.path):
            return _to_landing_file_schema(create_empty_df(spark, _BINARY_FILE_SCHEMA))
        return self.read_files(spark, [self.path])

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return _to_landing_file_schema(
            spark.read.load(list(paths), "binaryFile", **_SNAPSHOT_READ_OPTIONS)
        )

    def read_listed(self, listing_df: DataFrame) -> ResolvedListing:
        """Read the listed files. If Arrow can access them, tasks open them without collecting the paths to the driver.

        The listing is repartitioned once and cached, unless files are missing or need a different partition count.
        """
        spark = listing_df.sparkSession
        sample = listing_df.first()
        if sample is None or not is_visible_to_arrow(spark, sample.path):
            return _read_listed_files(self, listing_df)
        missing_agg = F.collect_list(F.when(F.col("length").isNull(), F.col("path")))
        with ExitStack() as stack:
            cached_df = stack.enter_context(
                cached(listing_df.repartition(get_parallelism(spark)))
            )
            file_count, total_bytes, missing_paths = (
                get_file_sizes(cached_df, self.path)
                .agg(F.count("length"), F.sum("length"), missing_agg)
                .first()
            )
            if not file_count:
                return ResolvedListing(_exclude_paths(listing_df, missing_paths), None)
            num_partitions = min(
                file_count, max(get_parallelism(spark), total_bytes // _TASK_BYTES + 1)
            )
            if num_partitions == get_parallelism(spark) and not missing_paths:
                return ResolvedListing(
                    cached_df, self._opened(cached_df), stack.pop_all().close
                )
        listing_df = _exclude_paths(listing_df, missing_paths)
        return ResolvedListing(
            listing_df, self._opened(listing_df.repartition(num_partitions))
        )

    def _opened(self, listing_df: DataFrame) -> DataFrame:
        return _to_landing_file_schema(
            read_named_files(listing_df, self.path).filter(
                F.octet_length("content") > 0
            )
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Parse the files as multi-line JSON using the raw record schema, adding file name and poll time."""
        return parse_snapshot_files(self.read(spark))

    def inferred_records(self, spark: SparkSession) -> DataFrame:
        """Read the records with an inferred schema, for exploration. This scans the folder twice."""
        return spark.read.json(self.path, multiLine=True, **_SNAPSHOT_READ_OPTIONS)

    def land(self, files_df: DataFrame) -> int:
        """Write each row's ``content`` under its ``file_name``, and return the number of files."""
        encoded_df = files_df.select(
            _encode_file_name(F.col("file_name")).alias("name"),
            F.col("content").cast("binary"),
        )
        with whole_file_read_settings(files_df.sparkSession):
            return write_named_files(
                encoded_df, self.path, lambda batch: zip(*batch.to_pydict().values())
            )

    def land_snapshots(
        self, records: DataFrame, max_file_bytes: int = MAX_FILE_BYTES
    ) -> int:
        """Serialize raw records to JSON and write them with ``land_texts``, including fields that no job reads yet."""
        return self.land_texts(
            records.select("snapshot_ts", record_to_json(records).alias("record")),
            max_file_bytes,
        )

    def land_texts(
        self, records: DataFrame, max_file_bytes: int = MAX_FILE_BYTES
    ) -> int:
        """Write each JSON ``record`` unchanged to the snapshot for its ``snapshot_ts``; return the number of files.

        Each file is one JSON array, named ``<day>/videos_<number>_<poll time in epoch seconds>.json``. A file exceeds
        ``max_file_bytes`` only if it holds a single oversized record. Each task writes its own partition, so there
        is no shuffle. Records without a poll time are dropped, and empty input produces no files.
        """
        json_df = drop_null_rows(records, "snapshot_ts").select(
            F.unix_seconds("snapshot_ts").alias("epoch"),
            F.col("record").cast("binary").alias("text"),
        )
        # Sort deterministically so that a retried task produces identical files. Spark sorts much faster when
        # the first sort key is nearly unique, so pack a checksum into the low bits below the epoch.
        sort_key = (
            F.shiftleft("epoch", _CHECKSUM_BITS) + F.crc32("text") % 2**_CHECKSUM_BITS
        )
        sorted_df = json_df.sortWithinPartitions(sort_key, "text").withColumn(
            "position", F.monotonically_increasing_id()
        )
        return write_named_files(
            sorted_df, self.path, _make_json_array_serializer(max_file_bytes)
        )


@dataclass(frozen=True)
class ParquetLandingZone:
    """Snapshot files stored as rows of a Parquet table, along with each file's landing time."""

    path: str
    suffix: ClassVar[str] = ".parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_files(spark, [self.path])

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return _filter_completed_files(
            spark.read.schema(LANDING_FILE_SCHEMA).parquet(
                *paths, recursiveFileLookup=True
            )
        )

    def read_listed(self, listing_df: DataFrame) -> ResolvedListing:
        return _read_listed_files(self, listing_df)


def _read_listed_files(landing: LandingZone, listing_df: DataFrame) -> ResolvedListing:
    """Collect the listed paths to the driver and read them with Spark's built-in reader."""
    spark = listing_df.sparkSession
    paths = [row.path for row in listing_df.select("path").collect()]

    def read_paths(file_paths: Sequence[str]) -> DataFrame | None:
        return (
            landing.read_files(spark, [escape_glob(path) for path in file_paths])
            if file_paths
            else None
        )

    try:
        return ResolvedListing(listing_df, read_paths(paths))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    existing_paths = list(filter(FileSystem(spark, landing.path).exists, paths))
    return ResolvedListing(
        _exclude_paths(listing_df, sorted({*paths} - {*existing_paths})),
        read_paths(existing_paths),
    )


def _exclude_paths(listing_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return listing_df
    return listing_df.join(
        listing_df.sparkSession.createDataFrame(pa.table({"path": paths})),
        "path",
        "left_anti",
    )


def _make_json_array_serializer(max_file_bytes: int) -> BatchSerializer:
    """Return a serializer that splits a batch of JSON ``text``, sorted by ``epoch``, into JSON array files.

    The Python loop runs once per file rather than once per record.
    """

    def serialize(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        texts = batch["text"]
        epochs = batch["epoch"].to_numpy()
        separator = b",\n"
        # The last record has no separator, so its two bytes account for the array's brackets.
        sizes = pc.binary_length(texts).to_numpy() + len(separator)
        end_offsets, start = sizes.cumsum(), 0
        while start < len(batch):
            size_limit_index = end_offsets.searchsorted(
                end_offsets[start] - sizes[start] + max_file_bytes, "right"
            )
            stop = max(
                start + 1,
                min(size_limit_index, epochs.searchsorted(epochs[start], "right")),
            )
            joined = pc.binary_join(
                pa.ListArray.from_arrays([start, stop], texts),
                pa.scalar(separator, texts.type),
            )
            content = b"[%b]" % joined[0].as_py()
            # Hash the content into the file name to avoid collisions with other files from the same second.
            digest = hashlib.sha256(b"%d" % batch["position"][start].as_py())
            digest.update(content)
            day = np.datetime64(int(epochs[start]), "s").astype("M8[D]")
            file_id = int.from_bytes(digest.digest()[:8])
            yield f"{day}/videos_{file_id}_{epochs[start]:010d}{SNAPSHOT_SUFFIX}", content
            start = stop

    return serialize


def _encode_file_name(name: Column) -> Column:
    return F.when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(
        F.concat(F.lit(_ENCODED_PREFIX), F.url_encode(name))
    )


def _decode_file_name(stored_name: Column) -> Column:
    decoded = F.try_url_decode(F.substr(stored_name, F.lit(len(_ENCODED_PREFIX) + 1)))
    return F.coalesce(
        F.when(stored_name.startswith(_ENCODED_PREFIX), decoded), stored_name
    )


def _to_landing_file_schema(binary_files_df: DataFrame) -> DataFrame:
    return binary_files_df.select(
        _decode_file_name(F.substring_index("path", "/", -1)).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )


def _filter_completed_files(files_df: DataFrame) -> DataFrame:
    is_complete = F.col("file_name").endswith(SNAPSHOT_SUFFIX) & (
        F.col("content") != ""
    )
    return files_df.filter(is_complete).withColumn(
        "content", F.col("content").cast("binary")
    )

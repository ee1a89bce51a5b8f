"""Read and write files by name on the executors, using Arrow.

Spark's writers generate their own file names, and its readers cannot take paths from a column.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.session import settings, get_small_file_settings
from viewtide.sources.filesystem import FileSystem

# URI schemes that Arrow can access with Spark's settings. Stripping the scheme turns a Spark path into an Arrow path.
_ARROW_SCHEME_PATTERN = r"^(file:|s3a://)"
_BATCH_BYTES = 4 * 1024 * 1024

BatchSerializer = Callable[[pa.RecordBatch], Iterable[tuple[str, bytes]]]


def write_named_files(df: DataFrame, path: str, serializer: BatchSerializer) -> int:
    """Write the ``(name, content)`` pairs that ``serializer`` yields for each Arrow batch, and return their count.

    Files become visible only when complete and existing files are skipped, so tasks are safe to retry. If
    ``serializer`` is a local function, it is pickled with the task and the executors do not need this package.
    """
    spark = df.sparkSession
    arrow_fs, folder = get_arrow_filesystem(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_count = 0
        for name, content in chain.from_iterable(map(serializer, batches)):
            if not arrow_fs.get_file_info(f"{folder}/{name}").is_file:
                staging_path = f"{folder}/_unfinished-{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(staging_path) as output:
                    output.write(content)
                if "/" in name:
                    arrow_fs.create_dir(f"{folder}/{name.rpartition('/')[0]}")
                arrow_fs.move(staging_path, f"{folder}/{name}")
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    FileSystem(spark, path).make_folder(path)
    with settings(spark, get_small_file_settings(spark)):
        return (
            df.mapInArrow(write_partition, "files bigint")
            .agg(F.sum("files"))
            .first()[0]
            or 0
        )


def get_file_sizes(listing_df: DataFrame, root: str) -> DataFrame:
    """Return each ``path`` Spark listed under ``root`` with its current ``length``, or null if the file is missing."""
    arrow_fs, _ = get_arrow_filesystem(listing_df.sparkSession, root)

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [
                info.size
                for info in arrow_fs.get_file_info(batch["location"].to_pylist())
            ]
            yield pa.record_batch(
                {"path": batch["path"], "length": pa.array(lengths, pa.int64())}
            )

    return _with_arrow_location(listing_df).mapInArrow(
        stat_files, "path string, length bigint"
    )


def read_named_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Return each ``path`` Spark listed under ``root`` with its ``modificationTime`` and full ``content``.

    Each task buffers a few megabytes at a time, or one larger file. The task fails if a file no longer exists.
    """
    arrow_fs, _ = get_arrow_filesystem(listing_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            mtime_ns = arrow_fs.get_file_info(row["location"]).mtime_ns
            with arrow_fs.open_input_file(row["location"]) as source:
                content = source.read()
            buffer.append(
                {
                    "path": row["path"],
                    "millis": mtime_ns // 1_000_000,
                    "content": content,
                }
            )
            if (buffered_bytes := buffered_bytes + len(content)) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files_df = _with_arrow_location(listing_df).mapInArrow(
        read_partition, "path string, millis bigint, content binary"
    )
    return files_df.select(
        "path", F.timestamp_millis("millis").alias("modificationTime"), "content"
    )


def is_visible_to_arrow(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow can find a file that Spark listed. Some stores and credentials work only with Spark."""
    if not re.match(_ARROW_SCHEME_PATTERN, path):
        return False
    try:
        arrow_fs, location = get_arrow_filesystem(spark, path)
        return arrow_fs.get_file_info(location).is_file
    except (OSError, ValueError):
        return False


def get_arrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark ``path`` to an Arrow file system and the path within it."""
    hadoop_fs = FileSystem(spark, path)
    scheme, _, location = hadoop_fs.qualified(path).partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), location
    if scheme != "s3a":
        return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{location}")
    location = location.lstrip("/")
    return (
        pyarrow.fs.S3FileSystem(
            **arrow_bucket_options(hadoop_fs.setting, location.partition("/")[0])
        ),
        location,
    )


def arrow_bucket_options(
    get_setting: Callable[[str], str | None], bucket: str
) -> dict[str, str | bool | None]:
    """Build Arrow's S3 options for a bucket from Spark's Hadoop S3A settings."""
    endpoint, access_key, secret_key, path_style = (
        get_setting(f"fs.s3a.bucket.{bucket}.{name}") or get_setting(f"fs.s3a.{name}")
        for name in ("endpoint", "access.key", "secret.key", "path.style.access")
    )
    return {
        "endpoint_override": endpoint,
        "access_key": access_key,
        "secret_key": secret_key,
        "force_virtual_addressing": (path_style or "").lower() != "true",
    }


def _with_arrow_location(listing_df: DataFrame) -> DataFrame:
    return listing_df.select(
        "path", F.regexp_replace("path", _ARROW_SCHEME_PATTERN, "").alias("location")
    )

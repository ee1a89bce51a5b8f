"""Exactly-once ingestion of landing zone files, regardless of their modification time.

Spark's file source either expires old entries and then ignores restored files, or keeps every file name in memory.
It also lists the whole tree on each trigger. This module instead records ingested files in a ledger table and finds
new ones by anti-joining a file listing against it. Each trigger lists the top-level files, the newest subfolders and
one older subfolder, chosen round-robin. With one subfolder per day, the cost per trigger does not grow with history.
A backlog is listed once, however many batches it needs. File paths move from the listing to each batch's manifest
(under ``claims/``) and then to the ledger as rows that Spark writes and reads.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtide.schemas import TEXT, columns
from viewtide.session import get_parallelism, whole_file_read_settings
from viewtide.sources.filesystem import (
    FileSystem,
    is_glob_pattern,
    escape_glob,
    make_staging_path,
)
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.landing import LandingZone
from viewtide.sources.tables import TableSpec, LoadId
from viewtide.streaming.runner import (
    MicroBatch,
    StreamRun,
    get_target_batch_bytes,
    start_stream,
)
from viewtide.workspace import cached

LEDGER = TableSpec(
    columns(section=TEXT, path=TEXT),
    partition=lambda: F.col("section"),
    partition_name="folder_hash",
)

_RECENT_FOLDERS = 2
_MAX_FOLDERS_PER_SCAN = 16
_FILES_PER_CORE = 256
_MAX_FILES_PER_BATCH = 100_000
# Overhead added to each file's size, which limits a batch of tiny files to about a thousand per core.
_FILE_OPEN_COST_BYTES = 128 * 1024

FileWriter = Callable[[DataFrame, LoadId], None]


class _FileRange(NamedTuple):
    """A contiguous range of a sorted backlog: first and last position, file count, and bytes including open cost."""

    first: int
    last: int
    files: int
    weight: int


def start_file_ingestion(
    spark: SparkSession, landing: LandingZone, run: StreamRun, write: FileWriter
) -> StreamingQuery:
    """Start a job that passes new files in ``landing`` to ``write`` in bounded batches.

    After a failure, the same files are retried with the same load ID. An ``until_drained`` run scans every subfolder.
    """

    def poll_landing_zone(batch: MicroBatch) -> None:
        session = batch.rows.sparkSession
        root_section, *folders = _list_section_patterns(session, landing).items()
        if not run.until_drained and (older_folders := folders[:-_RECENT_FOLDERS]):
            folders = [
                older_folders[batch.load.number % len(older_folders)],
                *folders[-_RECENT_FOLDERS:],
            ]
        sections = [root_section, *folders]
        for start in range(0, len(sections), _MAX_FOLDERS_PER_SCAN):
            section_chunk = dict(sections[start : start + _MAX_FOLDERS_PER_SCAN])
            _process_new_files(
                session,
                landing,
                section_chunk,
                run.checkpoint,
                batch.load.writer,
                write,
            )

    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    with whole_file_read_settings(spark):
        return start_stream(trigger_df, poll_landing_zone, run)


def _list_section_patterns(spark: SparkSession, landing: LandingZone) -> dict[str, str]:
    """Return glob patterns for the top-level files, then for each subfolder in order, keyed by folder name hash."""
    fs = FileSystem(spark, landing.path)
    root = landing.path.rstrip("/")
    names = [] if is_glob_pattern(root) else fs.names(root)
    folders = [
        name
        for name in names
        if not name.endswith(landing.suffix) and not fs.is_file(f"{root}/{name}")
    ]
    patterns = {"": f"{root}/*{landing.suffix}" if folders else root}
    patterns |= {name: escape_glob(f"{root}/{name}") for name in folders}
    return {
        hashlib.sha256(name.encode()).hexdigest()[:16]: pattern
        for name, pattern in patterns.items()
    }


def _process_new_files(
    spark: SparkSession,
    landing: LandingZone,
    sections: Mapping[str, str],
    checkpoint: str,
    writer_id: str,
    write: FileWriter,
) -> None:
    """For each batch of new files in ``sections``, save a manifest, call ``write`` and update the ledger."""
    fs = FileSystem(spark, checkpoint)
    ledger = FolderTable(f"{checkpoint}/ledger", LEDGER)

    def get_manifest_path(load_number: int) -> str:
        return f"{checkpoint}/claims/{load_number}.json"

    def ingest_batch(load_id: LoadId) -> None:
        manifest_df = spark.read.json(
            escape_glob(get_manifest_path(load_id.number)),
            LEDGER.schema,
            mode="FAILFAST",
        )
        with closing(landing.read_listed(manifest_df)) as read_result:
            if read_result.files is not None:
                write(read_result.files, load_id)
            ledger.append(read_result.listed, load_id)

    load_number = ledger.last_load(spark, writer_id) + 1
    if fs.exists(get_manifest_path(load_number)):
        ingest_batch(LoadId(writer_id, load_number))
        load_number += 1
    if (new_files_df := _list_new_files(spark, landing, sections, ledger)) is None:
        return
    with closing(_split_into_batches(new_files_df, checkpoint)) as batches:
        for batch_df in batches:
            staging_path = make_staging_path(f"{checkpoint}/claims")
            batch_df.select(*LEDGER.schema.names).write.json(staging_path)
            fs.publish(staging_path, get_manifest_path(load_number))
            ingest_batch(LoadId(writer_id, load_number))
            load_number += 1


def _list_new_files(
    spark: SparkSession,
    landing: LandingZone,
    sections: Mapping[str, str],
    ledger: FolderTable,
) -> DataFrame | None:
    """List the files that are not in the ledger, without reading their content. Return None if no pattern matches."""
    fs = FileSystem(spark, landing.path)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{landing.suffix}", recursiveFileLookup=True
    )
    listings = [
        reader.load(pattern).select(
            F.lit(section).alias("section"), "path", "modificationTime", "length"
        )
        for section, pattern in sections.items()
        if fs.has_match(pattern)
    ]
    if not listings:
        return None
    return reduce(DataFrame.union, listings).join(
        ledger.read(spark, sections.__contains__), "path", "left_anti"
    )


def _split_into_batches(files_df: DataFrame, checkpoint: str) -> Iterator[DataFrame]:
    """Split a file listing into bounded batches, oldest first. The sort is skipped if one batch is enough."""
    spark = files_df.sparkSession
    page_size = min(get_parallelism(spark) * _FILES_PER_CORE, _MAX_FILES_PER_BATCH)
    max_bytes = get_target_batch_bytes(spark)
    with cached(files_df):
        file_count, size_bytes = files_df.agg(*_file_count_and_size_aggs()).first()
        if file_count > page_size and not _fits_in_batch(
            file_count, size_bytes, max_bytes
        ):
            folder = FileSystem(spark, checkpoint).make_own_folder(
                checkpoint, "backlog-"
            )
            try:
                backlog_df = _materialize_with_positions(
                    files_df.orderBy("modificationTime", "path"), f"{folder.path}/files"
                )
                for file_range in _merge_pages(
                    _paginate_backlog(backlog_df, page_size), max_bytes
                ):
                    yield backlog_df.filter(
                        F.col("position").between(file_range.first, file_range.last)
                    )
            finally:
                folder.remove()
        elif file_count:
            yield files_df.coalesce(get_parallelism(spark))


def _file_count_and_size_aggs() -> tuple[Column, Column]:
    return F.count("*"), F.sum(F.col("length") + _FILE_OPEN_COST_BYTES)


def _fits_in_batch(file_count: int, size_bytes: int, max_bytes: int) -> bool:
    return size_bytes <= max_bytes and file_count <= _MAX_FILES_PER_BATCH


def _materialize_with_positions(sorted_df: DataFrame, path: str) -> DataFrame:
    """Add increasing positions to sorted rows and write them to ``path``, so that executor loss cannot change them."""
    indexed_df = sorted_df.withColumns(
        {"task": F.spark_partition_id(), "position": F.monotonically_increasing_id()}
    )
    indexed_df.write.parquet(path)
    return sorted_df.sparkSession.read.schema(indexed_df.schema).parquet(path)


def _paginate_backlog(backlog_df: DataFrame, page_size: int) -> list[_FileRange]:
    """Split an indexed backlog into ordered pages of up to ``page_size`` files."""
    # Positions are consecutive only within a task, so offset each task's positions to get a global row number.
    task_offsets, running_count = [], 0
    for task, min_position, count in sorted(
        backlog_df.groupBy("task").agg(F.min("position"), F.count("*")).collect()
    ):
        task_offsets += F.lit(task), F.lit(running_count - min_position)
        running_count += count
    row_number = F.col("position") + F.create_map(*task_offsets)[F.col("task")]
    page_aggs = F.min("position"), F.max("position"), *_file_count_and_size_aggs()
    pages_df = (
        backlog_df.groupBy(F.floor(row_number / page_size).alias("page"))
        .agg(*page_aggs)
        .drop("page")
    )
    return sorted(_FileRange(*page) for page in pages_df.collect())


def _merge_pages(pages: Iterable[_FileRange], max_bytes: int) -> Iterator[_FileRange]:
    """Merge adjacent pages up to the batch limits, since even a small batch costs several jobs and commits."""
    batch, *remaining_pages = pages
    for page in remaining_pages:
        merged = _FileRange(
            batch.first, page.last, batch.files + page.files, batch.weight + page.weight
        )
        if not _fits_in_batch(merged.files, merged.weight, max_bytes):
            yield batch
            batch = page
        else:
            batch = merged
    yield batch

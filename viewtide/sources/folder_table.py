"""A table stored as plain partitioned Parquet, which any reader can open by path.

Spark's built-in append can duplicate a retried load, and its overwrite leaves a partial table if the job fails. Files
are therefore staged in the sibling folder ``<table>.work``, marked as ready, and only then moved into the table. If a
job fails during the move, the next job to open the table completes it. Replaced files are moved to
``<table>.work/retired``; deleting them is left to a retention process.
"""

import hashlib
import json
from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.groups import get_max_row_per_group
from viewtide.sources.filesystem import FileSystem, ManagedFolder
from viewtide.sources.tables import TableSpec, LoadId, PartitionFilter, create_empty_df
from viewtide.workspace import temporarily_stored

_READY_MARKER = "_ready.json"


class ConcurrentRewriteError(RuntimeError):
    """Raised when another job concurrently rewrote the same files. The failing job leaves the table unchanged."""


class FolderTable:
    """A ``Table`` backed by a folder on any file system. Supports concurrent appends alongside one rewriting job.

    Parquet data with a different partition layout is read-only through this class.
    """

    def __init__(self, path: str, layout: TableSpec):
        self.path = path.rstrip("/")
        self.layout = layout
        self._work = f"{self.path}.work"

    def read(
        self, spark: SparkSession, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        fs = self._open(spark)
        if not (entries := fs.names(self.path)):
            return create_empty_df(spark, self.layout.schema)
        if not self._is_own(fs, entries):
            return (
                spark.read.schema(self.layout.schema)
                .parquet(self.path)
                .select(*self.layout.schema.names)
            )
        if partition_filter is None or self.layout.partition is None:
            return self._scan(spark, [self.path])
        return self._scan(
            spark,
            [
                f"{self.path}/{entry}"
                for entry in entries
                if partition_filter(_parse_partition_value(entry))
            ],
        )

    def last_load(self, spark: SparkSession, writer: str) -> int:
        return max(
            map(int, self._open(spark).names(self._marker_folder(writer))), default=-1
        )

    def version(self, spark: SparkSession) -> int:
        return hash(frozenset(self.read(spark).inputFiles()))

    def replace(self, rows: DataFrame) -> None:
        self.rewrite(rows.sparkSession, lambda _: rows)

    def append(self, rows: DataFrame, load: LoadId | None = None) -> None:
        if load is None or load.number > self.last_load(rows.sparkSession, load.writer):
            self._swap(rows.sparkSession, self._stage(rows), load=load)

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``, reading and rewriting only the affected partitions."""
        spark = rows.sparkSession
        staged = self._stage(rows)
        existing_df = self._same_partitions(spark, staged)
        if not (replaced_files := existing_df.inputFiles()):
            self._swap(spark, staged)
            return
        combined_df = existing_df.unionByName(self._scan(spark, [staged.path]))
        self._swap(
            spark,
            self._stage(
                get_max_row_per_group(
                    combined_df, self.layout.key, self.layout.precedence
                )
            ),
            replaced_files,
        )
        staged.remove()

    def replace_matching(self, rows: DataFrame, column: str) -> None:
        """Replace existing rows that match ``rows`` on ``column``, which must determine a row's partition, if any."""
        spark = rows.sparkSession
        staged = self._stage(rows)
        existing_df = self._same_partitions(spark, staged)
        if replaced_files := existing_df.inputFiles():
            # Materialize the keys so Spark knows their size and can broadcast them if small, or else handle skew.
            with temporarily_stored(
                self._scan(spark, [staged.path]).select(column).distinct()
            ) as keys_df:
                self._write(existing_df.join(keys_df, column, "left_anti"), staged.path)
        self._swap(spark, staged, replaced_files)

    def delete_matching(self, keys_df: DataFrame, column: str) -> None:
        """Delete rows that match ``keys_df`` on ``column``, rewriting only the files that contain them."""
        spark = keys_df.sparkSession
        existing_df = self.read(spark)
        if not existing_df.inputFiles():
            return
        matched_df = existing_df.select(column, "_metadata.file_path").join(
            keys_df, column, "left_semi"
        )
        if replaced_files := [
            row[0] for row in matched_df.select("file_path").distinct().collect()
        ]:
            retained_df = self._scan(
                spark, [unquote(file) for file in replaced_files]
            ).join(keys_df, column, "left_anti")
            self._swap(spark, self._stage(retained_df), replaced_files)

    def rewrite(
        self, spark: SparkSession, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the current rows with ``transform(rows)``. Rows appended concurrently are preserved."""
        existing_df = self.read(spark)
        self._swap(spark, self._stage(transform(existing_df)), existing_df.inputFiles())

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """List folders of replaced files and incomplete writes. Delete the latter only while no job is writing."""
        fs = self._open(spark)
        parents = (f"{self._work}/retired", f"{self._work}/staged")
        return [f"{parent}/{name}" for parent in parents for name in fs.names(parent)]

    def _is_own(self, fs: FileSystem, entries: Sequence[str]) -> bool:
        pattern = (
            f"{self.layout.partition_name}=*" if self.layout.partition else "*.parquet"
        )
        return not fs.is_file(self.path) and all(
            fnmatchcase(entry, pattern) for entry in entries
        )

    def _scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(spark, self.layout.schema)
        return spark.read.schema(self.layout.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _same_partitions(self, spark: SparkSession, staged: ManagedFolder) -> DataFrame:
        partition_values = set(
            map(_parse_partition_value, FileSystem(spark, self.path).names(staged.path))
        )
        return self.read(spark, partition_values.__contains__)

    def _stage(self, rows: DataFrame) -> ManagedFolder:
        fs = FileSystem(rows.sparkSession, self.path)
        if not self._is_own(fs, fs.names(self.path)):
            raise ValueError(
                f"{self.path} is laid out in another way. Load its rows into a new folder first."
            )
        staged = fs.make_own_folder(f"{self._work}/staged")
        self._write(rows, staged.path)
        return staged

    def _write(self, rows: DataFrame, folder: str) -> None:
        layout, partition_cols = self.layout, []
        rows = rows.to(layout.schema)
        if layout.partition:
            partition_cols = [layout.partition_name]
            rows = rows.withColumn(layout.partition_name, layout.partition())
            if layout.clustered:
                rows = rows.repartitionByRange(*partition_cols, *layout.sort)
            elif rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
                # Rebalancing needs AQE to split large partitions; without it, one task would write a whole partition.
                rows = rows.hint("rebalance", *partition_cols)
            rows = rows.sortWithinPartitions(*partition_cols, *layout.sort)
        rows.write.options(**layout.file_options).parquet(
            folder, mode="append", partitionBy=partition_cols
        )

    def _swap(
        self,
        spark: SparkSession,
        staged: ManagedFolder,
        replaced_files: Sequence[str] = (),
        load: LoadId | None = None,
    ) -> None:
        """Swap in the staged files for ``replaced_files``. The change is committed once the ready marker is written."""
        fs = self._open(spark)
        depth = 2 if self.layout.partition else 1
        names = ["/".join(unquote(file).split("/")[-depth:]) for file in replaced_files]
        if not all(fs.exists(f"{self.path}/{name}") for name in names):
            staged.remove()
            raise ConcurrentRewriteError(
                f"Another job rewrote the same rows of {self.path}. Run this one again."
            )
        fs.write_text(
            f"{staged.path}/{_READY_MARKER}",
            json.dumps({"replaced": names, "load": load}),
        )
        self._move_in(fs, staged.path)
        staged.remove()

    def _open(self, spark: SparkSession) -> FileSystem:
        fs = FileSystem(spark, self.path)
        for name in fs.names(f"{self._work}/staged"):
            self._move_in(fs, f"{self._work}/staged/{name}")
        return fs

    def _move_in(self, fs: FileSystem, staging_path: str) -> None:
        """Apply a staged change if it is committed. Every step is idempotent and safe for jobs to run concurrently."""
        if (manifest_json := fs.read_text(f"{staging_path}/{_READY_MARKER}")) is None:
            return
        manifest = json.loads(manifest_json)
        retired_path = f"{self._work}/retired/{staging_path.rpartition('/')[2]}"
        for name in fs.matches(
            staging_path, "*/*.parquet" if self.layout.partition else "*.parquet"
        ):
            fs.move(f"{staging_path}/{name}", f"{self.path}/{name}")
        for name in manifest["replaced"]:
            fs.move(f"{self.path}/{name}", f"{retired_path}/{name}")
        if manifest["load"]:
            self._remember(fs, LoadId(*manifest["load"]))
        fs.move(f"{staging_path}/{_READY_MARKER}", f"{staging_path}/_done.json")

    def _marker_folder(self, writer: str) -> str:
        return f"{self._work}/loads/{hashlib.sha256(writer.encode()).hexdigest()}"

    def _remember(self, fs: FileSystem, load: LoadId) -> None:
        """Record ``load`` as committed. Each writer has one marker file, named after its latest load number."""
        folder = self._marker_folder(load.writer)
        last_number = max(map(int, fs.names(folder)), default=None)
        if last_number is None:
            fs.write_text(f"{folder}/{load.number}", load.writer)
        elif last_number < load.number:
            fs.move(f"{folder}/{last_number}", f"{folder}/{load.number}")


def _parse_partition_value(partition_folder: str) -> str:
    return partition_folder.partition("=")[2]

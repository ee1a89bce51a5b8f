"""Scratch space on shared storage, and intermediate results that survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewtide.session import is_local, settings
from viewtide.sources.filesystem import FileSystem, ManagedFolder


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can read and write."
    )


def _create_temp_folder(spark: SparkSession) -> ManagedFolder:
    root = _get_scratch_root(spark)
    return FileSystem(spark, root).make_temporary_folder(root, "viewtide-")


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new, empty folder under ``spark.checkpoint.dir``. It lasts until the application ends."""
    return _create_temp_folder(spark).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder and delete it on exit. Use it for large temporary copies that no result depends on."""
    folder = _create_temp_folder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, which computes them once and truncates lineage."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def temporarily_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the copy when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(rows, folder)


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done`` is true, materializing each iteration and then deleting the previous one."""
    folder = _create_temp_folder(rows.sparkSession)
    rows = _write_and_read_back(rows, folder.path)
    while not is_done(rows):
        previous_folder = folder
        folder = _create_temp_folder(rows.sparkSession)
        rows = _write_and_read_back(step(rows), folder.path)
        previous_folder.remove()
    return rows


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    # The shuffle files are never reused, and Spark would otherwise keep them until its next garbage collection.
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    # Without this setting, AQE cannot coalesce the small shuffle partitions of a cached result.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

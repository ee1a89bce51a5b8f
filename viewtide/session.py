"""Helpers for creating the Spark session, determining its parallelism and temporarily overriding its settings."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(app_name: str = "viewtide") -> SparkSession:
    """Build a session with the library's default SQL settings. Values from ``spark-submit`` take precedence.

    The Spark UI is disabled. Enable Spark's event log to get stage and task timings.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    # Streaming queries never coalesce the default 200 shuffle partitions, which is far too many for one machine.
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
        if is_local(spark)
        else {}
    )
    for name, value in {
        **filter_unset_settings(spark, _DEFAULTS | shuffle_conf),
        **get_small_file_settings(spark),
    }.items():
        spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the whole application runs on one machine."""
    return bool(re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster.

    This is the greater of the core count and the explicitly configured number of shuffle partitions: with
    dynamic allocation, most executors have not been allocated yet when a job starts.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for reading many small files, excluding any already set on the session.

    By default, Spark uses one task per file to list a stream's files, and one task per 32 files to read them.
    """
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    return filter_unset_settings(spark, small_file_conf)


def filter_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings in ``values`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in values.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def whole_file_read_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune a ``with`` block for rows holding whole files. By default, Spark decodes 4,096 Parquet rows per batch."""
    batch_size_conf = filter_unset_settings(
        spark, {"spark.sql.parquet.columnarReaderBatchSize": "32"}
    )
    return settings(spark, get_small_file_settings(spark) | batch_size_conf)

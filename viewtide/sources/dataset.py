"""Readers for a dataset folder, which stores each Parquet table as a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtide import schemas
from viewtide.sources.filesystem import FileSystem

TABLE_SCHEMAS = {
    "observations": schemas.OBSERVATION_SCHEMA,
    "landing_files": schemas.LANDING_FILE_SCHEMA,
    "messages": schemas.MESSAGE_SCHEMA,
    "silver_videos": schemas.SILVER_SCHEMA,
    "gold_videos": schemas.GOLD_SCHEMA,
    "speed_log": schemas.SPEED_SCHEMA,
    "video_catalog": schemas.RAW_RECORD_SCHEMA,
    "search_terms": schemas.SEARCH_TERM_SCHEMA,
    "search_hits": schemas.SEARCH_HIT_SCHEMA,
}

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its explicit schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON payloads, repartitioning it if it is too small on disk for Spark to use all cores.

    JSON compresses by 20x or more, so even a small file is expensive to parse. Large tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if FileSystem(spark, path).size(path) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path``, which may be a single file or may not exist yet."""
    fs = FileSystem(spark, path)
    if fs.is_file(path):
        # A file stream requires a folder or a glob, so match the file with a single-alternative glob.
        folder, _, name = fs.qualified(path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    else:
        fs.make_folder(path)
    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(path)
    )

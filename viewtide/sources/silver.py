"""The silver table: cleaned rows from every run, stored as Parquet and partitioned by channel hash.

Channel names are unsuitable as partition values: they may be too long, differ only in case, or look like
numbers, and millions of channels would produce millions of small files. The table is therefore partitioned by a
prefix of the name's hash, and each file in a run covers a distinct range of channels and videos. Reading one channel
scans a single partition, and only the files and row groups whose range includes that channel.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.schemas import SILVER_SCHEMA
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.tables import TableSpec

ROWS_PER_FILE = 5_000_000
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 * 1024 * 1024}


class SilverTable(FolderTable):
    """The silver table stored at ``path``.

    Args:
        hash_digits: Length of the hash prefix. Each run writes up to ``16 ** hash_digits`` partitions.
            It can be increased as the data grows, without rewriting earlier runs.
        rows_per_file: Maximum number of rows per file.
        compression: Parquet compression codec.
    """

    def __init__(
        self,
        path: str,
        hash_digits: int = 1,
        rows_per_file: int = ROWS_PER_FILE,
        compression: str = "zstd",
    ):
        def channel_hash() -> Column:
            return F.substring(
                F.sha1(F.coalesce("channel_title", F.lit(""))), 1, hash_digits
            )

        options = {
            "maxRecordsPerFile": rows_per_file,
            "compression": compression,
            **_SMALL_ROW_GROUP_OPTIONS,
        }
        spec = TableSpec(
            SILVER_SCHEMA,
            partition=channel_hash,
            partition_name="channel_hash",
            sort=("channel_title", "video_id"),
            clustered=True,
            file_options=options,
        )
        super().__init__(path, spec)

    def read_channel(self, spark: SparkSession, channel_title: str | None) -> DataFrame:
        """Read one channel's rows using partition pruning. Pass None for videos without a channel."""
        digest = hashlib.sha1(
            (channel_title or "").encode(), usedforsecurity=False
        ).hexdigest()
        return self.read(spark, digest.startswith).filter(
            F.col("channel_title").eqNullSafe(channel_title)
        )

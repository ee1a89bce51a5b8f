"""Best-fit-decreasing bin packing of documents into shards, keeping identical texts in the same shard.

The result matches the sequential algorithm exactly, without collecting documents or groups to the driver. Spark builds
a histogram of group sizes, the packer assigns ranges of equal-sized groups to bins, and a join maps each group to its
shard. A corpus of ``n`` bytes has fewer than ``sqrt(2 n)`` distinct sizes. Only digests are shuffled, never texts.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.bin_packing import (
    BinAssignment,
    best_fit_decreasing,
    find_balanced_capacity,
)
from viewtide.llm.frames import unique_column_name, text_or_empty
from viewtide.workspace import materialize

_NUM_SALTS = 4096
_STRIPE = 4096


def assign_shards(
    docs: DataFrame, *, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``text_sha256``, ``shard`` and ``slot``.

    Pass either ``capacity`` (bytes per shard) to pack into few shards, or ``shards`` to balance across that many.
    Shards and slots are numbered consecutively from 0. ``size`` is the text's UTF-8 byte length plus one for a
    separator. Identical texts form one indivisible group, as do all null and empty texts; a group that exceeds the
    capacity gets its own shard. Duplicate rows each get a slot, and ties are broken by digest and id, so the result
    does not depend on row order.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    text_bytes = text_or_empty().cast("binary")
    size = (F.length(text_bytes).cast("long") + 1).alias("size")
    rows = materialize(
        docs.select(
            "doc_id",
            size,
            F.crc32(text_bytes).alias("text_crc32"),
            _text_sha256().alias("text_sha256"),
        )
    )
    groups = materialize(rows.groupBy("text_sha256").agg(F.sum("size").alias("size")))
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    bin_assignments = best_fit_decreasing(
        histogram, capacity or find_balanced_capacity(histogram, shards)
    )
    # Materialize both sides so adaptive execution can split a partition skewed by a heavily duplicated text.
    sharded_rows = materialize(
        rows.join(
            materialize(_assign_groups_to_shards(groups, bin_assignments)),
            "text_sha256",
        )
    )
    return _add_salted_row_number(
        sharded_rows, "shard", ["text_sha256", "doc_id"], "slot"
    ).select(*rows.columns, "shard", "slot")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, partitioned by the shards from ``assign_shards``.

    Partition directories are named ``shard=<number>``, with underscores appended to ``shard`` if that column exists.
    """
    key_col = unique_column_name(docs, "key")
    shard_col = unique_column_name(docs, "shard")
    shard_lookup = assignment.select(
        F.struct("doc_id", "text_sha256").alias(key_col),
        F.col("shard").alias(shard_col),
    ).distinct()
    sharded_docs = (
        docs.withColumn(
            key_col, F.struct("doc_id", _text_sha256().alias("text_sha256"))
        )
        .join(shard_lookup, key_col)
        .drop(key_col)
    )
    sharded_docs.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(path)


def _text_sha256() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _assign_groups_to_shards(
    groups: DataFrame, bin_assignments: list[BinAssignment]
) -> DataFrame:
    """Look up each group's shard with a range join. Bucketing ranks into stripes avoids a cross join within a size."""
    table = pa.table(
        {
            name: pa.array(
                [getattr(assignment, name) for assignment in bin_assignments],
                pa.int64(),
            )
            for name in BinAssignment._fields
        }
    )
    stripes = F.sequence(
        F.floor(F.col("first") / _STRIPE), F.floor(F.col("last") / _STRIPE)
    )
    rank_ranges = groups.sparkSession.createDataFrame(table).withColumn(
        "stripe", F.explode(stripes)
    )
    ranked = _add_salted_row_number(groups, "size", ["text_sha256"], "rank").withColumn(
        "stripe", F.floor(F.col("rank") / _STRIPE)
    )
    matched = ranked.join(rank_ranges, ["size", "stripe"]).filter(
        F.col("rank").between(F.col("first"), F.col("last"))
    )
    return matched.select("text_sha256", F.col("bin").cast("int").alias("shard"))


def _add_salted_row_number(
    rows: DataFrame, key: str, id_cols: list[str], name: str
) -> DataFrame:
    """Add a zero-based row number per key. Rows are numbered per salt, then offset by the counts of earlier salts."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*id_cols), F.lit(_NUM_SALTS)))
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy(key, "salt")
        .count()
        .select(key, "salt", preceding_count.alias("before"))
    )
    local_row_number = (
        F.row_number().over(Window.partitionBy(key, "salt").orderBy(*id_cols)) - 1
    )
    return salted.join(salt_offsets, [key, "salt"]).select(
        *rows.columns, (F.col("before") + local_row_number).alias(name)
    )

"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide.llm.batches import Batches, slice_text_batches
from viewtide.workspace import materialize

PREFILTER_CELLS = 1 << 21


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select("doc_id", text_or_empty().alias("text"))


def total_text_bytes(df: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, plus one byte per row so that empty texts also count."""
    return df.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not already exist in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prefilter_by_key(
    df: DataFrame, keys_df: DataFrame, key: str, num_cells: int = PREFILTER_CELLS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not (null-safe).

    Only the first group needs to be shuffled for a join. The key hashes are broadcast as a bitmap of at most
    ``num_cells`` 64-bit rows, regardless of the number of keys. The false positive rate rises as the bitmap fills.
    """
    key_hash = F.xxhash64(F.col(key).cast("string"))
    cell = F.pmod(F.shiftright(key_hash, 6), F.lit(num_cells))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    cell_col = unique_column_name(df, "cell")
    bits_col = unique_column_name(df, "bits")
    bitmap = materialize(
        keys_df.select(key)
        .groupBy(cell.alias(cell_col))
        .agg(F.bit_or(bit_mask).alias(bits_col))
    )
    joined = df.join(F.broadcast(bitmap), cell == F.col(cell_col), "left")
    is_set = F.coalesce(F.col(bits_col).bitwiseAND(bit_mask) != 0, F.lit(False))
    return joined.filter(is_set).drop(cell_col, bits_col), joined.filter(~is_set).drop(
        cell_col, bits_col
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], added_schema: str
) -> DataFrame:
    """Replace ``text`` with the ``added_schema`` columns, computed by ``func`` on size-limited batches of texts."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_schema)])
    names = schema.names

    def map_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *func(batch["text"])], names=names
            )

    return df.mapInArrow(map_batches, schema)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def word_array(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_shapes(text: Column) -> Column:
    """Convert text to word shapes: ``The 12 HUGE offers!`` becomes ``The``, ``0``, ``W`` and ``w!``.

    Short words, case and punctuation are preserved, so a model trained on shapes learns style rather than topic.
    """
    for pattern, mask in (
        (r"[\p{Ll}\p{Lo}]{4,}", "w"),
        (r"\p{Lu}{2,}", "W"),
        (r"[0-9]+", "0"),
    ):
        text = F.regexp_replace(text, pattern, mask)
    return word_array(text)

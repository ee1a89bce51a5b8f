"""Detect benchmark contamination in a corpus, including items that were reordered or interleaved with other text.

A seed is an n-gram of ``min_tile`` tokens. The seeds a document shares with an item give an upper bound on the item's
coverage, so greedy tiling only runs on pairs that can reach the threshold.

A benchmark within the size limit is broadcast, and each task joins its documents' seeds against it without a shuffle.
A larger benchmark uses a distributed join on the seeds. In both cases, the number of corpus scans does not grow with
the benchmark size.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.llm.batches import (
    Batches,
    find,
    concat_ranges,
    run_offsets,
    slice_text_batches,
)
from viewtide.llm.frames import (
    prefilter_by_key,
    total_text_bytes,
    unique_column_name,
    text_or_empty,
)
from viewtide.llm.seeds import Seeds, find_candidate_pairs, extract_seeds
from viewtide.llm.tiling import greedy_tiles
from viewtide.workspace import materialize

MAX_BROADCAST_BYTES = 8 << 20

_MATCH_SCHEMA = (
    "coverage double, tiles array<struct<item_start:int,doc_start:int,length:int>>"
)
_FILTER_BITS = 22
_ITEMS_PER_ROW = 256


class _SeedIndex(NamedTuple):
    """Index of benchmark items: ids, concatenated tokens, and sorted seed hashes with their items and positions."""

    item_ids: list
    tokens: np.ndarray
    offsets: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray
    seed_places: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 5,
    min_coverage: float = 0.5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, maximum ``coverage`` and benchmark ``matches``.

    A document matches an item of ``benchmark`` (``item_id``, ``text``) if tiles of at least ``min_tile`` tokens cover
    at least ``min_coverage`` of the item. Tokens are lowercased runs of letters and digits. Each match contains
    ``item_id``, ``coverage`` and ``tiles``. Documents with no match have coverage 0.

    Null texts and texts shorter than a tile never match. Duplicate items with the same id produce one match.
    ``max_broadcast_bytes`` is the broadcast threshold for the benchmark text and does not affect the result.
    """
    matches = _find_matches(
        docs, benchmark, min_tile, min_coverage, max_broadcast_bytes
    )
    matches_by_doc = matches.groupBy("key").agg(
        F.max("coverage").alias("coverage"),
        F.sort_array(F.collect_set(F.struct("item_id", "coverage", "tiles"))).alias(
            "matches"
        ),
    )
    return (
        docs.select(_join_key().alias("key"))
        .join(materialize(matches_by_doc), "key", "left")
        .select(
            "key.doc_id",
            F.col("matches").isNotNull().alias("contaminated"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 5,
    min_coverage: float = 0.5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags. Only rows that pass a prefilter go through the anti join."""
    matches = _find_matches(
        docs, benchmark, min_tile, min_coverage, max_broadcast_bytes
    )
    key_col = unique_column_name(docs, "key")
    contaminated_keys = materialize(matches.select("key").distinct())
    candidates, clean_docs = prefilter_by_key(
        docs, contaminated_keys.select("key.doc_id"), "doc_id"
    )
    return clean_docs.union(
        candidates.join(
            contaminated_keys.toDF(key_col), _join_key() == F.col(key_col), "left_anti"
        )
    )


def _join_key() -> Column:
    """Build a join key from the id and text hash, to distinguish rows with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int,
    min_coverage: float,
    max_broadcast_bytes: int,
) -> DataFrame:
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1."
        )
    texts = docs.select(_join_key().alias("key"), text_or_empty().alias("text"))
    # Skip items that are too short to contain a seed.
    items = benchmark.select("item_id", text_or_empty().alias("text")).where(
        F.length("text") >= 2 * min_tile - 1
    )
    schema = StructType(
        [
            texts.schema["key"],
            items.schema["item_id"],
            *StructType.fromDDL(_MATCH_SCHEMA),
        ]
    )
    match_fn = (
        _match_with_broadcast
        if total_text_bytes(items) <= max_broadcast_bytes
        else _match_with_join
    )
    return match_fn(texts, items, schema, min_tile, min_coverage)


def _match_with_broadcast(
    texts: DataFrame,
    items: DataFrame,
    schema: StructType,
    min_tile: int,
    min_coverage: float,
) -> DataFrame:
    index = _build_seed_index(*items.toArrow().columns, min_tile)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(tuple(index))
    arrow_schema = to_arrow_schema(schema)

    def match_batches(batches: Batches) -> Batches:
        index = _SeedIndex(*broadcast_index.value)
        # Prefilter on the leading hash bits so that most corpus seeds skip the binary search.
        shift = np.uint64(64 - _FILTER_BITS)
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[index.seeds >> shift] = True
        for batch in slice_text_batches(batches):
            seeds = extract_seeds(batch["text"], min_tile)
            candidate_indices = np.flatnonzero(prefix_filter[seeds.hashes >> shift])
            rows = _match_texts(
                index, batch["key"], seeds, candidate_indices, min_tile, min_coverage
            )
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    try:
        return materialize(texts.mapInArrow(match_batches, schema))
    finally:
        broadcast_index.destroy()


def _match_with_join(
    texts: DataFrame,
    items: DataFrame,
    schema: StructType,
    min_tile: int,
    min_coverage: float,
) -> DataFrame:
    """Join each text to its candidate items, in chunks of at most ``_ITEMS_PER_ROW``, and run tiling on each row."""
    arrow_schema = to_arrow_schema(schema)

    def match_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            rows = []
            for row_idx in range(len(batch)):
                doc = batch.slice(row_idx, 1)
                index = _build_seed_index(*doc["items"].flatten().flatten(), min_tile)
                seeds = extract_seeds(doc["text"], min_tile)
                rows += _match_texts(
                    index,
                    doc["key"],
                    seeds,
                    np.arange(len(seeds.hashes)),
                    min_tile,
                    min_coverage,
                )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    texts = texts.withColumn("text_hash", F.col("key.text_hash"))
    items = materialize(
        items.distinct().withColumn("item", F.monotonically_increasing_id())
    )
    pairs = find_candidate_pairs(texts.drop("key"), items, min_tile, min_coverage).join(
        items, "item"
    )
    chunk_id = F.ceil(
        F.row_number().over(Window.partitionBy("text_hash").orderBy("item"))
        / _ITEMS_PER_ROW
    )
    chunks = pairs.withColumn("lot", chunk_id).groupBy("text_hash", "lot")
    chunks = materialize(
        chunks.agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )
    candidates, _ = prefilter_by_key(texts, chunks, "text_hash")
    return materialize(
        candidates.join(chunks, "text_hash").mapInArrow(match_batches, schema)
    )


def _build_seed_index(item_ids: pa.Array, texts: pa.Array, min_tile: int) -> _SeedIndex:
    tokens, offsets, hashes, item_indices, positions = extract_seeds(texts, min_tile)
    order = np.argsort(hashes)
    return _SeedIndex(
        item_ids.to_pylist(),
        tokens,
        offsets,
        hashes[order],
        item_indices[order],
        positions[order],
    )


def _match_texts(
    index: _SeedIndex,
    keys: pa.Array,
    seeds: Seeds,
    candidate_indices: np.ndarray,
    min_tile: int,
    min_coverage: float,
) -> Iterator[dict]:
    """Yield the matches for a batch of texts. ``candidate_indices`` must cover every seed that may be in ``index``."""
    hits = candidate_indices[find(index.seeds, seeds.hashes[candidate_indices]) >= 0]
    for start, stop in pairwise(run_offsets(seeds.text[hits])):
        text_idx = seeds.text[hits[start]]
        tokens = seeds.tokens[seeds.offsets[text_idx] : seeds.offsets[text_idx + 1]]
        for match in _match_document(
            index,
            tokens,
            np.unique(seeds.hashes[hits[start:stop]]),
            min_tile,
            min_coverage,
        ):
            yield {"key": keys[text_idx].as_py(), **match}


def _match_document(
    index: _SeedIndex,
    doc_tokens: np.ndarray,
    seeds: np.ndarray,
    min_tile: int,
    min_coverage: float,
) -> Iterator[dict]:
    """Yield the matches for one document, given the distinct seeds it shares with the index."""
    low, high = (
        np.searchsorted(index.seeds, seeds, side=side) for side in ("left", "right")
    )
    entries = concat_ranges(low, high - low)
    entries = entries[np.argsort(index.seed_places[entries])]
    positions = index.seed_places[entries]
    items = index.seed_items[entries]
    run_starts = run_offsets(items)[:-1]
    max_covered = np.add.reduceat(
        np.minimum(np.diff(positions, append=positions[-1] + min_tile), min_tile),
        run_starts,
    )
    items = items[run_starts]
    for item in items[
        max_covered / (index.offsets[items + 1] - index.offsets[items]) >= min_coverage
    ]:
        item_tokens = index.tokens[index.offsets[item] : index.offsets[item + 1]]
        tiles = greedy_tiles(item_tokens, doc_tokens, min_tile)
        coverage = sum(tile.length for tile in tiles) / len(item_tokens)
        if coverage >= min_coverage:
            yield {
                "item_id": index.item_ids[item],
                "coverage": coverage,
                "tiles": [tile._asdict() for tile in tiles],
            }

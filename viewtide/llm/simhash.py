"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

The 64 bits are split into ``d + 2`` blocks. Two fingerprints within Hamming distance ``d`` agree on at least two whole
blocks, so a self-join on every pair of blocks finds them (Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling", 2007). Three optimizations keep that join small:

- Exact duplicates share a fingerprint, and only distinct fingerprints are joined.
- Oversized buckets are split recursively in the same way, on the bits that still vary within the bucket.
- Each task verifies its buckets' candidate pairs locally and emits only the edges needed to preserve connectivity.
"""

from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.batches import (
    Batches,
    segment_ids,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from viewtide.llm.frames import (
    map_texts,
    prefilter_by_key,
    unique_column_name,
    text_or_empty,
)
from viewtide.llm.words import tokenize_words
from viewtide.operators.components import find_connected_components
from viewtide.workspace import materialize

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the component's smallest
    id, and is null only if all its ids are null. A text shorter than ``shingle_words`` is treated as one shingle.
    Null and blank texts have fingerprint zero and are matched like any other. ``bucket_rows`` bounds the work per
    task and does not affect the result.
    """
    fingerprints = _add_fingerprints(docs, shingle_words)
    clustered = fingerprints.join(
        _cluster_fingerprints(fingerprints, max_distance, bucket_rows), "fingerprint"
    )
    return clustered.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id, even if it is duplicated.

    Texts are shuffled only if their id may belong to a row being dropped.
    """
    key_col = unique_column_name(docs, "key")
    fingerprints = _add_fingerprints(docs, shingle_words)
    roots = _cluster_fingerprints(fingerprints, max_distance, bucket_rows).filter(
        "is_root"
    )
    # A single string key lets dropDuplicates and the join share one shuffle of the texts.
    representatives = roots.select(
        F.concat_ws(" ", "first.doc_id", "first.text_hash").alias(key_col), "is_root"
    )
    key_counts = fingerprints.groupBy(
        F.concat_ws(" ", "doc_id", "text_hash").alias(key_col)
    ).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    duplicates = materialize(
        key_counts.join(representatives, key_col, "left").filter(
            "rows > 1 or is_root is null"
        )
    )
    candidates, unaffected = prefilter_by_key(docs, duplicates, "doc_id")
    distinct_candidates = candidates.withColumn(
        key_col, F.concat_ws(" ", "doc_id", F.xxhash64(text_or_empty()))
    ).dropDuplicates([key_col])
    return unaffected.union(
        distinct_candidates.join(
            duplicates.filter("is_root is null").select(key_col), key_col, "left_anti"
        ).drop(key_col)
    )


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance``.

    Values in the ``fingerprint`` column must be distinct.
    """
    if not 0 <= max_distance <= 62 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 62, and bucket_rows at least 2 ** max_distance."
        )
    blocks = [
        sum(1 << bit for bit in range(block, 64, max_distance + 2))
        for block in range(max_distance + 2)
    ]
    masks = (
        np.array([left | right for left, right in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    rows = _assign_buckets(
        fingerprints.withColumn("bucket", F.lit(0)), F.array(*map(F.lit, masks))
    )
    small_buckets = []
    while not (
        oversized := _find_oversized_buckets(rows, max_distance, bucket_rows)
    ).isEmpty():
        small_buckets.append(rows.join(oversized, "bucket", "left_anti"))
        rows = materialize(
            _assign_buckets(rows.join(oversized, "bucket"), F.col("masks"))
        )
    buckets = (
        reduce(DataFrame.unionByName, small_buckets, rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "one long, other long"
    )


def _add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    rows = docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    return materialize(
        map_texts(
            rows,
            lambda texts: [_compute_fingerprints(texts, shingle_words)],
            "fingerprint long",
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the text's shingle hashes."""
    words = tokenize_words(texts)
    words = words._replace(data=words.data.lower())
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_indices = segment_ids(shingle_counts)
    shingles = words.phrases(
        concat_ranges(words.offsets[:-1], shingle_counts),
        np.minimum(words.counts, shingle_words)[text_indices],
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles)
    )
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    byte_histograms = (
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in byte_histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's ``first`` row, flagging one per component as ``is_root``.

    Every join here reads materialized tables, so adaptive execution can split a partition skewed by a large group.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    roots = find_connected_components(
        find_similarity_edges(nodes.select("fingerprint"), max_distance, bucket_rows),
        "one",
        "other",
    )
    labeled_nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled_nodes = materialize(
        labeled_nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = materialize(
        labeled_nodes.groupBy("root").agg(F.min("own").alias("first"))
    )
    is_root = F.col("root") == F.col("fingerprint")
    return labeled_nodes.join(representatives, "root").select(
        "fingerprint", "first", is_root.alias("is_root")
    )


def _assign_buckets(rows: DataFrame, masks: Column) -> DataFrame:
    """Assign each row to one sub-bucket per mask. A bucket hash collision only adds candidate pairs to verify."""
    exploded = rows.select("bucket", "fingerprint", F.explode(masks).alias("mask"))
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return exploded.select(
        F.xxhash64("bucket", "mask", masked_bits).alias("bucket"), "fingerprint"
    )


def _find_oversized_buckets(
    rows: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each oversized ``bucket`` with ``masks`` that split its varying bits into ``max_distance + 1`` blocks."""
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    bucket_stats = rows.groupBy("bucket").agg(
        F.count("*").alias("rows"), varying_mask.alias("varying")
    )
    all_bits = F.expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)

    def build_block_mask(block: Column) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, index: index % (max_distance + 1) == block
        )
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = F.transform(F.sequence(F.lit(0), F.lit(max_distance)), build_block_mask)
    return materialize(
        bucket_stats.filter(F.col("rows") > bucket_rows).select(
            "bucket", masks.alias("masks")
        )
    )


def _verify_candidate_pairs(max_distance: int, batches: Batches) -> Batches:
    """Check the Hamming distance of all pairs in each bucket, and emit an edge from each non-root node to its root."""
    for batch in rebatch_by_key(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        bucket_offsets = run_offsets(batch["bucket"].to_numpy())
        bucket_stop = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
        roots = np.arange(len(distinct))
        left = np.arange(len(fingerprints))
        for gap in count(1):
            left = left[left + gap < bucket_stop[left]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
                )
                <= max_distance
            ]
            roots = _merge_components(roots, node_ids[matches], node_ids[matches + gap])
        non_root = distinct[roots] != distinct
        yield pa.record_batch(
            {"one": distinct[non_root], "other": distinct[roots[non_root]]}
        )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge new edges into the union-find array ``roots``, which maps each node to the smallest in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

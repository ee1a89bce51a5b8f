"""Candidate generation: join documents to benchmark items on shared seeds (short token n-grams).

Three optimizations keep the join small without losing any pair that could reach the threshold:

- A bounded-size Bloom filter of the item seeds drops most corpus seeds before the shuffle.
- Identical texts are deduplicated before the join.
- Prefix filtering joins each item only on its rarest seeds (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for
  Similarity Joins", 2006), so a common phrase does not cross join all the items and documents that contain it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.batches import Batches, slice_text_batches
from viewtide.llm.frames import total_text_bytes
from viewtide.llm.words import ALPHANUMERIC, rolling_hashes, tokenize_words
from viewtide.workspace import materialize, temporarily_stored

# Each cell is 64 bits, so the Bloom filter takes at most 64 MB.
MAX_FILTER_CELLS = 1 << 23
_TEXT_BYTES_PER_CELL = 16


class Seeds(NamedTuple):
    """A batch's flattened, hashed ``tokens`` with per-text ``offsets``, and each seed's hash, text index and position."""

    tokens: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    place: np.ndarray


def extract_seeds(texts: pa.Array, seed_length: int) -> Seeds:
    """Extract every n-gram of ``seed_length`` tokens. Tokens are lowercased runs of letters and digits."""
    # Replace non-ASCII punctuation with spaces first, because the tokenizer works on bytes.
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = tokenize_words(normalized, ALPHANUMERIC)
    token_hashes, (text_indices, positions) = words.hashes(), words.windows(seed_length)
    return Seeds(
        token_hashes,
        words.offsets,
        rolling_hashes(token_hashes, seed_length)[positions],
        text_indices,
        positions,
    )


def find_candidate_pairs(
    docs: DataFrame, items: DataFrame, seed_length: int, min_coverage: float
) -> DataFrame:
    """Return distinct (``text_hash``, ``item``) pairs, including all whose shared seeds cover enough of the item.

    ``docs`` must have ``text_hash`` and ``text``, and ``items`` a unique integer ``item`` and ``text``, all non-null.
    """
    num_cells = min(
        total_text_bytes(items) // _TEXT_BYTES_PER_CELL + 1, MAX_FILTER_CELLS
    )
    with temporarily_stored(
        _extract_item_seeds(items, seed_length, num_cells)
    ) as item_seeds:
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds, num_cells)
        )
        try:
            # Materialize both sides so adaptive execution can split a partition skewed by a frequently leaked seed.
            with (
                temporarily_stored(
                    _extract_doc_seeds(docs, seed_length, bloom)
                ) as doc_seeds,
                temporarily_stored(
                    _select_rarest_seeds(
                        item_seeds, doc_seeds, seed_length, min_coverage
                    )
                ) as rarest_seeds,
            ):
                return materialize(
                    doc_seeds.join(rarest_seeds, "seed")
                    .select("text_hash", "item")
                    .distinct()
                )
        finally:
            bloom.destroy()


def _bloom_positions(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter cell index and a mask of up to four bits within that cell."""
    bitmasks = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        bitmasks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes >> np.uint64(24)).view(np.int64) % num_cells, bitmasks.view(np.int64)


def _extract_item_seeds(
    items: DataFrame, seed_length: int, num_cells: int
) -> DataFrame:
    def explode_seeds(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            seeds = extract_seeds(batch["text"], seed_length)
            cell_indices, bitmasks = _bloom_positions(seeds.hashes, num_cells)
            yield pa.record_batch(
                {
                    "item": batch["item"].take(seeds.text),
                    "item_tokens": np.diff(seeds.offsets)[seeds.text],
                    "place": seeds.place - seeds.offsets[seeds.text],
                    "seed": seeds.hashes.view(np.int64),
                    "cell": cell_indices,
                    "bits": bitmasks,
                }
            )

    return items.mapInArrow(
        explode_seeds,
        "item long, item_tokens long, place long, seed long, cell long, bits long",
    )


def _build_bloom_filter(item_seeds: DataFrame, num_cells: int) -> np.ndarray:
    populated_cells = (
        item_seeds.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom = np.zeros(num_cells, np.int64)
    bloom[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return bloom


def _extract_doc_seeds(
    docs: DataFrame, seed_length: int, bloom: Broadcast
) -> DataFrame:
    def probe_bloom_filter(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            seeds = extract_seeds(batch["text"], seed_length)
            cell_indices, bitmasks = _bloom_positions(seeds.hashes, len(bloom.value))
            hits = bloom.value[cell_indices] & bitmasks == bitmasks
            yield pa.record_batch(
                {
                    "text_hash": batch["text_hash"].take(seeds.text[hits]),
                    "seed": seeds.hashes[hits].view(np.int64),
                }
            )

    return docs.mapInArrow(probe_bloom_filter, "text_hash long, seed long").distinct()


def _select_rarest_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, seed_length: int, min_coverage: float
) -> DataFrame:
    """Drop each item's most frequent seeds, as long as the dropped seeds alone cannot reach ``min_coverage``.

    No seeds are returned for an item that all documents combined do not cover to that threshold.
    """
    shared_seeds = item_seeds.join(
        doc_seeds.groupBy("seed").agg(F.count("*").alias("texts")), "seed"
    )
    tokens = shared_seeds.withColumn(
        "token", F.explode(F.sequence("place", F.col("place") + seed_length - 1))
    )
    token_frequencies = tokens.groupBy("item", "item_tokens", "token").agg(
        F.max("texts").alias("texts")
    )
    coverage = F.count("*").over(
        Window.partitionBy("item").orderBy(F.desc("texts"))
    ) / F.col("item_tokens")
    meeting_threshold = token_frequencies.withColumn("coverage", coverage).filter(
        F.col("coverage") >= min_coverage
    )
    frequency_cutoffs = meeting_threshold.groupBy("item").agg(
        F.max("texts").alias("most_texts")
    )
    return (
        shared_seeds.join(frequency_cutoffs, "item")
        .filter("texts <= most_texts")
        .select("item", "seed")
        .distinct()
    )

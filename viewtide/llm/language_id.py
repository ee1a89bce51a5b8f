"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, "Language Geometry", 2016).

Each letter has a random vector of +1 and -1. A trigram's vector is the product of its letter vectors, each rotated by
its position. A text's profile is the sum of its trigram vectors, and a language's prototype is the profile of all its
training text. A text is assigned the language with the highest cosine similarity. Trigrams are weighted by the square
root of their count, so that repeated phrases and heavily duplicated texts do not dominate a profile.

Vectors are derived from a hash of the letter, so tasks need no shared lookup table and any script is supported.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.batches import (
    Batches,
    lengths_to_offsets,
    segment_ids,
    slice_text_batches,
)
from viewtide.llm.frames import map_texts, select_id_and_text, text_or_empty
from viewtide.llm.words import mix_hashes

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_LETTER_BITS = 21
_TRIGRAMS_PER_BLOCK = 2048
_MAX_BUFFERED_COUNTS = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, each with an L2-normalized prototype vector."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_model(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit one prototype per ``lang`` from the full ``text`` of its rows.

    Rows with a null language or no letters are ignored, and duplicate rows are all counted. The sums are integers,
    so the model does not depend on partitioning. Raises ValueError for more than ``MAX_LANGUAGES`` languages.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64.")

    def sum_vectors(batches: Batches) -> Batches:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            entries = (
                languages.indices.to_numpy(),
                batch["trigram"].to_numpy(),
                batch["weight"].to_numpy(),
            )
            sums = np.zeros((len(languages.dictionary), dimensions))
            for rows, weights, vectors in _iter_trigram_blocks(dimensions, *entries):
                sums[rows] += weights @ vectors
            yield pa.record_batch(
                {"lang": languages.dictionary, "sums": list(sums.astype(np.int64))}
            )

    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    counts = labelled.mapInArrow(
        _count_trigrams, "lang string, trigram long, count long"
    )
    weights = counts.groupBy("lang", "trigram").agg(
        F.round(F.sqrt(F.sum("count")) * 16).alias("weight")
    )
    partial_sums = weights.mapInArrow(
        sum_vectors, "lang string, sums array<long>"
    ).select("lang", F.posexplode("sums"))
    sums = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    vectors = sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias("vector")
    )
    table = vectors.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    prototypes = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, dimensions)
    return LanguageModel(table["lang"].to_pylist(), _l2_normalize(prototypes))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` for its full text, and cosine similarity ``score`` in [0, 1].

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically.
    """
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    dimensions = model.prototypes.shape[1]

    def predict(texts: pa.Array) -> list:
        text_indices, trigrams = _extract_trigrams(texts)
        profiles = np.zeros((len(texts), dimensions), np.float32)
        for rows, counts, vectors in _iter_trigram_blocks(
            dimensions, text_indices, trigrams
        ):
            profiles[rows] += np.sqrt(counts, dtype=np.float32) @ vectors
        # The last column is a sentinel for "und": above any cosine for texts without trigrams, below any otherwise.
        undetermined = np.where(
            np.bincount(text_indices, minlength=len(texts)) > 0, -2.0, 2.0
        )
        similarities = np.column_stack(
            (_l2_normalize(profiles) @ model.prototypes.T, undetermined)
        ).round(5)
        best = similarities.argmax(axis=1)
        return [
            labels.take(best),
            np.where(
                best < len(model.languages), similarities.max(axis=1).clip(0, 1), 0.0
            ),
        ]

    return map_texts(
        select_id_and_text(docs), predict, "lang_pred string, score double"
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True), 1e-12
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's text index and the bit-packed trigram centred on it. Non-letters are treated as spaces."""
    lowered = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *lowered, " "]).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    char_map = np.bincount(code_points)
    present = np.flatnonzero(char_map)
    char_map[present] = [
        code_point if chr(code_point).isalpha() else ord(" ")
        for code_point in present.tolist()
    ]
    code_points = char_map[code_points]
    packed = (
        code_points[:-2] << 2 * _LETTER_BITS
        | code_points[1:-1] << _LETTER_BITS
        | code_points[2:]
    )
    is_letter = code_points[1:-1] != ord(" ")
    return (
        segment_ids([len(text) + 1 for text in lowered])[is_letter],
        packed[is_letter],
    )


def _count_trigrams(batches: Batches) -> Batches:
    """Pre-aggregate counts by language and trigram within a task, flushing when the buffer exceeds its limit."""

    def sum_counts(counts: pa.Table) -> pa.Table:
        totals = counts.group_by(["lang", "trigram"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        return totals.rename_columns({"count_sum": "count"})

    buffer = []
    for batch in slice_text_batches(batches):
        languages = batch["lang"].dictionary_encode()
        text_indices, trigrams = _extract_trigrams(batch["text"])
        occurrences = pa.table(
            {
                "lang": languages.indices.take(text_indices),
                "trigram": trigrams,
                "count": np.ones_like(text_indices),
            }
        )
        counts = sum_counts(occurrences)
        counts = counts.set_column(0, "lang", languages.dictionary.take(counts["lang"]))
        buffer = [sum_counts(pa.concat_tables([*buffer, counts]))]
        if len(buffer[0]) > _MAX_BUFFERED_COUNTS:
            yield from buffer.pop().to_batches()
    for counts in buffer:
        yield from counts.to_batches()


def _iter_trigram_blocks(
    dimensions: int,
    row_indices: np.ndarray,
    trigrams: np.ndarray,
    weights: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the matching rows, their trigram totals and the vectors for each size-limited block of distinct trigrams.

    Scripts with thousands of letters produce many blocks, but most blocks only involve a few rows.
    """
    encoded = pa.array(trigrams).dictionary_encode()
    distinct, (block_ids, col_indices) = encoded.dictionary.to_numpy(), np.divmod(
        encoded.indices.to_numpy(), _TRIGRAMS_PER_BLOCK
    )
    # Downcast because NumPy sorts 8-bit and 16-bit integers in linear time (radix sort).
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(len(distinct) // _TRIGRAMS_PER_BLOCK)),
        kind="stable",
    )
    for block_id, (start, stop) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(block_ids)))
    ):
        block_trigrams = distinct[block_id * _TRIGRAMS_PER_BLOCK :][
            :_TRIGRAMS_PER_BLOCK
        ]
        entries = order[start:stop]
        is_present = np.bincount(row_indices[entries]) > 0
        rows = np.flatnonzero(is_present)
        flat_indices = (lengths_to_offsets(is_present) * len(block_trigrams))[
            row_indices[entries]
        ] + col_indices[entries]
        totals = np.bincount(
            flat_indices,
            None if weights is None else weights[entries],
            len(rows) * len(block_trigrams),
        )
        yield rows, totals.reshape(len(rows), -1), trigram_vectors(
            block_trigrams, dimensions
        )


def letter_bits(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom bit vector for each code point, where 0 encodes +1 and 1 encodes -1."""
    seeds = letters.astype(np.uint64)[:, None] << np.uint64(32) | np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return np.unpackbits(
        mix_hashes(mix_hashes(seeds)).astype("<u8").view(np.uint8), axis=1
    )


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as the product of its letter vectors, rotating the first by two and the second by one."""
    packed_bits = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for shift in range(3):
        letters, inverse = np.unique(
            trigrams >> shift * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
            return_inverse=True,
        )
        packed_bits ^= np.packbits(
            np.roll(letter_bits(letters, dimensions), shift, axis=1), axis=1
        )[inverse]
    return (1 - 2 * np.unpackbits(packed_bits, axis=1).view(np.int8)).astype(np.float32)

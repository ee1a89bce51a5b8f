"""Exact substring deduplication, using matching statistics against the suffix automata of a sharded reference.

A window is ``min_words`` consecutive words. Streaming every document through automata for the whole corpus would take
quadratic time, so each window is routed to the only shard that can contain its duplicates:

1. A window's anchor is the minimum hash of its n-grams, so identical windows have the same anchor (Schleimer et al.,
   "Winnowing", 2003). Consecutive windows with the same anchor form a passage.
2. A passage whose anchor occurs nowhere else cannot be a duplicate. The remaining passages, deduplicated and counted,
   form the reference. It is partitioned by anchor into bounded-size shards, each with its own suffix automaton.
3. If the reference is within the size limit, the automata are broadcast and the documents are streamed through them.
   Otherwise, the reference passages are streamed through each automaton in the task that built it.
4. Matches of at least ``min_words`` words are merged into maximal spans and removed.

Hashes only select the shard. The automata compare the actual words, so a hash collision never removes text.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide.llm.batches import (
    Batches,
    range_coverage_mask,
    find,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_text_batches,
    rebatch_by_key,
)
from viewtide.llm.frames import text_or_empty
from viewtide.llm.suffix_automaton import SuffixAutomaton, build_automaton
from viewtide.llm.words import TokenizedTexts, rolling_hashes, tokenize_words
from viewtide.workspace import materialize, temporarily_stored

MAX_BROADCAST_BYTES = 4 << 20

_POSITION_SCHEMA = "doc_id long, text_hash int, start int, windows int"
_AUTOMATON_SCHEMA = (
    "anchors array<long>, vocabulary array<string>, edges array<long>, targets array<int>, "
    "links array<int>, lengths array<int>, repeated_lengths array<int>"
)
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start:long,stop:long>>, text string"

# Maps a batch of documents and its tokenized words to the starting word index of each repeated window.
_WindowFinder = Callable[[pa.RecordBatch, TokenizedTexts], np.ndarray]


class _Passages(NamedTuple):
    """The passages in a batch of texts, each with its text index, first word index, window count and anchor.

    A passage is ``periodic`` if its anchor n-gram slides out of one window and the next still has the same anchor.
    Only then can two windows within the passage be identical.
    """

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 35,
    shard_passages: int = 256,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once, within or across documents.

    Returns each row's integer ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed_spans`` as word index
    ranges, and the remaining ``text`` with its whitespace preserved. All occurrences are removed, even overlapping
    ones, so a duplicated row loses all its words. Texts shorter than ``min_words`` are unchanged, and null text
    becomes an empty string.

    ``shard_passages`` controls the size of each automaton, and ``max_broadcast_bytes`` is the largest reference text
    size for which the automata are broadcast. Neither affects the result.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    return _apply_substring_dedup(rows, min_words, shard_passages, max_broadcast_bytes)


def strip_duplicate_substrings(
    docs: DataFrame, min_words: int = 35, shard_passages: int = 256
) -> DataFrame:
    """Return all rows with ``text`` replaced by the output of ``deduplicate_substrings``. Null text stays null."""
    column_aliases = {
        name: f"column_{index}" for index, name in enumerate(docs.columns)
    }
    rows = docs.toDF(*column_aliases.values()).withColumns(
        {name: F.col(column_aliases[name]) for name in ("doc_id", "text")}
    )
    rows = rows.withColumns(
        {"text": text_or_empty(), column_aliases["text"]: F.col("text").isNotNull()}
    )
    deduplicated = _apply_substring_dedup(
        rows, min_words, shard_passages, MAX_BROADCAST_BYTES
    )
    deduplicated = deduplicated.withColumn(
        column_aliases["text"], F.when(F.col(column_aliases["text"]), F.col("text"))
    )
    return deduplicated.select(*column_aliases.values()).toDF(*column_aliases)


def _apply_substring_dedup(
    rows: DataFrame, min_words: int, shard_passages: int, max_broadcast_bytes: int
) -> DataFrame:
    if min_words < 1 or shard_passages < 1:
        raise ValueError("min_words and shard_passages must be positive.")
    passthrough_schema = rows.drop("text").schema
    # The hash distinguishes rows that share an id.
    rows = rows.withColumn("text_hash", F.hash("text"))
    texts = rows.select(F.col("doc_id").cast("long"), "text_hash", "text")
    with (
        temporarily_stored(_find_singleton_passages(texts, min_words)) as singletons,
        temporarily_stored(
            _build_reference_passages(
                _join_unique_windows(texts, singletons), min_words
            )
        ) as reference,
    ):
        if (
            reference.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
        ) <= max_broadcast_bytes:
            finder = _build_broadcast_finder(reference, min_words, shard_passages)
        else:
            rows = _join_unique_windows(
                rows,
                materialize(
                    _find_unique_windows(
                        singletons, reference, min_words, shard_passages
                    )
                ),
            )
            finder = partial(_find_non_unique_windows, min_words)
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_RESULT_SCHEMA)])
    return rows.mapInArrow(
        partial(
            _remove_repeated_windows,
            finder,
            min_words,
            passthrough_schema.names,
            schema.names,
        ),
        schema,
    )


def _split_passages(words: TokenizedTexts, min_words: int) -> _Passages:
    """Split each text into passages of at most ``min_words`` consecutive windows that share an anchor."""
    ngram_size = (min_words + 2) // 3
    hashes = rolling_hashes(words.hashes(), ngram_size)
    min_hashes = hashes
    width = 1
    ngrams_per_window = min_words - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    text_indices, window_starts = words.windows(min_words)
    anchors = min_hashes[window_starts].view(np.int64)
    run_bounds = np.union1d(run_offsets(anchors), run_offsets(text_indices))
    passages_per_run = -(-np.diff(run_bounds) // min_words)
    starts = np.repeat(run_bounds[:-1], passages_per_run) + min_words * concat_ranges(
        np.zeros_like(passages_per_run), passages_per_run
    )
    window_counts = np.diff(starts, append=len(window_starts))
    cumulative_anchor_exits = lengths_to_offsets(
        hashes[window_starts] == min_hashes[window_starts]
    )
    periodic = (
        cumulative_anchor_exits[starts + window_counts - 1]
        > cumulative_anchor_exits[starts]
    )
    return _Passages(
        text_indices[starts],
        window_starts[starts],
        window_counts,
        anchors[starts],
        periodic,
    )


def _position_columns(
    batch: pa.RecordBatch, words: TokenizedTexts, passages: _Passages
) -> dict:
    return {
        "doc_id": batch["doc_id"].take(passages.text),
        "text_hash": batch["text_hash"].take(passages.text),
        "start": (passages.first - words.offsets[passages.text]).astype(np.int32),
        "windows": passages.windows.astype(np.int32),
        "anchor": passages.anchor,
    }


def _count_copies(passages: DataFrame, *keys: str) -> DataFrame:
    """Count occurrences per key. Only unique keys need a position, so hot keys are aggregated before the shuffle."""
    position_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "text_hash", "start", "windows")
    )
    return passages.groupBy(*keys).agg(F.sum("copies").alias("copies"), *position_aggs)


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    doc_key = F.struct("doc_id", "text_hash").alias("place")
    return runs.groupBy(doc_key).agg(
        F.collect_list(F.struct("start", "windows")).alias("unique")
    )


def _join_unique_windows(rows: DataFrame, unique_windows: DataFrame) -> DataFrame:
    """Add a ``unique`` column with each row's runs of windows that are known to occur only once."""
    doc_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "text_hash")
    return (
        rows.withColumn("place", doc_key)
        .join(unique_windows, "place", "left")
        .drop("place")
    )


def _find_singleton_passages(texts: DataFrame, min_words: int) -> DataFrame:
    def extract_anchors(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = tokenize_words(batch["text"])
            batch_passages = _split_passages(words, min_words)
            yield pa.record_batch(
                _position_columns(batch, words, batch_passages)
                | {"copies": batch_passages.periodic + 1}
            )

    passages = texts.mapInArrow(
        extract_anchors, f"{_POSITION_SCHEMA}, anchor long, copies long"
    )
    return _group_runs_by_document(
        _count_copies(passages, "anchor").filter("copies = 1")
    )


def _unique_window_mask(batch: pa.RecordBatch, words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that start a window listed in the batch's ``unique`` column."""
    runs = batch["unique"].flatten()
    run_starts = (
        np.repeat(words.offsets[:-1], batch["unique"].value_lengths().fill_null(0))
        + runs.field("start").to_numpy()
    )
    return range_coverage_mask(
        run_starts, run_starts + runs.field("windows").to_numpy(), len(words.starts)
    )


def _build_reference_passages(texts: DataFrame, min_words: int) -> DataFrame:
    def extract_shared_passages(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = tokenize_words(batch["text"])
            batch_passages = _split_passages(words, min_words)
            is_shared = ~_unique_window_mask(batch, words)[batch_passages.first]
            batch_passages = _Passages(
                *(values[is_shared] for values in batch_passages)
            )
            passage_texts = pa.array(
                words.phrases(
                    batch_passages.first, batch_passages.windows + min_words - 1
                ),
                pa.string(),
            )
            yield pa.record_batch(
                _position_columns(batch, words, batch_passages)
                | {"passage": passage_texts}
            )

    passages = texts.mapInArrow(
        extract_shared_passages, f"{_POSITION_SCHEMA}, anchor long, passage string"
    )
    return _count_copies(passages.withColumn("copies", F.lit(1)), "anchor", "passage")


def _split_skewed_anchors(
    reference: DataFrame, min_words: int, shard_passages: int
) -> DataFrame:
    """For anchors with too many passages for one shard, explode the passages into windows anchored by their own hash."""
    skewed_anchors = materialize(
        reference.groupBy("anchor")
        .count()
        .filter(F.col("count") > shard_passages)
        .select("anchor")
    )
    exploded = reference.join(skewed_anchors, "anchor").withColumn(
        "words", F.split("passage", " ")
    )
    exploded = exploded.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    window_text = F.array_join(F.slice("words", F.col("step") + 1, min_words), " ")
    windows = exploded.withColumns(
        {
            "passage": window_text,
            "anchor": F.xxhash64(window_text),
            "start": F.col("start") + F.col("step"),
            "windows": F.lit(1),
        }
    )
    return reference.join(skewed_anchors, "anchor", "left_anti").unionByName(
        _count_copies(windows, "anchor", "passage")
    )


def _partition_by_anchor(reference: DataFrame) -> DataFrame:
    return reference.repartition("anchor").sortWithinPartitions("anchor")


def _iter_shard_automata(
    batches: Batches, shard_passages: int
) -> Iterator[tuple[pa.RecordBatch, SuffixAutomaton]]:
    """Split the reference into shards at anchor boundaries, and lazily yield each shard with its automaton."""
    for batch in rebatch_by_key(batches, "anchor"):
        anchor_offsets = run_offsets(batch["anchor"].to_numpy())
        for start, stop in pairwise(
            anchor_offsets[run_offsets(anchor_offsets[:-1] // shard_passages)]
        ):
            shard = batch.slice(start, stop - start)
            yield shard, build_automaton(shard["passage"], shard["copies"].to_pylist())


def _repeated_window_mask(
    automaton: SuffixAutomaton,
    passages: pa.Array,
    window_counts: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Return a mask of the passage windows that are fully covered by the match ending at their last word."""
    last_words = concat_ranges(
        lengths_to_offsets(window_counts + min_words - 1)[:-1] + min_words - 1,
        window_counts,
    )
    return automaton.matching_statistics(passages)[last_words] >= min_words


def _build_broadcast_finder(
    reference: DataFrame, min_words: int, shard_passages: int
) -> _WindowFinder:
    def serialize_automata(batches: Batches) -> Batches:
        for shard, automaton in _iter_shard_automata(batches, shard_passages):
            arrays = {"anchors": pc.unique(shard["anchor"]), **automaton._asdict()}
            yield pa.record_batch(
                {
                    name: list_array([0, len(values)], values)
                    for name, values in arrays.items()
                }
            )

    automata_table = (
        _partition_by_anchor(reference)
        .mapInArrow(serialize_automata, _AUTOMATON_SCHEMA)
        .toArrow()
    )
    anchors = pc.list_flatten(automata_table["anchors"]).to_numpy()
    order = np.argsort(anchors)
    shard_indices = np.append(
        pc.list_parent_indices(automata_table["anchors"]).to_numpy()[order], -1
    )
    broadcast_index = reference.sparkSession.sparkContext.broadcast(
        (anchors[order], shard_indices, automata_table.drop_columns("anchors"))
    )

    def find_repeated_windows(_: pa.RecordBatch, words: TokenizedTexts) -> np.ndarray:
        known_anchors, anchor_to_shard, automata = broadcast_index.value
        passages = _split_passages(words, min_words)
        shards = anchor_to_shard[find(known_anchors, passages.anchor)]
        repeated_starts = [passages.first[:0]]
        for shard in np.unique(shards[shards >= 0]):
            vocabulary, *arrays = (column[shard].values for column in automata.columns)
            automaton = SuffixAutomaton(
                vocabulary, *(values.to_numpy() for values in arrays)
            )
            starts = passages.first[shards == shard]
            window_counts = passages.windows[shards == shard]
            passage_texts = pa.array(
                words.phrases(starts, window_counts + min_words - 1), pa.string()
            )
            repeated_starts.append(
                concat_ranges(starts, window_counts)[
                    _repeated_window_mask(
                        automaton, passage_texts, window_counts, min_words
                    )
                ]
            )
        return np.concatenate(repeated_starts)

    return find_repeated_windows


def _find_unique_windows(
    singletons: DataFrame, reference: DataFrame, min_words: int, shard_passages: int
) -> DataFrame:
    """Return each document's unique windows: those in singleton passages and those with no match in their shard."""
    shards = _partition_by_anchor(
        _split_skewed_anchors(reference, min_words, shard_passages)
    )
    unmatched = shards.mapInArrow(
        partial(_find_unmatched_windows, min_words, shard_passages), _POSITION_SCHEMA
    )
    unique_windows = singletons.unionByName(_group_runs_by_document(unmatched))
    return unique_windows.groupBy("place").agg(
        F.flatten(F.collect_list("unique")).alias("unique")
    )


def _find_unmatched_windows(
    min_words: int, shard_passages: int, batches: Batches
) -> Batches:
    """Yield runs of reference windows that occur once. Unlike repeated windows, each has a single source position."""
    for shard, automaton in _iter_shard_automata(batches, shard_passages):
        window_counts = shard["windows"].to_numpy()
        offsets = lengths_to_offsets(window_counts)
        passage_indices, run_starts, run_stops = _find_marked_runs(
            ~_repeated_window_mask(
                automaton, shard["passage"], window_counts, min_words
            ),
            offsets,
        )
        starts_in_doc = (
            shard["start"].to_numpy()[passage_indices]
            + run_starts
            - offsets[passage_indices]
        )
        positions = shard.select(["doc_id", "text_hash"]).take(passage_indices)
        positions = positions.append_column(
            "start", pa.array(starts_in_doc, pa.int32())
        )
        yield positions.append_column(
            "windows", pa.array(run_stops - run_starts, pa.int32())
        )


def _find_non_unique_windows(
    min_words: int, batch: pa.RecordBatch, words: TokenizedTexts
) -> np.ndarray:
    _, window_starts = words.windows(min_words)
    return window_starts[~_unique_window_mask(batch, words)[window_starts]]


def _find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and stop of each maximal run of true values, split at segment ``offsets``."""
    bounds = np.union1d(run_offsets(mask), offsets)
    is_marked = mask[bounds[:-1]]
    starts = bounds[:-1][is_marked]
    stops = bounds[1:][is_marked]
    return np.searchsorted(offsets, starts, side="right") - 1, starts, stops


def _remove_repeated_windows(
    finder: _WindowFinder,
    min_words: int,
    carried: list[str],
    names: list[str],
    batches: Batches,
) -> Batches:
    for batch in slice_text_batches(batches):
        words = tokenize_words(batch["text"])
        repeated_starts = finder(batch, words)
        text_indices, span_starts, span_stops = _find_marked_runs(
            range_coverage_mask(
                repeated_starts, repeated_starts + min_words, len(words.starts)
            ),
            words.offsets,
        )
        span_offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            [
                span_starts - words.offsets[text_indices],
                span_stops - words.offsets[text_indices],
            ],
            ["start", "stop"],
        )
        removed_counts = np.diff(
            lengths_to_offsets(span_stops - span_starts)[span_offsets]
        )
        remaining_texts = _remove_word_spans(
            batch["text"], words, span_starts, span_stops, span_offsets
        )
        results = [
            words.counts,
            removed_counts,
            list_array(span_offsets, spans),
            remaining_texts,
        ]
        yield pa.record_batch(batch.select(carried).columns + results, names=names)


def _remove_word_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    span_starts: np.ndarray,
    span_stops: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from each text."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1).tolist()
    span_byte_bounds = (
        np.column_stack((words.starts[span_starts], words.stops[span_stops - 1]))
        .ravel()
        .tolist()
    )
    remaining_texts = []
    for (text_start, text_stop), (span_lo, span_hi) in zip(
        pairwise(text_offsets), pairwise(span_offsets.tolist())
    ):
        bounds = [
            text_start,
            *span_byte_bounds[2 * span_lo : 2 * span_hi],
            text_stop - 1,
        ]
        head, *rest = (
            words.data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        remaining_texts.append(head + b"".join(segment.lstrip() for segment in rest))
    return pa.array(remaining_texts, pa.string())

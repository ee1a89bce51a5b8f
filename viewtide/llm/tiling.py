"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from viewtide.llm.batches import lengths_to_offsets
from viewtide.llm.words import rolling_hashes


class Tile(NamedTuple):
    """A match of ``length`` tokens between an item and a document, with its start offset in each."""

    item_start: int
    doc_start: int
    length: int


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens until none of at least ``min_length`` remains.

    Ties are broken by the earliest start in the item, then in the document.
    """
    item_marks = np.zeros(len(item), bool)
    doc_marks = np.zeros(len(doc), bool)

    def has_common_run(length: int) -> bool:
        return np.isin(
            _hash_unmarked_runs(item, item_marks, length)[1],
            _hash_unmarked_runs(doc, doc_marks, length)[1],
        ).any()

    tiles, max_length = [], min(len(item), len(doc))
    while max_length >= min_length and has_common_run(min_length):
        length = min_length
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if has_common_run(mid) else (length, mid - 1)
            )
        tiles += _mark_tiles(item, item_marks, doc, doc_marks, length)
        max_length = length - 1
    return tiles


def _hash_unmarked_runs(
    tokens: np.ndarray, marks: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each run of ``length`` unmarked tokens."""
    cumulative_marks = lengths_to_offsets(marks)
    starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
    return starts, rolling_hashes(tokens, length)[starts]


def _mark_tiles(
    item: np.ndarray,
    item_marks: np.ndarray,
    doc: np.ndarray,
    doc_marks: np.ndarray,
    length: int,
) -> list[Tile]:
    """Mark and return all tiles of the given length.

    Existing tiles are at least as long, so checking a run's endpoints is enough to detect an overlap.
    """
    item_starts, item_hashes = _hash_unmarked_runs(item, item_marks, length)
    doc_starts, doc_hashes = _hash_unmarked_runs(doc, doc_marks, length)
    is_shared = np.isin(doc_hashes, item_hashes)
    doc_starts_by_hash = defaultdict(list)
    for start, run_hash in zip(
        doc_starts[is_shared][::-1].tolist(), doc_hashes[is_shared][::-1].tolist()
    ):
        doc_starts_by_hash[run_hash].append(start)
    tiles = []
    for start, run_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        while doc_starts_by_hash[run_hash] and not (
            item_marks[start] or item_marks[start + length - 1]
        ):
            doc_start = doc_starts_by_hash[run_hash].pop()
            item_span = slice(start, start + length)
            doc_span = slice(doc_start, doc_start + length)
            if not (
                doc_marks[doc_start] or doc_marks[doc_start + length - 1]
            ) and np.array_equal(item[item_span], doc[doc_span]):
                item_marks[item_span] = doc_marks[doc_span] = True
                tiles.append(Tile(start, doc_start, length))
    return tiles

"""Executor-side helpers for slicing Arrow batches to a bounded size and for index arithmetic on flat arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 1024


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys`` using binary search, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the indices covered by any range. Ranges may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches at row boundaries into slices of about 1 MB of text to bound a task's memory usage."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch[column]).to_numpy(), _SLICE_BYTES // _SLICE_ROWS
        )
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no key spans two batches. The caller must bound the rows per key."""
    buffered = None
    for batch in filter(len, batches):
        combined = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        buffered = combined.slice(last_group_start)
    if buffered is not None:
        yield buffered

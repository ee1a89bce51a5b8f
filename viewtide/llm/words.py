"""Vectorized word tokenization and hashing, with words stored as byte ranges in a shared buffer."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtide.llm.batches import lengths_to_offsets, segment_ids, concat_ranges

# Lookup tables that flag which byte values are part of a word.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` has the words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``length``-word window within a single text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return segment_ids(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def phrases(self, first_word: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return each span of one or more words as a phrase joined by single spaces."""
        sizes = self.stops - self.starts + 1
        byte_offsets = lengths_to_offsets(sizes)
        gap_sizes = self.starts - np.concatenate(([0], self.stops + 1))[:-1]
        keep_mask = np.repeat(
            np.tile([False, True], len(sizes)),
            np.column_stack((gap_sizes, sizes)).ravel(),
        )
        normalized = np.frombuffer(self.data, np.uint8, len(keep_mask))[keep_mask]
        normalized[byte_offsets[1:] - 1] = ord(" ")
        data = normalized.tobytes()
        return [
            data[start:stop]
            for start, stop in zip(
                byte_offsets[first_word].tolist(),
                (byte_offsets[first_word + lengths] - 1).tolist(),
            )
        ]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = self.stops - self.starts
        hashes = mix_hashes(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        num_tail_chunks = (sizes[long_words] - 1) // 8
        word_index = np.repeat(long_words, num_tail_chunks)
        offset = 8 * concat_ranges(np.ones_like(num_tail_chunks), num_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_index] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_index] - offset, 8)]
        )
        np.add.at(
            hashes,
            word_index,
            mix_hashes(
                tail_chunks + offset.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
            ),
        )
        return hashes


def tokenize_words(
    texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE
) -> TokenizedTexts:
    """Tokenize texts into words. Texts must be non-null, and each is followed by one space in the buffer."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([*encoded, b" " * 8])
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_byte_table), bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    stops = boundaries[1::2].copy()
    return TokenizedTexts(
        data,
        starts,
        stops,
        np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        ),
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``length`` values, using one prefix sum modulo 2**64."""
    if len(hashes) < length:
        return hashes[:0]
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64)),
        out=prefix_sums[1:],
    )
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return window_sums * np.cumprod(
        np.full(len(window_sums), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )

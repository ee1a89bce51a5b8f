"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each task pre-tokenizes a batch of texts into words and flattens the symbols of the distinct words into one array.
Each iteration then merges the lowest-ranked pair of every word in one vectorized step. There is no shuffle, and only
the vocabulary is sent to the executors.
"""

import json
import os
import unicodedata
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from viewtide.llm.batches import (
    Batches,
    find,
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from viewtide.llm.frames import map_texts, select_id_and_text

# The split pattern implied by the ByteLevel pre-tokenizer in a tokenizer file.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Any character outside the Latin, Greek and Cyrillic letters, common punctuation, kana, common Han and Hangul.
_VERSION_DEPENDENT = regex.compile(
    r"[^\x00-\u04FF\u1E00-\u206F\u3000-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3\uFF01-\uFF5E]"
)
_NO_MERGE = np.iinfo(np.int32).max


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Raises ValueError for unsupported settings."""

    def __init__(self, spec: dict):
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        alphabet = _bytes_to_unicode()
        vocab = model["vocab"]
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_stage_steps(spec["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _get_pretokenizer_pattern(
                _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
            )
        )
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(spec))
        self._library_normalizer = hf_tokenizer.normalizer
        self._library_splitter = hf_tokenizer.pre_tokenizer

        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + (model["end_of_word_suffix"] or "")] for char in alphabet],
            np.int32,
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pair_ids = np.array(
            [(vocab[left], vocab[right]) for left, right in merges], np.int32
        ).reshape(-1, 2)
        keys = _pair_keys(pair_ids[:, 0], pair_ids[:, 1])
        self._pair_keys = np.sort(keys)
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._longest_token = max(map(len, vocab))

        # Without a decoder, decoding joins the raw token strings with spaces.
        self._byte_of = char_to_byte = {
            char: byte for byte, char in enumerate(alphabet)
        }
        to_bytes = (
            (lambda name: bytes(map(char_to_byte.get, name)))
            if spec["decoder"]
            else str.encode
        )
        id_to_bytes = {token_id: to_bytes(name) for name, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: name.encode() for name, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if spec["decoder"] else b" "

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
        ) as file:
            return cls(json.load(file))

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text as token IDs. Special tokens in the text are recognized, but none are added."""
        words, special_ids, text_offsets = self._split(texts)
        dict_encoded = pa.array(words, pa.large_string()).dictionary_encode()
        tokens, counts = self._merge(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.fill_null(-1).to_numpy().copy()
        word_indices[word_indices < 0] = len(counts) + np.arange(len(special_ids))
        tokens = np.concatenate((tokens, np.array(special_ids, np.int32)))
        counts = np.concatenate((counts, np.ones(len(special_ids), np.int64)))
        ordered_tokens = tokens[
            concat_ranges(
                lengths_to_offsets(counts)[word_indices], counts[word_indices]
            )
        ]
        return list_array(
            lengths_to_offsets(counts[word_indices])[text_offsets], ordered_tokens
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        valid_offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            list_array(offsets, token_bytes.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _split(
        self, texts: Iterable[str]
    ) -> tuple[list[str | None], list[int], list[int]]:
        """Return all words (with None for each special token), the special token IDs, and the text offsets."""
        words, special_ids, offsets = [], [], [0]
        for text in texts:
            for index, part in enumerate(self._specials.split(text)):
                if index % 2:
                    words.append(None)
                    special_ids.append(self._special_ids[part])
                else:
                    words += self._words(part)
            offsets.append(len(words))
        return words, special_ids, offsets

    def _words(self, text: str) -> list[str]:
        """Normalize a text and pre-tokenize it into words.

        Python and the tokenizers library use different Unicode versions. Text that could be affected falls back to
        the library's slower normalizer and pre-tokenizer.
        """
        if _VERSION_DEPENDENT.search(text):
            text = (
                self._library_normalizer.normalize_str(text)
                if self._library_normalizer
                else text
            )
            pre_tokens = self._library_splitter.pre_tokenize_str(text)
            return [
                bytes(map(self._byte_of.get, pre_token)).decode()
                for pre_token, _ in pre_tokens
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges, and return the flattened token IDs and the token count per word."""
        sizes = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, sizes.sum())
        last_indices = np.cumsum(sizes) - 1
        symbols = self._inner_ids[data]
        word_ids = segment_ids(sizes)
        symbols[last_indices] = self._final_ids[data[last_indices]]
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            word_offsets = run_offsets(word_ids)
            lengths = np.diff(word_offsets)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), lengths
            )
            active_mask = min_ranks != _NO_MERGE
            merge_mask = ranks == min_ranks
            if lengths.max() > 3 * self._longest_token:
                merge_mask |= _local_minima_mask(ranks, self._longest_token)
            finished_symbols.append(symbols[~active_mask])
            finished_word_ids.append(word_ids[~active_mask])

            left = _drop_overlapping_merges(np.flatnonzero(active_mask & merge_mask))
            symbols[left] = self._merged_ids[ranks[left]]
            ranks[left], active_mask[left + 1] = -1, False
            symbols = symbols[active_mask]
            word_ids = word_ids[active_mask]
            ranks = ranks[active_mask]
            merged_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate(
                (merged_indices, np.maximum(merged_indices - 1, 0))
            )
            ranks[stale_indices] = self._ranks(symbols, word_ids, stale_indices)
        word_ids = np.concatenate(finished_word_ids)
        return np.concatenate(finished_symbols)[
            np.argsort(word_ids, kind="stable")
        ], np.bincount(word_ids, minlength=len(words))

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index in ``left``. Equal pairs share one binary search."""
        right = np.minimum(left + 1, len(symbols) - 1)
        pairs = pa.array(_pair_keys(symbols[left], symbols[right])).dictionary_encode()
        ranks = self._pair_ranks[find(self._pair_keys, pairs.dictionary.to_numpy())][
            pairs.indices.to_numpy()
        ]
        return np.where(
            (right > left) & (word_ids[left] == word_ids[right]), ranks, _NO_MERGE
        )


def encode_texts(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, without truncation. Null or empty text yields no tokens."""
    return map_texts(
        select_id_and_text(docs_df),
        lambda texts: [tokenizer.encode(texts.to_pylist())],
        "token_ids array<int>",
    )


def decode_ids(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded`` text for each row. A null or empty list yields empty text."""
    tokens_df = encoded_df.select("doc_id", F.col("token_ids").cast("array<int>"))

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                yield chunk.append_column(
                    "decoded", tokenizer.decode(chunk["token_ids"])
                )

    return tokens_df.mapInArrow(
        decode, StructType([*tokens_df.schema, StructField("decoded", StringType())])
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _local_minima_mask(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Mark pairs with no lower rank within ``radius`` positions and no equal rank immediately before them.

    With tokens of at most ``radius`` symbols, no earlier merge can affect such a pair, so merging it now gives the same
    result. This lets a very long word merge at many positions per iteration instead of one rank at a time.
    """
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), radius)), 1, "edge"
    )
    local_mins = np.repeat(
        np.minimum.reduce([block_mins[:-2], block_mins[1:-1], block_mins[2:]]), radius
    )[: len(ranks)]
    mask = (ranks == local_mins) & (ranks != _NO_MERGE)
    mask[1:] &= ranks[1:] != ranks[:-1]
    return mask


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so that ``aaa`` merges only its first two symbols."""
    indices = np.arange(len(positions))
    offsets = run_offsets(positions - indices)
    return positions[(indices - np.repeat(offsets[:-1], np.diff(offsets))) % 2 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The Lowercase normalizer works per character, so a sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent pattern that skips the no-op replacement of single spaces.
            return partial(regex.compile(r"\s(?:\s+|(?<! ))").sub, " ")
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


def _validate_tokenizer_spec(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    if model["type"] != "BPE" or (decoder and decoder["type"] != "ByteLevel"):
        raise ValueError(
            "Only BPE models with a byte-level decoder, or none, are supported."
        )
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if unsupported:
        raise ValueError(f"Unsupported tokenizer settings: {sorted(set(unsupported))}")

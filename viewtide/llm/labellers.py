"""Heuristic labelling functions for text quality. They are noisy, so the quality classifier learns their accuracy."""

from collections.abc import Sequence
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.batches import segment_ids, run_offsets
from viewtide.llm.frames import evaluate_once, map_texts, text_or_empty
from viewtide.llm.words import tokenize_words

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot imbecile jerk loser moron pathetic "
    "scum scumbag stupid trash worthless"
).split()

_SYMBOL_CHARS = "!#$%&*<=>^_{|}~"
_COUNT_COLUMNS = (
    "words",
    "distinct",
    "marked",
    "decorated",
    "shouted",
    "sentence_ends",
    "short",
)
_MIN_WORDS = 20
_WORDS_PER_INSULT = 200


def word_counts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the word counts that the labellers use as input.

    The columns count all ``words``, ``distinct`` words, and words that end in a symbol (``marked``), end in two
    symbols or are a lone symbol (``decorated``), start with two uppercase letters (``shouted``), end a sentence
    (``sentence_ends``), or are two or three bytes long (``short``).
    """
    return map_texts(
        df, _count_word_types, ", ".join(f"`{name}` long" for name in _COUNT_COLUMNS)
    )


def heuristic_votes() -> dict[str, Column]:
    """Return each rule's vote on ``word_counts``: 1 good, -1 bad, 0 abstain. Common defects trigger several rules."""
    num_words = F.col("words")
    num_distinct = F.col("distinct")
    symbol_ratio, decorated_ratio, caps_ratio, sentence_ratio, short_ratio = (
        F.col(name) / F.greatest(num_words, F.lit(1)) for name in _COUNT_COLUMNS[2:]
    )
    has_min_words = num_words >= _MIN_WORDS
    # Vocabulary size grows roughly with the square root of text length. A repeated phrase should not count as prose.
    is_diverse = (num_words > 0) & (
        ~has_min_words | (num_distinct >= 2.5 * F.sqrt(num_words))
    )
    return {
        "few_marks": _vote(
            good=is_diverse & (symbol_ratio < 0.02), bad=symbol_ratio > 0.1
        ),
        "no_decoration": _vote(bad=decorated_ratio > 0.1),
        "no_shouting": _vote(bad=caps_ratio > 0.5),
        "has_sentences": _vote(
            good=is_diverse & sentence_ratio.between(0.02, 0.3) & (symbol_ratio < 0.1),
            bad=has_min_words & ~sentence_ratio.between(0.005, 0.5),
        ),
        "has_function_words": _vote(
            good=is_diverse & short_ratio.between(0.15, 0.7),
            bad=has_min_words & ~short_ratio.between(0.08, 0.9),
        ),
        "rich_vocabulary": _vote(bad=~is_diverse),
        "not_one_phrase": _vote(
            bad=(num_words >= 10) & (num_distinct * 4 <= F.least(num_words, F.lit(400)))
        ),
    }


def learn_insults(
    examples: DataFrame,
    min_texts: int = 3,
    min_toxic_ratio: float = 0.8,
    max_words: int = 4096,
) -> list[str]:
    """Return words in any language that predict ``toxic``, sorted by descending frequency, then alphabetically.

    A word qualifies if it appears in at least ``min_texts`` toxic texts and at least ``min_toxic_ratio`` of the texts
    containing it are toxic. Duplicate texts count once, as toxic if any copy is. Null texts and labels are ignored.
    """
    labelled = examples.filter(F.col("toxic").isNotNull())
    texts = labelled.groupBy(text_or_empty().alias("text")).agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    words = texts.select(
        "toxic",
        F.explode(F.array_distinct(_extract_words(F.col("text")))).alias("word"),
    )
    counts = words.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    toxic_words = counts.filter(
        (F.col("toxic") >= min_texts)
        & (F.col("toxic") / F.col("texts") >= min_toxic_ratio)
    )
    return [
        row["word"]
        for row in toxic_words.orderBy(F.desc("toxic"), "word").take(max_words)
    ]


def is_abusive(text: Column, learned_insults: Sequence[str] = ()) -> Column:
    """Flag text containing a common insult for review. Expect false positives such as "take out the trash".

    Words in ``learned_insults`` can match by chance, so they require two distinct matches and one match per 200 words.
    """
    common_insults = [insult + suffix for insult in INSULTS for suffix in ("", "s")]

    def check_words(words: Column) -> Column:
        def meets_threshold(matches: Column) -> Column:
            is_dense = (F.size(F.array_distinct(matches)) >= 2) & (
                F.size(matches) >= F.size(words) / _WORDS_PER_INSULT
            )
            return is_dense | F.exists(matches, lambda word: word.isin(common_insults))

        return evaluate_once(
            F.filter(
                words, lambda word: word.isin([*common_insults, *learned_insults])
            ),
            meets_threshold,
        )

    return evaluate_once(_extract_words(text), check_words)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def _vote(bad: Column, good: Column | None = None) -> Column:
    return (F.lit(0) if good is None else good.cast("int")) - bad.cast("int")


def _count_word_types(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize_words(texts)
    data = np.frombuffer(words.data, np.uint8)
    text_indices = segment_ids(words.counts)
    lengths = words.stops - words.starts

    def is_char_in(characters: str, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(characters.encode()))[data[positions]]

    ends_with_symbol = is_char_in(_SYMBOL_CHARS, words.stops - 1)
    type_masks = [
        ends_with_symbol,
        ends_with_symbol
        & ((lengths == 1) | is_char_in(_SYMBOL_CHARS, words.stops - 2)),
        is_char_in(ascii_uppercase, words.starts)
        & is_char_in(ascii_uppercase, words.starts + 1),
        is_char_in(".?!", words.stops - 1),
        (lengths == 2) | (lengths == 3),
    ]
    sorted_keys = np.sort(
        text_indices << 48 | (words.hashes() >> np.uint64(16)).astype(np.int64)
    )
    distinct_word_texts = sorted_keys[run_offsets(sorted_keys)[:-1]] >> 48
    return [
        np.bincount(indices, minlength=len(texts))
        for indices in (
            text_indices,
            distinct_word_texts,
            *(text_indices[mask] for mask in type_masks),
        )
    ]

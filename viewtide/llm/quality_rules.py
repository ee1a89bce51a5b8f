"""Quality rules: fixed thresholds on length and repetition, then a likelihood ratio against trusted text.

Unigrams and bigrams are hashed into a fixed number of buckets, and separate multinomials are fitted to a trusted target
and to the raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A document's
score is the mean of log(target / raw) over its n-grams. Everything uses built-in Spark functions: one scan fits the
weights, another scores the documents, and only bucket counts are shuffled.

N-grams are built from ``word_shapes``. With plain words, clean text that covers a rare topic or is heavily duplicated
would look specific to the raw corpus and be filtered out.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.frames import (
    evaluate_once,
    word_shapes,
    prefilter_by_key,
    select_id_and_text,
    text_or_empty,
    word_array,
)
from viewtide.workspace import materialize

MAX_BROADCAST_IDS = 2_000_000
# Weights are fixed-point integers (thousandths), so per-document sums are exact and reproducible across clusters.
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive thresholds that a document must meet.

    The default ratio rejects text whose typical n-gram is over seven times rarer in the target than in the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -2.0


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 16_384,
    smoothing: float = 1.0,
) -> list[int]:
    """Return log(target / raw) per bucket, in thousandths. Raw is all ``docs``; the target is those with a trusted id.

    ``smoothing`` is added to each raw count, and proportionally to each target count, to down-weight rare buckets.
    Null, duplicate and unknown ids in ``trusted`` are ignored. If there is no trusted text, all weights are zero.
    """
    bigrams = _flag_trusted(select_id_and_text(docs), trusted).select(
        "trusted", F.explode(_word_shape_bigrams(F.col("text"))).alias("pair")
    )
    ngrams = bigrams.select(
        "trusted",
        F.explode(F.array(*_ngram_buckets(F.col("pair"), num_buckets))).alias("bucket"),
    )
    counts = (
        ngrams.dropna(subset="bucket")
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    )
    all_buckets = Window.partitionBy()
    target_fraction = F.nullif(F.sum("target").over(all_buckets), F.lit(0)) / F.sum(
        "raw"
    ).over(all_buckets)
    ratio = (F.col("target") / target_fraction + smoothing) / (F.col("raw") + smoothing)
    weights = dict(
        counts.select(
            "bucket", F.round(F.log(ratio) * _WEIGHT_SCALE).cast("int")
        ).collect()
    )
    return [weights.get(bucket) or 0 for bucket in range(num_buckets)]


def evaluate_quality(
    docs: DataFrame,
    weights: Sequence[int],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols``: the number of characters from the set ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    - ``base_failed``: whether the text is too short or too repetitive. Null and blank texts count as too short.
    - ``log_ratio``: the mean of ``weights`` over the text's n-grams, or zero if it has none.
    """
    return docs.select(
        "doc_id", F.inline(F.array(_evaluate_rules(text_or_empty(), weights, limits)))
    )


def drop_low_quality(
    docs: DataFrame,
    weights: Sequence[int],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, filtering during the scan."""
    return docs.filter(_evaluate_rules(text_or_empty(), weights, limits)["kept"])


def _flag_trusted(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add a ``trusted`` flag (true or null). With too many ids to broadcast, only likely matches are shuffled."""
    trusted_ids = materialize(trusted.select("doc_id").distinct()).withColumn(
        "trusted", F.lit(True)
    )
    if trusted_ids.count() <= MAX_BROADCAST_IDS:
        return texts.join(F.broadcast(trusted_ids), "doc_id", "left")
    candidates, unmatched = prefilter_by_key(texts, trusted_ids, "doc_id")
    return candidates.join(trusted_ids, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _evaluate_rules(
    text: Column, weights: Sequence[int], limits: QualityThresholds
) -> Column:
    def compute_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            _mean_weight(text, weights).alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > limits.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < limits.min_words) | is_repetitive
        passed = ~base_failed & (metrics["log_ratio"] >= limits.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return evaluate_once(
        evaluate_once(word_array(text), compute_metrics), apply_thresholds
    )


def _sliding_window_slices(values: Column, window_size: int) -> list[Column]:
    """Return ``window_size`` slices, where slice ``i`` holds element ``i`` of every sliding window."""
    return [
        F.slice(
            values, offset + 1, F.greatest(F.size(values) - window_size + 1, F.lit(0))
        )
        for offset in range(window_size)
    ]


def _word_shape_bigrams(text: Column) -> Column:
    """Return (``word``, ``next``) pairs of consecutive word shapes. ``next`` is null for the last word."""

    def zip_with_next(words: Column) -> Column:
        return F.arrays_zip(
            words.alias("word"), F.slice(words, 2, F.size(words)).alias("next")
        )

    return evaluate_once(word_shapes(text), zip_with_next)


def _ngram_buckets(pair: Column, num_buckets: int) -> tuple[Column, Column]:
    """Return a pair's unigram and bigram hash buckets. The bigram bucket is null if there is no next word."""
    unigram = F.hash(pair["word"])
    bigram = F.when(pair["next"].isNotNull(), F.hash(pair["word"], pair["next"]))
    return F.pmod(unigram, F.lit(num_buckets)), F.pmod(bigram, F.lit(num_buckets))


def _mean_weight(text: Column, weights: Sequence[int]) -> Column:
    # The optimizer constant-folds this JSON string into an array; separate literals would cost one JVM call per weight.
    weight_lookup = F.from_json(F.lit(json.dumps(list(weights))), "array<bigint>")
    zero = F.lit(0).cast("long")

    def add_weights(acc: Column, pair: Column) -> Column:
        unigram, bigram = _ngram_buckets(pair, len(weights))
        return acc + weight_lookup[unigram] + F.coalesce(weight_lookup[bigram], zero)

    def compute_mean(pairs: Column) -> Column:
        return (
            F.aggregate(pairs, zero, add_weights)
            / F.greatest(2 * F.size(pairs) - 1, F.lit(1))
            / _WEIGHT_SCALE
        )

    return evaluate_once(_word_shape_bigrams(text), compute_mean)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    return evaluate_once(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _find_repeat_candidates(words: Column) -> Column:
    """Return the start positions of trigrams with a duplicate hash. Sorting integer keys finds them cheaply."""
    position_mask = F.lit(2**32 - 1)

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        trigram_hash = F.hash(
            word, F.get(words, position + 1), F.get(words, position + 2)
        )
        return F.shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(position)

    def select_duplicate_hashes(keys: Column) -> Column:
        def match_previous(key: Column, index: Column) -> Column:
            previous_key = F.get(keys, index - 1)
            return F.when(
                F.shiftright(key.bitwiseXOR(previous_key), 32) == 0,
                F.array(previous_key, key),
            )

        return F.array_distinct(
            F.flatten(F.array_compact(F.transform(keys, match_previous)))
        )

    keys = F.sort_array(
        F.transform(_sliding_window_slices(words, 3)[0], pack_hash_and_position)
    )
    return F.transform(
        evaluate_once(keys, select_duplicate_hashes),
        lambda key: key.bitwiseAND(position_mask).cast("int"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Candidates are sorted by text so that duplicates are adjacent."""

    def trigram_at(position: Column) -> Column:
        trigram_text = F.concat_ws(
            " ", *(F.get(words, position + offset) for offset in range(3))
        )
        return F.struct(trigram_text.alias("words"), position.alias("place"))

    def positions_if_equal(left: Column, right: Column) -> Column:
        positions = [
            trigram["place"] + offset
            for trigram in (left, right)
            for offset in range(3)
        ]
        return F.when(left["words"] == right["words"], F.array(*positions))

    trigrams = F.sort_array(F.transform(_find_repeat_candidates(words), trigram_at))
    repeated_positions = evaluate_once(
        trigrams,
        lambda sorted_trigrams: F.zip_with(
            *_sliding_window_slices(sorted_trigrams, 2), positions_if_equal
        ),
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(repeated_positions))))

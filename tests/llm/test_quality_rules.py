import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    add_conflicting_columns,
    split_on_whitespace,
)
from viewtide.llm import quality_rules
from viewtide.llm.quality_rules import (
    fit_log_ratios,
    evaluate_quality,
    drop_low_quality,
)


def reference_quality_metrics(text):
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_metrics_match_reference_including_at_thresholds(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\na b c\n a b c\n \n \na b c\r\na b c",
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:50]),
        " ".join(distinct_words[:75] + distinct_words[:25]),
        " ".join(distinct_words[:74] + distinct_words[:25]),
        generate_prose(1, 100_000),
        "again and " * 50_000,
    ]

    rows = collect_sorted_by_id(
        evaluate_quality(
            add_conflicting_columns(make_documents_df(spark, texts), "kept", "n_words"),
            [0],
        )
    )

    assert [(*row[1:6], row["base_failed"]) for row in rows] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    docs_df = make_documents_df(spark, ["a a", "a b", None])
    # The target set contains 3 of the 6 n-grams: two of the three occurrences of "a", plus "a a".
    a_weight = math.log((2 * 2 + 1) / (3 + 1))
    a_a_weight = math.log((1 * 2 + 1) / (1 + 1))
    unseen_weight = math.log(1 / (1 + 1))

    rows = collect_sorted_by_id(
        evaluate_quality(docs_df, fit_log_ratios(docs_df, ids(spark, [0, 0, None, 77])))
    )

    assert [row["log_ratio"] for row in rows] == pytest.approx(
        [(2 * a_weight + a_a_weight) / 3, (a_weight + 2 * unseen_weight) / 3, 0],
        abs=1e-3,
    )


def test_drops_low_quality_text_and_keeps_heavily_duplicated_clean_text(
    spark, monkeypatch
):
    clean_texts = [generate_prose(seed, 200) for seed in range(100)] + [
        generate_prose(999, 200)
    ] * 60
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            clean_texts + [generate_low_quality_text(seed, 200) for seed in range(20)],
        ),
        "kept",
        "trusted",
    )
    weights = fit_log_ratios(docs_df, ids(spark, range(30)))

    filtered_df = drop_low_quality(docs_df, weights)

    assert filtered_df.columns == docs_df.columns
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == list(
        range(len(clean_texts))
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_IDS", 0)
    assert fit_log_ratios(docs_df, ids(spark, range(30))) == weights


def test_applies_only_base_thresholds_without_trusted_documents(spark):
    docs_df = make_documents_df(
        spark,
        [generate_low_quality_text(0, 80), generate_low_quality_text(0, 80), "short"],
        ids=[1, 1, None],
    )

    rows = collect_sorted_by_id(
        evaluate_quality(docs_df, fit_log_ratios(docs_df, ids(spark, [])))
    )

    assert [(row["doc_id"], row["kept"]) for row in rows] == [
        (1, True),
        (1, True),
        (None, False),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])

    assert (
        evaluate_quality(docs_df, fit_log_ratios(docs_df, ids(spark, [1]))).collect()
        == []
    )

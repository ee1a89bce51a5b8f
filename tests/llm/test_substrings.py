import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
    split_on_whitespace,
)
from viewtide.llm.substrings import strip_duplicate_substrings, deduplicate_substrings
from viewtide.llm.suffix_automaton import build_automaton

parametrize_join_strategies = pytest.mark.parametrize(
    "options",
    [{}, {"max_broadcast_bytes": 0}, {"max_broadcast_bytes": 0, "shard_passages": 3}],
    ids=["broadcast", "in place", "crowded"],
)
PASSAGES = st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=5)


def reference_retained_words(texts, ngram_size):
    words_by_doc = [split_on_whitespace(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    retained_words = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(ngram_size)
        }
        retained_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return retained_words


def assert_matches_reference(rows, texts, ngram_size):
    expected = reference_retained_words(texts, ngram_size)
    assert [split_on_whitespace(row["text"]) for row in rows] == expected
    for row, text, retained_words in zip(rows, texts, expected):
        words = split_on_whitespace(text)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(retained_words),
        )
        for span in reversed(row["removed_spans"]):
            del words[span["start"] : span["stop"]]
        assert words == retained_words


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(indexed=PASSAGES, streamed=PASSAGES)
def test_matching_statistics_return_longest_repeated_suffix_lengths(indexed, streamed):
    passage_counts, streamed = Counter(indexed), [*streamed, "adab"]
    substring_counts = Counter(
        text[start:stop]
        for text in indexed
        for stop in range(len(text) + 1)
        for start in range(stop)
    )
    expected = [
        max(
            (
                stop - start
                for start in range(stop)
                if substring_counts[text[start:stop]] > 1
            ),
            default=0,
        )
        for text in streamed
        for stop in range(1, len(text) + 1)
    ]

    automaton = build_automaton(
        pa.array([" ".join(text) for text in passage_counts]),
        list(passage_counts.values()),
    )

    assert (
        automaton.matching_statistics(
            pa.array([" ".join(text) for text in streamed])
        ).tolist()
        == expected
    )


@parametrize_join_strategies
def test_removes_exactly_the_words_in_duplicate_ngrams(spark, options):
    passage = generate_prose(1, 80)
    at_threshold = generate_prose(2, 35)
    below_threshold = generate_prose(3, 34)
    boilerplate = generate_prose(4, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(seed, 40)} x{seed} {shared_text} y{seed}"
            for seed, shared_text in enumerate([at_threshold, below_threshold] * 2, 10)
        ),
        *(
            f"{generate_prose(seed, 20)} {boilerplate} {generate_prose(seed % 7, 20)}"
            for seed in range(20, 60)
        ),
        f"{passage} {generate_prose(5, 50)}",
        generate_prose(6, 50) + "\n" + passage.replace(" ", " \t"),
        passage.upper(),
        f"{generate_prose(7, 40)} between {generate_prose(7, 40)}",
        "same " * 35,
        "echo " * 36,
        "tick tock " * 5000,
        f"{generate_prose(8, 30_000)} {passage} {generate_prose(9, 100)}",
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "unique", "anchor", "n_words"
    )

    assert_matches_reference(
        collect_sorted_by_id(deduplicate_substrings(docs_df, **options)), texts, 35
    )


@parametrize_join_strategies
def test_removes_overlapping_duplicates_with_small_vocabulary(spark, options):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]

    assert_matches_reference(
        collect_sorted_by_id(
            deduplicate_substrings(make_documents_df(spark, texts), 9, **options)
        ),
        texts,
        9,
    )


@parametrize_join_strategies
def test_treats_rows_with_duplicate_or_null_ids_as_separate_documents(spark, options):
    duplicate_text = generate_prose(1, 50)
    unique_text = generate_prose(2, 50)
    null_id_text = generate_prose(3, 50)
    docs_df = make_documents_df(
        spark,
        [
            duplicate_text,
            duplicate_text,
            unique_text,
            null_id_text,
            f"{duplicate_text} more",
        ],
        ids=[1, 1, 1, None, None],
    )

    actual = Counter(
        (row["doc_id"], row["text"])
        for row in deduplicate_substrings(docs_df, **options).collect()
    )

    assert actual == {
        (1, ""): 2,
        (1, unique_text): 1,
        (None, null_id_text): 1,
        (None, "more"): 1,
    }


def test_stripping_preserves_other_columns_and_remaining_whitespace(spark):
    shared_text = generate_prose(1, 40)
    texts = [
        f" Before\n\n{shared_text}\nafter  it\n",
        shared_text,
        None,
        " untouched\ttext ",
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts),
        "place",
        "text_hash",
        "column_0",
        "n_removed",
        "a.b",
    )

    stripped_df = strip_duplicate_substrings(docs_df)

    assert stripped_df.dtypes == docs_df.dtypes
    assert [row["text"] for row in collect_sorted_by_id(stripped_df)] == [
        " Before\n\nafter  it\n",
        "",
        None,
        " untouched\ttext ",
    ]
    assert collect_sorted_by_id(stripped_df.drop("text")) == collect_sorted_by_id(
        docs_df.drop("text")
    )


@pytest.mark.parametrize("texts", [[], [None, generate_prose(1, 60)]])
def test_corpus_without_duplicates_is_unchanged(spark, texts):
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            strip_duplicate_substrings(make_documents_df(spark, texts))
        )
    ] == texts

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from viewtide.llm.decontamination import drop_contaminated, find_contamination
from viewtide.llm.seeds import find_candidate_pairs
from viewtide.llm.tiling import greedy_tiles

# Synthetic benchmark items.
QUESTION_TOKENS = [f"q{i}" for i in range(40)]
FRENCH_QUESTION = "Qu’est-ce qui a des dents — mais ne mange jamais, même à l’École?"


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def slice_question(start, stop):
    return " ".join(QUESTION_TOKENS[start:stop])


def reference_greedy_tiles(item, doc, min_length):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(item_start, doc_start):
        pairs = zip(
            [*item[item_start:], "end of item"], [*doc[doc_start:], "end of document"]
        )
        return next(
            length
            for length, (item_token, doc_token) in enumerate(pairs)
            if item_token != doc_token
        )

    while True:
        candidates = [
            (-get_match_length(item_start, doc_start), item_start, doc_start)
            for item_start in range(len(item))
            for doc_start in range(len(doc))
        ]
        neg_length, item_start, doc_start = min(candidates, default=(0, 0, 0))
        if (length := -neg_length) < min_length:
            return tiles
        item[item_start : item_start + length], doc[doc_start : doc_start + length] = [
            "item tile"
        ] * length, ["document tile"] * length
        tiles.append((item_start, doc_start, length))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_matches_reference(item, doc, min_length):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_length
    )

    assert tiles == reference_greedy_tiles(item, doc, min_length)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 100])
def test_detects_verbatim_reordered_and_reformatted_items(spark, max_broadcast_bytes):
    expected_coverage = {
        f"{generate_prose(1, 50)} {slice_question(0, 40)} {generate_prose(2, 50)}": 1.0,
        f"{slice_question(30, 40)} so {slice_question(10, 20)} and {slice_question(0, 10)} {generate_prose(3, 50)} {slice_question(20, 30)}": 1.0,
        "QU'EST CE qui a des dents, mais ne mange jamais même à l'école": 1.0,
        f"{generate_prose(4, 200_000)} {slice_question(0, 30)}": 0.75,
        slice_question(0, 20): 0.5,
        slice_question(0, 19): 0.0,
        f"{slice_question(0, 15)} again " * 20: 0.0,
        " gap ".join(
            slice_question(start, start + 4) for start in range(0, 40, 4)
        ): 0.0,
        **dict.fromkeys([*EDGE_CASE_TEXTS, generate_prose(5, 500)], 0.0),
    }
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, slice_question(0, 40)),
            (None, FRENCH_QUESTION),
            (1, slice_question(0, 40)),
            (3, None),
            (4, "one"),
        ],
    )
    docs = add_conflicting_columns(
        make_documents_df(spark, list(expected_coverage)), "key", "matches", "item_id"
    )

    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark_df, max_broadcast_bytes=max_broadcast_bytes)
    )

    assert [(row["coverage"], row["contaminated"]) for row in rows] == [
        (coverage, coverage > 0) for coverage in expected_coverage.values()
    ]
    assert [(match["item_id"], match["tiles"]) for match in rows[0]["matches"]] == [
        (1, [(0, 50, 40)])
    ]
    assert len(rows[1]["matches"][0]["tiles"]) == 4


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_find_contamination_matches_brute_force_tiling(spark, max_broadcast_bytes):
    rng = random.Random(7)
    items = [rng.choices(range(5), k=rng.randint(0, 14)) for _ in range(400)]
    docs = [rng.choices(range(5), k=rng.randint(0, 40)) for _ in range(30)]
    docs.append([token for item in items for token in item])
    expected = {}
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = greedy_tiles(np.array(item, np.uint64), np.array(doc, np.uint64), 3)
            if tiles and sum(tile.length for tile in tiles) / len(item) >= 0.7:
                expected[doc_id, item_id] = tiles
    item_texts, doc_texts = (
        [" ".join(map(str, tokens)) for tokens in sequences]
        for sequences in (items, docs)
    )

    contamination_df = find_contamination(
        make_documents_df(spark, doc_texts),
        make_benchmark_df(spark, list(enumerate(item_texts))),
        3,
        0.7,
        max_broadcast_bytes,
    )

    matches = {
        (row["doc_id"], match["item_id"]): match["tiles"]
        for row in contamination_df.collect()
        for match in row["matches"]
    }
    assert matches == expected


def test_shared_boilerplate_does_not_produce_spurious_candidate_pairs(spark):
    boilerplate = "read the following question and then choose the one best answer"
    items = [
        (
            item_id,
            f"{boilerplate} {' '.join(f'q{item_id}x{position}' for position in range(25))}",
        )
        for item_id in range(200)
    ]
    docs = make_documents_df(
        spark,
        [
            items[7][1],
            *(f"{boilerplate} {generate_prose(seed, 30)}" for seed in range(200)),
        ],
    )

    pairs_df = find_candidate_pairs(
        docs.toDF("text_hash", "text"),
        make_benchmark_df(spark, items).toDF("item", "text"),
        5,
        0.5,
    )

    assert pairs_df.collect() == [(0, 7)]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_drops_only_contaminated_rows_even_with_null_or_duplicate_ids(
    spark, max_broadcast_bytes
):
    leaked_text = slice_question(0, 40)
    clean_text = generate_prose(1, 40)
    docs = add_conflicting_columns(
        make_documents_df(
            spark,
            [leaked_text, clean_text, clean_text, leaked_text, None],
            ids=[1, 1, 1, None, None],
        ),
        "key",
    )

    clean_df = drop_contaminated(
        docs,
        make_benchmark_df(spark, [(1, leaked_text)]),
        max_broadcast_bytes=max_broadcast_bytes,
    )

    assert [tuple(row) for row in collect_sorted_by_id(clean_df)] == [
        (1, clean_text, "own key")
    ] * 2 + [(None, None, "own key")]


def test_empty_corpus_or_benchmark_yields_no_matches(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, FRENCH_QUESTION)]),
        ).collect()
        == []
    )
    assert find_contamination(
        make_documents_df(spark, []),
        make_benchmark_df(spark, [(1, FRENCH_QUESTION)]),
        max_broadcast_bytes=0,
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [FRENCH_QUESTION]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    add_conflicting_columns,
)
from viewtide.llm.quality_classifier import (
    estimate_accuracies,
    fit_insults,
    fit_quality_model,
    score_quality,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 120) for seed in range(300)),
        *(generate_low_quality_text(seed, 120) for seed in range(60)),
    ]
    return fit_quality_model(
        add_conflicting_columns(make_documents_df(spark, texts), "words", "votes"),
        max_training_rows=300,
    )


def test_recovers_known_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.7)

    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_keeps_unseen_prose_and_rejects_low_quality_text(spark, model):
    clean_texts = [
        generate_prose(seed, 40 + seed % 300) for seed in range(1000, 1050)
    ] + [generate_prose(7, 100_000)]
    low_quality_texts = [
        generate_low_quality_text(seed, 40 + seed % 300) for seed in range(2000, 2040)
    ]

    rows = collect_sorted_by_id(
        score_quality(
            add_conflicting_columns(
                make_documents_df(spark, clean_texts + low_quality_texts),
                "score",
                "features",
                "probability",
            ),
            model,
        )
    )

    assert [row["kept"] for row in rows] == [True] * len(clean_texts) + [False] * len(
        low_quality_texts
    )
    assert all(0 <= row["score"] <= 1 and not row["toxic"] for row in rows)


def test_blank_texts_score_zero_and_every_row_is_scored(spark, model):
    rows = collect_sorted_by_id(
        score_quality(
            make_documents_df(spark, [None, "", " \n", " \n"], ids=[1, None, 2, 2]),
            model,
        )
    )

    assert [tuple(row) for row in rows] == [
        (doc_id, 0.0, False, False) for doc_id in (1, 2, 2, None)
    ]


def test_insults_match_whole_words_case_insensitively(spark, model):
    # Synthetic test data.
    texts = ["What a “CLOWN”.", "They were clowning with foolscap."]

    assert [
        row["toxic"]
        for row in collect_sorted_by_id(
            score_quality(make_documents_df(spark, texts), model)
        )
    ] == [True, False]


def test_learns_non_english_insults_from_labels(spark, model):
    # The insults are made up for the test.
    texts = [
        generate_prose(seed, 60) + " Grüblok, zänkor!" * (seed < 8)
        for seed in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 8)) for doc_id in range(200)], LABEL_SCHEMA
    )
    unseen_texts = [
        f"{generate_prose(500, 80)} ZÄNKOR grüblok",
        generate_prose(501, 80),
        "zänkor " * 9,
        f"{generate_prose(502, 9000)} zänkor grüblok",
    ]

    insults = fit_insults(
        add_conflicting_columns(make_documents_df(spark, texts), "toxic", "word"),
        add_conflicting_columns(labels_df, "text"),
    )
    rows = collect_sorted_by_id(
        score_quality(
            make_documents_df(spark, [*unseen_texts, None]), model, insults=insults
        )
    )

    assert insults == ["grüblok", "zänkor"]
    assert [row["toxic"] for row in rows] == [True, False, False, False, False]


def test_learns_no_insults_from_duplicates_nulls_or_missing_labels(spark):
    docs_df = make_documents_df(
        spark,
        ["one text"] * 4 + [None, "", "one more", "one other"],
        ids=[1, 2, 3, 3, 4, 5, 6, None],
    )
    labels = [
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, None),
        (None, 1),
        (99, 1),
    ]

    assert fit_insults(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)) == []
    assert fit_insults(docs_df, spark.createDataFrame([], LABEL_SCHEMA)) == []


def test_model_fit_on_empty_input_returns_neutral_score(spark):
    model = fit_quality_model(make_documents_df(spark, []))

    assert score_quality(make_documents_df(spark, []), model).collect() == []
    assert (
        score_quality(make_documents_df(spark, ["Some text."]), model).first()["score"]
        == 0.5
    )


def test_fit_handles_all_null_texts(spark):
    docs_df = make_documents_df(spark, [None, None])

    assert [
        row["score"]
        for row in score_quality(docs_df, fit_quality_model(docs_df)).collect()
    ] == [0, 0]

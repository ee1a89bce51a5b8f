import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    add_conflicting_columns,
)
from viewtide.llm.language_id import fit_language_model, identify_languages, letter_bits

# Synthetic training sentences.
TRAINING_SAMPLES = [
    (
        "en",
        "the children walked through the village and watched the other boats on the water",
    ),
    (
        "de",
        "die kinder gingen durch das dorf und sahen sich die anderen schiffe auf dem wasser an",
    ),
    ("ru", "дети шли через деревню и смотрели на другие лодки на воде"),
    ("ja", "子どもたちは村を歩いて、水の上のほかの船を見ていました"),
    (None, "a text without a language"),
    ("digits", "12345 !"),
    ("empty", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        add_conflicting_columns(
            spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string"),
            "trigram",
            "count",
        )
    )


def reference_language_profile(text):
    def encode_letter(letter, shift):
        return np.roll(1.0 - 2.0 * letter_bits(np.array([ord(letter)]), 2048)[0], shift)

    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    trigram_counts = Counter(
        word[start : start + 3]
        for word in padded_words
        for start in range(len(word) - 2)
    )
    profile = sum(
        count**0.5 * encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for (a, b, c), count in trigram_counts.items()
    )
    return profile / np.linalg.norm(profile)


def test_identifies_language_of_unseen_text_across_scripts(spark, model):
    texts = [
        "THEY WATCHED THE WATER.",
        "Sie sahen die Kinder",
        "смотрели на деревню",
        "船を見て",
        "the boats " * 200_000,
    ]

    rows = collect_sorted_by_id(
        identify_languages(
            add_conflicting_columns(make_documents_df(spark, texts), "lang", "score"),
            model,
        )
    )

    assert model.languages == ["de", "en", "ja", "ru"]
    assert [row["lang_pred"] for row in rows] == ["en", "de", "ru", "ja", "en"]


def test_score_is_cosine_similarity_of_trigram_hypervectors(spark, model):
    many_trigrams = " ".join(
        chr(0x4E00 + offset) + chr(0x5E00 + offset) for offset in range(1500)
    )
    texts = [
        "the other children, 2 of them, watched",
        f"{TRAINING_SAMPLES[0][1]} " * 30 + many_trigrams,
    ]

    rows = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts, partitions=1), model)
    )

    expected = [
        reference_language_profile(text)
        @ reference_language_profile(TRAINING_SAMPLES[0][1])
        for text in texts
    ]
    assert [row["score"] for row in rows] == pytest.approx(expected, abs=0.005)


def test_rows_without_letters_are_preserved_as_undetermined(spark, model):
    docs = make_documents_df(
        spark, [None, "", "12 ?! 👧", "12 ?! 👧"], ids=[1, None, 2, 2]
    )

    assert collect_sorted_by_id(identify_languages(docs, model)) == [
        (doc_id, "und", 0) for doc_id in (1, 2, 2, None)
    ]


def test_ties_are_broken_alphabetically_by_language(spark):
    model = fit_language_model(
        spark.createDataFrame(
            [("nb", "en to tre"), ("da", "en to tre")], "lang string, text string"
        )
    )

    assert identify_languages(make_documents_df(spark, ["en to tre"]), model).first()[
        1:
    ] == ("da", 1.0)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(spark.createDataFrame([], "lang string, text string"))

    assert identify_languages(make_documents_df(spark, ["some words"]), model).first()[
        1:
    ] == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []

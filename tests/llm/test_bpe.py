import json
import os
import random
import subprocess
import sys

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from viewtide.llm.bpe import Tokenizer, decode_ids, encode_texts

# Synthetic texts covering special tokens, contractions, repeated characters and a very long word.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "It's THEY'LL 'd  we've\n\n  3.14159",
    "a" * 1001 + " " + "ab" * 500 + " " + "!" * 77,
    generate_prose(1, 3000).replace(" ", "").replace(".", ""),
    generate_prose(2, 200_000),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Tokenizer.load(request.param), tokenizers.Tokenizer.from_file(path)


def encode_with_reference(reference, texts):
    return [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]


def test_document_encoding_and_decoding_match_reference(spark, both):
    tokenizer, reference = both
    docs = add_conflicting_columns(
        make_documents_df(spark, TEXTS), "token_ids", "decoded"
    )
    expected = encode_with_reference(reference, [text or "" for text in TEXTS])

    rows = collect_sorted_by_id(decode_ids(encode_texts(docs, tokenizer), tokenizer))

    assert [row["token_ids"] for row in rows] == expected
    assert [row["decoded"] for row in rows] == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("ab' \n1é"), max_size=5))
def test_encoding_matches_reference_for_arbitrary_text(both, texts):
    tokenizer, reference = both

    assert tokenizer.encode(texts).to_pylist() == encode_with_reference(
        reference, texts
    )


@pytest.mark.parametrize(
    "pieces",
    [
        "aaab",
        "etaoinshrdlu",
        "東京の",
        ["-" * 70, "=", "." * 33],
        ["ÃÂ" * 9, "o" * 150],
    ],
)
def test_encoding_matches_reference_for_very_long_words(both, pieces):
    tokenizer, reference = both
    words = [
        "".join(random.Random(length).choices(pieces, k=length))[:length]
        for length in (400, 1001, 50_000)
    ]

    assert tokenizer.encode(words).to_pylist() == encode_with_reference(
        reference, words
    )


def test_pretokenization_and_normalization_match_reference_across_unicode_planes(both):
    tokenizer, reference = both
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(
            f"a{chr(code_point)}̣. " for code_point in code_points[start : start + 16]
        )
        for start in range(0, len(code_points), 16)
    ]

    assert tokenizer.encode(texts).to_pylist() == encode_with_reference(
        reference, texts
    )


def test_byte_level_bpe_round_trip_is_lossless():
    tokenizer = Tokenizer.load("byte_bpe_50k.json")
    texts = [text or "" for text in TEXTS[:-1]]

    assert tokenizer.decode(tokenizer.encode(texts)).to_pylist() == texts


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8():
    tokenizer = Tokenizer.load("byte_bpe_50k.json")
    (letter_id,), emoji_ids = tokenizer.encode(["a", "👧"]).to_pylist()
    ids = pa.array(
        [None, [], [letter_id, None, -1, 10**6, letter_id], emoji_ids[:1]],
        pa.list_(pa.int32()),
    )

    assert tokenizer.decode(ids).to_pylist() == ["", "", "aa", "�"]


def test_preserves_null_ids_and_duplicate_rows_and_handles_empty_input(spark):
    tokenizer = Tokenizer.load("byte_bpe_50k.json")
    docs = make_documents_df(spark, ["a", "a", "b"], ids=[1, 1, None])

    rows = collect_sorted_by_id(decode_ids(encode_texts(docs, tokenizer), tokenizer))

    assert [(row["doc_id"], row["decoded"]) for row in rows] == [
        (1, "a"),
        (1, "a"),
        (None, "b"),
    ]
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_pickled_tokenizer_runs_without_package_installed():
    tokenizer = Tokenizer.load("byte_bpe_50k.json")
    code = "import pickle, sys; sys.modules['viewtide'] = None\n"
    code += "print(pickle.load(sys.stdin.buffer).encode(['a'])[0][0])"

    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", code], input=cloudpickle.dumps(tokenizer)
            )
        )
        == 64
    )


def test_rejects_unsupported_setting_that_affects_token_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8"
    ) as file:
        spec = json.load(file)
    spec["model"]["dropout"] = 0.1

    with pytest.raises(ValueError, match="dropout"):
        Tokenizer(spec)

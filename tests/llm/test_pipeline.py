import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    add_conflicting_columns,
)
from viewtide.llm.bpe import Tokenizer
from viewtide.llm.plans import TOKENIZER_FILE

ITEM = generate_prose(901, 25)
PASSAGE = generate_prose(902, 60)
CLEAN_TEXTS = [generate_prose(seed, 150) for seed in range(30)]
TEXTS_WITH_SHARED_PASSAGE = [
    f"{generate_prose(seed, 80)} end{seed} {PASSAGE}" for seed in (100, 101)
]
DROPPED_TEXTS = [
    *(generate_low_quality_text(seed, 100) for seed in range(8)),
    None,
    "too short",
    CLEAN_TEXTS[3].lower(),
    f"{generate_prose(102, 90)} {ITEM}",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(
        spark, CLEAN_TEXTS + TEXTS_WITH_SHARED_PASSAGE + DROPPED_TEXTS
    )
    tables = {
        "documents": docs.selectExpr(
            "*", "'en' as lang", "'web' as source", "bigint(length(text)) as n_chars"
        ),
        "labels": spark.range(15).selectExpr(
            "id as doc_id", "1 as quality", "0 as toxic"
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    expected_texts = CLEAN_TEXTS + [
        text.removesuffix(PASSAGE) for text in TEXTS_WITH_SHARED_PASSAGE
    ]

    rows = collect_sorted_by_id(corpus_pipeline.run(spark, corpus_dir))

    assert [row["doc_id"] for row in rows] == list(range(len(expected_texts)))
    assert [row["token_ids"] for row in rows] == Tokenizer.load(TOKENIZER_FILE).encode(
        expected_texts
    ).to_pylist()


def test_substring_dedup_recomputes_n_chars(spark, corpus_dir):
    docs = make_documents_df(spark, [*TEXTS_WITH_SHARED_PASSAGE, None]).selectExpr(
        "*", "bigint(length(text)) as n_chars"
    )

    rows = collect_sorted_by_id(
        corpus_pipeline.remove_repeated_passages(spark, docs, corpus_dir)
    )

    assert [row["n_chars"] for row in rows] == [
        len(text) - len(PASSAGE) for text in TEXTS_WITH_SHARED_PASSAGE
    ] + [None]


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("quality_rules", [1, 1, None]),
        ("simhash_near_dedup", [1, 2, None]),
        ("substring_dedup", [1, 1, 2, 3, None]),
        ("benchmark_decontamination", [1, 1, 2, 3, None]),
        ("bpe_encoding", [1, 1, 2, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, corpus_dir, name, expected_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_documents_df(
        spark,
        [CLEAN_TEXTS[1], CLEAN_TEXTS[1], None, "", generate_prose(7, 30_000)],
        ids=[1, 1, 2, 3, None],
    )
    docs = add_conflicting_columns(
        docs,
        "kept",
        "key",
        "fingerprint",
        "text_hash",
        "unique",
        "coverage",
        "token_ids",
    )

    result_df = stage(spark, docs, corpus_dir)

    assert [row["doc_id"] for row in collect_sorted_by_id(result_df)] == expected_ids
    assert result_df.dtypes == docs.dtypes or name == "bpe_encoding"
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []

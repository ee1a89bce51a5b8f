"""Test the plans on the sample dataset against its labels and plain Python reference implementations."""

import hashlib
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tokenizers

from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_substrings import reference_retained_words
from viewtide.llm import plans


def table(sample_dir, name):
    arrow_table = pq.read_table(f"{sample_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(sample_dir):
    return table(sample_dir, "documents")


@pytest.fixture(scope="module")
def is_good(sample_dir):
    return {row["doc_id"]: bool(row["quality"]) for row in table(sample_dir, "labels")}


def test_token_counts_and_digests_match_reference(spark, sample_dir, docs):
    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)
    )
    encoded = [
        reference.encode(doc["text"], add_special_tokens=False).ids for doc in docs
    ]

    assert [
        row[1:]
        for row in collect_sorted_by_id(plans.token_round_trip(spark, sample_dir))
    ] == [
        (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        for ids in encoded
    ]


def test_exact_duplicates_share_hex_fingerprint_and_component(spark, sample_dir, docs):
    rows = collect_sorted_by_id(plans.simhash_components(spark, sample_dir))

    assert all(
        row["fingerprint"] == f"{int(row['fingerprint'], 16):016x}" for row in rows
    )
    assert len({(doc["text"], *row[1:]) for doc, row in zip(docs, rows)}) == len(
        {doc["text"] for doc in docs}
    )


def test_archive_round_trip_preserves_all_pages(spark, sample_dir):
    expected = [
        (page["page_id"], len(page["html"].encode()))
        for page in table(sample_dir, "pages")
    ]

    assert [
        row[:2]
        for row in collect_sorted_by_id(plans.archive_round_trip(spark, sample_dir))
    ] == expected


def test_weak_label_classifier_agrees_with_held_out_labels(spark, sample_dir, is_good):
    rows = [
        row
        for row in plans.weak_label_scores(spark, sample_dir).collect()
        if row["doc_id"] in is_good
    ]
    confusion_matrix = Counter((is_good[row["doc_id"]], row["kept"]) for row in rows)

    assert confusion_matrix[True, False] <= 0.02 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_likelihood_ratio_classifies_documents_that_pass_base_rules(
    spark, sample_dir, is_good
):
    rows = plans.quality_verdicts(spark, sample_dir).filter("not base_failed").collect()
    confusion_matrix = Counter(
        (is_good[row["doc_id"]], row["kept"])
        for row in rows
        if row["doc_id"] in is_good
    )

    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]


def test_substring_dedup_digests_match_reference(spark, sample_dir, docs):
    expected = [
        sha256(" ".join(words))
        for words in reference_retained_words([doc["text"] for doc in docs], 35)
    ]

    assert [
        row["kept_sha256"]
        for row in collect_sorted_by_id(
            plans.repeated_passage_removal(spark, sample_dir)
        )
    ] == expected


def test_detects_all_verbatim_benchmark_contamination(spark, sample_dir, docs):
    items = [item["text"] for item in table(sample_dir, "benchmark")]
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }

    flagged_ids = {
        row["doc_id"]
        for row in plans.benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }

    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 0.1 * len(docs)
    )


def test_eight_shards_are_balanced_by_byte_size(spark, sample_dir):
    shard_sizes = dict(
        plans.even_shards(spark, sample_dir).groupBy("shard").sum("size").collect()
    )

    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, docs):
    rows = collect_sorted_by_id(plans.predicted_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for doc, row in zip(docs, rows)
        if row["held_out"]
    ]

    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0 for doc in docs
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan
from viewtide.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force_pairwise_comparison(spark):
    words = generate_prose(0, 400).split()
    edited_texts = [
        " ".join(["changed"] * (2 * step) + words[2 * step :]) for step in range(3)
    ]
    truncated_texts = [" ".join(words[3 * step :]) for step in range(25)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *truncated_texts,
        generate_prose(1, 60),
        generate_prose(1, 60).upper(),
        "ONE",
        generate_prose(2, 20_000),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    similar_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if hamming_distance(*(fingerprints[doc_id] for doc_id in pair)) <= 4
    ]
    expected = reference_connected_components(range(len(texts)), similar_pairs)

    rows = collect_sorted_by_id(
        near_duplicate_groups(
            add_conflicting_columns(
                make_documents_df(spark, texts), "fingerprint", "root", "first"
            )
        )
    )

    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_id]) > 4
        for doc_id, component_id in expected.items()
    )


@pytest.mark.parametrize("bucket_rows", [2048, 64])
def test_preserves_dense_cluster_connectivity_with_and_without_bucket_splitting(
    spark, bucket_rows
):
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        (
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        )
        - 2**63
        for _ in range(600)
    }
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )

    edges = find_similarity_edges(fingerprints_df, 4, bucket_rows).collect()

    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)
    assert len(edges) < len(similar_pairs) / 5


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_prose(1, 80)
    text_b = generate_prose(2, 80)
    null_id_text = generate_prose(3, 80)
    texts = [
        text_a,
        text_a,
        text_a.upper(),
        text_b,
        text_b,
        null_id_text,
        null_id_text,
        None,
        " ",
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, ids=[4, 4, 9, None, 7, None, None, 2, 3]),
        "key",
        "first",
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert [tuple(row) for row in collect_sorted_by_id(deduplicated_df)] == [
        (*row, "own key", "own first")
        for row in [(2, None), (4, text_a), (7, text_b), (None, null_id_text)]
    ]


def test_texts_are_shuffled_once(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    make_documents_df(session, ["one", "two"]).write.parquet(str(tmp_path / "docs"))

    plan = get_physical_plan(
        drop_near_duplicates(session.read.parquet(str(tmp_path / "docs")))
    )

    # One exchange on the join key shuffles the texts; the other shuffles the IDs to keep.
    assert len(re.findall(r"Exchange hashpartitioning\(\D*key#", plan)) == 2


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []

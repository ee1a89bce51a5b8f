import random
import zlib
from collections import Counter, defaultdict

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
from viewtide.llm import sharding
from viewtide.llm.bin_packing import best_fit_decreasing, find_balanced_capacity
from viewtide.llm.sharding import assign_shards, write_shards

SIZES = st.lists(st.integers(1, 60), max_size=150)


def reference_bin_packing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [items for items in bins if sum(items) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def build_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row["size"] for row in rows_by_shard[shard])
        for shard in range(len(rows_by_shard))
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(sizes=SIZES, capacity=st.integers(1, 120))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    bins = defaultdict(list)
    for run in best_fit_decreasing(build_histogram(sizes), capacity):
        bins[run.bin] += [run.size] * (run.last - run.first + 1)

    assert [bins[bin_id] for bin_id in range(len(bins))] == reference_bin_packing(
        sizes, capacity
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(sizes=SIZES, bins=st.integers(1, 9))
def test_balanced_capacity_fits_all_items_and_is_within_one_item_of_mean(sizes, bins):
    capacity = find_balanced_capacity(build_histogram(sizes), bins)

    assert len(reference_bin_packing(sizes, capacity)) <= bins
    assert capacity <= sum(sizes) / bins + max(sizes, default=0) + 1


def test_shards_match_reference_packing_of_duplicate_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_STRIPE", 7)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng.randrange(40), rng.choice([5, 40])) for _ in range(200)),
        generate_prose(1, 100_000),
    ]
    texts += [f"{i:050}" for i in range(300)]
    encoded_texts = [(text or "").encode() for text in texts]
    group_sizes = [
        (len(data) + 1) * count for data, count in Counter(encoded_texts).items()
    ]

    rows = collect_sorted_by_id(
        assign_shards(
            add_conflicting_columns(make_documents_df(spark, texts), "size", "shard"),
            capacity=3000,
        )
    )

    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded_texts
    ]
    assert get_shard_sizes(rows) == [
        sum(items) for items in reference_bin_packing(group_sizes, 3000)
    ]
    assert len({(data, row["shard"]) for data, row in zip(encoded_texts, rows)}) == len(
        group_sizes
    )


def test_isolates_oversized_group_and_balances_other_shards_regardless_of_row_order(
    spark,
):
    texts = [generate_prose(0, 40)] * 200 + [
        generate_prose(seed, 5 + seed % 60) for seed in range(1, 400)
    ]

    rows = collect_sorted_by_id(
        assign_shards(make_documents_df(spark, texts), shards=8)
    )
    largest_size, *other_sizes = get_shard_sizes(rows)

    assert largest_size == 200 * (len(texts[0]) + 1)
    assert len(other_sizes) == 7 and max(other_sizes) < 1.02 * min(other_sizes)
    assert (
        collect_sorted_by_id(
            assign_shards(
                make_documents_df(
                    spark, texts[::-1], ids=range(598, -1, -1), partitions=5
                ),
                shards=8,
            )
        )
        == rows
    )


def test_every_row_is_written_once_to_its_shard(spark, tmp_path):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, ["aaaa", "aaaa", "bbbbbbb", None], ids=[1, 1, None, None]
        ),
        "key",
        "shard",
    )
    assignment_df = assign_shards(docs_df, capacity=10)

    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))

    assert get_shard_sizes(assignment_df.collect()) == [10, 9]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_by_id(written_df.drop("shard_")) == collect_sorted_by_id(
        docs_df
    )
    assert [row["shard_"] for row in collect_sorted_by_id(written_df)] == [0, 0, 1, 1]


def test_empty_input_returns_no_shards_and_sizing_options_are_mutually_exclusive(spark):
    assert assign_shards(make_documents_df(spark, []), shards=8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), shards=8, capacity=100)

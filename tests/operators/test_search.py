import pytest

from tests.odd_dataset import SEARCH_TERMS, TITLES
from tests.support import (
    utc_timestamp,
    to_multiset,
    expected_multiset,
    make_df,
    make_record,
)
from viewtide.operators.search import (
    union_results,
    find_matches,
    lookup_details,
    get_top_hits,
    get_distinct_video_hits,
)
from viewtide.schemas import RAW_RECORD_SCHEMA, SEARCH_HIT_SCHEMA, SEARCH_TERM_SCHEMA


@pytest.mark.parametrize("max_inline_terms", [100, 1], ids=["short list", "long list"])
def test_term_matching_is_literal_and_case_insensitive(spark, max_inline_terms):
    terms = [*SEARCH_TERMS, "long long long", "long long short", 'O\n"t', "😀"]
    catalog_df = make_df(
        spark,
        RAW_RECORD_SCHEMA,
        [make_record(str(index), title=title) for index, title in enumerate(TITLES)],
    )

    matches_df = find_matches(
        catalog_df,
        make_df(spark, SEARCH_TERM_SCHEMA, enumerate(terms)),
        max_inline_terms,
    )

    assert to_multiset(matches_df, "term_pos", "id") == expected_multiset(
        *(
            (term_pos, str(index))
            for term_pos, term in enumerate(terms)
            for index, title in enumerate(TITLES)
            if title is not None and term.lower() in title.lower()
        )
    )


def test_hits_are_ranked_by_numeric_view_count_then_id(spark):
    catalog_df = make_df(
        spark,
        RAW_RECORD_SCHEMA,
        [
            make_record("a", 9),
            make_record("c", 10),
            make_record("b", " 10.5"),
            make_record("d", "n/a"),
        ],
    )

    hits_df = get_top_hits(
        find_matches(catalog_df, make_df(spark, SEARCH_TERM_SCHEMA, [(0, "intro")])),
        k=3,
    )

    assert to_multiset(hits_df, "hit_rank", "id") == expected_multiset(
        (1, "b"), (2, "c"), (3, "a")
    )


def test_lookup_details_returns_one_row_per_distinct_hit_in_catalog(spark):
    resource_ids = [
        {"videoId": "a"},
        {"videoId": "a"},
        {"videoId": "deleted"},
        {"kind": "channel"},
        None,
    ]
    hits = [
        (search_id, utc_timestamp("10:00"), 0, 1, resource_id)
        for search_id, resource_id in enumerate(resource_ids)
    ]

    details_df = lookup_details(
        get_distinct_video_hits(make_df(spark, SEARCH_HIT_SCHEMA, hits * 2)),
        make_df(spark, RAW_RECORD_SCHEMA, [make_record("a")]),
    )

    assert to_multiset(details_df, "search_id", "id") == expected_multiset(
        (0, "a"), (1, "a")
    )


def test_union_results_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    terms_df = make_df(spark, SEARCH_TERM_SCHEMA, [(0, "a")])

    assert to_multiset(
        union_results(terms_df, terms_df, terms_df.select("term"))
    ) == expected_multiset((0, "a"), (0, "a"), (None, "a"))

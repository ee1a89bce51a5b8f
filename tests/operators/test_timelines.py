"""Test the time-bucketed timeline operators against plain Python implementations over full timelines."""

from datetime import timedelta
from random import Random

import pytest

from tests.support import utc_timestamp, to_multiset, expected_multiset, make_df
from viewtide.functions.clock import DAY, HOUR, MINUTE
from viewtide.operators.timelines import (
    generate_time_spine,
    as_of_join,
    split_by_time,
    with_timeline_position,
    with_previous_row,
)
from viewtide.operators.turnover import compute_period_churn
from viewtide.schemas import LONG, TEXT, TIME, columns

HISTORY_SCHEMA = columns(key=TEXT, time=TIME, value=LONG)
START = utc_timestamp("2025-03-01")

parametrize_span = pytest.mark.parametrize("span", [HOUR, DAY, 1000 * DAY], ids=str)


@pytest.fixture(scope="module")
def timelines():
    """Return time-ordered rows by key for a dense, a sparse and a single-row timeline."""
    rng = Random(0)
    hours_by_key = {
        key: sorted(rng.sample(range(240), size))
        for key, size in {"hot": 120, "rare": 5, "once": 1}.items()
    }
    return {
        key: [
            (key, START + hour * HOUR, rng.choice([None, hour]))
            for hour in hours_by_key[key]
        ]
        for key in hours_by_key
    }


@pytest.fixture
def history(spark, timelines):
    return make_df(
        spark,
        HISTORY_SCHEMA,
        [row for rows in timelines.values() for row in reversed(rows)],
    )


@parametrize_span
def test_previous_row_is_found_across_time_buckets(history, timelines, span):
    result_df = (
        with_previous_row(history, ["key"], "time", span)
        .select("key", "time", "previous.*")
        .toDF("a", "b", "c", "d")
    )

    pairs = (
        pair
        for rows in timelines.values()
        for pair in zip(rows, [(None, None, None), *rows])
    )
    assert to_multiset(result_df) == expected_multiset(
        *((*row[:2], *previous_row[1:]) for row, previous_row in pairs)
    )


@parametrize_span
def test_positions_are_consecutive_across_time_buckets(history, timelines, span):
    result_df = with_timeline_position(history, ["key"], "time", span)

    assert to_multiset(result_df) == expected_multiset(
        *(
            (*row, position, rows[position][1] if position < len(rows) else None)
            for rows in timelines.values()
            for position, row in enumerate(rows, start=1)
        )
    )


@parametrize_span
def test_as_of_join_matches_latest_row_at_or_before_lookup_time(
    spark, history, timelines, span
):
    lookups = [
        (key, START + hour * HOUR)
        for key in [*timelines, "unknown"]
        for hour in range(-3, 300, 3)
    ] * 2

    result_df = as_of_join(
        make_df(spark, columns(key=TEXT, asked=TIME), lookups),
        history,
        ["key"],
        "asked",
        "time",
        span,
    )

    def get_expected_match(key, lookup_time):
        return [
            (None, None),
            *(row[1:] for row in timelines.get(key, []) if row[1] <= lookup_time),
        ][-1]

    assert to_multiset(result_df) == expected_multiset(
        *((*lookup, *get_expected_match(*lookup)) for lookup in lookups)
    )


def test_time_spine_has_no_gaps_between_blocks(spark):
    num_minutes = 25_000
    boundary_rows = [
        ("a", START + timedelta(seconds=59), 0),
        ("a", START + num_minutes * MINUTE, 0),
        ("a", None, 0),
    ]

    spine_df = generate_time_spine(
        make_df(spark, HISTORY_SCHEMA, boundary_rows), "time", MINUTE, "minute"
    )

    assert to_multiset(spine_df) == expected_multiset(
        *(START + minute * MINUTE for minute in range(num_minutes + 1))
    )


def test_split_by_time_assigns_boundary_rows_to_later_split(spark):
    history_df = make_df(
        spark, HISTORY_SCHEMA, [("a", START + day * DAY, day) for day in range(4)]
    )

    splits = split_by_time(history_df, "time", [START + DAY, START + 3 * DAY])

    assert [to_multiset(split_df, "value") for split_df in splits] == [
        expected_multiset(0),
        expected_multiset(1, 2),
        expected_multiset(3),
    ]


def test_period_churn_counts_exit_and_reentry_when_item_skips_a_period(spark):
    memberships = [
        (1, "a", 0),
        (1, "b", 0),
        (2, "a", None),
        (5, "a", None),
        (5, "b", 0),
        (6, None, None),
        (7, "a", 1),
    ]

    memberships_df = make_df(
        spark, columns(period=LONG, item=TEXT, value=LONG), memberships
    )
    result_df = compute_period_churn(
        memberships_df, [], "period", "item", compared=["value"]
    )

    assert to_multiset(
        result_df, "period", "previous_period", "entered", "left", "stayed", "changed"
    ) == expected_multiset(
        (1, None, 2, 0, 0, 0),
        (2, 1, 0, 1, 1, 1),
        (5, 2, 1, 0, 1, 0),
        (6, 5, 0, 2, 0, 0),
        (7, 6, 1, 0, 0, 0),
    )

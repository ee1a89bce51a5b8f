"""Test the per-video and search term reports against hand-computed results."""

from pyspark.sql import functions as F

from tests.reports.rows import make_daily_observations, march_date, march_noon, search
from tests.support import (
    utc_timestamp,
    expected_multiset,
    make_observation,
    make_record,
)
from viewtide.plans import search as terms
from viewtide.plans import videos
from viewtide.reports.search import generate_term_pairs


def test_counter_drops_reports_only_decreases_between_valid_counts(result):
    observations = make_daily_observations(
        "a", {1: 10, 2: 10, 3: "n/a", 4: -1, 5: 7}
    ) + make_daily_observations("a", {2: 3})

    assert result(videos.counter_drops, observations=observations) == expected_multiset(
        ("a", march_noon(5), march_noon(2), 7, 10, 3)
    )


def test_reverting_to_previous_title_creates_new_version(result):
    titles = [(1, "One"), (2, "One"), (3, "one"), (3, "Another"), (4, None), (5, "One")]
    observations = [
        observation
        for day, title in titles
        for observation in make_daily_observations("a", {day: 1}, title=title)
    ]

    assert result(
        videos.video_name_history, observations=observations
    ) == expected_multiset(
        ("a", 1, "One", "North", march_noon(1), march_noon(3)),
        ("a", 2, "one", "North", march_noon(3), march_noon(5)),
        ("a", 3, "One", "North", march_noon(5), None),
    )


def test_tracking_session_ends_only_when_gap_exceeds_48_hours(result):
    time_past_threshold = "2025-03-05 12:00:00.000001"
    observations = [
        *make_daily_observations("a", {1: 1, 3: 1}) * 2,
        make_observation(time_past_threshold, "a"),
    ]

    assert result(
        videos.tracking_spells, observations=observations
    ) == expected_multiset(
        ("a", 1, march_noon(1), march_noon(3), 2),
        (
            "a",
            2,
            utc_timestamp(time_past_threshold),
            utc_timestamp(time_past_threshold),
            1,
        ),
    )


def test_term_reach_counts_distinct_videos(result):
    hits = (
        search(1, 0, "a", "b") * 2 + search(2, 0, "a", "gone", None) + search(3, 1, "a")
    )
    tables = {
        "search_terms": enumerate(["wide", "narrow", "idle"]),
        "video_catalog": [make_record("a", 10), make_record("b", 1)],
    }

    assert result(terms.term_reach, search_hits=hits, **tables) == expected_multiset(
        (0, "wide", 2, 3, 2, 1, 11),
        (1, "narrow", 1, 1, 0, 0, 10),
        (2, "idle", 0, 0, 0, 0, 0),
    )


def test_term_overlap_computes_jaccard_similarity(result):
    hits = (
        search(1, 0, "a", "b", "c") * 2
        + search(2, 1, "a", "b", "d")
        + search(3, 2, "d", None)
        + search(4, 3, None)
    )

    assert result(terms.term_overlap, search_hits=hits) == expected_multiset(
        (0, 1, 2, 0.5), (1, 2, 1, 1 / 3)
    )


def test_term_pairs_for_hot_key_are_balanced_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    pairs_df = generate_term_pairs(
        session.range(4000).selectExpr("id AS term_pos", "'hot' AS video_id")
    )

    partition_stats_df = pairs_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(F.col("term_b") - F.col("term_a"))
    )
    _, row_counts, position_diff_sums = zip(*partition_stats_df.collect())

    assert (sum(row_counts), sum(position_diff_sums)) == (
        4000 * 3999 // 2,
        (4000**3 - 4000) // 6,
    )
    assert len(row_counts) == 16 and max(row_counts) < 1.2 * min(row_counts)


def test_churn_is_measured_against_previous_search_date(result):
    hits = (
        search(1, 0, "a", "b")
        + search(2, 0, "b", "c", "c", day=4)
        + search(3, 0, None, day=5)
    )

    assert result(
        terms.search_result_churn, search_hits=hits + search(4, 0, "a", day=6)
    ) == expected_multiset(
        (0, march_date(1), None, 2, 2, 0),
        (0, march_date(4), march_date(1), 2, 1, 1),
        (0, march_date(5), march_date(4), 0, 0, 2),
        (0, march_date(6), march_date(5), 1, 1, 0),
    )


def test_hit_views_use_latest_valid_count_as_of_search_time(result):
    observations = make_daily_observations(
        "same time", {1: 1, 9: 5, 10: 7}
    ) + make_daily_observations("same time", {9: 4})
    observations += make_daily_observations(
        "old", {1: 3, 8: "n/a"}
    ) + make_daily_observations("later", {10: 1})
    hits = search(1, 0, "same time", "old", "later", None, day=9)

    assert result(
        terms.hit_views_as_of, search_hits=hits * 2, observations=observations
    ) == expected_multiset(
        (1, 1, "same time", march_noon(9), march_noon(9), 5),
        (1, 2, "old", march_noon(9), march_noon(1), 3),
        (1, 3, "later", march_noon(9), None, None),
    )

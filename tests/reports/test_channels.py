"""Test the channel and category reports against hand-computed results."""

import json

from tests.reports.rows import make_daily_observations, gold, march_date
from tests.support import (
    utc_timestamp,
    expected_multiset,
    make_record,
    make_snapshot_name,
)
from viewtide.plans import channels


def test_channel_totals_group_by_exact_name_including_null(result):
    videos = [gold("a", 5), gold("b", -1), gold("c", 7, "North "), gold("d", 0, None)]

    assert result(channels.channel_totals, gold_videos=videos) == expected_multiset(
        ("North", 2, 4, 2, 4), ("North ", 1, 7, 1, 2), (None, 1, 0, 1, 2)
    )


def test_top_video_share_is_relative_to_total_channel_views(result):
    videos = [
        gold("z", 50),
        *(gold(video_id, 10) for video_id in "abcdE"),
        gold("idle", 0, None),
    ]

    assert result(
        channels.top_videos_per_channel, gold_videos=videos
    ) == expected_multiset(
        ("North", 1, "z", "Intro", 50, 0.5),
        *(
            ("North", rank, video_id, "Intro", 10, 0.1)
            for rank, video_id in enumerate("Eabc", 2)
        ),
        (None, 1, "idle", "Intro", 0, None),
    )


def test_executive_report_attributes_each_video_to_its_latest_channel(result):
    observations = [
        *make_daily_observations("b", {1: 900}, channel="Old"),
        *make_daily_observations("b", {2: 30}, likes=5),
        *make_daily_observations("a", {2: 30}, comments=1),
        *make_daily_observations("c", {1: 20}, channel=None),
        *make_daily_observations("d", {1: "n/a"}, channel="Quiet"),
        *make_daily_observations(None, {3: 999}),
    ]

    assert result(
        channels.executive_channel_report, observations=observations
    ) == expected_multiset(
        ("North", 2, 60, 5, 1, 0.75, 0.1, "a"),
        (None, 1, 20, 0, 0, 0.25, 0.0, "c"),
        ("Quiet", 1, 0, 0, 0, 0.0, None, "d"),
    )


def test_top_categories_returns_top_10_and_breaks_ties_lexicographically(result):
    observations = [
        observation
        for category_id in range(1, 12)
        for observation in make_daily_observations(
            f"v{category_id}", {1: 5}, categoryId=str(category_id)
        )
    ]
    observations += make_daily_observations("more", {1: 1}, categoryId="9")
    observations += make_daily_observations(
        "lost it", {1: 99}, categoryId="8"
    ) + make_daily_observations("lost it", {2: 99})
    tied_categories = ["1", "10", "11", "2", "3", "4", "5", "6", "7"]

    assert result(
        channels.top_categories, observations=observations
    ) == expected_multiset(
        (1, "9", 2, 6),
        *((rank, category, 1, 5) for rank, category in enumerate(tied_categories, 2)),
    )


def test_subtotals_are_distinguished_from_null_grouping_keys(result):
    catalog = [
        make_record("a", 1, categoryId="1"),
        make_record("b", 10, 2),
        make_record("c", 100, channel=None, categoryId="1"),
    ]

    assert result(
        channels.category_channel_subtotals, video_catalog=catalog
    ) == expected_multiset(
        ("category_channel", "1", "North", 1, 1, 0, 0),
        ("category_channel", None, "North", 1, 10, 2, 0),
        ("category_channel", "1", None, 1, 100, 0, 0),
        ("category", "1", None, 2, 101, 0, 0),
        ("category", None, None, 1, 10, 2, 0),
        ("channel", None, "North", 2, 11, 2, 0),
        ("channel", None, None, 1, 100, 0, 0),
        ("all", None, None, 3, 111, 2, 0),
    )


def test_duration_bucket_lower_bound_is_inclusive(result):
    durations = ["PT59S", "PT1M", "PT4M", "PT19M59S", "PT20M", "soon"]
    records = [
        {**make_record(duration, 10, 1), "contentDetails": {"duration": duration}}
        for duration in durations
    ]
    files = [(make_snapshot_name("10:00"), utc_timestamp("10:00"), json.dumps(records))]

    assert result(
        channels.engagement_by_length, landing_files=files
    ) == expected_multiset(
        *(
            (bucket, 1, 10, 1, 0, 0.1)
            for bucket in ("under_1_min", "1_to_4_min", "20_min_or_more", "unknown")
        ),
        ("4_to_20_min", 2, 20, 2, 0, 0.1),
    )


def test_daily_growth_forward_fills_missing_days_and_tracks_channel_changes(result):
    observations = (
        make_daily_observations("a", {1: 10}, likes=1)
        + make_daily_observations("b", {1: 5}, likes=4)
        + make_daily_observations("b", {3: 7}, likes=6, channel=None)
    )

    assert result(
        channels.channel_daily_growth, observations=observations
    ) == expected_multiset(
        ("North", march_date(1), 2, 15, 5, None),
        ("North", march_date(2), 2, 15, 5, 0),
        ("North", march_date(3), 1, 10, 1, -4),
        (None, march_date(3), 1, 7, 6, None),
    )


def test_channel_names_are_linked_transitively_ignoring_empty_values(result):
    channel_history = [
        ("a", "A", 1),
        ("a", "B", 3),
        ("b", "B", 1),
        ("b", "C", 3),
        ("", "C", 9),
        ("", "D", 9),
        ("c", "D", 1),
    ]
    observations = [
        observation
        for video_id, channel, day in channel_history
        for observation in make_daily_observations(video_id, {day: 1}, channel=channel)
    ]
    observations += make_daily_observations(
        "a", {9: 1}, channel=""
    ) + make_daily_observations("c", {9: 1}, channel="")

    assert result(
        channels.renamed_channel_groups, observations=observations
    ) == expected_multiset(
        *((channel, "C", 3, 2) for channel in "ABC"), ("D", "D", 1, 1)
    )

"""Test the trend reports against hand-computed results."""

from tests.reports.rows import make_daily_observations, march_date
from tests.support import utc_timestamp, expected_multiset, make_observation
from viewtide.plans import trends


def test_rolling_average_spans_7_calendar_days_and_skips_missing_days(result):
    observations = (
        make_daily_observations("a", {1: 100, 7: 200, 8: 600, 20: "n/a"})
        + make_daily_observations("a", {8: 599})
        + make_daily_observations(None, {1: 5})
    )

    assert result(
        trends.rolling_average_views, observations=observations
    ) == expected_multiset(
        ("a", march_date(1), 100, 1, 100.0),
        ("a", march_date(7), 200, 2, 150.0),
        ("a", march_date(8), 600, 2, 400.0),
        ("a", march_date(20), 0, 1, 0.0),
    )


def test_engagement_growth_rate_is_null_for_zero_baseline(result):
    likes_and_comments = {1: (None, 0), 2: (8, 2), 6: (4, 1)}
    observations = [
        make_observation(str(march_date(day)), "a", 1, *counters)
        for day, counters in likes_and_comments.items()
    ]

    assert result(
        trends.engagement_growth, observations=observations * 2
    ) == expected_multiset(
        ("a", march_date(1), 0, None, None, None),
        ("a", march_date(2), 10, 10, None, 1),
        ("a", march_date(6), 5, -5, -0.5, 4),
    )


def test_trending_videos_returns_top_10_and_breaks_ties_by_code_point(result):
    video_ids = "Zabcdefghij"
    observations = [
        make_observation(poll_time, video_id, views)
        for video_id in video_ids
        for poll_time, views in (("01:00", 5), ("09:59", 8))
    ]
    observations += [
        make_observation("09:00", "j", 9),
        make_observation("05:00", "j", -1),
        make_observation("10:00", "a", 7),
    ]

    assert result(
        trends.trending_videos, observations=observations
    ) == expected_multiset(
        (utc_timestamp("09:00"), 1, "j", 9, 4),
        *(
            (utc_timestamp("09:00"), rank, video_id, 8, 3)
            for rank, video_id in enumerate(video_ids[:9], 2)
        ),
        (utc_timestamp("10:00"), 1, "a", 7, -1),
    )


def test_viral_day_requires_1000_new_views_5x_mean_gain_and_3_prior_gains(result):
    observations = [
        *make_daily_observations("exact", {1: 0, 2: 100, 3: 400, 4: 600, 5: 1600}),
        *make_daily_observations(
            "below factor", {1: 0, 2: 100, 3: 400, 4: 601, 5: 1601}
        ),
        *make_daily_observations("below gain", {1: 0, 2: 0, 3: 0, 4: 0, 5: 999}),
        *make_daily_observations("two gains", {2: 0, 3: 0, 4: 0, 5: 5000}),
        *make_daily_observations("after a gap", {1: 0, 2: 0, 3: 0, 4: 0, 6: 5000}),
    ]

    assert result(trends.viral_days, observations=observations) == expected_multiset(
        ("exact", march_date(5), 1600, 1000, 200.0)
    )


def test_weekly_rank_is_compared_only_with_previous_calendar_week(result):
    observations = [
        *make_daily_observations(
            "a", {2: 0, 3: 5, 9: 10, 10: 11, 24: 9}, categoryId="2"
        ),
        *make_daily_observations("b", {3: 0, 4: 10, 16: 30}, categoryId="10"),
        *make_daily_observations("no category", {3: 0, 4: 999}),
    ]

    assert result(
        trends.category_weekly_gains, observations=observations
    ) == expected_multiset(
        (march_date(3), "10", 10, 1, 1, None),
        (march_date(3), "2", 10, 1, 2, None),
        (march_date(10), "10", 20, 1, 1, 1),
        (march_date(10), "2", 1, 1, 2, 2),
        (march_date(24), "2", -2, 1, 1, None),
    )


def test_views_by_age_computes_medians_for_whole_days_0_to_29(result):
    def make_video_observations(video_id, published_at, views_by_day):
        return make_daily_observations(
            video_id, views_by_day, categoryId="1", publishedAt=published_at
        )

    observations = [
        *make_video_observations(
            "a", "2025-03-01T12:00:00Z", {1: 10, 2: 50, 30: 70, 31: 80}
        ),
        *make_video_observations("b", "2025-03-01T12:00:01Z", {1: 999, 2: 15}),
        *make_video_observations("junk date", "yesterday", {1: 999}),
    ]

    assert result(
        trends.views_by_video_age, observations=observations
    ) == expected_multiset(("1", 0, 2, 12.5), ("1", 1, 1, 50.0), ("1", 29, 1, 70.0))


def test_resampled_views_are_linearly_interpolated_and_rounded_down(result):
    observations = [
        *make_daily_observations("rises", {1: 0, 3: 10}),
        *make_daily_observations("falls", {1: 10, 3: 0}),
        *make_daily_observations("huge", {1: 0, 2: 2**63 - 1}),
        *make_daily_observations("once", {1: 5}),
        *make_daily_observations("to midnight", {1: 1}),
        make_observation("2025-03-02 00:00", "to midnight", 4),
    ]

    assert result(
        trends.resample_daily_views, observations=observations * 2
    ) == expected_multiset(
        *(
            ("rises", march_date(day), *row)
            for day, row in enumerate([(2, 2, 1), (7, 5, 0), (10, 3, 1)], 1)
        ),
        *(
            ("falls", march_date(day), *row)
            for day, row in enumerate([(7, -3, 1), (2, -5, 0), (0, -2, 1)], 1)
        ),
        ("huge", march_date(1), 2**62 - 1, 2**62 - 1, 1),
        ("huge", march_date(2), 2**63 - 1, 2**62, 1),
        ("to midnight", march_date(1), 4, 3, 1),
    )

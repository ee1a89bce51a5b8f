from random import Random

import pytest

from tests.support import (
    utc_timestamp,
    to_multiset,
    expected_multiset,
    make_df,
    get_physical_plan,
    make_record,
)
from viewtide.functions.clock import MINUTE
from viewtide.reports.serving import (
    detect_running_total_resets,
    get_latest_window_rows,
    compute_staleness,
)
from viewtide.schemas import GOLD_SCHEMA, RAW_RECORD_SCHEMA, SPEED_SCHEMA


def make_speed_row(minute_offset, video_id, views, written=0):
    window_start = utc_timestamp("10:00") + minute_offset * MINUTE
    return (
        window_start,
        window_start + MINUTE,
        video_id,
        "Intro",
        None,
        views,
        0,
        0,
        window_start + written * MINUTE,
    )


@pytest.fixture(scope="module")
def groups():
    """Return one revision per (window, video) group, across several small windows and one large one."""
    rng = Random(0)
    videos_per_window = [40, 3_000, 1, 1, 7, 2]
    group_keys = (
        (minute, str(video_index))
        for minute, num_videos in enumerate(videos_per_window)
        for video_index in range(num_videos)
    )
    return [
        make_speed_row(minute, video_id, rng.randrange(9))
        for minute, video_id in group_keys
    ]


@pytest.mark.parametrize("limit", [1, 2, 3, 11, 12, 2_000, 3_012, 9_999])
def test_capped_report_prunes_old_windows_without_losing_rows(spark, groups, limit):
    latest_row_duplicates = groups[-1:] * 5_000

    report_df = get_latest_window_rows(
        make_df(spark, SPEED_SCHEMA, groups + latest_row_duplicates), limit
    )

    expected_rows = sorted(
        groups, key=lambda row: (-row[0].timestamp(), -row[5], row[2])
    )[:limit]
    assert to_multiset(report_df) == expected_multiset(
        *((rank, *row[:-1]) for rank, row in enumerate(expected_rows, start=1))
    )


def test_window_start_lower_bound_is_pushed_down_to_scan(spark, groups, tmp_path):
    make_df(spark, SPEED_SCHEMA, groups).write.parquet(str(tmp_path / "log"))

    report_df = get_latest_window_rows(
        spark.read.parquet(str(tmp_path / "log")), limit=5
    )

    assert "GreaterThanOrEqual(window_start" in get_physical_plan(report_df)


@pytest.mark.parametrize(
    "totals, resets_and_loss",
    [
        ([100, 210, 120], [(1, 210)]),
        ([100, 210, 120, 250], [(1, 210)]),
        ([100, 210, 120, 250, 130], [(2, 460)]),
        ([100, 99], []),
        ([100, 90, 90], []),
        ([100, 89], [(1, 100)]),
    ],
)
def test_reset_detection_sums_lost_totals_and_ignores_small_decreases(
    spark, totals, resets_and_loss
):
    revisions = [
        make_speed_row(0, "a", views, write_offset)
        for write_offset, views in enumerate(totals)
    ]
    speed_log = [
        *revisions,
        *revisions,
        make_speed_row(0, "b", 5),
        make_speed_row(1, "a", 1),
        make_speed_row(1, "a", 2, written=1),
    ]

    expected_rows = [
        (utc_timestamp("10:00"), utc_timestamp("10:01"), 2, *metrics)
        for metrics in resets_and_loss
    ]
    assert to_multiset(
        detect_running_total_resets(make_df(spark, SPEED_SCHEMA, speed_log))
    ) == expected_multiset(*expected_rows)


def test_staleness_treats_empty_source_channel_as_null(spark):
    gold_df = make_df(
        spark, GOLD_SCHEMA, [("a", "Intro", None, 5, 0, 0, utc_timestamp("10:00"))]
    )

    assert to_multiset(
        compute_staleness(
            gold_df,
            make_df(spark, RAW_RECORD_SCHEMA, [make_record("a", 5, channel="")]),
        )
    ) == expected_multiset(("a", "current", 0))


def test_staleness_assigns_first_matching_status_per_video(spark):
    gold_rows = [
        (video_id, "Intro", "North", 5, 0, 0, utc_timestamp("10:00"))
        for video_id in ("gone", "moved", "grew", "fell", "hidden")
    ]
    current_records = [
        make_record("new", 1),
        make_record("moved", 9, channel=None),
        make_record("grew", 6),
        make_record("fell", 4),
        make_record("hidden"),
    ]

    assert to_multiset(
        compute_staleness(
            make_df(spark, GOLD_SCHEMA, gold_rows),
            make_df(spark, RAW_RECORD_SCHEMA, current_records),
        )
    ) == expected_multiset(
        ("new", "untracked", None),
        ("gone", "deleted", None),
        ("moved", "renamed", 4),
        ("grew", "behind", 1),
        ("fell", "current", -1),
        ("hidden", "views_unknown", None),
    )

"""Test the audit reports against hand-computed results. Malformed files and values are synthetic."""

from tests.reports.rows import (
    make_daily_observations,
    gold,
    march_date,
    march_noon,
    make_speed_row,
    silver,
)
from tests.support import (
    utc_timestamp,
    expected_multiset,
    make_message,
    make_observation,
    make_record,
)
from viewtide.plans import audits, serving


def test_landing_file_audit_assigns_first_matching_status(result):
    valid_json = '[{"id": "a"}, {"id": "a"}, {"id": "A"}, {}]'
    invalid_files = {
        "x.json.tmp": (valid_json, "ignored"),
        "blank.json": (" \n", "empty"),
        "none.json": ("[]", "no_records"),
    }
    invalid_files |= {
        "cut.json": (valid_json[:-1], "malformed"),
        "object.json": ("{}", "malformed"),
    }
    files = [
        (name, utc_timestamp("09:00"), content)
        for name, (content, _) in invalid_files.items()
    ]
    files += [
        ("c.json", utc_timestamp("10:00"), valid_json),
        ("b.json", utc_timestamp("10:00"), valid_json),
        ("a.json", utc_timestamp("11:00"), valid_json),
    ]

    assert result(audits.audit_landing_files, landing_files=files) == expected_multiset(
        *((name, status, 0, 0, 0, None) for name, (_, status) in invalid_files.items()),
        ("b.json", "ok", 4, 1, 2, None),
        *((name, "ok", 4, 1, 2, "b.json") for name in ("a.json", "c.json")),
    )


def test_field_quality_distinguishes_missing_from_invalid_values(result):
    observations = [
        *make_daily_observations(
            "a", {1: " +4.5 "}, likes=2**63, title=" ", publishedAt="2025-02-28"
        ),
        *make_daily_observations(
            "", {1: "4e3"}, title=None, channel="", publishedAt="2025-02-29"
        ),
    ]
    expected_counts = {
        "id": (0, 1),
        "title": (1, 0),
        "channelTitle": (0, 1),
        "publishedAt": (0, 1),
    }
    expected_counts |= {
        "viewCount": (0, 1),
        "likeCount": (1, 1),
        "commentCount": (2, 0),
    }

    assert result(
        audits.field_quality_report, observations=observations
    ) == expected_multiset(
        *(
            (march_date(1), field, 2, *counts)
            for field, counts in expected_counts.items()
        )
    )


def test_poll_coverage_reports_empty_hours_and_polls_over_one_hour_late(result):
    at_threshold = {
        **make_observation("10:00", "a"),
        "landed_at": utc_timestamp("11:00"),
    }
    late_arrival = {
        **make_observation("10:59", None),
        "poll_id": 2,
        "landed_at": utc_timestamp("11:59:00.000001"),
    }
    observations = [
        at_threshold,
        at_threshold,
        late_arrival,
        make_observation("12:00", "a"),
        {**late_arrival, "snapshot_ts": None},
    ]

    assert result(audits.poll_coverage, observations=observations) == expected_multiset(
        (utc_timestamp("10:00"), 3, 2, 1, 1),
        (utc_timestamp("11:00"), 0, 0, 0, 0),
        (utc_timestamp("12:00"), 1, 1, 1, 0),
    )


def test_duplicates_are_counted_only_within_same_poll(result):
    observations = (
        make_daily_observations("a", {1: 5}) * 3
        + make_daily_observations("b", {1: 5})
        + make_daily_observations("b", {1: 6})
        + make_daily_observations(None, {1: 5}) * 2
    )
    observations.append({**observations[0], "poll_id": 2})

    assert result(audits.poll_repeats, observations=observations) == expected_multiset(
        (march_date(1), 6, 3, 1)
    )


def test_silver_run_is_compared_with_previous_run(result):
    first_run = [
        silver(video_id, 1, channel=None) for video_id in ("same", "grew", "left")
    ]
    second_run = [
        silver("same", 2, channel=None),
        silver("same", 2, 0),
        silver("grew", 2, 2, None),
        silver(None, 2),
    ]

    assert result(
        audits.silver_run_changes,
        silver_videos=[*first_run, *second_run, silver("left", 5)],
    ) == expected_multiset(
        (march_noon(1), None, 3, 0, 0, 0),
        (march_noon(2), march_noon(1), 0, 1, 1, 1),
        (march_noon(5), march_noon(2), 1, 2, 0, 0),
    )


def test_serving_contract_counts_code_points_and_reports_all_violations_per_id(result):
    long_id = "x" * 50 + " "
    rows = [
        silver("😀" * 50, 1, channel="é" * 255),
        silver("", 1),
        silver("", 2),
        silver(None, 1),
        silver(None, 1),
    ]
    rows += [silver(long_id, 1), silver(long_id, 1, channel="c" * 256)]

    assert result(
        audits.serving_contract_violations, silver_videos=rows
    ) == expected_multiset(
        (march_noon(1), None, "null_key", 2),
        (march_noon(1), long_id, "duplicate_key", 2),
        (march_noon(1), long_id, "id_too_long", 2),
        (march_noon(1), long_id, "channel_too_long", 1),
    )


def test_summed_views_are_compared_with_max_views_per_video(result):
    payloads = [
        make_record("a", 100),
        make_record("a", 100),
        make_record("a", 110, title="New"),
        make_record("b", 90),
        b"{}",
    ]
    messages = [
        *(make_message("10:00:59", payload) for payload in payloads),
        make_message("10:01", make_record("a", "n/a")),
    ]

    assert result(audits.summed_counter_audit, messages=messages) == expected_multiset(
        (utc_timestamp("10:00"), 4, 2, 400, 200, 2.0),
        (utc_timestamp("10:01"), 1, 1, 0, 0, None),
    )


def test_message_is_at_risk_once_watermark_reaches_window_end(result):
    event_times = ["09:00", "10:30", "10:19:59", "10:20", "10:29", "09:29"]
    messages = [
        {**make_message("11:00", None, event_time), "msg_offset": offset}
        for offset, event_time in enumerate(event_times)
    ]

    assert result(
        audits.watermark_delay_audit, messages=messages[::-1]
    ) == expected_multiset((1, 6, 3), (5, 6, 3), (10, 6, 2), (30, 6, 1), (60, 6, 1))


def test_window_summary_sums_latest_revisions_and_counts_renamed_video_once(result):
    latest_revision = make_speed_row("10:00", "a", 20, "10:00:50")
    speed_log = [
        make_speed_row("10:00", "a", 900, "10:00:10"),
        latest_revision,
        latest_revision,
        make_speed_row("10:00", "a", 3, "10:00:50", title=None),
    ]

    assert result(serving.window_summary, speed_log=speed_log) == expected_multiset(
        (utc_timestamp("10:00"), utc_timestamp("10:01"), 23, 1)
    )


def test_window_is_slow_only_when_latency_exceeds_15_seconds(result):
    write_time_by_window = {
        "10:00": "10:01:15.000999",
        "10:02": "10:03:15.001",
        "10:03": "10:03:59.9995",
    }
    speed_log = [
        make_speed_row(window_start, "a", 1, write_time)
        for window_start, write_time in write_time_by_window.items()
    ]

    assert result(
        serving.speed_freshness_timeline, speed_log=[*speed_log, speed_log[0]]
    ) == expected_multiset(
        (utc_timestamp("10:00"), 2, 1, 15_000, "ok"),
        (utc_timestamp("10:01"), 0, 0, None, "no_data"),
        (utc_timestamp("10:02"), 1, 1, 15_001, "slow"),
        (utc_timestamp("10:03"), 1, 1, -1, "ok"),
    )


def test_layer_reconciliation_uses_latest_window_per_video(result):
    speed_log = [
        make_speed_row("10:00", "both", 1, "10:30", channel="Old"),
        make_speed_row("10:01", "both", 1, "10:02", title=None, channel=None),
        make_speed_row("10:00", "live", 1, "10:01"),
    ]
    videos = [gold("both", 1, None), gold("Live", 1)]

    assert result(
        serving.layer_reconciliation, gold_videos=videos, speed_log=speed_log
    ) == expected_multiset(
        ("both", "both", utc_timestamp("09:00"), utc_timestamp("10:01"), True, False),
        ("Live", "batch_only", utc_timestamp("09:00"), None, None, None),
        ("live", "speed_only", None, utc_timestamp("10:00"), None, None),
    )

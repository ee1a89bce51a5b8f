import json
from pathlib import Path

import pytest

from tests.support import (
    utc_timestamp,
    to_multiset,
    expected_multiset,
    make_df,
    land,
    make_record,
    make_snapshot_name,
)
from viewtide.jobs import batch
from viewtide.jobs.ingest import poll_catalog, land_responses
from viewtide.operators.cleaning import parse_snapshot_files
from viewtide.operators.layers import get_latest_with_duration
from viewtide.reports.channels import compute_totals_by_duration
from viewtide.schemas import (
    BYTES,
    COUNTER_COLUMNS,
    GOLD_SCHEMA,
    RAW_RECORD_SCHEMA,
    RECORD_WITH_DURATION_SCHEMA,
    SEARCH_TERM_SCHEMA,
    SILVER_SCHEMA,
    TIME,
    columns,
)

MONDAY = utc_timestamp("2025-03-31 12:00")
TUESDAY = utc_timestamp("2025-04-01 12:00")
WEDNESDAY = utc_timestamp("2025-04-02 12:00")


@pytest.fixture
def two_polls(landing):
    duplicate_record = make_record(
        "b", 50, title="Joins", channel="", publishedAt="2023-12-02T10:00:00+02:00"
    )
    malformed_record = make_record(
        "c", "abc", "12.7", "", title="Junk", channel="a/b=c", publishedAt="nope"
    )
    land(
        landing,
        make_snapshot_name("2025-03-30 10:00"),
        [
            make_record("a", 100, 10, 1),
            duplicate_record,
            duplicate_record,
            {"snippet": {}},
        ],
    )
    land(
        landing,
        make_snapshot_name("2025-03-30 11:00"),
        [make_record("a", 130, 9, 2, title="Intro v2"), malformed_record],
    )
    return landing


def make_silver_row(video_id, views, run_time, channel="North"):
    return video_id, "Intro", views, 0, 0, None, run_time, channel


def make_gold_row(video_id, views, written_at):
    return video_id, "Intro", "North", views, 0, 0, written_at


def test_preview_silver_returns_first_cleaned_rows(spark, two_polls):
    preview_df = batch.preview_silver(two_polls.read(spark), rows=2)

    assert to_multiset(preview_df, "video_id", *COUNTER_COLUMNS) == expected_multiset(
        ("a", 130, 9, 2), ("b", 50, 0, 0)
    )


def test_poll_catalog_preserves_duration_for_duration_report(spark, landing):
    catalog_df = make_df(
        spark,
        RECORD_WITH_DURATION_SCHEMA,
        [{**make_record("a", 3), "contentDetails": {"duration": "PT5M"}}],
    )

    poll_catalog(
        catalog_df, make_df(spark, SEARCH_TERM_SCHEMA, [(0, "intro")]), landing, MONDAY
    )

    [snapshot_file] = Path(landing.path).glob("2025-03-31/*.json")
    assert (
        list(json.loads(snapshot_file.read_text())[0])
        == RECORD_WITH_DURATION_SCHEMA.names
    )
    records_df = parse_snapshot_files(landing.read(spark), RECORD_WITH_DURATION_SCHEMA)
    assert to_multiset(
        compute_totals_by_duration(get_latest_with_duration(records_df)), "length_band"
    ) == expected_multiset("4_to_20_min")


def test_land_responses_writes_valid_objects_byte_for_byte(spark, landing):
    valid_payload = '{"id": null, "new": {"ratio": 0.10000000000000000001, "huge": 1e400, "list": [2, 1, "é"]}}'.encode()
    # The other payloads are intentionally malformed.
    responses = [
        (MONDAY, payload)
        for payload in (valid_payload, valid_payload[:-1], b"[{}]", b"\xff", None)
    ]

    land_responses(
        make_df(spark, columns(snapshot_ts=TIME, value=BYTES), responses), landing
    )

    assert to_multiset(landing.read(spark), "content") == expected_multiset(
        b"[%b]" % valid_payload
    )


def test_poll_catalog_writes_video_once_per_matching_search_term(spark, landing):
    videos = [
        make_record("a", 3, title="Spark joins"),
        make_record("b", 2, title="Spark"),
        make_record("c", 1, title="Sparkle"),
    ]
    terms_df = make_df(
        spark, SEARCH_TERM_SCHEMA, enumerate(["SPARK", "joins", "absent"])
    )

    poll_catalog(
        make_df(spark, RAW_RECORD_SCHEMA, videos),
        terms_df,
        landing,
        MONDAY,
        hits_per_term=2,
    )

    assert to_multiset(
        landing.records(spark), "id", "snapshot_ts"
    ) == expected_multiset(("a", MONDAY), ("a", MONDAY), ("b", MONDAY))


def test_poll_catalog_writes_nothing_without_matches(spark, landing):
    poll_catalog(
        make_df(spark, RAW_RECORD_SCHEMA, [make_record("a")]),
        make_df(spark, SEARCH_TERM_SCHEMA, [(0, "absent")]),
        landing,
    )

    assert not list(Path(landing.path).glob("*"))

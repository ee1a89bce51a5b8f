from pyspark.sql import functions as F

from tests.support import (
    utc_timestamp,
    to_multiset,
    expected_multiset,
    make_df,
    make_observation,
    make_record,
)
from viewtide.operators.cleaning import (
    clean_records,
    flatten_records,
    drop_null_rows,
    filter_valid_view_counts,
)
from viewtide.operators.layers import get_latest_records, split_by_serving_constraints
from viewtide.operators.windows import get_latest_revisions, compute_window_totals
from viewtide.schemas import (
    COUNTER_COLUMNS,
    GOLD_SCHEMA,
    OBSERVATION_SCHEMA,
    RAW_RECORD_SCHEMA,
)
from viewtide.sources.tables import SPEED


def test_missing_structs_default_to_null_names_and_zero_counters(spark):
    cleaned_df = clean_records(make_df(spark, RAW_RECORD_SCHEMA, [{"id": "a"}]))

    assert to_multiset(cleaned_df) == expected_multiset(
        ("a", None, None, None, 0, 0, 0, None)
    )


def test_flatten_records_preserves_raw_text_and_adds_extra_fields(spark):
    raw_df = make_df(spark, RAW_RECORD_SCHEMA, [make_record("a", " 4.2K ")]).withColumn(
        "details", F.expr("struct('PT1M' length)")
    )

    flattened_df = flatten_records(raw_df, extra={"duration": "details.length"})

    assert to_multiset(
        flattened_df, "video_id", "view_text", "like_text", "duration"
    ) == expected_multiset(("a", " 4.2K ", None, "PT1M"))


def test_drop_null_rows_keeps_empty_string_keys(spark):
    assert to_multiset(
        drop_null_rows(
            make_df(spark, RAW_RECORD_SCHEMA, [make_record(""), make_record(None)]),
            "id",
        ),
        "id",
    ) == expected_multiset("")


def test_filter_valid_view_counts_drops_invalid_counts_and_null_ids(spark):
    records = [
        make_record("a", 0),
        make_record("b", -1),
        make_record("c", "n/a"),
        make_record("d"),
        make_record(None, 5),
    ]

    valid_df = filter_valid_view_counts(make_df(spark, RAW_RECORD_SCHEMA, records))

    assert to_multiset(
        valid_df, "video_id", "view_count", "like_count"
    ) == expected_multiset(("a", 0, None))


def test_get_latest_records_keeps_entire_row_when_a_counter_decreases(spark):
    observations = [
        make_observation("10:00", "a", 100, 10, title="old"),
        make_observation("11:00", "a", 130, 9, title="new"),
        {
            **make_observation("12:00", "a", 999, 99, title="untimed"),
            "snapshot_ts": None,
        },
    ]

    latest_df = get_latest_records(
        clean_records(make_df(spark, OBSERVATION_SCHEMA, observations))
    )

    assert to_multiset(latest_df, "title", *COUNTER_COLUMNS) == expected_multiset(
        ("new", 130, 9, 0)
    )


def test_serving_length_limits_count_code_points(spark):
    ids_and_channels = [
        ("", None),
        ("😀" * 50, "😀" * 255),
        (None, "c"),
        ("x" * 50 + " ", "c"),
        ("a", "c" * 256),
    ]
    gold_df = make_df(
        spark,
        GOLD_SCHEMA,
        [
            {"video_id": video_id, "channel_title": channel}
            for video_id, channel in ids_and_channels
        ],
    )

    valid_df, rejected_df = split_by_serving_constraints(gold_df)

    assert to_multiset(valid_df, "video_id") == expected_multiset("", "😀" * 50)
    assert to_multiset(rejected_df, "violation") == expected_multiset(
        "null_key", "id_too_long", "channel_too_long"
    )


def test_window_totals_sum_by_default_and_accept_custom_aggregate(spark):
    observations = [
        make_observation("10:00", "a", 100),
        make_observation("10:00:59.9", "a", 110),
        make_observation("10:01", "a", 120),
    ]
    cleaned_df = clean_records(make_df(spark, OBSERVATION_SCHEMA, observations))

    sum_df = compute_window_totals(cleaned_df, "snapshot_ts")
    max_df = compute_window_totals(cleaned_df, "snapshot_ts", combine=F.max)

    assert to_multiset(
        sum_df, "window_start", "window_end", "total_views"
    ) == expected_multiset(
        (utc_timestamp("10:00"), utc_timestamp("10:01"), 210),
        (utc_timestamp("10:01"), utc_timestamp("10:02"), 120),
    )
    assert to_multiset(max_df, "total_views") == expected_multiset(110, 120)


def test_get_latest_revisions_orders_by_update_time_then_batch_id(spark):
    revisions = [
        {"total_views": 900, "updated_at": utc_timestamp("10:00:10"), "batch_id": 7},
        {"total_views": 20, "updated_at": utc_timestamp("10:00:20"), "batch_id": 0},
        {"total_views": 19, "updated_at": utc_timestamp("10:00:20"), "batch_id": 1},
    ]

    assert to_multiset(
        get_latest_revisions(make_df(spark, SPEED.schema, revisions)), "total_views"
    ) == expected_multiset(19)

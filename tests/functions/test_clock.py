from datetime import date, datetime

from tests.support import (
    utc_timestamp,
    to_multiset,
    expected_multiset,
    evaluate_expression,
    make_df,
)
from viewtide.functions.clock import (
    HOUR,
    as_utc,
    floor_timestamp,
    is_late,
    message_event_time,
    poll_time,
    utc_day,
)
from viewtide.schemas import MESSAGE_SCHEMA, TIME


def test_hour_and_day_truncation_uses_utc_including_before_epoch(spark):
    timestamps = [
        utc_timestamp("2025-03-01 23:59:59.999999"),
        utc_timestamp("1969-12-31 23:59:59.5"),
        None,
    ]

    hours = evaluate_expression(
        spark, lambda ts: floor_timestamp(ts, HOUR), timestamps, TIME
    )

    assert hours == [
        utc_timestamp("2025-03-01 23:00"),
        utc_timestamp("1969-12-31 23:00"),
        None,
    ]
    assert evaluate_expression(spark, utc_day, timestamps, TIME) == [
        date(2025, 3, 1),
        date(1969, 12, 31),
        None,
    ]


def test_naive_datetime_is_treated_as_utc():
    assert (
        as_utc(datetime(2025, 4, 3, 12))
        == as_utc(datetime.fromisoformat("2025-04-03 14:00+02:00"))
        == utc_timestamp("12:00")
    )


def test_poll_time_requires_ten_digit_epoch_suffix(spark):
    file_names = [
        "videos_7_1743465600.json",
        "videos_174346560.json",
        "videos_01743465600.json",
        "v_1743465600.json.tmp",
    ]

    assert evaluate_expression(spark, poll_time, file_names) == [
        utc_timestamp("2025-04-01"),
        None,
        None,
        None,
    ]


def test_message_is_late_ten_minutes_after_its_minute_window_ends(spark):
    messages = [
        (1, utc_timestamp("10:10:59.999999"), utc_timestamp("10:00:30"), b""),
        (2, utc_timestamp("10:11"), utc_timestamp("10:00:30"), b""),
        (3, utc_timestamp("10:11"), None, b""),
        (4, utc_timestamp("10:11"), utc_timestamp("11:00"), b""),
    ]

    lateness_df = make_df(spark, MESSAGE_SCHEMA, messages).select(
        "msg_offset", message_event_time(), is_late()
    )

    assert to_multiset(lateness_df) == expected_multiset(
        (1, utc_timestamp("10:00:30"), False),
        (2, utc_timestamp("10:00:30"), True),
        (3, utc_timestamp("10:11"), False),
        (4, utc_timestamp("10:11"), False),
    )

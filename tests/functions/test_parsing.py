from tests.support import utc_timestamp, evaluate_expression
from viewtide.functions.parsing import (
    counter_or_zero,
    known_counter,
    parse_counter,
    parse_duration,
    parse_published,
)

VALID_COUNTERS = {
    "42": 42,
    " 42 ": 42,
    "\t42\n": 42,
    "+42": 42,
    "0042": 42,
    "42.7": 42,
    "42.": 42,
    "-1": -1,
    "-0.9": 0,
    "0" * 30 + "7": 7,
    "9223372036854775807": 2**63 - 1,
    "9223372036854775807.9": 2**63 - 1,
    "-9223372036854775808": -(2**63),
}
INVALID_COUNTERS = [
    None,
    "",
    " ",
    "n/a",
    "1,042",
    "4e3",
    "4.2K",
    "４２",
    ".5",
    "-",
    "4 2",
    "1.2.3",
    "9223372036854775808",
]

VALID_TIMESTAMPS = {
    "20240101T100000Z": "2024-01-01 10:00",
    "20240101T1030+0200": "2024-01-01 08:30",
    "2024-01-01T10Z": "2024-01-01 10:00",
    "2024-01-01T10-03": "2024-01-01 13:00",
    "2025-03-01T10:00:00Z": "2025-03-01 10:00",
    "2025-03-01T10:00:00+02:00": "2025-03-01 08:00",
    "2025-03-01T20:00:00-0830": "2025-03-02 04:30",
    "2025-03-01T10:00:00.25Z": "2025-03-01 10:00:00.25",
    "2025-03-01T10:00:00,25": "2025-03-01 10:00:00.25",
    "2025-03-01T10:00:00": "2025-03-01 10:00",
    "2025-03-01T10:00+01": "2025-03-01 09:00",
    "2024-02-29": "2024-02-29 00:00",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "epoch",
    "2025",
    "03/03/2025",
    "2025-3-1",
    "2025-02-29",
    "2025-03-01T25:00:00Z",
    "10:00",
]

VALID_DURATIONS = {
    "PT4M13S": 253,
    "PT1H": 3_600,
    "PT90S": 90,
    "P1DT2H3M4S": 93_784,
    "P0D": 0,
}
INVALID_DURATIONS = [
    None,
    "",
    "P",
    "PT",
    "P1DT",
    "4:13",
    "PT1S2M",
    "P1M",
    "pt1m",
    "PT" + "9" * 20 + "S",
]


def test_parse_counter_trims_whitespace_and_truncates_decimals(spark):
    assert evaluate_expression(spark, parse_counter, VALID_COUNTERS) == list(
        VALID_COUNTERS.values()
    )


def test_parse_counter_returns_null_for_invalid_input(spark):
    assert evaluate_expression(spark, parse_counter, INVALID_COUNTERS) == [None] * len(
        INVALID_COUNTERS
    )


def test_counter_or_zero_returns_zero_for_invalid_input(spark):
    assert evaluate_expression(spark, counter_or_zero, [None, "n/a", "-1", "7"]) == [
        0,
        0,
        -1,
        7,
    ]


def test_known_counter_returns_null_for_invalid_or_negative_input(spark):
    assert evaluate_expression(spark, known_counter, [None, "n/a", "-1", "0", "7"]) == [
        None,
        None,
        None,
        0,
        7,
    ]


def test_parse_published_applies_offset_and_defaults_to_utc(spark):
    assert evaluate_expression(spark, parse_published, VALID_TIMESTAMPS) == [
        utc_timestamp(ts) for ts in VALID_TIMESTAMPS.values()
    ]


def test_parse_published_returns_null_for_invalid_input(spark):
    assert evaluate_expression(spark, parse_published, INVALID_TIMESTAMPS) == [
        None
    ] * len(INVALID_TIMESTAMPS)


def test_parse_duration_returns_seconds(spark):
    assert evaluate_expression(spark, parse_duration, VALID_DURATIONS) == list(
        VALID_DURATIONS.values()
    )


def test_parse_duration_returns_null_for_invalid_input(spark):
    assert evaluate_expression(spark, parse_duration, INVALID_DURATIONS) == [
        None
    ] * len(INVALID_DURATIONS)

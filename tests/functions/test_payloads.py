"""Tests for the JSON parsers, using Python's json module as the reference. The corrupted payloads are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate_expression, get_physical_plan
from viewtide.functions import payloads as readers
from viewtide.functions.payloads import (
    parse_record,
    parse_records,
    parse_strict_record,
    split_records,
)
from viewtide.schemas import BYTES, RAW_RECORD_SCHEMA

VALID_PAYLOAD = (
    '{"extra": {"id": "inner", "tags": [1, "]"]}, "statistics": {"viewCount": 12345678.5, "likeCount": "3"},'
    ' "id": "a\\u00e9", "snippet": {"title": "Ü \\"x\\"", "channelTitle": null}}'
).encode()
NESTED_FIELDS = ("snippet", "statistics")


def corrupt_payload(payload):
    """Return corrupted variants of the payload: a truncation, a byte deletion and a byte insertion at each offset."""
    rng = Random(0)
    offsets = range(len(payload) + 1)
    return [
        *(payload[:offset] for offset in offsets),
        *(payload[:offset] + payload[offset + 1 :] for offset in offsets),
        *(
            payload[:offset]
            + bytes([rng.choice(b'{}[],:"\\ \n\xff0')])
            + payload[offset:]
            for offset in offsets
        ),
    ]


def loads(payload):
    """Parse a JSON payload, keeping numbers as strings. Return None for invalid JSON."""
    try:
        return json.loads(payload.decode(), parse_int=str, parse_float=str)
    except ValueError:
        return None


def leaves(value):
    """Extract the raw record's leaf fields from a JSON value or parsed record. Fields of a non-object are None."""

    def get_field(parent, name):
        return parent.get(name) if isinstance(parent, dict) else None

    nested_values = (
        get_field(get_field(value, struct), name)
        for struct in NESTED_FIELDS
        for name in RAW_RECORD_SCHEMA[struct].dataType.names
    )
    return get_field(value, "id"), *nested_values


def test_corrupted_message_parses_only_if_valid_json_object(spark):
    payloads = corrupt_payload(VALID_PAYLOAD)

    parsed = evaluate_expression(spark, parse_record, payloads, BYTES)

    expected = {
        payload: value and leaves(value)
        for payload, value in zip(payloads, map(loads, payloads))
    }
    assert {
        payload: record and leaves(record) for payload, record in zip(payloads, parsed)
    } == expected


def test_corrupted_file_parses_only_if_valid_json_array(spark):
    payloads = corrupt_payload(b"[\n" + VALID_PAYLOAD + b', {"id": "b"}\n]')

    parsed = evaluate_expression(spark, parse_records, payloads, BYTES)

    expected = {
        payload: value and list(map(leaves, value))
        for payload, value in zip(payloads, map(loads, payloads))
    }
    assert {
        payload: records and list(map(leaves, records))
        for payload, records in zip(payloads, parsed)
    } == expected


@pytest.mark.parametrize("parse", [parse_record, parse_strict_record])
def test_message_must_be_single_valid_json_object(spark, parse):
    texts = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[{}]",
        "{} {}",
        "{}, {}",
        "{'id': 'a'}",
        '{"id": "a",}',
        '{"id": NaN}',
    ]
    injection_payloads = [
        '{"id": "a"}], "more": [1',
        '{"id": "a"}], "closed": true}',
        '], "body": [{"id": "a"}',
    ]

    assert set(
        evaluate_expression(
            spark, lambda text: parse(text).isNull(), texts + injection_payloads
        )
    ) == {True}


def test_struct_type_mismatch_nulls_field_or_whole_record_if_strict(spark):
    non_objects = ['"text"', '""', "7", "true", "[]", '[{"title": "t"}, [1]]']
    texts = [
        f'{{"snippet": {snippet}, "id": "a", "statistics": {{"viewCount": 5}}}}'
        for snippet in non_objects
    ]

    assert set(map(leaves, evaluate_expression(spark, parse_record, texts))) == {
        ("a", None, None, None, None, "5", None, None)
    }
    assert evaluate_expression(spark, parse_strict_record, texts) == [None] * len(texts)


def test_numeric_counters_are_preserved_verbatim(spark):
    numbers = ["7", "-7", "7.50", "4e3", "12345678.5", "9" * 25]
    texts = [f'{{"statistics": {{"viewCount" : {number} }}}}' for number in numbers]

    assert (
        evaluate_expression(
            spark, lambda text: parse_record(text)["statistics"]["viewCount"], texts
        )
        == numbers
    )
    assert evaluate_expression(spark, split_records, [f"[{','.join(texts)}]"]) == [
        [text.replace(" ", "") for text in texts]
    ]


def test_numbers_are_preserved_verbatim_in_any_field_and_inside_strings(spark):
    numbers = ["12345678.5", "1e400", "-0", "0.10000000000000000001", "9" * 60]
    texts = [
        f'{{"note":"\\"a\\":1.50,\\\\","snippet":{{"title":{number}}},"list":[1,{number}]}}'
        for number in numbers
    ]
    long_text = json.dumps(
        {"note": 'a "quoted" 1.50, ' * 20_000, "list": list(range(20_000))},
        separators=(",", ":"),
    )
    elements = [*texts, long_text]

    assert (
        evaluate_expression(
            spark, lambda text: parse_record(text)["snippet"]["title"], texts
        )
        == numbers
    )
    assert evaluate_expression(spark, split_records, [f"[{','.join(elements)}]"]) == [
        elements
    ]


@pytest.mark.parametrize("parse", [parse_records, split_records])
def test_file_must_be_single_json_array(spark, parse):
    assert evaluate_expression(
        spark, parse, ["", "{}", '{"id": "a"}', "[] []", "[{},]", "error", " [ ] "]
    ) == [None] * 6 + [[]]


def test_invalid_array_element_does_not_affect_other_records(spark):
    elements = [
        {"id": "a", "new": [1]},
        '{"id": "quoted"}',
        None,
        7,
        [{"id": "inner"}],
        {"id": "b", "snippet": 1},
    ]
    files = [json.dumps(elements), json.dumps(elements[:2])]

    ids = evaluate_expression(spark, lambda text: parse_records(text)["id"], files)
    texts = evaluate_expression(spark, split_records, files)

    assert ids == [["a", None, None, None, None, "b"], ["a", None]]
    assert [list(map(json.loads, file_texts)) for file_texts in texts] == [
        elements,
        elements[:2],
    ]


def test_split_records_quotes_numbers_only_once(spark):
    def count_pattern_in_plan(build_expr):
        plan = get_physical_plan(
            spark.range(1).select(
                build_expr(F.col("id").cast("string")).alias("result")
            )
        )
        return plan.count(readers._LOSSY_NUMBER_PATTERN)

    assert (
        count_pattern_in_plan(split_records)
        == count_pattern_in_plan(readers._quote_numbers)
        > 0
    )


def test_split_records_processes_each_file_independently(spark):
    elements = ['{"id":1.50}', '{"id":1.50}', '"{}"', "null", "1e400"]
    mixed_payload = f"[{','.join(elements)}]".encode()
    files = [
        mixed_payload,
        None,
        mixed_payload,
        b"",
        b'["\xff", 1.5]',
        b"[]",
        b'[{"id":null}]',
    ]

    assert evaluate_expression(spark, split_records, files, BYTES) == [
        elements,
        None,
        elements,
        None,
        None,
        [],
        ['{"id":null}'],
    ]

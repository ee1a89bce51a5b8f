import json

from pyspark.sql import functions as F

from tests.support import utc_timestamp, to_multiset, expected_multiset, make_df
from viewtide.operators.shapes import field_types
from viewtide.reports.quality import build_field_inventory
from viewtide.schemas import LANDING_FILE_SCHEMA, TEXT, columns


def infer_field_types(spark, *json_strings):
    json_df = make_df(
        spark, columns(text=TEXT), [(json_string,) for json_string in json_strings]
    )
    return to_multiset(
        field_types(json_df.select(F.parse_json("text").alias("record")), "record")
    )


def test_field_types_traverses_two_levels_and_skips_array_elements(spark):
    json_string = '{"a": {"b": {"c": 1}, "B": null}, "list": [{"d": 1}, 2], "n": 1.5, "ok": true, "s": "{\\"e\\": 1}"}'

    assert infer_field_types(spark, json_string) == expected_multiset(
        ("a", "object"),
        ("a.b", "object"),
        ("a.B", "null"),
        ("list", "array"),
        ("n", "number"),
        ("ok", "boolean"),
        ("s", "string"),
    )


def test_field_types_handles_empty_containers_and_skips_non_object_records(spark):
    json_strings = [
        '{"object": {}, "array": [], "": {"": 0}}',
        "{}",
        '[{"a": 1}]',
        "7",
        "null",
    ]

    assert infer_field_types(spark, *json_strings) == expected_multiset(
        ("object", "object"), ("array", "array"), ("", "object"), (".", "number")
    )


def test_field_inventory_counts_duplicate_paths_once_per_record(spark):
    dotted_key_json = json.dumps([{"a.b": 1, "a": {"b": 2}}] * 130)
    files = [
        ("dotted.json", utc_timestamp("10:00"), dotted_key_json),
        ("repeated.json", utc_timestamp("11:00"), '[{"a.b": 1, "a.b": 2}]'),
    ]

    inventory_df = build_field_inventory(make_df(spark, LANDING_FILE_SCHEMA, files))

    assert to_multiset(
        inventory_df, "path", "record_count", "file_count"
    ) == expected_multiset(("a", 130, 1), ("a.b", 131, 2))

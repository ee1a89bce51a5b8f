"""JSON parsers for message payloads and snapshot files.

Spark's JSON parsers ignore content after the first value, return partial results for truncated input and
treat a single object as a one-element array. Such messages and files must not produce any records, so all
parsers in this module use ``parse_json_strict``.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from viewtide.schemas import RAW_RECORD_SCHEMA, TEXT, columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Distinguishes text inserted by this module from payload content. Random so that a payload cannot spoof it.
_SENTINEL = f"m{secrets.token_hex(8)}"

# Spark reformats JSON numbers other than small integers: 12345678.5 becomes 1.23456785E7, 1e400 becomes "Infinity".
# Capture groups: the text before the next such number (skipping string literals), and the number itself.
_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)


def decode_text(payload: Column) -> Column:
    """Decode a binary or string payload as UTF-8, or return null if the encoding is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def is_blank(payload: Column) -> Column:
    """Return whether a payload is null, empty or only whitespace."""
    return F.coalesce(~payload.cast("string").rlike(r"\S"), F.lit(True))


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one complete JSON value of that type.

    The text is wrapped in an envelope as the only element of its body. The trailing sentinel is parsed as
    the envelope's second entry only if the text is well formed and has no trailing content.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"body":['), text, F.lit(f'],"{_SENTINEL}":[]}}}}')
    )
    schema = columns(**{_SENTINEL: MapType(TEXT, ArrayType(data_type))}, corrupt=TEXT)

    def unwrap(parsed: Column) -> Column:
        envelope = parsed[_SENTINEL]
        is_well_formed = (
            parsed["corrupt"].isNull()
            & (F.size(envelope) == 2)
            & envelope[_SENTINEL].isNotNull()
        )
        return F.when(
            is_well_formed & (F.size(envelope["body"]) == 1), F.get(envelope["body"], 0)
        )

    return _evaluate_once(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_strict_record(payload: Column) -> Column:
    """Parse a message into a raw record; null unless it is one JSON object whose struct fields are also objects."""
    return parse_json_strict(_quote_numbers(payload), RAW_RECORD_SCHEMA)


def parse_record(payload: Column, schema: StructType = RAW_RECORD_SCHEMA) -> Column:
    """Parse a message into a raw record; null unless it is one JSON object. Fields of the wrong type become null."""
    text = _quote_numbers(payload)
    is_object = parse_json_strict(text, columns(id=TEXT)).isNotNull()
    return F.coalesce(
        parse_json_strict(text, schema), F.when(is_object, F.from_json(text, schema))
    )


def parse_records(payload: Column, schema: StructType = RAW_RECORD_SCHEMA) -> Column:
    """Parse a file into one raw record per element, returning null unless it is a single JSON array.

    A valid file is parsed in one pass. If any element does not match the schema, each element is parsed
    separately so that valid records are not lost.
    """
    text = _quote_numbers(payload)
    per_element_records = F.transform(
        _extract_array_elements(text), lambda element: F.from_json(element, schema)
    )
    return F.coalesce(parse_json_strict(text, ArrayType(schema)), per_element_records)


def split_records(payload: Column) -> Column:
    """Split a file into one JSON string per element, preserving unknown fields; null unless it is one JSON array."""

    def unquote_numbers(element: Column) -> Column:
        unquoted = F.regexp_replace(element, f'"{_SENTINEL}([^"]*)"', "$1")
        return F.when(element.contains(_SENTINEL), unquoted).otherwise(element)

    return F.transform(
        _evaluate_once(_quote_numbers(payload, _SENTINEL), _extract_array_elements),
        unquote_numbers,
    )


def _quote_numbers(payload: Column, prefix: str = "") -> Column:
    """Cast the payload to a string and quote numbers that Spark would reformat. Return null for invalid UTF-8."""
    text = payload.cast("string")
    quoted = F.regexp_replace(text, _LOSSY_NUMBER_PATTERN, f'$1"{prefix}$2"')
    # regexp_replace also replaces invalid bytes, so unchanged text can skip the slow UTF-8 validation.
    return F.when(quoted == text, text).when(F.is_valid_utf8(text), quoted)


def _extract_array_elements(text: Column) -> Column:
    # String elements lose their quotes when parsed as text. Use the slower variant path only if a file may contain one.
    reserialized = F.transform(
        parse_json_strict(text, ArrayType(VariantType())),
        lambda value: F.to_json(value),
    )

    def to_json_strings(elements: Column) -> Column:
        may_have_strings = F.exists(
            elements, lambda element: ~element.startswith("{")
        ) | text.contains('"{')
        json_strings = F.coalesce(F.when(may_have_strings, reserialized), elements)
        return F.transform(
            json_strings, lambda element: F.coalesce(element, F.lit("null"))
        )

    return _evaluate_once(parse_json_strict(text, ArrayType(TEXT)), to_json_strings)


def _evaluate_once(expr: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(expr)``, evaluating ``expr`` only once regardless of how often ``fn`` references it."""
    return F.get(F.transform(F.array(expr), fn), 0)

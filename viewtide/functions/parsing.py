"""Lenient parsers for the string fields of a raw record. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS_PATTERN = r"^[0-9]+\z"
_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*\z"

_FULL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
# Capture groups: year, date separator, month, day, hour, minute, seconds with optional fraction, UTC offset.
_ISO_PARTS_PATTERN = r"^(\d{4})(-?)(\d\d)\2(\d\d)(?:T(\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"

# Capture groups: days, hours, minutes, seconds. At least one is required.
_DURATION_PATTERN = r"^P(?=T?\d)(?:(\d{1,9})D)?(?:T(?=\d)(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?\z"
_SECONDS_PER_UNIT = (86_400, 3_600, 60, 1)


def parse_counter(text: Column) -> Column:
    """Parse a trimmed, optionally signed ASCII number as a long, truncating decimals; null if invalid or on overflow."""
    # Nearly all counters take the digits-only fast path. Non-numeric text is filtered out because failed casts are slow.
    integer_part = F.when(text.rlike(_DIGITS_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), F.substring_index(text, ".", 1)
    )
    return integer_part.try_cast("long")


def counter_or_zero(text: Column) -> Column:
    """Parse a counter for silver and the serving tables, defaulting to 0 if it is missing or invalid."""
    return F.coalesce(parse_counter(text), F.lit(0))


def known_counter(text: Column) -> Column:
    """Parse a counter, returning null if invalid or negative so missing data is not mistaken for a decrease."""
    counter = parse_counter(text)
    return F.when(counter >= 0, counter)


def parse_published(text: Column) -> Column:
    """Parse an ISO-8601 calendar date or datetime, with or without separators; null for other formats or invalid dates.

    Values without an offset are treated as UTC, regardless of the session time zone.
    """
    normalized = F.translate(
        F.regexp_replace(text, _ISO_PARTS_PATTERN, "$1-$3-$4T$5:$6:$7 $8"), ",", "."
    )
    for pattern, replacement in (
        (r"(?<=[T:])(?=[: ])", "00"),
        (r" \z", "Z"),
        (" ", ""),
    ):
        normalized = F.regexp_replace(normalized, pattern, replacement)
    timestamp_str = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_PARTS_PATTERN), normalized
    )
    return timestamp_str.try_cast("timestamp")


def parse_duration(text: Column) -> Column:
    """Parse an ISO-8601 duration such as ``PT4M13S`` into seconds, or return null for other formats."""
    components = (
        F.concat(F.lit("0"), F.regexp_extract(text, _DURATION_PATTERN, group)).cast(
            "long"
        )
        for group in range(1, 5)
    )
    return F.when(
        text.rlike(_DURATION_PATTERN),
        sum(value * seconds for value, seconds in zip(components, _SECONDS_PER_UNIT)),
    )

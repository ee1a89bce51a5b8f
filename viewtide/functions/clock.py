"""UTC timestamp arithmetic. All results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# How long a speed layer window accepts late messages after it ends.
ALLOWED_LATENESS = timedelta(minutes=10)

_FILENAME_POLL_TIME_PATTERN = r"_([0-9]{10})\.json\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_or_now(dt: datetime | None = None) -> Column:
    """Return ``dt`` as a constant timestamp column, defaulting to the query or micro-batch start time."""
    return F.current_timestamp() if dt is None else F.lit(as_utc(dt))


def floor_timestamp(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned ``interval``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """Shift ``time`` by an exact duration."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Return the number of whole periods from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / to_micros(period))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / to_micros(HOUR)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def poll_time(file_name: Column | str) -> Column:
    """Extract the poll time from a file name ending in ``_<10-digit epoch seconds>.json``, or return null."""
    epoch_seconds = F.nullif(
        F.regexp_extract(file_name, _FILENAME_POLL_TIME_PATTERN, 1), F.lit("")
    )
    return F.timestamp_seconds(epoch_seconds.cast("long"))


def message_event_time() -> Column:
    """Return a message's poll time, using ``arrived_at`` if ``event_time`` is null or later than the arrival."""
    return F.least("event_time", "arrived_at")


def is_late(
    window_size: timedelta = MINUTE, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> Column:
    """Return whether a message arrived after its event-time window closed, including the allowed lateness.

    Each message is evaluated independently, so the result does not depend on micro-batch boundaries.
    """
    return F.col("arrived_at") >= shift_timestamp(
        floor_timestamp(message_event_time(), window_size),
        window_size + allowed_lateness,
    )

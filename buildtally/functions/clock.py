"""Timestamp arithmetic that is independent of the session time zone.

`date_trunc`, `date_format` and `timestampdiff` first cast TIMESTAMP_NTZ values to the session time zone,
which shifts timestamps that fall in a daylight-saving gap. Interval arithmetic avoids this.
"""

from buildtally.functions.arithmetic import floor_div
from buildtally.functions.literals import text

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
# Inclusive bounds, in epoch seconds, of the timestamp range that stored records support (years 1 to 9999).
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from `start` to `end`."""
    return f"CAST({end} - {start} AS BIGINT)"


def to_seconds(timestamp: str) -> str:
    """Convert a timestamp to epoch seconds without time zone conversion."""
    return seconds_between(EPOCH, timestamp)


def from_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp. Inverse of `to_seconds`."""
    return add_seconds(EPOCH, seconds)


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp without time zone conversion."""
    return f"({EPOCH} + {_MICROSECOND} * {micros})"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    """Add a whole number of seconds to a timestamp."""
    return f"({timestamp} + CAST({seconds} AS INTERVAL SECOND))"


def bucket_index(timestamp: str, width_sec: int | str) -> str:
    """Return the index, counted from the epoch, of the `width_sec`-second bucket containing a timestamp."""
    return floor_div(to_seconds(timestamp), width_sec)


def bucket_start(timestamp: str, width_sec: int | str) -> str:
    """Return the start of the `width_sec`-second bucket containing a timestamp."""
    return from_seconds(f"{bucket_index(timestamp, width_sec)} * {width_sec}")


def to_date(timestamp: str) -> str:
    """Return the calendar date of a timestamp."""
    return f"CAST({timestamp} AS DATE)"


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({day}, weekday({day}))"


def to_millis(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ in UTC to epoch milliseconds, rounding down."""
    return (
        f"CAST(floor(CAST({timestamp} - {EPOCH} AS DECIMAL(19, 6)) * 1000) AS BIGINT)"
    )


def to_local_time(epoch_ms: str, time_zone: str = "UTC") -> str:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in `time_zone`, rounded down to whole seconds."""
    utc_time = from_seconds(floor_div(epoch_ms, 1000))
    return (
        utc_time
        if time_zone == "UTC"
        else f"convert_timezone('UTC', {text(time_zone)}, {utc_time})"
    )


def try_from_seconds(seconds: str) -> str:
    """Like `from_seconds`, but return null outside the years 1 to 9999."""
    return from_seconds(
        f"IF({seconds} >= {FIRST_SECOND} AND {seconds} <= {LAST_SECOND}, {seconds}, NULL)"
    )


def try_to_local_time(epoch_ms: str, time_zone: str = "UTC") -> str:
    """Like `to_local_time`, but return null if the local time is outside the years 1 to 9999."""
    margin_sec = 0 if time_zone == "UTC" else DAY
    in_padded_range = f"{epoch_ms} >= {(FIRST_SECOND - margin_sec) * 1000} AND {epoch_ms} < {(LAST_SECOND + margin_sec + 1) * 1000}"
    local_time = to_local_time(f"IF({in_padded_range}, {epoch_ms}, NULL)", time_zone)
    return try_from_seconds(to_seconds(local_time)) if margin_sec else local_time


def parse_time(value: str) -> str:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null for malformed or invalid values."""
    pattern = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"IF(length({value}) = 19 AND {value} RLIKE '{pattern}', try_cast({value} AS TIMESTAMP_NTZ), NULL)"


def format_report_time(timestamp: str) -> str:
    """Format a timestamp for report headers, e.g. 14:20:00 30-Oct-2025."""
    parts = ", ".join(
        f"{part}({timestamp})"
        for part in ("hour", "minute", "second", "day", "monthname", "year")
    )
    return f"format_string('%02d:%02d:%02d %02d-%s-%04d', {parts})"

"""Parse and format timestamps independently of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    floor,
    format_string,
    lit,
    regexp_replace,
    replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

SERVICE_ZONE = "Asia/Seoul"
MICROS_PER_SECOND = 1_000_000


class TimestampFormat(NamedTuple):
    """A timestamp regex and an optional replacement that converts it to ISO 8601 with an offset."""

    pattern: str
    rewrite: str | None = None


_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_MIDNIGHT_REPLACEMENT = "$1-$2-$3T00:00:00Z"

DASHED_DATE = TimestampFormat(r"(\d{4})-(\d\d)-(\d\d)", _MIDNIGHT_REPLACEMENT)
COMPACT_DATE = TimestampFormat(r"(\d{4})(\d\d)(\d\d)", _MIDNIGHT_REPLACEMENT)
ISO_FORMATS = (
    TimestampFormat(_LOCAL_TIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)"),
    DASHED_DATE,
    TimestampFormat(_LOCAL_TIME_PATTERN, "$0Z"),
    COMPACT_DATE,
    TimestampFormat(r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z"),
)
REVIEW_FORMATS = (
    *ISO_FORMATS,
    TimestampFormat(r"(\d{4})\.(\d\d)\.(\d\d)", _MIDNIGHT_REPLACEMENT),
    TimestampFormat(r"(\d{4})/(\d\d)/(\d\d)", _MIDNIGHT_REPLACEMENT),
)


def _normalize_timestamp_text(
    text: Column, layouts: Sequence[TimestampFormat]
) -> Column:
    """Normalize ``text`` for Spark's cast, which alone would accept ``2025`` or ``12:30:00``."""
    candidates = []
    for pattern, replacement in layouts:
        anchored_pattern = rf"\A(?!0000){pattern}\z"
        normalized = (
            regexp_replace(text, anchored_pattern, replacement) if replacement else text
        )
        candidates.append(when(text.rlike(anchored_pattern), normalized))
    return coalesce(*candidates)


def parse_instant(
    text: Column, layouts: Sequence[TimestampFormat] = ISO_FORMATS
) -> Column:
    """Parse ``text`` as a timestamp, assuming UTC if it has no offset. Return null if invalid."""
    return _normalize_timestamp_text(text, layouts).try_cast("timestamp")


def parse_date(
    text: Column, layouts: Sequence[TimestampFormat] = ISO_FORMATS
) -> Column:
    """Parse the date part of ``text``, ignoring any UTC offset. Return null if invalid."""
    return (
        _normalize_timestamp_text(text, layouts).try_cast("timestamp_ntz").cast("date")
    )


def format_compact_date(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return replace(date.cast("string"), lit("-"))


def to_local_timestamp(instant: Column, zone: str) -> Column:
    """Convert ``instant`` to local time in ``zone``, as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return (
        utc_ntz if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_ntz)
    )


def to_local_date(instant: Column, zone: str = SERVICE_ZONE) -> Column:
    """Return the local date of ``instant`` in ``zone``."""
    return to_local_timestamp(instant, zone).cast("date")


def format_iso_local(instant: Column, zone: str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss.ffffff`` in ``zone``, omitting the fraction if it is zero."""
    text = replace(to_local_timestamp(instant, zone).cast("string"), lit(" "), lit("T"))
    is_whole_second = unix_micros(instant) % MICROS_PER_SECOND == 0
    width = when(is_whole_second, len("yyyy-MM-ddTHH:mm:ss"))
    return rpad(text, width.otherwise(len("yyyy-MM-ddTHH:mm:ss.ffffff")), "0")


def format_iso_zoned(instant: Column, zone: str = SERVICE_ZONE) -> Column:
    """Format like :func:`format_iso_local` and append the UTC offset, such as ``+09:00``."""
    offset_interval = to_local_timestamp(instant, zone) - to_local_timestamp(
        instant, "UTC"
    )
    minutes = offset_interval.cast("interval minute").cast("int")
    sign = when(minutes < 0, "-").otherwise("+")
    offset = format_string(
        "%s%02d:%02d", sign, floor(F.abs(minutes) / 60), F.abs(minutes) % 60
    )
    return concat(format_iso_local(instant, zone), offset)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def add_micros(instant: Column, micros: Column | int) -> Column:
    """Add an exact number of microseconds. Interval arithmetic would be affected by DST."""
    return timestamp_micros(unix_micros(instant) + micros)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def resolve_output_timestamp(override: str | None = None) -> str:
    """Return a job's output timestamp: ``override``, or the current UTC time without an offset."""
    return override or datetime.now(UTC).replace(tzinfo=None).isoformat()

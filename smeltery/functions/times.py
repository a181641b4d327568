"""Strict date and timestamp parsing and UTC arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import null_unless_matches

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def midnight(day: str) -> datetime:
    """Return the start of a ``yyyy-MM-dd`` day in UTC."""
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return midnight("1970-01-01") + timedelta(microseconds=micros)


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return null_unless_matches(text, _DATE).try_cast("date")


def parse_instant(text: Column | str) -> Column:
    """Parse a timestamp with a time zone, returning null if invalid.

    Accepts ``2026-10-07 07:20:55 UTC``, or the same format with an offset such as ``+03:00``.
    """
    return null_unless_matches(text, rf"{_DATE} {_TIME} (UTC|[+-]\d\d:\d\d)").try_cast(
        "timestamp"
    )


def parse_local_time(text: Column | str) -> Column:
    """Parse ISO 8601 text with up to six fractional digits as ``timestamp_ntz``, or return null."""
    return null_unless_matches(text, rf"{_DATE}T{_TIME}(\.\d{{1,6}})?").try_cast(
        "timestamp_ntz"
    )


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC date and time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: Column | str) -> Column:
    return to_utc_timestamp_ntz(instant).cast("date")


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(F.trunc(day, "month").cast("string"), "-", 2)


def utc_month(instant: Column | str) -> Column:
    return format_month(utc_date(instant))


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``, which sorts chronologically."""
    seconds = F.substring_index(to_utc_timestamp_ntz(instant).cast("string"), ".", 1)
    fraction = F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND)).cast("string")
    return F.concat(
        F.translate(seconds, " ", "T"), F.lit("."), F.lpad(fraction, 6, "0")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def add_audit_timestamp(
    df: DataFrame, column_name: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a constant audit column set to ``timestamp``, defaulting to the current timestamp."""
    return df.withColumn(
        column_name, F.current_timestamp() if timestamp is None else F.lit(timestamp)
    )

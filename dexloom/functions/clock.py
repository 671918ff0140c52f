"""Helpers for event times in epoch seconds, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    when,
)

from dexloom.config import DAY

MICROS_PER_SECOND = 1_000_000
UNKNOWN_DAY = "unknown"

_EPOCH = date(1970, 1, 1)
# The first and last second of the years 1 to 9999.
VALID_EPOCH_RANGE = (
    (date.min - _EPOCH).days * DAY,
    ((date.max - _EPOCH).days + 1) * DAY - 1,
)


def timestamp_literal(seconds: int) -> Column:
    """Create a timestamp literal from epoch seconds."""
    return timestamp_seconds(lit(seconds))


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether a time is in the years 1 to 9999. Indexing also stores out-of-range times."""
    return seconds.between(*VALID_EPOCH_RANGE)


def event_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside `VALID_EPOCH_RANGE`."""
    return timestamp_seconds(when(is_valid_epoch(seconds), seconds))


def ceil_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding up."""
    return ceil(unix_micros(timestamp) / MICROS_PER_SECOND)


def round_down(seconds: Column, step: int) -> Column:
    """Round epoch seconds down to a multiple of `step`."""
    return floor(seconds / step) * step


def round_up(seconds: Column, step: int) -> Column:
    """Round epoch seconds up to a multiple of `step`."""
    return ceil(seconds / step) * step


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / DAY).try_cast("int"))


def day_start(day: str) -> int:
    """Return the start of a `yyyy-MM-dd` UTC day in epoch seconds."""
    return (date.fromisoformat(day) - _EPOCH).days * DAY


def day_label(seconds: Column) -> Column:
    """Format the UTC day as `yyyy-MM-dd`, or `unknown` for null or out-of-range times."""
    return when(is_valid_epoch(seconds), utc_day(seconds).cast("string")).otherwise(
        UNKNOWN_DAY
    )


def within_days(seconds: Column, days: Collection[str]) -> Column:
    """Build a pushdown predicate matching times on the given days and any days between them."""
    known_days = set(days) - {UNKNOWN_DAY}
    in_range = (
        _between_days(seconds, min(known_days), max(known_days))
        if known_days
        else lit(False)
    )
    if UNKNOWN_DAY in days:
        return in_range | seconds.isNull() | ~is_valid_epoch(seconds)
    return in_range


def _between_days(seconds: Column, first_day: str, last_day: str) -> Column:
    return seconds.between(day_start(first_day), day_start(last_day) + DAY - 1)


def day_labels(start: int, end: int) -> list[str]:
    """List the `yyyy-MM-dd` days spanned by the epoch seconds `start` to `end` inclusive."""
    return [
        str(_EPOCH + timedelta(days=day)) for day in range(start // DAY, end // DAY + 1)
    ]


def lag_seconds(received_at: Column | str, created_at: Column) -> Column:
    """Return an event's arrival lag in seconds, truncated toward zero and negative if early."""
    micros = (
        unix_micros(received_at) - created_at.cast("decimal(19,0)") * MICROS_PER_SECOND
    )
    return (micros / MICROS_PER_SECOND).try_cast("bigint")

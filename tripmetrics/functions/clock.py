"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert their input using the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These expressions do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    expr,
    floor,
    get,
    hour,
    lit,
    lpad,
    minute,
    month,
    rint,
    second,
    trunc,
    unix_timestamp,
    when,
    year,
)

from tripmetrics.conventions import DAY_NAMES, FIRST_WEEKEND_DAY
from tripmetrics.functions.columns import ColumnLike, to_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Large enough to shift any date from year 1 onwards past the Unix epoch.
_SHIFT_DAYS = 1_000_000


def timestamp_literal(iso_string: str) -> Column:
    """Create a timestamp literal from an ISO string. A date-only string means midnight."""
    return lit(iso_string).cast("timestamp_ntz")


def epoch_seconds(ts: ColumnLike) -> Column:
    """Return the seconds since 1970-01-01 00:00, rounded down to an integer."""
    # Spark truncates towards the epoch, which rounds pre-1970 values up, so shift those past it.
    ts = to_column(ts)
    shifted = (
        unix_timestamp(ts + expr(f"INTERVAL {_SHIFT_DAYS} DAYS")) - _SHIFT_DAYS * DAY
    )
    return when(ts < timestamp_literal("1970-01-01"), shifted).otherwise(
        unix_timestamp(ts)
    )


def seconds_interval(seconds: Column | int) -> Column:
    """Convert seconds to an interval that can be added to a timestamp."""
    return expr("INTERVAL 1 SECOND") * seconds


def from_epoch_seconds(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of ``epoch_seconds``."""
    return timestamp_literal("1970-01-01") + seconds_interval(to_column(seconds))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating each to the second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def time_bucket(ts: ColumnLike, width_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(epoch_seconds(ts) / width_seconds)


def time_bucket_start(bucket: ColumnLike, width_seconds: int) -> Column:
    """Return the start timestamp for a bucket index."""
    return from_epoch_seconds(to_column(bucket) * width_seconds)


def calendar_date(ts: ColumnLike) -> Column:
    """Extract the date without time zone conversion."""
    return to_column(ts).cast("date")


def truncate_to_month(ts: ColumnLike) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(calendar_date(ts), "month")


def format_compact_timestamp(ts: ColumnLike) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    digits = year(ts).cast("long")
    for extract_part in (month, day, hour, minute, second):
        digits = digits * 100 + extract_part(ts)
    return lpad(digits.cast("string"), 14, "0")


def day_name(day_of_week: ColumnLike = "day_of_week") -> Column:
    """Map a weekday number to its published name."""
    return get(lit(list(DAY_NAMES)), to_column(day_of_week))


def is_weekend(day_of_week: ColumnLike = "day_of_week") -> Column:
    """Check whether a weekday number is Saturday or Sunday."""
    return to_column(day_of_week) >= FIRST_WEEKEND_DAY


def duration_seconds() -> Column:
    """Return a cleaned trip's duration in integer seconds, so sums have no rounding error."""
    return rint(col("trip_duration_min") * MINUTE).cast("long")

"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta, timezone

MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return to_micros(dt.replace(tzinfo=dt.tzinfo or timezone.utc) - _EPOCH)


def timestamp_literal(dt: datetime) -> str:
    """Build a timestamp literal from a datetime."""
    return f"timestamp_micros({epoch_micros(dt)}L)"


def shift_timestamp(timestamp: str, duration: timedelta) -> str:
    """Add a fixed duration to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(duration)}L)"


def floor_to(timestamp: str, interval: timedelta) -> str:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(interval)}L))"


def to_utc_wall_clock(timestamp: str) -> str:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"cast({to_utc_wall_clock(timestamp)} AS date)"


def format_wall_clock(timestamp_ntz: str, separator: str = "T") -> str:
    """Format a TIMESTAMP_NTZ as date, separator and time with six fractional digits.

    Avoids ``date_format``, which would shift a time that falls in the session time zone's DST gap.
    """
    text = f"cast({timestamp_ntz} AS string)"
    without_fraction = f"replace(substring_index({text}, '.', 1), ' ', '{separator}')"
    return f"concat({without_fraction}, '.', rpad(split_part({text}, '.', 2), 6, '0'))"


def format_failure_timestamp(timestamp: str) -> str:
    """Format a failure timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, truncated to milliseconds."""
    return format_wall_clock(to_utc_wall_clock(floor_to(timestamp, MILLISECOND)), " ")

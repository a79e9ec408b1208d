"""Arithmetic on ``timestamp_ntz`` values that represent UTC.

Many built-in functions (``date_trunc``, ``timestampdiff``, ``unix_timestamp``) first interpret such
a timestamp in the session time zone, which shifts it around daylight-saving transitions. These
helpers use only interval arithmetic, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Interval length of one period at each frequency.
PERIODS = {"hour": "1 HOUR", "day": "24 HOURS", "week": "168 HOURS", "month": "1 MONTH"}

# A date with an optional time, which may have a UTC offset. Group 1 captures all but the offset.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC. A naive datetime is treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so retried tasks see the same value."""
    return timestamp_literal(datetime.now(UTC))


def parse_timestamp(text: Column) -> Column:
    """Parse ISO-style ``text`` as a UTC timestamp, returning null if it is invalid."""
    text = F.trim(text)
    local_ts = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    has_offset = (F.length(text) > len("YYYY-MM-DD")) & F.substring(text, -6, 1).isin(
        "+", "-"
    )
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return F.when(has_offset, local_ts - offset).otherwise(local_ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(ts: Column) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return seconds_between(timestamp_literal(datetime(1970, 1, 1)), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return (
        timestamp_literal(datetime(1970, 1, 1)) + F.expr("INTERVAL 1 SECOND") * seconds
    )


def epoch_days(ts: Column) -> Column:
    """Return fractional days since the Unix epoch."""
    return epoch_seconds(ts) / DAY


def floor_time(ts: Column, seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``seconds`` since the Unix epoch."""
    return from_epoch_seconds(F.floor(epoch_seconds(ts) / seconds) * seconds)


def ceil_time(ts: Column, seconds: int) -> Column:
    """Round ``ts`` up to a multiple of ``seconds`` since the Unix epoch."""
    return from_epoch_seconds(F.ceil(epoch_seconds(ts) / seconds) * seconds)


def add_periods(ts: Column, periods: Column | int, frequency: str) -> Column:
    """Add whole periods to ``ts``. ``frequency`` must be a key of ``PERIODS``."""
    return ts + F.expr(f"INTERVAL {PERIODS[_validate_frequency(frequency)]}") * periods


def period_start(ts: Column, frequency: str) -> Column:
    """Truncate ``ts`` to the start of its hour, day, week (Monday) or month."""
    if _validate_frequency(frequency) == "hour":
        return floor_time(ts, HOUR)
    day = ts.cast("date")
    return (day if frequency == "day" else F.trunc(day, frequency)).cast(
        "timestamp_ntz"
    )


def add_days(ts: Column, days: Column | int) -> Column:
    """Add whole 24-hour days to ``ts``."""
    return add_periods(ts, days, "day")


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before ``ts``."""
    day = ts.cast("date")
    return F.date_sub(day, F.weekday(day))


def within_time_range(time_col: str, other_df: DataFrame) -> Column:
    """Check if ``time_col`` is between the min and max of the same column in ``other_df``."""
    return F.col(time_col).between(
        other_df.agg(F.min(time_col)).scalar(), other_df.agg(F.max(time_col)).scalar()
    )


def _validate_frequency(frequency: str) -> str:
    if frequency not in PERIODS:
        raise ValueError(
            f"The frequency must be one of {list(PERIODS)}, not {frequency!r}"
        )
    return frequency

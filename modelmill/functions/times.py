"""Epoch conversions and time windows over timezone-naive UTC timestamps (`timestamp_ntz`).

Nothing here depends on the session time zone. The window predicates compare the raw column with
literals, so they are pushed down to the scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    pmod,
    trunc,
    unix_micros,
)

from modelmill.functions.columns import as_column

Instant = datetime | str

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_utc(instant: Instant) -> datetime:
    """Convert a datetime or ISO string to a naive UTC datetime. Naive input is assumed to be UTC."""
    dt = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_literal(instant: Instant) -> Column:
    """Return the instant as a `timestamp_ntz` literal in UTC."""
    return lit(to_utc(instant).isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return utc_literal(_EPOCH) + unix_micros(timestamp) * expr(_MICROSECOND)


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch."""
    return call_function(
        "div", as_column(timestamp) - utc_literal(_EPOCH), expr(_MICROSECOND)
    )


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    micros = epoch_micros(timestamp)
    micros_per_second = lit(1_000_000)
    return call_function(
        "div", micros - pmod(micros, micros_per_second), micros_per_second
    )


def calendar_fields(timestamp: Column | str, prefix: str) -> dict[str, Column]:
    """Return month (1-12), hour (0-23), day of week (Sunday is 1) and epoch seconds, keyed by name."""
    return {
        f"{prefix}_month": month(timestamp).cast("long"),
        f"{prefix}_hour": hour(timestamp).cast("long"),
        f"{prefix}_day": dayofweek(timestamp).cast("long"),
        f"{prefix}_timestamp": epoch_seconds(timestamp),
    }


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def strictly_between(
    timestamp: Column | str, after: Instant, before: Instant
) -> Column:
    """Check whether the timestamp is between the exclusive bounds, all truncated to whole seconds."""
    start = to_utc(after).replace(microsecond=0) + timedelta(seconds=1)
    end = to_utc(before).replace(microsecond=0)
    timestamp = as_column(timestamp)
    return (timestamp >= utc_literal(start)) & (timestamp < utc_literal(end))


def in_trailing_window(
    timestamp: Column | str, as_of: Instant, duration: timedelta
) -> Column:
    """Check whether the timestamp is in (`as_of` - `duration`, `as_of`]."""
    timestamp = as_column(timestamp)
    return (timestamp > utc_literal(to_utc(as_of) - duration)) & (
        timestamp <= utc_literal(as_of)
    )

"""Time arithmetic that does not depend on the session time zone.

Hours and days are always UTC: they are computed from epoch seconds, never
from a local calendar.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Write batches of the event store are minutes counted from this instant.
TICK_EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)
TICK_EPOCH_SECONDS = int(TICK_EPOCH.timestamp())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: datetime) -> int:
    """Whole epoch seconds of a datetime; a naive one is taken as UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp())


def ts_lit(ts: datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session zone."""
    return F.timestamp_seconds(F.lit(epoch_seconds(ts)))


def event_time(unix_time: Column | str = "unix_time") -> Column:
    """TIMESTAMP of epoch seconds."""
    return F.timestamp_seconds(_col(unix_time))


def hour_of_seconds(seconds: Column | str) -> Column:
    """Start of the UTC hour holding the epoch second, as a TIMESTAMP."""
    s = _col(seconds)
    return F.timestamp_seconds(F.floor(s / 3600) * 3600)


def day_of_seconds(seconds: Column | str) -> Column:
    """UTC date holding the epoch second."""
    return F.date_from_unix_date(F.floor(_col(seconds) / 86400).cast("int"))


def hour_of(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp."""
    return hour_of_seconds(F.unix_seconds(_col(ts)))


def day_of(ts: Column | str) -> Column:
    """UTC date of a timestamp."""
    return day_of_seconds(F.unix_seconds(_col(ts)))


def tick_of(ts: Column | str) -> Column:
    """Write-batch tick of a timestamp: whole minutes since the tick epoch, rounded down."""
    return F.floor((F.unix_seconds(_col(ts)) - F.lit(TICK_EPOCH_SECONDS)) / 60).cast("bigint")


def tick_start(batch_id: Column | str) -> Column:
    """TIMESTAMP at which a write-batch tick begins."""
    return F.timestamp_seconds(F.lit(TICK_EPOCH_SECONDS) + _col(batch_id) * 60)

"""Joins against small tables whose size is checked, not assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many rows a side is joined by shuffle instead of broadcast.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs a job over ``df``, which callers use for aggregated
    tables (one row per day, per partition, per batch) that are cheap to
    count.  Beyond the limit the join falls back to a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

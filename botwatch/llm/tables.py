"""Intermediate tables, and joins with tables of one row a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.operators.joins import BROADCAST_ROWS
from botwatch.storage import stored

__all__ = ["looked_up", "stored"]

# Parts into which a key's rows are dealt when both sides are shuffled.
SALTS = 16


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner",
              broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` with a table that holds each key once, whatever a key's share of the rows.

    A table counted to be small is broadcast.  A larger one is repeated
    ``SALTS`` times and the rows of each key are dealt over the copies, so no
    task gets all rows of a key.
    """
    if table.count() <= broadcast_rows:
        return rows.join(F.broadcast(table), keys, how)
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)))
    copies = table.withColumn("_salt", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    return dealt.join(copies, [*keys, "_salt"], how).drop("_salt")

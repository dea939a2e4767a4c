"""A bounded filter of keys: lets most rows without a partner stay where they are.

The filter is a bit table of fixed largest size.  It never misses a key of
its set but may let others through, so it only saves work before an exact
join and never decides a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 29  # at most 64 MB
SEGMENT_BITS = 20


def key_bits(keys: DataFrame, column: str) -> np.ndarray:
    """The packed bit table of a 64-bit key column, eight bits or more per key up to the limit."""
    bits = int(min(MAX_BITS, max(SEGMENT_BITS, np.ceil(np.log2(8 * (keys.count() + 1))))))

    def run(batches):
        tables = {}
        for batch in batches:
            places, segments = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for s in np.unique(segments):
                table = tables.setdefault(int(s), np.zeros(1 << SEGMENT_BITS, bool))
                table[places[segments == s] & ((1 << SEGMENT_BITS) - 1)] = True
        yield pa.RecordBatch.from_pydict({
            "segment": pa.array(list(tables), pa.int64()),
            "bits": pa.array([np.packbits(t).tobytes() for t in tables.values()], pa.binary())})

    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    rows = (keys.select(place.alias("place"), F.shiftright(place, SEGMENT_BITS).alias("segment"))
            .repartition("segment").mapInArrow(run, "segment bigint, bits binary").collect())
    out = np.zeros(1 << (bits - 3), np.uint8)
    width = 1 << (SEGMENT_BITS - 3)
    for r in rows:
        out[r["segment"] * width:(r["segment"] + 1) * width] = np.frombuffer(r["bits"], np.uint8)
    return out


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys may be in the set."""
    place = keys.view(np.int64) & (8 * len(table) - 1)
    return (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0

"""Mixing sources to target weights by Pfair scheduling.

The rows of each source form blocks, and every slot of the mixture takes one
block.  Block j of a source with share w is released at slot floor(j / w) and
due before slot ceil((j + 1) / w); among the released blocks the one due
earliest goes first.  No block is ever late, so after any number of slots
every source is less than one block away from its share, until the first one
runs out.  Then its slots stay empty and the others go on at their times.

Blocks grow with the input, so that one task can schedule them: ``MAX_BLOCKS``
of them take a few seconds, however many rows they hold.  Rows are numbered
and joined to their slots by all tasks.

Every row is placed exactly once, repeated rows each for themselves.  Within a
source, rows are shuffled by a hash of ``order_cols``; rows that agree in it
follow a hash of all their columns, so only equal rows can change places.  A
null source is a source of its own.  Null and empty texts are rows like all
others, and an empty table gives an empty mixture.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.tables import looked_up, stored

BLOCK_ROWS = 16
# Blocks that one task schedules; beyond it blocks hold more rows.
MAX_BLOCKS = 1_000_000
# Rows of one source that are numbered together in a task.
GROUP_ROWS = 20_000
SLOTS_PER_BATCH = 100_000


def schedule(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """(slot, source, block) for every block, earliest deadline first; sources are numbered."""
    exact = [Fraction(w) for w in weights]
    scale = lcm(*[w.denominator for w in exact])
    parts = [int(w * scale) for w in exact]  # whole numbers, in the exact ratio of the weights
    total = sum(parts)
    waiting = [(0, s, 0) for s, n in enumerate(blocks) if n]  # by release
    released: list[tuple[int, int, int]] = []  # by deadline
    slot = 0
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, s, j = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(j + 1) * total // parts[s]), s, j))
        _, s, j = heapq.heappop(released)
        yield slot, s, j
        if j + 1 < blocks[s]:
            heapq.heappush(waiting, ((j + 1) * total // parts[s], s, j + 1))
        slot += 1


def _slots(sources: DataFrame) -> DataFrame:
    """The slot of every block of (number, weight, blocks) rows, worked out by one task."""

    def run(batches):
        rows = sorted(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        if not rows:
            return
        numbers, weights, blocks = zip(*rows, strict=True)
        found = []
        for slot, s, j in schedule(weights, blocks):
            found.append((numbers[s], j, slot))
            if len(found) == SLOTS_PER_BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    names = ["number", "block", "slot"]
    return sources.select("number", "target", "blocks").coalesce(1).mapInArrow(
        run, "number bigint, block bigint, slot bigint")


def tempered(counts: Mapping, power: float = 0.7) -> dict:
    """Weights that favour small sources: each row count to a power below one."""
    return {s: n ** power for s, n in counts.items()}


def mix(docs: DataFrame, weights: Mapping | None = None, source_col: str = "source",
        order_cols: tuple[str, ...] = ("doc_id",), block_rows: int = BLOCK_ROWS,
        seed: int = 0, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Place every row: its columns in ``row``, and ``block``, ``slot``, ``place`` and ``weight``.

    Reading the rows by (slot, place) gives the mixture.  ``weights`` names
    a positive weight per source; sources it leaves out get the smallest of
    them; by default weights are the ``tempered`` row counts.  ``weight`` is
    the source's target share.  Blocks hold ``block_rows`` rows, or more if
    there would be over ``max_blocks`` of them.  The driver holds a few
    numbers per source.
    """
    spark = docs.sparkSession
    hashed = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]
    keyed = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                        F.xxhash64(F.lit(seed), *order_cols).alias("key"),
                        F.xxhash64(*hashed).alias("tie"))
    counts = {r["source"]: r["n"] for r in
              docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n")).collect()}
    given = tempered(counts) if weights is None else weights
    least = min((w for w in given.values() if w > 0), default=1)
    wanted = {s: max(given.get(s, 0), least) for s in counts}
    total = sum(wanted.values())
    size = max(block_rows, -(-sum(counts.values()) // max_blocks))
    kind = docs.schema[source_col].dataType.simpleString()
    sources = spark.createDataFrame(
        [(s, k, -(-n // GROUP_ROWS), -(-n // size), float(wanted[s]), wanted[s] / total)
         for k, (s, n) in enumerate(sorted(counts.items(), key=lambda x: str(x[0])))],
        f"source {kind}, number bigint, groups bigint, blocks bigint, target double, weight double")
    slots = stored(_slots(sources), "mixture-slots")

    # A null source is told apart by a flag, as joins find no nulls.
    named = [F.col("source").isNull().alias("none"),
             F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")]
    rows = looked_up(keyed.select("row", "key", "tie", *named),
                     sources.select(*named, "number", "groups", "weight"), ["none", "source"]).select(
        "row", "key", "tie", "number", "weight",
        F.pmod(F.shiftrightunsigned("key", 20), F.col("groups")).alias("grp"))
    # A large source is numbered in groups: a place within the group, plus the rows of earlier groups.
    before = Window.partitionBy("number").orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("number", "grp").agg(F.count("*").alias("n")).select(
        "number", "grp", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("number", "grp").orderBy("key", "tie")
    nr = F.col("start") + F.col("nr")
    placed = (rows.withColumn("nr", F.row_number().over(within) - 1).join(starts, ["number", "grp"])
              .select("row", "number", "weight", F.floor(nr / size).alias("block"),
                      F.pmod(nr, F.lit(size)).alias("place")))
    return looked_up(placed, slots, ["number", "block"]).select("row", "block", "slot", "place", "weight")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents, sorted into the order of the mixture, with their ``slot`` and ``place`` in it.

    Files that are read back come in any order; the two columns keep it.  They
    replace columns of these names.
    """
    return mix(docs.drop("slot", "place"), **options).orderBy("slot", "place").select(
        "row.*", "slot", "place")

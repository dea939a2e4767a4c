"""Exact top-k search by inner product with MaxScore.

Dimensions are terms and a vector's components its term scores.  For each
query the bound of a term is the most that it can add in a shard of
vectors.  The terms with the smallest bounds that together cannot lift a
vector into the best k are non-essential: all vectors are scored on the
essential terms only, and the others are looked up term by term for those
vectors that can still compete.  Shards give their best k, which are merged.

Vectors are packed into shards and queries into blocks, which are stored and
dealt over a grid: a cell of it holds a few shards and a few blocks, so tasks
grow in number and not in size.  Each block meets each shard once, and the
score that a query's best k reached in one shard is the least that counts in
the next ones of the cell.  Components are whole numbers: ``scale``
times the component, rounded down.  Vectors that are null or empty, or hold
a null, NaN or infinite component, and rows without an id take no part;
repeated rows count once.  A shorter vector has zeros in its missing
places.  Equal scores rank by the smaller id.  Scores must fit 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.tables import stored

SHARD_ROWS = 4096
BLOCK_ROWS = 512
# A cell of the grid holds up to about this many shards and blocks.
CELL_SHARDS = 8
CELL_BLOCKS = 16
# Beyond this many cells a task takes several.
MAX_TASKS = 10_000
STEP = 8


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows of (ids, width, values): up to ``size`` vectors each, as 64-bit integers."""

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, size):
                part = batch.slice(lo, size)
                ids, lists = part.column(0).to_numpy(), part.column(1)
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
                values = np.zeros((len(ids), int(sizes.max())), np.int64)
                values[np.arange(values.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "ids": [ids.tobytes()], "width": pa.array([values.shape[1]], pa.int32()),
                    "cells": [values.tobytes()]})

    return rows.mapInArrow(run, "ids binary, width int, cells binary")


def best_of_shard(query: np.ndarray, own_id: int, vectors: np.ndarray, lows: np.ndarray,
                  highs: np.ndarray, ids: np.ndarray, k: int, least: float = -np.inf
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors of a shard (ties: smaller id), best first.

    ``lows`` and ``highs`` are the smallest and largest component per term.
    Vectors that score below ``least`` don't count.
    """
    bound = np.maximum(query * lows, query * highs)
    base = np.minimum(query * lows, query * highs)
    terms = np.argsort(base - bound, kind="stable")  # largest possible gain first
    others = ids != own_id
    first = np.flatnonzero(others)[:4 * k]
    seen = vectors[first] @ query
    floor = max(least, np.partition(seen, len(seen) - k)[len(seen) - k] if len(seen) >= k else -np.inf)
    rest = np.r_[np.cumsum(bound[terms][::-1])[::-1], 0]  # the most that the terms from here on add
    gain = np.r_[np.cumsum((bound - base)[terms][::-1])[::-1], 0]
    # Essential terms: without them even the largest gains of the others stay below the floor.
    cut = int(np.argmax(gain + base.sum() < floor)) if gain[-1] + base.sum() < floor else len(terms)
    scores = vectors[:, terms[:cut]] @ query[terms[:cut]]
    alive = np.flatnonzero(others & (scores + rest[cut] >= floor))
    scores = scores[alive]
    while cut < len(terms) and len(alive):
        probe = terms[cut:cut + STEP]
        scores = scores + vectors[np.ix_(alive, probe)] @ query[probe]
        cut += len(probe)
        keep = scores + rest[cut] >= floor
        alive, scores = alive[keep], scores[keep]
    order = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][order], scores[order]


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The k best other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    whole = F.transform(vector_col, lambda x: x.cast("double"))
    rows = (vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0)
                          & F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x)
                                     & (F.abs(x) < float("inf"))))
            .select(F.col(id_col).cast("long").alias("id"), is_query.alias("q"),
                    F.transform(whole, lambda x: F.floor(x * scale)).alias("v")).distinct())
    # Packing follows the order in which rows arrive, so it is done once and stored.
    shards = stored(_packed(rows.select("id", "v"), SHARD_ROWS), "vector-shards")
    blocks = stored(_packed(rows.where("q").select("id", "v"), BLOCK_ROWS), "query-blocks")
    n_shards, cores = shards.count(), vectors.sparkSession.sparkContext.defaultParallelism
    across = max(-(-n_shards // CELL_SHARDS), min(n_shards, cores), 1)
    down = max(-(-blocks.count() // CELL_BLOCKS), 1)
    number = F.spark_partition_id() + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)

    def dealt(packed: DataFrame, own: str, parts: int, other: str, copies: int, name: str) -> DataFrame:
        """Rows with their own coordinate, once for every value of the other one."""
        return (packed.select(F.pmod(number, F.lit(parts)).cast("int").alias(own), F.struct("*").alias(name))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                .repartition(min(across * down, MAX_TASKS), "x", "y"))

    met = (dealt(blocks, "y", down, "x", across, "b")
           .join(dealt(shards, "x", across, "y", down, "s"), ["x", "y"])
           .select("b.*", F.col("s.ids").alias("s_ids"), F.col("s.width").alias("s_width"),
                   F.col("s.cells").alias("s_cells")))

    def run(batches):
        reached = {}  # per query of the cell, the k-th best score of a shard
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["s_ids"], np.int64)
                cells = np.frombuffer(row["s_cells"], np.int64).reshape(-1, row["s_width"])
                queries = np.frombuffer(row["cells"], np.int64).reshape(-1, row["width"])
                width = min(cells.shape[1], queries.shape[1])
                cells, queries = cells[:, :width], queries[:, :width]
                largest = int(np.abs(cells).max()) * int(np.abs(queries).max()) * width
                if largest < 2 ** 52:  # exact, and faster, in floating point
                    cells, queries = cells.astype(float), queries.astype(float)
                lows, highs = cells.min(0), cells.max(0)
                found = []
                for q, v in zip(np.frombuffer(row["ids"], np.int64).tolist(), queries, strict=True):
                    least = reached.get(q, -np.inf)
                    best, scores = best_of_shard(v, q, cells, lows, highs, ids, k, least)
                    found.append((q, best, scores))
                    if len(scores) == k:
                        reached[q] = max(least, scores[-1])
                sizes = [len(f[1]) for f in found]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat([f[0] for f in found], sizes).astype(np.int64),
                    "vec_id": np.concatenate([f[1] for f in found]).astype(np.int64),
                    "score": np.concatenate([f[2] for f in found]).astype(np.int64)})

    best = met.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Hard negatives: vectors of other labels that score almost as high as a positive.

Scores are exact integer inner products, computed with Kronecker-packed
candidates: a bias makes all components positive, the components of several
candidates go into separated fields of one wide number, and one product per
component of the anchor gives all their scores, which are unpacked.  The
wide number is a 64-bit float used as a 53-bit integer; where a single score
needs more, it is a Python integer of any width.

Every anchor meets every candidate.  Anchors are dealt into groups of bounded
size and candidates into lanes, and a task takes one group and one lane: it
holds the anchors and their best matches so far, and candidates pass through
in batches.  Rows are dealt by id, so a repeated task gets the same ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.tables import stored

EXACT_BITS = 53
WIDE_FIELDS = 8  # candidates in one Python integer
GROUP_ANCHORS = 16384
LANE_ROWS = 256  # in a small table; lanes and their rows grow with its square root
MAX_TASKS = 50_000  # beyond, a task takes several groups and lanes, one after the other
ANCHORS_AT_ONCE = 128
CANDIDATES_AT_ONCE = 4096
LEAST, MOST = -2 ** 63, 2 ** 63 - 1


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices, several candidates a multiplication."""
    low_a, low_c = int(anchors.min()), int(candidates.min())
    largest = anchors.shape[1] * (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c)
    bits = max(1, largest.bit_length())
    whole, number = (np.int64, float) if bits <= EXACT_BITS else (object, object)
    fields = EXACT_BITS // bits or WIDE_FIELDS
    a, c = anchors.astype(whole), candidates.astype(whole)
    count = -(-len(c) // fields)
    wide = np.zeros((count, c.shape[1]), whole)
    for f in range(fields):
        part = c[f * count:(f + 1) * count] - low_c
        wide[:len(part)] += part * (1 << bits * f)
    sums = ((a - low_a).astype(number) @ wide.T.astype(number)).astype(whole)
    found = np.concatenate([sums >> bits * f & (1 << bits) - 1 for f in range(fields)], axis=1)
    # (a - low_a)(c - low_c) = ac - a low_c - low_a c + low_a low_c, summed over the components.
    bias = low_c * a.sum(1)[:, None] + low_a * (c - low_c).sum(1)[None, :]
    return (found[:, :len(c)] + bias).astype(np.int64)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of one width: cut, or filled with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(width, int(sizes.max()))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out[:, :width]


class _Group:
    """Anchors with their wanted score bands, and the ``k`` best matches of each band so far."""

    def __init__(self, rows: pa.Table, k: int, same_label: bool):
        lists, bands = rows["v"].combine_chunks(), rows["bands"].combine_chunks()
        self.k, self.same_label = k, same_label
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(lists, int(lists.value_lengths().to_numpy().max()))
        per_anchor = bands.value_lengths().to_numpy()
        self.owner = np.repeat(np.arange(len(self.ids)), per_anchor)
        self.slot, self.low, self.high = (bands.flatten().field(i).to_numpy() for i in range(3))
        self.floor = self.low.copy()  # what a match must reach to be among the best
        self.best = {}

    def meet(self, ids: np.ndarray, labels: np.ndarray, lists: pa.Array) -> None:
        """Let candidates compete for the places of every band."""
        vectors = _matrix(lists, self.vectors.shape[1])
        for lo in range(0, len(self.ids), ANCHORS_AT_ONCE):
            part = slice(lo, lo + ANCHORS_AT_ONCE)
            scores = packed_scores(self.vectors[part], vectors)
            fits = (((self.labels[part, None] == labels) == self.same_label)
                    & (self.ids[part, None] != ids))
            first, end = np.searchsorted(self.owner, [lo, lo + ANCHORS_AT_ONCE])
            mine = self.owner[first:end] - lo
            wanted = scores[mine]
            band, place = np.nonzero(fits[mine] & (wanted >= self.floor[first:end, None])
                                     & (wanted <= self.high[first:end, None]))
            if len(band):
                new = np.stack([band + first, wanted[band, place], ids[place]])
                self._keep(lo, new)

    def _keep(self, lo: int, new: np.ndarray) -> None:
        all_ = np.concatenate([self.best.get(lo, new[:, :0]), new], axis=1)
        band, score, vec = all_ = all_[:, np.lexsort((all_[2], -all_[1], all_[0]))]
        rank = np.arange(len(band)) - np.searchsorted(band, band)
        full = rank == self.k - 1
        self.floor[band[full]] = score[full]
        self.best[lo] = all_[:, rank < self.k]

    def matches(self):
        for band, score, vec in self.best.values():
            yield pa.RecordBatch.from_pydict({
                "anchor_id": self.ids[self.owner[band]], "slot": self.slot[band],
                "vec_id": vec, "score": score})


def _best(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each band of each anchor: anchor_id, slot, vec_id, score, rank.

    ``rows`` has id, label and v; ``anchors`` also ``bands``, an array of
    (slot, low, high).
    """
    groups = anchors.count() // GROUP_ANCHORS + 1
    lanes = math.isqrt(rows.count() // LANE_ROWS) + 1

    def dealt(df: DataFrame, parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    no_bands = F.lit(None).cast(anchors.schema["bands"].dataType)
    met = (anchors.select(F.lit(0).alias("kind"), dealt(anchors, groups).alias("g"),
                          every(lanes).alias("l"), "id", "label", "v", "bands")
           .unionByName(rows.select(F.lit(1).alias("kind"), every(groups).alias("g"),
                                    dealt(rows, lanes).alias("l"), "id", "label", "v",
                                    no_bands.alias("bands"))))
    tasks = min(groups * lanes, MAX_TASKS)
    tiles = (met.select((F.col("g") * lanes + F.col("l")).alias("tile"), "kind", "id", "label", "v",
                        "bands")
             .repartition(tasks, "tile").sortWithinPartitions("tile", "kind"))

    def run(batches):
        tile, waiting, group = None, [], None
        for batch in batches:
            keys = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if keys[lo] // 2 != tile:
                    if group is not None:
                        yield from group.matches()
                    tile, waiting, group = keys[lo] // 2, [], None
                part = batch.slice(lo, hi - lo)
                if keys[lo] % 2 == 0:
                    waiting.append(part)
                    continue
                if waiting:
                    group, waiting = _Group(pa.Table.from_batches(waiting), k, same_label), []
                for at in range(0, part.num_rows if group else 0, CANDIDATES_AT_ONCE):
                    some = part.slice(at, CANDIDATES_AT_ONCE)
                    group.meet(some["id"].to_numpy(), some["label"].to_numpy(), some["v"])
        if group is not None:
            yield from group.matches()

    found = tiles.mapInArrow(run, "anchor_id bigint, slot bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _floor_div(value: Column, by: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(by)), F.lit(by))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         percent: tuple[int, int] = (30, 90), id_col: str = "vec_id", label_col: str = "label",
         vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The best negatives for each anchor and each of its best positives.

    Positives are the ``positives`` best other rows of the anchor's label.  A
    negative has another label and a score within ``percent`` of the
    positive's; the ``negatives`` best are returned.  Equal scores rank by the
    smaller id.  Components are whole numbers: ``scale`` times the component,
    rounded down.  Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows without id, label or vector, and vectors that are empty or hold a
    null, NaN or infinite component take no part.  Of several rows with one
    id the one with the least label, then vector, counts.  A shorter vector
    has zeros in its missing places.  Scores, times a hundred, must fit 64 bits.
    Empty tables give no rows; other columns are ignored.
    """
    whole = F.transform(vector_col, lambda x: x.cast("double"))
    usable = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0)
              & F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = stored(
        vectors.where(usable).select(
            F.col(id_col).cast("bigint").alias("id"), is_anchor.alias("anchor"),
            F.struct(F.col(label_col).cast("bigint").alias("label"),
                     F.transform(whole, lambda x: F.floor(x * scale)).alias("v")).alias("r"))
        .groupBy("id", "anchor").agg(F.min("r").alias("r")).select("id", "anchor", "r.*"), "vectors")
    anchors = rows.where("anchor").drop("anchor")

    def band(slot: Column, low: Column, high: Column) -> Column:
        return F.struct(slot.cast("bigint").alias("slot"), low.cast("bigint").alias("low"),
                        high.cast("bigint").alias("high"))

    anything = F.array(band(F.lit(0), F.lit(LEAST), F.lit(MOST)))
    chosen = stored(_best(anchors.withColumn("bands", anything), rows, positives, True)
                    .select("anchor_id", F.col("rank").cast("bigint").alias("slot"),
                            F.col("vec_id").alias("positive_id"),
                            F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    bands = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(band(
        F.col("slot"), -_floor_div(-score * percent[0], 100),
        _floor_div(score * percent[1], 100))).alias("bands"))
    found = _best(anchors.join(bands, "id"), rows, negatives, False)
    return found.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

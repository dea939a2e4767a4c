"""Near-duplicate documents: a Jaccard self-join on word n-grams by chosen paths.

A document is the set of its five-word shingles (a shorter text is one
shingle).  Two documents are linked when the Jaccard similarity of their
sets is ``SIMILARITY`` or more.

The search splits the sets recursively, in ``RUNS`` independent trees.  At a
node a few random places of the sets' MinHash sketches are chosen; sets with
the same value there go on together.  So many places are chosen that a pair
at the threshold is expected to stay together once per level.  Buckets of up
to ``BUCKET`` sets are compared by brute force; larger ones are split again,
and after ``DEPTH`` levels compared in tiles.  Sets whose sketches are close
enough form groups; within each group, again in tiles, all pairs are decided
exactly on the shingles themselves.

Documents with equal sets are joined once and share the result.  Null,
empty and blank texts have the empty set: they are copies of each other and
linked to nothing else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.components import components
from botwatch.llm.fingerprints import Fingerprints, U, mixed_bits, text_buffers, words_of
from botwatch.llm.membership import key_bits, may_hold
from botwatch.llm.tables import stored

WORDS = 5
SIMILARITY = 0.8
PLACES = 64
RUNS = 16
BUCKET = 500
DEPTH = 3
# Four standard errors below the threshold: pairs to decide on their shingles.
SKETCH_SIMILARITY = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / PLACES) ** 0.5
COLUMNS = 16_384


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each text, sorted, and the number for each text."""
    starts, ends, n_words = words_of(data, offsets)
    n = np.where(n_words >= WORDS, n_words - WORDS + 1, np.minimum(n_words, 1))
    text = np.repeat(np.arange(len(n)), n)
    first = np.repeat(np.cumsum(n_words) - n_words - (np.cumsum(n) - n), n) + np.arange(n.sum())
    word = np.r_[Fingerprints(data, 0).of(starts, ends), np.zeros(WORDS, U)]
    left = np.cumsum(n_words)[text] - first
    value = np.zeros(len(first), U)
    for k in range(WORDS):
        value = mixed_bits(value + np.where(k < left, word[first + k], U(0)) + U(k + 1))
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (value[1:] != value[:-1])][:len(text)]
    return value[new], np.bincount(text[new], minlength=len(n))


def _per_text(values: np.ndarray, sizes: np.ndarray, reduce: np.ufunc, empty) -> np.ndarray:
    out = np.full(len(sizes), empty, values.dtype)
    some = sizes > 0
    if some.any():
        out[some] = reduce.reduceat(values, (np.cumsum(sizes) - sizes)[some])
    return out


def set_ids(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit number for each set of shingles."""
    return mixed_bits(_per_text(mixed_bits(values + U(7)), sizes, np.add, 0) + sizes.astype(U))


def sketches(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """MinHash sketches, one row of PLACES 32-bit values per set."""
    factors = mixed_bits(np.arange(1, PLACES + 1, dtype=U)) | U(1)
    return np.stack([_per_text(((values * f) >> U(32)).astype(np.uint32), sizes, np.minimum, 0)
                     for f in factors], 1)


def chosen(nodes: np.ndarray) -> np.ndarray:
    """Which places are chosen at each node: 1 / (similarity * places) of them, by hash."""
    draw = mixed_bits(nodes[:, None] + np.arange(1, PLACES + 1, dtype=U) * U(0x9E3779B97F4A7C15))
    return draw < U(int(2 ** 64 / (SIMILARITY * PLACES)))


def _children(nodes: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, child node) for every chosen place of every row."""
    row, place = np.nonzero(chosen(nodes))
    return row, mixed_bits(mixed_bits(nodes[row] + place.astype(U)) + sketch[row, place].astype(U))


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc``, ``set_id``, ``size`` and ``sketch`` of every document."""

    def run(batches):
        for batch in batches:
            for lo, data, offsets in text_buffers(batch.column(1)):
                values, sizes = shingles(data, offsets)
                flat = np.ascontiguousarray(sketches(values, sizes)).tobytes()
                width = 4 * PLACES
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, len(sizes)), pa.array(set_ids(values, sizes).view(np.int64)),
                    pa.array(sizes), pa.array([flat[i:i + width] for i in range(0, len(flat), width)],
                                              pa.binary())], ["doc", "set_id", "size", "sketch"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(
        run, f"doc {kind}, set_id bigint, size bigint, sketch binary")


def _as_sketches(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, PLACES)


def _tiles(rows: DataFrame, group: str, member: str, counted: DataFrame) -> DataFrame:
    """Deal the members of every group into tiles that each hold two blocks at most.

    ``counted`` has each group's number of members, ``n``.  Every pair of
    members shares a tile: (a, b) with a < b pairs two blocks, (a, a) one.
    """
    blocks = F.ceil(F.col("n") / BUCKET).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (rows.join(counted.select(group, blocks.alias("blocks")), group)
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("tile", F.struct(F.least("own", "other").alias("a"),
                                         F.greatest("own", "other").alias("b")))
            .drop("other"))


def _forest(sketch: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as all pairs of close sketches do, one fewer than rows."""
    label, out = np.arange(len(sketch)), []
    for i in range(len(sketch) - 1):
        near = (sketch[i + 1:] == sketch[i]).mean(1) >= SKETCH_SIMILARITY
        for other in np.unique(label[i + 1:][near]):
            if other != label[i]:
                out.append((i, i + 1 + int(np.flatnonzero(near & (label[i + 1:] == other))[0])))
                label[label == other] = label[i]
    return out


def _close(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets whose sketches are close and that share a bucket."""

    def roots(batches):
        runs = mixed_bits(np.arange(1, RUNS + 1, dtype=U) * U(0xD6E8FEB86659FD93))
        for batch in batches:
            sketch, ids = _as_sketches(batch.column(1)), batch.column(0).to_numpy()
            for node in runs:
                row, child = _children(np.full(len(ids), node), sketch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(child.view(np.int64)), pa.array(ids[row])], ["node", "set_id"])

    def split(batches):
        for batch in batches:
            nodes = batch.column(0).to_numpy().view(np.uint64)
            row, child = _children(nodes, _as_sketches(batch.column(2)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(child.view(np.int64)), pa.array(batch.column(1).to_numpy()[row])],
                ["node", "set_id"])

    def compare(key, table):
        ids = table["set_id"].to_numpy()
        links = np.array(_forest(_as_sketches(table["sketch"])), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    level = stored(sets.where("size > 0").select("set_id", "sketch")
                   .mapInArrow(roots, "node bigint, set_id bigint"), "paths")
    done = []
    for depth in range(1, DEPTH + 1):
        sizes = stored(level.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
        small = sizes if depth == DEPTH else sizes.where(F.col("n") <= BUCKET)
        done.append(_tiles(level, "node", "set_id", small))
        large = sizes.where(F.col("n") > BUCKET)
        if depth == DEPTH or large.isEmpty():
            break
        level = stored(level.join(large.select("node"), "node").join(sets, "set_id")
                       .select("node", "set_id", "sketch").mapInArrow(
                           split, "node bigint, set_id bigint"), "paths")
    buckets = done[0]
    for more in done[1:]:
        buckets = buckets.unionByName(more)
    return (buckets.join(sets.select("set_id", "sketch"), "set_id")
            .select("node", "tile", "set_id", "sketch")
            .groupBy("node", "tile").applyInArrow(compare, "a bigint, b bigint"))


def linked_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the pairs of sets whose Jaccard similarity reaches the threshold."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    use = counts[column] > 1  # a shingle of one set is in no intersection
    row, column = row[use], (np.cumsum(counts > 1) - 1)[column[use]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [lo, lo + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - lo)), np.float32)
        has[row[a:b], column[a:b] - lo] = 1
        common += has @ has.T
    return common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3


def _decided(docs: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact links within groups (set_id, root, copies): links per set, and connecting links."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_bits(groups, "set_id"))

    def gather(batches):
        for batch in batches:
            for _, data, offsets in text_buffers(batch.column(0)):
                values, sizes = shingles(data, offsets)
                ids, at = set_ids(values, sizes), np.cumsum(sizes) - sizes
                use = np.flatnonzero(may_hold(wanted.value, ids))
                use = use[np.unique(ids[use], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[use].view(np.int64)),
                    pa.array([values[at[i]:at[i] + sizes[i]].tobytes() for i in use], pa.binary())],
                    ["set_id", "shingles"])

    def decide(key, table):
        own, ids, copies = (table[c].to_numpy() for c in ("own", "set_id", "copies"))
        near = linked_pairs([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
        np.fill_diagonal(near, False)
        if len(np.unique(own)) > 1:  # pairs within a block belong to its own tile
            near &= own[:, None] != own
        elif key[1].as_py()["a"] != key[1].as_py()["b"]:
            near[:] = False
        label, a, b = np.arange(len(ids)), [], []
        for i in range(len(ids)):
            for other in np.unique(label[near[i]]):
                if other != label[i]:
                    a.append(ids[i])
                    b.append(ids[np.flatnonzero(near[i] & (label == other))[0]])
                    label[label == other] = label[i]
        n = near @ copies
        some = n > 0
        return pa.table({"a": np.r_[ids[some], np.array(a, np.int64)],
                         "b": pa.array([None] * int(some.sum()) + b, pa.int64()),
                         "n": np.r_[n[some], np.zeros(len(a), np.int64)]})

    sets = docs.select("text").mapInArrow(gather, "set_id bigint, shingles binary").dropDuplicates(
        ["set_id"])
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
    tiles = _tiles(groups, "root", "set_id", sizes).join(sets, "set_id")
    found = stored(tiles.select("root", "tile", "own", "set_id", "copies", "shingles")
                   .groupBy("root", "tile").applyInArrow(decide, "a bigint, b bigint, n bigint"),
                   "links")
    return (found.where("b is null").groupBy(F.col("a").alias("set_id"))
            .agg(F.sum("n").alias("links")), found.where("b is not null").select("a", "b"))


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    Documents connected by links, or with equal sets, share a class, named by
    its smallest id.  ``n_links`` counts the other documents similar to this
    one, copies included.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    marked = stored(_sketched(rows), "sketches")
    sets = stored(marked.groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("doc").alias("least"), F.first("size").alias("size"),
        F.first("sketch").alias("sketch")), "sets")
    groups = components(_close(sets.select("set_id", "size", "sketch")), "close-sets")
    groups = stored(groups.join(sets, groups["node"] == sets["set_id"])
                    .select("set_id", "root", "copies"), "close-groups")
    links, edges = _decided(rows, groups)
    classes = components(edges, "classes")
    of_set = (sets.select("set_id", "copies", "least").join(links, "set_id", "left")
              .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    named = of_set.groupBy("root").agg(F.min("least").alias("class_id"))
    result = stored(of_set.join(named, "root").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .alias("n_links")), "set-classes")
    return (marked.select("doc", "set_id").join(result, "set_id")
            .select(F.col("doc").alias(id_col), "class_id", "n_links"))


def keep_one_each(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents that stay when one of each class is kept, with all their columns.

    The document whose id names the class stays; of rows with that same id,
    the one with the smallest text hash.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    classes = near_duplicates(keyed, "text", "key")
    chosen_keys = classes.select(F.col("class_id").alias("key")).distinct()
    stay = keyed.select("row", F.col("key.id").alias("i"), F.col("key.text").alias("t"))
    wanted = chosen_keys.select(F.col("key.id").alias("wi"), F.col("key.text").alias("wt"))
    return (stay.join(wanted, (stay["t"] == wanted["wt"]) & stay["i"].eqNullSafe(wanted["wi"]))
            .groupBy("i", "t").agg(F.first("row").alias("row")).select("row.*"))

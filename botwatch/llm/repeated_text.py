"""Removal of repeated text by a distributed difference-cover suffix order.

A byte goes when it lies in a string of ``LENGTH`` bytes that starts anywhere
else too.  Such a string is the beginning of a suffix, so equal strings are
neighbours in the sorted suffixes.  Sorting every suffix would take many
times the input, so the suffixes are sampled by a difference cover: wherever
two equal strings stand, both have a sampled suffix at the same distance from
their start, ``SPREAD - 1`` bytes at most.

1. Sampled suffixes are named by their next ``CORE`` bytes.  A name that
   occurs once ends the search for every string that first meets the sample
   there.
2. Where a name repeats, the strings of one sampled suffix are named together,
   by all the bytes that they span.  A repeated joint name settles them all.
3. The remaining suffixes are merged in: each string is named by its distance
   to the sampled suffix and its own bytes, once per distinct joint name, and
   equal neighbours settle the rest.

The cover follows the content (a position is sampled when the smallest hash
of the next ``SPREAD + 1`` places stands at either end), so that one place in
forty-five is enough.  Names are pairs of 64-bit fingerprints rather than
ranks: equality is all that is compared.  Texts are identified by a 64-bit
hash, so copies share one result.  Matches never cross texts; null and empty
texts lose nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.fingerprints import Fingerprints, U, mixed_bits, text_buffers
from botwatch.llm.membership import key_bits, may_hold
from botwatch.llm.tables import stored

LENGTH = 200
SPREAD = 90
HASHED = 20  # 2 * SPREAD - 1 + HASHED must not exceed LENGTH
CORE = LENGTH - SPREAD + 1

def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, by doubling."""
    have = 1
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[:len(x) - (width - have)], x[width - have:]) if width > have else x


def sampled(data: np.ndarray, offsets: np.ndarray):
    """The difference cover of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Per sampled suffix that strings meet first: its text, its place, the
    first and last start of those strings, its name and their joint name.
    """
    empty = [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, U, U)]
    if len(data) < LENGTH:
        return empty
    hashes = Fingerprints(data, 0)
    order = hashes.every(HASHED)
    low = _smallest(order, SPREAD + 1)
    at = np.flatnonzero((order[:len(low)] == low) | (order[SPREAD:] == low))
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + CORE <= offsets[text + 1]
    at, text = at[inside], text[inside]
    if not len(at):
        return empty
    first = np.where(np.r_[True, text[1:] != text[:-1]], offsets[text], np.r_[0, at[:-1] + 1])
    last = np.minimum(at, offsets[text + 1] - LENGTH)
    some = first <= last
    at, text, first, last = at[some], text[some], first[some], last[some]
    name = hashes.of(at, at + CORE)
    joint = Fingerprints(data, 1).of(first, last + LENGTH)
    joint = mixed_bits(joint + (at - first).astype(U) * U(1 << 20) + (last - first).astype(U))
    return text, at, first, last, name, joint


def _names(texts: DataFrame) -> DataFrame:
    """Names of all sampled suffixes that occur more than once."""

    def run(batches):
        for batch in batches:
            for _, data, offsets in text_buffers(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sampled(data, offsets)[4].view(np.int64))], ["name"])

    return (texts.select("text").mapInArrow(run, "name bigint").groupBy("name").count()
            .where("count > 1").select("name"))


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Where repeated strings start: ``key``, ``first`` and ``last`` start of a run, in bytes.

    ``texts`` has ``key``, the 64-bit hash of a text, and ``text``; copies
    count as texts of their own.
    """
    spark = texts.sparkSession
    named = spark.sparkContext.broadcast(key_bits(stored(_names(texts), "names"), "name"))

    def suffixes(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for lo, data, offsets in text_buffers(batch.column(1)):
                text, at, first, last, name, joint = sampled(data, offsets)
                use = may_hold(named.value, name)
                text = text[use]
                start = offsets[text]
                yield pa.RecordBatch.from_pydict({
                    "name": name[use].view(np.int64), "joint": joint[use].view(np.int64),
                    "key": keys[lo + text], "at": (at[use] - start).astype(np.int32),
                    "first": (first[use] - start).astype(np.int32),
                    "last": (last[use] - start).astype(np.int32)})

    rows = stored(texts.select("key", "text").mapInArrow(
        suffixes, "name bigint, joint bigint, key bigint, at int, first int, last int"), "suffixes")
    # One row per joint name; its strings are repeated where it stands for several suffixes.
    classes = stored(rows.groupBy("name", "joint").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "first", "last")).alias("one")),
        "joint-names")
    settled = (rows.join(classes.where("n > 1").select("name", "joint"), ["name", "joint"],
                         "left_semi").select("key", "first", "last"))
    # A name with one joint name is settled; where several meet, and one is alone, look at each string.
    open_names = (classes.groupBy("name").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
                  .where("kinds > 1 and least = 1").select("name"))
    unsettled = stored(classes.join(open_names, "name", "left_semi")
                 .groupBy("one.key").agg(F.collect_list(F.struct(
                     "name", (F.col("n") == 1).alias("alone"), "one.at", "one.first", "one.last"))
                     .alias("suffixes")), "unsettled")

    def strings(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, (text, found) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                part = found.values
                name, alone, at, first, last = (
                    part.field(i).to_numpy(zero_copy_only=False) for i in range(5))
                size = (last - first + 1).astype(np.int64)
                start = (np.repeat(first - np.r_[0, np.cumsum(size)[:-1]], size)
                         + np.arange(size.sum()))
                own = Fingerprints(data, 1).of(start, start + LENGTH)
                own = mixed_bits(own + (np.repeat(at, size) - start).astype(U))
                yield pa.RecordBatch.from_pydict({
                    "name": np.repeat(name, size), "own": own.view(np.int64),
                    "alone": np.repeat(alone, size), "key": np.full(len(own), keys[row]),
                    "first": start.astype(np.int32)})

    one_each = _holding(texts, unsettled).dropDuplicates(["key"])
    each = stored(one_each.join(unsettled, "key").select("key", "text", "suffixes").mapInArrow(
        strings, "name bigint, own bigint, alone boolean, key bigint, first int"), "strings")
    # Strings are counted first and joined back: a passage may stand in a third of all texts.
    again = stored(each.groupBy("name", "own").count().where("count > 1").select("name", "own"),
                   "repeated-strings")
    merged = (_holding(each.where("alone"), again, "own").join(again, ["name", "own"], "left_semi")
              .select("key", "first", F.col("first").alias("last")))
    return settled.unionByName(merged)


def _holding(rows: DataFrame, wanted: DataFrame, column: str = "key") -> DataFrame:
    """The rows whose ``column`` may be among the wanted ones, found without moving any row."""
    table = rows.sparkSession.sparkContext.broadcast(key_bits(wanted, column))
    place = rows.columns.index(column)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(table.value, batch.column(place).to_numpy())))

    return rows.mapInArrow(run, rows.schema)


def removed_bytes(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Mask of the bytes covered by strings starting from ``first`` to ``last``."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, last + LENGTH, -1)
    return np.cumsum(depth)[:-1] > 0


def _with_starts(docs: DataFrame, text_col: str):
    """Documents as ``row``, ``text`` and ``key``: those that lose something, with runs, and the rest."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = [c for c in docs.columns if c != text_col]
    keyed = docs.select(F.struct(*rest).alias("row"), text.alias("text"),
                        F.xxhash64(text).alias("key"))
    # A set, so that copies of a text add nothing: what is gathered is bounded by one text.
    starts = stored(repeated_starts(keyed.select("key", "text")).groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("runs")), "repeated-starts")
    table = docs.sparkSession.sparkContext.broadcast(key_bits(starts, "key"))

    @F.pandas_udf("boolean")
    def listed(keys):
        import pandas as pd
        return pd.Series(may_hold(table.value, keys.to_numpy()))

    marked = keyed.withColumn("listed", listed("key"))
    return (marked.where("listed").join(starts, "key", "left").select("row", "text", "runs"),
            marked.where("not listed").select("row", "text"))


def _cut(rows: DataFrame, fields: str, finish) -> DataFrame:
    """Apply ``finish(bytes, mask)`` to every text with its repeated runs."""

    def run(batches):
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                gone = np.zeros(len(data), bool)
                if runs.is_valid:
                    gone = removed_bytes(len(data), runs.values.field(0).to_numpy(),
                                         runs.values.field(1).to_numpy())
                out.append(finish(data, gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, zip(*out, strict=True))] if out else
                [batch.column(0), *[pa.array([], f.type) for f in kinds]], names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kind = rows.schema["row"].dataType.simpleString()
    kinds = list(to_arrow_schema(StructType.fromDDL(fields)))
    names = ["row", *[f.name for f in kinds]]
    return rows.mapInArrow(run, f"row {kind}, {fields}")


def report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """What each document loses: ``row`` (its other columns), sizes and a digest of what is left."""

    def finish(data, gone):
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()

    losing, whole = _with_starts(docs, text_col)
    zero = F.lit(0).cast("bigint")
    return _cut(losing, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
                finish).unionByName(whole.select(
                    "row", F.octet_length("text").cast("bigint").alias("n_bytes"),
                    zero.alias("n_removed"), zero.alias("n_spans"),
                    F.sha2("text", 256).alias("kept_sha256")))


def without_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with repeated text taken out; a character goes only with all its bytes."""

    def finish(data, gone):
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.diff(np.r_[starts, len(data)])
        whole = np.add.reduceat(gone, starts) == sizes if len(starts) else starts > 0
        return (data[~np.repeat(whole, sizes)].tobytes().decode(),)

    losing, whole = _with_starts(docs, text_col)
    rows = _cut(losing, "text string", finish).unionByName(whole)
    return rows.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c)
                         for c in docs.columns])

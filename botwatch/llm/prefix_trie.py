"""The prefix trie of conversations, with totals of every subtree.

A node is a distinct sequence of first turns.  It is named by its depth and
its smallest conversation, so the node at any depth above it is looked up by
conversation and depth, without following parents step by step.

Subtree totals come from a centroid decomposition.  The turns at or below a
node, over all its conversations, are its mass; they are counted directly.
Every round splits each component of the forest at its centroid, the deepest
node with more than half of the component's mass.  The total of the part below
the centroid is added to all nodes from there up to the component's top.  No
part keeps more than half of the mass, so the rounds grow with the logarithm
of the turns, however deep the trie.

Sequences that only one conversation has are tails: a tail saves nothing and
ends in one leaf, so tails are counted at the node they hang from and stay
out of the decomposition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.tables import looked_up, stored

NAME = ["depth", "conv_id"]


def _with_earlier(rows: DataFrame, pieces: DataFrame, value: str, none: int) -> DataFrame:
    """Join to each row what the earlier pieces of its conversation hold.

    A piece is a range of the sorted turns, so only a piece's first
    conversation can have begun before it: at most one row per piece is broadcast.
    """
    begun = pieces.where(F.col(value).isNotNull())
    return (rows.join(F.broadcast(begun), ["piece", "conv_id"], "left")
            .withColumn(value, F.coalesce(value, F.lit(none).cast("bigint"))))


def prefixes(turns: DataFrame) -> DataFrame:
    """Every first part of every conversation: conv_id, depth, a fingerprint, its parent's, chars.

    ``turns`` has conv_id, turn, role and text.  The fingerprint combines the
    128-bit hashes of the turns and their places, so turns are added in any
    order, and a long conversation is spread over several tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), role, text).alias("y"),
        F.char_length(text).cast("bigint").alias("chars"))
    order = [F.col("turn").asc_nulls_first(), "x", "y"]
    pieces = stored(slim.repartitionByRange("conv_id", *order)
                    .withColumn("piece", F.spark_partition_id()), "turns")
    here = Window.partitionBy("piece", "conv_id").orderBy(*order)
    before = (Window.partitionBy("conv_id").orderBy("piece")
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = pieces.groupBy("piece", "conv_id").agg(F.count("*").alias("n")).select(
        "piece", "conv_id", F.sum("n").over(before).alias("earlier"))
    placed = _with_earlier(pieces.withColumn("n", F.row_number().over(here)), counts, "earlier", 0)
    depth = (F.col("n") + F.col("earlier")).alias("depth")
    rows = placed.select("piece", "conv_id", depth, "chars", F.xxhash64(depth, "x", "y").alias("x"),
                         F.xxhash64(depth, "y", "x").alias("y"))
    upto = Window.partitionBy("piece", "conv_id").orderBy("depth")
    sums = rows.groupBy("piece", "conv_id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    run = rows.withColumns({"sx": F.bit_xor("x").over(upto), "sy": F.bit_xor("y").over(upto)})
    for c in ("x", "y"):
        run = _with_earlier(run, sums.select("piece", "conv_id", F.bit_xor(c).over(before)
                                             .alias(f"e{c}")), f"e{c}", 0)
    whole = [F.col(f"s{c}").bitwiseXOR(F.col(f"e{c}")) for c in ("x", "y")]
    above = [w.bitwiseXOR(F.col(c)) for w, c in zip(whole, ("x", "y"), strict=True)]
    return run.select("conv_id", "depth", "chars", F.struct(*whole).alias("key"),
                      F.struct(*above).alias("parent"))


def subtree_totals(nodes: DataFrame, paths: DataFrame, weights: list[str]) -> DataFrame:
    """Sum each weight over the subtree of every node: depth, conv_id and the weights.

    ``nodes`` has depth, conv_id, top (the name of its tree's top), mass and the
    weights.  ``paths`` has, for each conv_id in ``nodes``, its node at every
    ``depth`` (``node``) and at the next one (``below``, null at the end).
    """
    state, parts = nodes, []
    while not state.isEmpty():
        whole = state.groupBy("top").agg(F.max("mass").alias("whole"))
        centre = stored(
            looked_up(state, whole, ["top"]).where("2 * mass > whole").groupBy("top")
            .agg(F.max(F.struct("depth", "conv_id", "mass")).alias("c")), "centroids")
        met = looked_up(state, centre, ["top"]).withColumn("at", F.least("depth", "c.depth"))
        placed = stored(
            looked_up(met, paths.withColumnRenamed("depth", "at"), ["conv_id", "at"])
            .withColumn("inside", (F.col("depth") >= F.col("c.depth"))
                        & (F.col("node") == F.col("c.conv_id"))), "components")
        sums = placed.where("inside").groupBy("top", "c").agg(*[F.sum(w).alias(w) for w in weights])
        up = paths.select(F.col("conv_id").alias("along"), F.struct("depth", "node").alias("n"))
        added = stored(
            sums.join(up, (F.col("c.conv_id") == F.col("along")) & (F.col("n.depth") <= F.col("c.depth"))
                      & (F.col("n.depth") >= F.col("top.depth")))
            .select("n.depth", F.col("n.node").alias("conv_id"), F.col("c.mass").alias("gone"),
                    *weights), "sums")
        parts.append(added.drop("gone"))
        below = F.struct((F.col("c.depth") + 1).alias("depth"), F.col("below").alias("conv_id"))
        rest = placed.where(F.struct(*NAME) != F.struct("c.depth", "c.conv_id"))
        state = rest.join(added.select(*NAME, "gone"), NAME, "left").select(
            *NAME, F.when(F.col("inside"), below).otherwise(F.col("top")).alias("top"),
            (F.col("mass") - F.coalesce("gone", F.lit(0))).alias("mass"), *weights)
    return reduce(DataFrame.unionByName, parts).groupBy(*NAME).agg(
        *[F.sum(w).alias(w) for w in weights])


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; ``conversations`` names in
    conv_id those that may have no turn.  Turns are ordered by turn, null
    first, ties by a hash of role and text.  Null role and text count as
    empty, repeated rows as repeated turns; rows without conv_id take no part.

    Nodes: depth, conv_id (the smallest conversation with these first turns),
    parent_conv_id (null at the root), n_convs, n_children, n_leaves (childless
    nodes of the subtree), saved_chars (over the subtree, the last turn's
    characters times all conversations but one: what sharing it saves).  Ends:
    depth and conv_id of the node, member.  Without conversations both are empty.
    """
    steps = stored(prefixes(turns), "prefixes")
    ids = turns.select("conv_id")
    everyone = (ids if conversations is None else ids.unionByName(conversations.select("conv_id"))
                ).where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct()
    ends = stored(everyone.join(steps.groupBy("conv_id").agg(
        F.max_by("key", "depth").alias("key"), F.max("depth").alias("length")), "conv_id", "left")
        .select("conv_id", "key", F.coalesce("length", F.lit(0).cast("bigint")).alias("length")), "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                    F.sum(F.col("length") + 1).alias("mass")).where("n_convs > 0")
    first = root.first()
    top_id = F.lit(first.conv_id if first else None).cast("bigint")

    members = looked_up(steps, ends.select("conv_id", "length"), ["conv_id"])
    inner = members.groupBy("depth", "key", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("mass"))
    inner = stored(inner, "sequences")
    shared = inner.where("n_convs > 1")
    # A node's parent is shared, or has the same single conversation, or is the root.
    names = shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("named"))
    named = looked_up(inner, names, ["parent"], "left").select(
        *NAME, F.when(F.col("depth") == 1, top_id).otherwise(F.coalesce("named", "conv_id"))
        .alias("parent_conv_id"), "n_convs", "chars", "mass")
    nodes = stored(named.unionByName(root.select(
        F.lit(0).cast("bigint").alias("depth"), "conv_id", F.lit(None).cast("bigint").alias("parent_conv_id"),
        "n_convs", F.lit(0).cast("bigint").alias("chars"), "mass")), "nodes")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("tails"))
    nodes = stored(nodes.join(children, NAME, "left").fillna(0, ["n_children", "tails"]), "trie")

    in_forest = (F.col("n_convs") > 1) | (F.col("depth") == 0)
    forest = nodes.where(in_forest).select(
        *NAME, F.struct(F.lit(0).cast("bigint").alias("depth"), top_id.alias("conv_id")).alias("top"), "mass",
        (F.col("tails") + (F.col("n_children") == 0).cast("bigint")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    walkers = forest.select("conv_id").distinct()
    along = looked_up(looked_up(steps.select(*NAME, "key"), walkers, ["conv_id"], "left_semi"),
                      shared.select("key", F.col("conv_id").alias("node")), ["key"]).drop("key")
    along = stored(along.unionByName(walkers.select(
        F.lit(0).cast("bigint").alias("depth"), "conv_id", top_id.alias("node"))), "paths")
    paths = stored(along.join(along.select((F.col("depth") - 1).alias("depth"), "conv_id",
                                           F.col("node").alias("below")), NAME, "left"), "paths")
    totals = subtree_totals(forest, paths, ["n_leaves", "saved_chars"]) if first else forest.select(
        *NAME, "n_leaves", "saved_chars")
    out = nodes.join(totals, NAME, "left").select(
        *NAME, "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
        F.coalesce("saved_chars", F.lit(0)).cast("bigint").alias("saved_chars"))
    # A conversation ends at a shared node, at the root, or on its own tail.
    last = looked_up(ends, shared.select("key", F.col("conv_id").alias("named")), ["key"], "left")
    return out, last.select(
        F.col("length").alias("depth"), F.when(F.col("length") == 0, top_id)
        .otherwise(F.coalesce("named", "conv_id")).alias("conv_id"), F.col("conv_id").alias("member"))

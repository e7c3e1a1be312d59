"""A tree of the openings that conversations share.

A node is a sequence of first turns.  Sums over subtrees go up in bands of a
fixed height: within a band, a node adds its values to its ancestors there, so
it becomes at most ``_HEIGHT`` rows.  Band roots form a tree of their own that is
summed the same way, and completed totals of roots then go to the band above
them.  The rounds grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.staging import staged

_HEIGHT = 8
_BLOCK = 4096  # turns of one conversation that are numbered or hashed in one go
_NODE = ["depth", "a", "b"]


def number_turns(conversations: DataFrame) -> DataFrame:
    """Give each conversation's turns places from 1: ``conv_id, place, a, b, chars``.

    Turns are ordered by ``turn`` (null first), equal ones by role and text; null
    roles and texts count as empty.  a and b hash role and text; chars counts the
    text's code points.  Rows are sorted over all tasks at once, so a very long
    conversation is spread over several.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "row"]
    rows = (conversations.select("conv_id", "turn", role, text, F.monotonically_increasing_id().alias("row"))
            .repartitionByRange(*order).sortWithinPartitions(*order))
    rows = staged(rows.select("conv_id", F.monotonically_increasing_id().alias("at"), F.xxhash64("role", "text").alias("a"),
                              F.xxhash64(F.lit(1), "text", "role").alias("b"), F.length("text").cast("bigint").alias("chars")), "sorted-turns")
    part = F.shiftright("at", 33).alias("part")
    runs = rows.groupBy("conv_id", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("n")
    runs = runs.select("conv_id", "part", "first", before.alias("before"))
    return (rows.withColumn("part", part).join(runs, ["conv_id", "part"])
            .select("conv_id", (F.col("at") - F.col("first") + F.col("before") + 1).alias("place"), "a", "b", "chars"))


def _openings(turns: DataFrame) -> DataFrame:
    """For each turn, the key of the sequence up to it and of the one before: ``conv_id, depth, a, b, up_a, up_b, chars``."""
    keyed = turns.select("conv_id", F.col("place").alias("depth"), "chars", F.expr(f"place div {_BLOCK}").alias("block"),
                         F.xxhash64("place", "a").alias("own_a"), F.xxhash64("place", "b").alias("own_b"))
    blocks = keyed.groupBy("conv_id", "block").agg(F.expr("bit_xor(own_a)").alias("a"), F.expr("bit_xor(own_b)").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.expr(f"bit_xor({c})").over(earlier), F.lit(0)).alias(f"block_{c}") for c in "ab"])
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keys = keyed.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "depth", "chars", "own_a", "own_b", *[F.expr(f"bit_xor(own_{c})").over(within).bitwiseXOR(F.col(f"block_{c}")).alias(c) for c in "ab"])
    return keys.select("conv_id", "depth", "a", "b", *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab"], "chars")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's conversations, which arrive in order; a node's list is never held whole."""
    current, sha = None, None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in _NODE], axis=1)
        names = batch.column("conv_id").cast(pa.string()).to_pylist()
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(names)]
        done = []
        for lo, hi in zip(edges, edges[1:]):
            if hi == lo:
                continue
            listed, key = ",".join(names[lo:hi]).encode(), tuple(keys[lo].tolist())
            if key == current:
                sha.update(b"," + listed)
                continue
            if sha:
                done.append((*current, sha.hexdigest()))
            current, sha = key, hashlib.sha256(listed)
        yield _digest_rows(done)
    if sha:
        yield _digest_rows([(*current, sha.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*_NODE, "ends_sha256"])


def _within_bands(openings: DataFrame, step: int) -> DataFrame:
    """Nodes at every ``step``-th depth, with the keys of their ancestors in a band of ``_HEIGHT`` such depths.

    A node's own key is the last.  The root of the next band is also listed below
    this one, as ``next``, without its own key.
    """
    high = step * _HEIGHT
    rows = openings.where(F.col("depth") % step == 0)
    own, following = (F.expr(f"depth div {high}") - back for back in (0, 1))
    rows = rows.select("conv_id", *_NODE, F.lit(False).alias("next"), own.alias("band")).unionByName(
        rows.where((F.col("depth") % high == 0) & (F.col("depth") > 0)).select("conv_id", *_NODE, F.lit(True).alias("next"), following.alias("band")))
    path = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("path", F.collect_list(F.struct(*_NODE)).over(path))
    path = F.when(F.col("next"), F.slice("path", 1, F.size("path") - 1)).otherwise(F.col("path"))
    return rows.groupBy(*_NODE, "next").agg(F.any_value(path).alias("path"))  # the same for all conversations there


def _subtree_sums(openings: DataFrame, nodes: DataFrame, names: list[str]) -> DataFrame:
    """Sum the columns ``names`` of ``nodes`` over each node's subtree."""
    def summed(rows: DataFrame, key: Column) -> DataFrame:
        return rows.groupBy(key.alias("key")).agg(*[F.sum(c).alias(c) for c in names]).select("key.*", *names)

    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    levels, values, step = [], nodes.select(*_NODE, *names), 1
    while step <= deepest:
        paths = staged(_within_bands(openings, step), "band-paths")
        levels.append((paths, values))
        inside = paths.where("not next").join(values, _NODE)
        values, step = staged(summed(inside, F.col("path")[0]), "band-roots"), step * _HEIGHT
    for paths, own in reversed(levels):
        below = paths.where("next").join(values, _NODE).select("path", *names)
        rows = paths.where("not next").join(own, _NODE).select("path", *names).unionByName(below)
        values = staged(summed(rows.select(F.explode("path").alias("node"), *names), F.col("node")), "subtree-sums")
    return values


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All openings that conversations have, with how many share them.

    ``turns`` comes from ``number_turns``: gapless places, so that equal
    sequences of turns are one node.  ``conversations`` lists every ``conv_id``
    once, also those without turns; they belong to the root alone.  Returns a row
    for each node: ``conv_id`` (the smallest one there), ``depth, parent_conv_id``
    (null for the root), ``n_convs, n_children, n_leaves`` (childless nodes in its
    subtree), ``saved_tokens`` (code points not stored again in its subtree, if
    each turn is kept once) and ``ends_sha256`` of the conversations that end
    there.  An empty table has no nodes.
    """
    start = conversations.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "chars")])
    openings = staged(start.unionByName(_openings(turns)), "openings")
    nodes = staged(openings.groupBy(*_NODE, "up_a", "up_b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars")), "nodes")

    up = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").select(*up).groupBy(*_NODE).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes-with-children")
    sums = _subtree_sums(openings, nodes.select(*_NODE, F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("n_leaves"),
                                                ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])

    last = openings.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("conv_id", "end.*")
    ends = last.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").mapInArrow(_digests, "depth bigint, a bigint, b bigint, ends_sha256 string")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, _NODE).join(ends, _NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))

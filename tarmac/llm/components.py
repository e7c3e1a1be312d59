"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node linked to another with the smallest node it can reach.

    ``edges`` has two bigint columns ``a`` and ``b``; order, loops and repeats
    do not matter.  Returns ``node, component``.

    Alternates large-star and small-star steps: every node links its larger
    neighbours, then its smaller ones, to the smallest neighbour, until the
    graph is a set of stars.  The smallest neighbour is a partial aggregate,
    and the joins carry one small row for each node, so adaptive execution can
    split a node with very many edges.  Each step is staged in the shared folder.
    """
    now = staged(_ordered(edges), "graph-edges")
    nodes = now.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    before = None
    while True:
        count, total = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == before or not count:
            break
        before = count, total
        now = staged(_small_star(_large_star(now)), "graph-edges")
    return (nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller node ``b``."""
    return (edges.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return _ordered(edges.join(least, "a")
                    .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                    .select("e.*"))

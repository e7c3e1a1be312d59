"""Move a sharded corpus to new shard capacities with the fewest bytes moved.

Each old shard is cut into blocks by a hash of the document id; only the
blocks' sizes go to the driver, a number fixed by the parameters.  A
minimum-cost flow from old shard sizes to new capacities says how many bytes
go from where to where; staying costs nothing.  Whole blocks then fill those
transfers, largest first.  All shards are then written anew.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import fresh_path

BLOCKS = 2048


def text_size(text: str = "text") -> Column:
    """What a document counts for: its text's UTF-8 bytes (null: none) and one more."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def minimum_cost_flow(supply: list[int], demand: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts to send from each source to each sink, at the least total cost.

    Sends along the cheapest path through the residual graph until nothing is
    left.  Supply and demand have equal sums.
    """
    sources, sinks = len(supply), len(demand)
    sent = [[0] * sinks for _ in supply]
    left, open_ = list(supply), list(demand)
    while any(left):
        price = [0 if amount else None for amount in left] + [None] * sinks
        via: list[int | None] = [None] * (sources + sinks)
        changed = True
        while changed:  # Bellman-Ford over sources, then sinks
            changed = False
            for i in range(sources):
                for j in range(sinks):
                    a, b = price[i], price[sources + j]
                    if a is not None and (b is None or a + cost[i][j] < b):
                        price[sources + j], via[sources + j], changed = a + cost[i][j], i, True
                    b = price[sources + j]
                    if sent[i][j] and b is not None and (price[i] is None or b - cost[i][j] < price[i]):
                        price[i], via[i], changed = b - cost[i][j], sources + j, True
        sink = min((j for j in range(sinks) if open_[j]), key=lambda j: price[sources + j])
        path, node = [], sources + sink
        while via[node] is not None:
            path.append((via[node], node))
            node = via[node]
        amount = min(left[node], open_[sink], *(sent[b][a - sources] for a, b in path if a >= sources))
        for a, b in path:
            if a < sources:
                sent[a][b - sources] += amount
            else:
                sent[b][a - sources] -= amount
        left[node] -= amount
        open_[sink] -= amount
    return sent


def plan_blocks(blocks: list[tuple[int, int, int]], capacities: list[int]) -> dict[tuple[int, int], int]:
    """New shard of every block ``(old shard, block, bytes)``.

    ``capacities`` are relative; they are scaled to the blocks' total.
    """
    total = sum(size for *_, size in blocks)
    ends = [total * sum(capacities[:i]) // sum(capacities) for i in range(len(capacities) + 1)]
    demand = [b - a for a, b in zip(ends, ends[1:])]
    held: defaultdict[int, int] = defaultdict(int)
    for old, _, size in blocks:
        held[old] += size
    olds = sorted(held)
    flow = minimum_cost_flow([held[old] for old in olds], demand, [[int(old != new) for new in range(len(demand))] for old in olds])
    open_ = {old: amounts for old, amounts in zip(olds, flow)}
    over = [-amount for amount in demand]
    shard = {}
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[:2])):
        new = max(range(len(demand)), key=lambda j: (open_[old][j], -over[j], -j))
        shard[old, block] = new
        open_[old][new] -= size
        over[new] += size
    _settle(blocks, shard, over)
    return shard


def _settle(blocks: list[tuple[int, int, int]], shard: dict[tuple[int, int], int], over: list[int]) -> None:
    """Even out what whole blocks left over, one block from the fullest to the emptiest shard at a time."""
    own: defaultdict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for block in blocks:
        own[shard[block[:2]]].append(block)
    while True:
        full, bare = max(range(len(over)), key=over.__getitem__), min(range(len(over)), key=over.__getitem__)
        gap = over[full] - over[bare]
        best = min(own[full], key=lambda b: (abs(2 * b[2] - gap), b), default=None)
        if best is None or best[2] >= gap:
            return
        own[full].remove(best)
        own[bare].append(best)
        shard[best[:2]] = bare
        over[full] -= best[2]
        over[bare] += best[2]


def reshard(docs: DataFrame, old_shard: Column, capacities: list[int]) -> DataFrame:
    """Deal documents to ``len(capacities)`` shards in proportion to the capacities.

    ``docs`` needs ``doc_id`` and ``text``; ``old_shard`` (int) says where each
    document lies now, null counting as shard 0.  Returns a struct ``row`` with
    the document's own columns, and ``size, old_shard, shard``.  Shards differ
    from their share by about the smallest blocks; equal ids stay together.  An
    empty table gives an empty result.
    """
    placed = docs.select(F.struct("*").alias("row"), F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old_shard")).select(
        "row", "old_shard", text_size("row.text").alias("size"), F.pmod(F.xxhash64("row.doc_id"), F.lit(BLOCKS)).cast("int").alias("block"))
    sizes = placed.groupBy("old_shard", "block").agg(F.sum("size").alias("size")).collect()  # shards * BLOCKS rows at most
    plan = [(*key, new) for key, new in plan_blocks([tuple(r) for r in sizes], capacities).items()]
    new = docs.sparkSession.createDataFrame(plan, "old_shard int, block int, shard int")
    return placed.join(F.broadcast(new), ["old_shard", "block"]).select("row", "size", "old_shard", "shard")


def rewrite_shards(dealt: DataFrame) -> DataFrame:
    """Write all shards anew, also those that neither lost nor gained documents.

    ``dealt`` comes from ``reshard``.  Returns its columns and ``slot``: the
    document's place in its shard, gapless from 0.  Shards lie in one folder
    each, in files that adaptive execution sizes, so a large shard is
    written by many tasks; a file's first slot is the prefix sum of the rows in
    the shard's files before it.
    """
    spark = dealt.sparkSession
    path = fresh_path(spark, "shards")
    dealt.hint("rebalance", "shard").withColumn("part", F.col("shard")).write.partitionBy("part").parquet(path)
    rows = spark.read.schema(dealt.schema).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"))
    files = rows.groupBy("shard", "file").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("file")) - F.col("n")
    return (rows.join(F.broadcast(files.select("shard", "file", before.alias("before"))), ["shard", "file"])
            .withColumn("slot", F.col("before") + F.col("row_index")).select(*dealt.columns, "slot"))

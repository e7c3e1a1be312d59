"""Vector search and resharding against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.resharding import minimum_cost_flow, reshard, rewrite_shards
from tarmac.llm.vector_search import top_k


@pytest.mark.parametrize("block_size", [3, 1000])
def test_top_k_matches_all_scores(spark, block_size):
    rng = random.Random(2)
    rows = [(i, [rng.randrange(-300, 300) for _ in range(4)]) for i in range(120)]
    rows += [(200 + i, [100, 100, 100, 100]) for i in range(30)]  # many ties
    rows += [(300, None), (301, [1, None, 2, 3]), (302, []), (303, [5, 5]), (304, [2, 1])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, vector array<bigint>, score string").repartition(4)
    got = defaultdict(list)
    for r in top_k(table, table.where("vec_id % 10 = 0 or vec_id > 300"), 5, block_size).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = {i: v for i, v in rows if v is not None and None not in v}
    for query, vector in whole.items():
        if query % 10 and query <= 300:
            continue
        best = sorted((-sum(map(int.__mul__, vector, v)), i) for i, v in whole.items() if i != query and len(v) == len(vector))[:5]
        assert sorted(got[query]) == [(n, i, -score) for n, (score, i) in enumerate(best, 1)]


def test_flow_moves_as_little_as_any_plan():
    rng = random.Random(4)
    for _ in range(30):
        supply = [rng.randrange(4) for _ in range(3)]
        demand = [0, 0, 0]
        for _ in range(sum(supply)):
            demand[rng.randrange(3)] += 1
        cost = [[rng.randrange(5) for _ in range(3)] for _ in range(3)]
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        best = min(sum(cost[i][j] for i, j in zip(units, sinks)) for sinks in set(itertools.permutations(
            [j for j, n in enumerate(demand) for _ in range(n)])))  if len(units) <= 7 else None
        sent = minimum_cost_flow(supply, demand, cost)
        assert [sum(row) for row in sent] == supply and [sum(column) for column in zip(*sent)] == demand
        if best is not None:
            assert sum(c * n for costs, row in zip(cost, sent) for c, n in zip(costs, row)) == best


def test_resharding_balances_and_leaves_what_it_can(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 90), i % 3 if i % 7 else None, "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, old int, shard string")
    got = rewrite_shards(reshard(docs, F.col("old"), [1, 1, 1, 1])).collect()
    assert sorted(r.row.doc_id for r in got) == list(range(900))
    size, slots = Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len((r.row.text or "").encode()) + 1
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(size.values()) - min(size.values()) <= 4
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    old = Counter()
    for r in got:
        old[r.old_shard] += r["size"]
    least = sum(max(0, n - sum(size.values()) / 4) for n in old.values())
    assert sum(r["size"] for r in got if r.shard != r.old_shard) <= least + 400
    assert rewrite_shards(reshard(docs.where("doc_id < 0"), F.col("old"), [1, 1])).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (5, 4), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}}

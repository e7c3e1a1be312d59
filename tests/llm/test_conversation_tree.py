"""The tree of shared openings against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tarmac.llm import conversation_tree as tree


def plain(conversations):
    """conv_id -> list of (role, text); the expected rows in the operator's column order."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.append((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def built(spark, rows, ids):
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").selectExpr("*", "'x' as place", "7 as depth").repartition(3)
    found = tree.conversation_tree(tree.number_turns(table), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_nodes_equal_plain_prefixes(spark, monkeypatch):
    # Made-up turns: shared openings, nulls, repeated rows and turn numbers, one long conversation.
    monkeypatch.setattr(tree, "_BLOCK", 7)
    rng = random.Random(1)
    rows = []
    for conv_id in range(60):
        rows += [(conv_id, turn, rng.choice(["user", "bot"]), rng.choice(["hi", "été", None])) for turn in range(rng.randrange(5))]
    rows += [(70, turn, "user", "hi") for turn in range(150)] + [(71, turn, "user", "hi") for turn in range(90)]
    rows += [(72, None, None, "last"), (72, None, "a", "x"), (72, 3, "b", ""), (72, 3, "b", ""), (72, 3, "a", "z")]
    conversations = {i: [] for i in [*range(60), 70, 71, 72, 99]}
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations[conv_id].append((role or "", text or ""))
    assert built(spark, rows, conversations) == plain(conversations)


def test_a_digest_continues_over_batches():
    import pyarrow as pa
    batches = [pa.RecordBatch.from_pydict({"depth": [1] * 2, "a": [5] * 2, "b": [6] * 2, "conv_id": ids}) for ids in ([1, 2], [3, 10])]
    found = pa.Table.from_batches(tree._digests(iter(batches))).to_pylist()
    assert found == [{"depth": 1, "a": 5, "b": 6, "ends_sha256": hashlib.sha256(b"1,2,3,10").hexdigest()}]


def test_an_empty_table_has_no_nodes(spark):
    assert built(spark, [], []) == []

"""Shared lines against a plain search of random documents."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import groupby

import pytest

from tarmac.llm.boilerplate import drop_shared_lines


def plain(docs, min_sites, min_chars):
    sites, first = defaultdict(set), {}
    lines = [(doc_id, place, line.strip().lower(), site) for doc_id, text, site in docs if text is not None for place, line in enumerate(text.split("\n")) if line.strip()]
    for doc_id, place, key, site in sorted(lines, key=lambda x: x[:2]):
        sites[key].update({site} - {None})
        first.setdefault(key, (doc_id, place))
    found = defaultdict(dict)
    for doc_id, place, key, _ in lines:
        if len(sites[key]) >= min_sites and first[key] != (doc_id, place):
            found[doc_id][place] = len(key) >= min_chars
    kept = {}
    for doc_id, text, _ in docs:
        gone = set()
        for _, block in groupby(enumerate(sorted(found[doc_id])), lambda x: x[1] - x[0]):
            places = [place for _, place in block]
            if any(found[doc_id][place] for place in places):
                gone.update(places)
        rest = text if not gone else "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)
        if not gone or rest.strip():
            kept[doc_id] = rest
    return kept


@pytest.mark.parametrize("seed", range(3))
def test_removed_lines_equal_a_plain_search(spark, seed):
    # Made-up lines, some long and some short, with every kind of white space around them.
    rng = random.Random(seed)
    phrases = [f"Terms of use, part {i}, apply here" for i in range(6)] + ["home", "Next", "ÉTÉ"]
    space = ["", "", " ", "\t", "\r", "\u00a0", " \t\r"]
    docs = []
    for doc_id in range(150):
        lines = [rng.choice(space) + rng.choice([str.upper, str])(rng.choice(phrases)) + rng.choice(space) if rng.random() < .5 else rng.choice([f"own text {doc_id}", "", "\r"])
                 for _ in range(rng.randrange(6))]
        docs.append((doc_id, rng.choice(["\n".join(lines)] * 20 + [None]), rng.choice([None, *"abcdefgh"])))
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    for min_sites in (3, 8):
        assert {r.doc_id: r.text for r in drop_shared_lines(table, min_sites=min_sites).collect()} == plain(docs, min_sites, 20)

"""Distances between sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tarmac.llm.source_divergence import compare_sources


def plain(rows, min_docs, top):
    counts, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        terms = re.findall(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    found = []
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in names), Counter())

        def shares(count):
            size = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // size for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own, usual = {s: shares(counts[lang, s]) for s in names}, shares(whole)
        for s in names:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(-apart(own[s][t], usual[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def compared(spark, rows, **options):
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as value", "2 as n").repartition(3)
    return sorted(tuple(r) for r in compare_sources(docs, **options).collect())


@pytest.mark.parametrize("seed", range(3))
def test_distances_equal_plain_counting(spark, seed):
    # Made-up texts with ties, repeats, terms that few texts have, and one source with most rows.
    rng = random.Random(seed)
    words = ["the", "The", "été", "x1y", "of_the", "a", "Ärger", "rare%d" % seed, "mat", "cat", "ÉTÉ"]
    rows = [(" ".join(rng.choices(words, range(11, 0, -1), k=rng.randrange(30))), rng.choice(["en", "fr", None]), rng.choice(["hot"] * 5 + ["b", "c", None, ""]))
            for _ in range(120)]
    rows += [(None, "en", "silent"), ("", "de", "only"), ("one two", "es", "p"), ("one", "es", "q"), *rows[:5]]
    assert compared(spark, rows, min_docs=4, top=3) == plain(rows, 4, 3)


def test_given_documents_equal_plain_counting(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert sorted(tuple(r) for r in compare_sources(docs).collect()) == plain(rows, 10, 10)


def test_an_empty_table_gives_nothing(spark):
    assert compared(spark, []) == []

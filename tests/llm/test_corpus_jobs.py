"""The columns that corpus jobs derive from their operators, against plain Python on whole tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from tarmac.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def test_token_files_hold_every_document_in_order(spark, odd, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = sorted(tuple(r[:4]) for r in jobs.token_id_files(spark, odd).collect())
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert found == expected


def test_shards_are_even_and_whole(spark, odd, texts):
    rows = jobs.balanced_shards(spark, odd).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(own) == list(range(min(own), min(own) + len(own))) for own in slots.values()) and set(slots) == set(range(16))
    assert max(sizes.values()) - min(sizes.values()) <= max(r.size for r in rows)


def test_nearest_vectors_equal_all_scores(spark, odd):
    vectors = {}
    for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            vectors[r.vec_id] = [math.floor(256 * x) for x in r.embedding]
    expected = []
    for query in sorted(v for v in vectors if v % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], own)), i) for i, own in vectors.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r[:4]) for r in jobs.nearest_vectors(spark, odd).collect()) == expected


def test_secret_columns_equal_the_fixed_patterns(spark, odd, texts):
    patterns = {"assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
                "access": (r"(AKIA[A-Z0-9]+)", 16), "hex": (r"([0-9a-f]+)", 32)}
    for r in jobs.secret_spans(spark, odd).collect():
        spans = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, texts[r.doc_id]) if len(m[1]) >= least]
        listed = ",".join(s for _, _, s in sorted(spans))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for _, _, s in spans) for k in patterns)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("random")) == listed


def test_contamination_columns_equal_every_window(spark, odd, texts):
    def words(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))

    holders = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        item = words(r.text or "")
        width = min(13, len(item))
        for i in range(len(item) - width + 1 if item else 0):
            holders[tuple(item[i:i + width])].add(r.item_id)
    for r in jobs.benchmark_contamination(spark, odd).collect():
        own, hit, items = words(texts[r.doc_id]), set(), set()
        for width in {len(w) for w in holders}:
            for i in range(len(own) - width + 1):
                if tuple(own[i:i + width]) in holders:
                    hit.update(range(i, i + width))
                    items |= holders[tuple(own[i:i + width])]
        listed = sorted(str(i) for i in items if i is not None)
        assert (r.n_words, r.n_hit, r.n_items) == (len(own), len(hit), len(listed))
        assert r.items_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_near_duplicate_groups_equal_all_pairs(spark, odd, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    smallest = {i: i for i in sets}

    def top(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for place, a in enumerate(ids):
        for b in ids[place + 1:]:
            low, high = sorted((len(sets[a]), len(sets[b])))
            if 100 * low >= 85 * high:
                both = len(sets[a] & sets[b])
                if 100 * both >= 85 * (low + high - both):
                    x, y = sorted((top(a), top(b)))
                    smallest[y] = x
    expected = sorted((i, len(sets[i]), top(i), top(i) == i) for i in sets)
    assert sorted(tuple(r[:4]) for r in jobs.near_duplicate_groups(spark, odd).select("doc_id", "n_shingles", "component_id", "kept").collect()) == expected

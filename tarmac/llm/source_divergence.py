"""Compare the vocabularies of all sources of a language.

Term counts form a sparse matrix of sources and terms, cut into shards by term
and stored term by term.  Row by row, as in Gustavson's matrix product, a source
scatters its terms through that index into one dense array with a place for each
peer, so no pair of postings becomes a row.  A term that one of two sources
lacks still has a share there; those baselines are added per source and taken
back where both have the term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.staging import staged
from tarmac.llm.words import byte_codes, hash_words, mix, text_bytes, text_slices, word_starts

_LETTERS = byte_codes({*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_AT_ONCE = 1 << 20  # postings gathered at a time


def _spelled(texts: pa.Array) -> pa.Array:
    """The terms of all texts, in order and in lower case."""
    data, first = text_bytes(texts)
    in_word = (_LETTERS != 0)[data]
    place = np.cumsum(in_word, dtype=np.int32)
    letters = _LOWER[data[in_word]]
    offsets = np.append(place[word_starts(in_word, first)] - 1, len(letters)).astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters))


def _count_terms(shards: int):
    """Counts of each term in each source, for a run of texts: a row for each language and shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 16 << 20):
                for lang in pc.unique(part.column("lang")):
                    rows = part.filter(pc.equal(part.column("lang"), lang))
                    texts = rows.column("text")
                    words = hash_words(texts, _LETTERS)
                    if not len(words.values):
                        continue
                    keys, place, term = np.unique(words.values, return_index=True, return_inverse=True)
                    shard = (mix(keys) % np.uint64(shards)).astype(np.int64)
                    order = np.argsort(shard, kind="stable")
                    term = np.argsort(order)[term]  # number terms by shard
                    in_doc, n = np.unique(words.owner() * len(keys) + term, return_counts=True)
                    sources, source = np.unique(rows.column("source_id").to_numpy(), return_inverse=True)
                    posting, own = np.unique(in_doc % len(keys) * len(sources) + source[in_doc // len(keys)], return_inverse=True)
                    n, docs = np.bincount(own, n).astype(np.int32), np.bincount(own).astype(np.int32)
                    term, source = posting // len(sources), sources[posting % len(sources)]
                    first = np.append(0, np.cumsum(np.bincount(shard, minlength=shards)))
                    cut = np.searchsorted(term, first)
                    used = np.flatnonzero(np.diff(first))
                    local = (term - np.repeat(first[:-1], np.diff(cut))).astype(np.int32)
                    spelling = _spelled(texts).take(pa.array(place[order]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(used), pa.string()), pa.array(used),
                         pa.ListArray.from_arrays(np.append(first[used], first[-1]).astype(np.int32), spelling),
                         *(pa.array([x[cut[i]:cut[i + 1]].tobytes() for i in used], pa.binary()) for x in (local, source, n, docs))],
                        ["lang", "shard", "terms", "term", "source", "n", "docs"])

    return count


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _index_terms(min_docs: int):
    """Merge a shard's counts into a term-major index of the terms in ``min_docs`` documents."""
    def index(table: pa.Table) -> pa.Table:
        terms = table["terms"].combine_chunks()
        spelling, runs = terms.flatten().dictionary_encode(), np.diff(terms.offsets.to_numpy())
        source, n, docs = _joined(table["source"], np.int64), _joined(table["n"], np.int32), _joined(table["docs"], np.int32)
        sizes = np.array([len(x) // 4 for x in table["term"].to_pylist()])
        term = spelling.indices.to_numpy()[_joined(table["term"], np.int32) + np.repeat(np.cumsum(runs) - runs, sizes)]
        known = spelling.dictionary
        kept = np.flatnonzero(np.bincount(term, docs, len(known)) >= min_docs)
        kept = kept[pc.sort_indices(known.take(pa.array(kept))).to_numpy()]  # by UTF-8 bytes
        number = np.full(len(known), -1)
        number[kept] = np.arange(len(kept))
        term = number[term]
        source, n, term = source[term >= 0], n[term >= 0], term[term >= 0]
        sources, own = np.unique(source, return_inverse=True)
        posting, own = np.unique(term * len(sources) + own, return_inverse=True)
        total = np.zeros(len(posting), np.int64)
        np.add.at(total, own, n)
        term, own = np.divmod(posting, max(len(sources), 1))
        of_source = np.zeros(len(sources), np.int64)
        np.add.at(of_source, own, total)
        return pa.table({
            "lang": table["lang"][:1], "terms": pa.array([known.take(pa.array(kept)).to_pylist()], pa.list_(pa.string())),
            "term": pa.array([term.astype(np.int64).tobytes()], pa.binary()), "source": pa.array([sources[own].tobytes()], pa.binary()),
            "n": pa.array([total.tobytes()], pa.binary()), "sources": pa.array([sources], pa.list_(pa.int64())),
            "totals": pa.array([of_source], pa.list_(pa.int64()))})

    return index


def _share(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (n + 2) / size), three digits at a time so that nothing overflows."""
    rest, share = n + 2, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        share = share * 1000 + digits
    return share + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _scatter(top: int):
    """For each source of a shard: what it adds to its distance from every peer, and its most unusual terms."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                peers, sizes = np.array(row["peers"]), np.array(row["sizes"]) + 2 * row["n_terms"]
                term, n = np.frombuffer(row["term"], np.int64), np.frombuffer(row["n"], np.int64)
                source = np.searchsorted(peers, np.frombuffer(row["source"], np.int64))
                first = np.searchsorted(term, np.arange(len(row["terms"]) + 1))
                without, share = _share(np.zeros(len(peers), np.int64), sizes), _share(n, sizes[source])
                usual = _share(np.add.reduceat(n, first[:-1]), np.array(sum(row["sizes"]) + 2 * row["n_terms"]))
                by_source = np.argsort(source, kind="stable")
                edges = np.searchsorted(source[by_source], np.arange(len(peers) + 1))
                out = []
                for i in np.flatnonzero(np.diff(edges)):
                    own = by_source[edges[i]:edges[i + 1]]
                    alone, both = np.zeros(len(peers), np.int64), np.zeros(len(peers), np.int64)
                    for p, times in zip(*np.unique(share[own], return_counts=True)):
                        alone += times * (_apart(p, without) - _apart(without[i], without))
                    counts = np.diff(first)[term[own]]
                    for block in np.split(own, np.flatnonzero(np.diff(np.cumsum(counts) // _AT_ONCE)) + 1):
                        width = np.diff(first)[term[block]]
                        reached = np.arange(width.sum()) + np.repeat(first[term[block]] - np.cumsum(width) + width, width)
                        p, q, peer = np.repeat(share[block], width), share[reached], source[reached]
                        np.add.at(both, peer, _apart(p, q) - _apart(p, without[peer]) - _apart(without[i], q) + _apart(without[i], without[peer]))
                    more = own[share[own] > usual[term[own]]]
                    value = _apart(share[more], usual[term[more]])
                    best = np.lexsort((term[more], -value))[:top]
                    out.append({"lang": row["lang"], "source_id": int(peers[i]), "peers": peers, "alone": alone, "both": both,
                                "items": [row["terms"][t] for t in term[more[best]]], "values": value[best]})
                if out:
                    yield pa.RecordBatch.from_pylist(out, _SCATTERED)

    return scatter


_LONGS = pa.list_(pa.int64())
_SCATTERED = pa.schema([("lang", pa.string()), ("source_id", pa.int64()), ("peers", _LONGS), ("alone", _LONGS), ("both", _LONGS),
                        ("items", pa.list_(pa.string())), ("values", _LONGS)])
_SCATTERED_ROW = "lang string, source_id bigint, peers array<bigint>, alone array<bigint>, both array<bigint>, items array<string>, values array<bigint>"


def _add_shards(top: int):
    """Sum a source's dense arrays over all shards, and keep its most unusual terms of all."""
    def add(table: pa.Table) -> pa.Table:
        peers = table["peers"][:1]
        alone, both = (table[c].combine_chunks().flatten().to_numpy().reshape(len(table), -1).sum(axis=0) for c in ("alone", "both"))
        terms = zip(table["values"].combine_chunks().flatten().to_pylist(), table["items"].combine_chunks().flatten().to_pylist())
        best = sorted(terms, key=lambda t: (-t[0], t[1].encode()))[:top]
        return pa.table([table["lang"][:1], table["source_id"][:1], peers, *(pa.array([x], _LONGS) for x in (alone, both)),
                         pa.array([[t[1] for t in best]], pa.list_(pa.string())), pa.array([[t[0] for t in best]], _LONGS)], schema=_SCATTERED)

    return add


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", "part", "item", "value", "rank")


def compare_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart.

    ``docs`` needs ``text, lang, source``; null counts as empty.  Terms are runs
    of letters and non-ASCII characters, A-Z in lower case, in at least
    ``min_docs`` documents of the language (V terms).  A source gives a term the
    share 1 + floor(10**9 * (count + 2) / (all counts + 2 V)), and shares p and q
    are floor((p - q)**2 / (p + q)) apart.  Returns ``lang, source, part, item,
    value, rank``: in part ``pair`` a row for every other source, with the sum
    over all V terms; in part ``term`` the ``top`` terms whose share is above
    the whole language's, with the distance from it.  Ties go to the smaller item.

    All sums are exact for up to 9 * 10**15 counted terms.  The result has a row
    for every pair of sources, so a language's list of sources is a small part of it.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    named = named.withColumn("source_id", F.xxhash64("lang", "source"))
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = named.mapInArrow(_count_terms(shards), "lang string, shard bigint, terms array<string>, term binary, source binary, n binary, docs binary")
    index = staged(counts.groupBy("lang", "shard").applyInArrow(
        _index_terms(min_docs), "lang string, terms array<string>, term binary, source binary, n binary, sources array<bigint>, totals array<bigint>")
        .where(F.size("terms") > 0), "term-index")

    totals = index.select(F.explode(F.arrays_zip("sources", "totals")).alias("t")).groupBy(F.col("t.sources").alias("source_id")).agg(F.sum("t.totals").alias("total"))
    n_terms = index.groupBy("lang").agg(F.sum(F.size("terms")).alias("n_terms"))
    sources = staged(named.select("lang", "source", "source_id").distinct().join(totals, "source_id", "left").join(n_terms, "lang", "left")
                     .select("lang", "source", "source_id", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_terms", F.lit(0)).alias("n_terms")), "sources")
    listed = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source_id", "total"))).alias("all"), F.first("n_terms").alias("n_terms"))
    known = index.drop("sources", "totals").join(listed, "lang").select(
        "lang", "terms", "term", "source", "n", "n_terms", F.col("all.source_id").alias("peers"), F.col("all.total").alias("sizes"))
    scattered = staged(known.mapInArrow(_scatter(top), _SCATTERED_ROW).groupBy("source_id").applyInArrow(_add_shards(top), _SCATTERED_ROW), "source-distances")

    # What a source's own terms add counts for the pair in both directions.
    parts = scattered.select("source_id", F.explode(F.arrays_zip("peers", "alone", "both")).alias("p")).select(F.inline(F.array(
        F.struct("source_id", F.col("p.peers").alias("peer_id"), (F.col("p.alone") + F.col("p.both")).alias("value")),
        F.struct(F.col("p.peers").alias("source_id"), F.col("source_id").alias("peer_id"), F.col("p.alone").alias("value")))))
    apart = parts.groupBy("source_id", "peer_id").agg(F.sum("value").alias("apart"))

    def without(side: str) -> Column:
        return F.expr(f"if({side}.n_terms = 0, 1, 1 + 2000000000 div ({side}.total + 2 * {side}.n_terms))")

    pairs = (sources.alias("a").join(sources.alias("b"), F.expr("a.lang = b.lang and a.source_id != b.source_id"))
             .select("a.lang", "a.source", F.lit("pair").alias("part"), F.col("b.source").alias("item"), F.col("a.source_id").alias("source_id"),
                     F.col("b.source_id").alias("peer_id"), F.col("a.n_terms").alias("n_terms"), without("a").alias("p"), without("b").alias("q"))
             .join(apart, ["source_id", "peer_id"], "left")
             .withColumn("value", F.expr("n_terms * ((p - q) * (p - q) div (p + q)) + coalesce(apart, 0)")))
    terms = (scattered.select("source_id", F.explode(F.arrays_zip("items", "values")).alias("t")).join(sources, "source_id")
             .select("lang", "source", F.lit("term").alias("part"), F.col("t.items").alias("item"), F.col("t.values").alias("value")))
    return _ranked(pairs.select("lang", "source", "part", "item", "value")).unionByName(_ranked(terms))

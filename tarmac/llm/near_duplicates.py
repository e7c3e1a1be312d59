"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

1. One pass hashes each text's word shingles and folds them into a
   SuperMinHash signature.  Every shingle deals its ranks 0, 1, 2, ... to the
   signature's positions in an order of its own, so the ranks are correlated
   and estimate similarity with less variance than independent hashes.  Deeper
   ranks are dealt only while some position could still change.
2. Documents with equal shingle sets are folded into the smallest id.
3. Signatures are cut into bands.  Documents that share a band's hash are
   linked to the smallest id in that bucket; what hangs together forms a
   candidate cluster.  This takes one row per document and band, never pairs.
4. Each cluster's full shingle sets are compared exactly, in blocks of bounded
   size; a block gives one link per document at most.
5. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.staging import staged
from tarmac.llm.words import SPACED, Hashes, hash_words, mix, shingle_sets, text_slices

POSITIONS = 128
BANDS = 48
_RANK_BITS = 23
_BLOCK = 512
_COLUMNS_AT_ONCE = 4096
_DENSE_FROM = 6
_ID_HASHES = 1 << 20


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, band_rows: int = 7) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``; other columns are
    ignored.  Words are what stands between white space, A-Z as a-z; a
    document's set is its distinct runs of ``width`` words.  Two documents are
    linked if 100 * |intersection| >= percent * |union|.  Returns, for each
    document, ``doc_id, n_shingles, component_id, kept``: component_id is the
    smallest doc_id reachable over links, and kept marks that document.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle.  Null, empty and blank texts have no shingles and stand
    alone.  An empty table gives an empty result.  A pair right at the
    threshold shares no band, and can so be missed, about once in 10,000; a lower
    ``percent`` needs fewer ``band_rows`` for that.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = staged(rows.mapInArrow(
        lambda batches: _sign(batches, width, band_rows),
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"), "signatures")
    filled = signed.where("n_shingles > 0")
    sets = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copied = staged(sets.where("copies > 1").drop("copies"), "equal-sets")
    standing = signed.join(copied, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"), "bands")

    keys = standing.where("doc_id = first_id").select("doc_id", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    near = keys.join(buckets, "band").where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    clusters = staged(connected_components(near), "clusters")

    groups = staged(connected_components(_verified(rows, clusters, width, percent)), "groups")
    group_of = groups.select(F.col("node").alias("first_id"), "component").where("first_id != component")
    component = F.coalesce("component", "first_id")
    return standing.drop("bands").join(group_of, "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _verified(rows: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links within candidate clusters, as edges ``a, b``.

    A cluster of more than one block meets block by block, so no task holds
    more than two blocks of shingle sets.
    """
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = clusters.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "blocks", own.alias("own"))
    # Most documents are in no cluster.  A bounded table of id hashes keeps most of their texts out of the join's shuffle.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_ID_HASHES))
    likely = rows.withColumn("place", place).join(F.broadcast(dealt.select(place.alias("place")).distinct()), "place", "left_semi")
    full = likely.drop("place").join(dealt, "doc_id").mapInArrow(
        lambda batches: _sets(batches, width),
        "doc_id bigint, component bigint, blocks int, own int, shingles binary")
    met = full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "doc_id", "shingles")
    return met.groupBy("component", "left", "right").applyInArrow(
        lambda table: _links(table, percent), "a bigint, b bigint")


def _sign(batches: Iterator[pa.RecordBatch], width: int, band_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = shingle_sets(hash_words(part.column("text"), SPACED), width)
            n = np.diff(sets.first)
            bands = band_hashes(superminhash(sets, POSITIONS), BANDS, band_rows)
            bands = bands[n > 0]
            ends = np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(_set_sum(sets, 0)), pa.array(_set_sum(sets, 1)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _set_sum(sets: Hashes, seed: int) -> np.ndarray:
    """A 64-bit hash of each whole set: the sum of its elements' hashes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets.values + np.uint64(seed + 1)), dtype=np.uint64)])
    return (sums[sets.first[1:]] - sums[sets.first[:-1]]).view(np.int64)


def superminhash(sets: Hashes, positions: int) -> np.ndarray:
    """One row of ``positions`` minimal ranks per set.

    A rank holds the level at which it was dealt above 23 random bits.  At
    level j an element takes the j-th entry of its own random permutation of
    the positions (a Fisher-Yates shuffle, one swap per level).
    """
    n_sets = len(sets.first) - 1
    low = np.full((n_sets, positions), np.iinfo(np.uint32).max, np.uint32)
    flat = low.reshape(-1)
    elements, owner = sets.values, sets.owner()
    swaps: list[np.ndarray] = []
    order = None
    for level in range(positions):
        if not len(elements):
            break
        z = mix(elements + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        rank = (z >> np.uint64(64 - _RANK_BITS)).astype(np.uint32) | np.uint32(level << _RANK_BITS)
        swap = level + (((z & np.uint64(0xFFFFFFFF)) * np.uint64(positions - level)) >> np.uint64(32)).astype(np.int64)
        if level < _DENSE_FROM:  # most sets end here; earlier swaps are traced back
            place = swap
            for k in range(level - 1, -1, -1):
                place = np.where(place == swaps[k], k, np.where(place == k, swaps[k], place))
            swaps.append(swap)
        else:
            row = np.arange(len(elements))
            if order is None:
                order = np.tile(np.arange(positions, dtype=np.int16), (len(elements), 1))
                for k, old in enumerate(swaps):
                    order[row, k], order[row, old] = order[row, old], order[row, k].copy()
            place = order[row, swap].astype(np.int64)
            order[row, swap] = order[row, level]
            order[row, level] = place
        np.minimum.at(flat, owner * positions + place, rank)
        open_sets = low.max(axis=1) >= np.uint32((level + 1) << _RANK_BITS) if level + 1 < positions else np.zeros(n_sets, bool)
        still = open_sets[owner]
        if not still.all():
            elements, owner = elements[still], owner[still]
            swaps = [s[still] for s in swaps] if order is None else swaps
            order = order[still] if order is not None else None
    return low


def band_hashes(signatures: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """Hash ``bands`` fixed random choices of ``band_rows`` positions of each signature."""
    choose = np.random.RandomState(7)
    out = np.empty((len(signatures), bands), np.uint64)
    for band in range(bands):
        value = np.full(len(signatures), band + 1, np.uint64)
        for position in choose.choice(signatures.shape[1], band_rows, replace=False):
            value = mix(value * np.uint64(0xD6E8FEB86659FD93) + signatures[:, position])
        out[:, band] = value
    return out


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = shingle_sets(hash_words(part.column("text"), SPACED), width)
            raw = sets.values.tobytes()
            packed = pa.array([raw[8 * lo:8 * hi] for lo, hi in zip(sets.first.tolist(), sets.first[1:].tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "component", "blocks", "own")), packed],
                ["doc_id", "component", "blocks", "own", "shingles"])


def _links(table: pa.Table, percent: int) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    order = np.argsort(ids)
    packed = table.column("shingles").to_pylist()
    low = linked_groups([np.frombuffer(packed[i], np.uint64) for i in order], percent)
    moved = low != np.arange(len(low))
    return pa.table({"a": ids[order][moved], "b": ids[order][low[moved]]},
                    pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches over pairs similar enough.

    All intersection sizes come from products of 0/1 matrices over the
    elements that at least two sets share.
    """
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for lo in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [lo, lo + _COLUMNS_AT_ONCE])
        ones = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, int(shared.sum()) - lo)), np.float32)
        ones[owner[a:b], column[a:b] - lo] = 1
        common += (ones @ ones.T).astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        low = np.where(linked, group[None, :], len(sets)).min(axis=1)
        low = low[low]
        if (low == group).all():
            return group
        group = low

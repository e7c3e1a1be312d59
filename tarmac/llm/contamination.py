"""Find benchmark passages in documents with the Wu-Manber multi-pattern search.

The search text is a document's sequence of word hashes, the patterns are runs
of ``width`` consecutive benchmark words.  A table indexed by blocks of a few
words tells how far the search may jump: the distance from the block's last
occurrence in any pattern to that pattern's end, or past the whole block if no
pattern holds it.  Where the distance is zero, the block's own hash selects the
patterns that end in it, and comparing all words confirms an occurrence.  Many
pieces of text are searched in lockstep, so each step is one vector operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.staging import staged
from tarmac.llm.words import ALPHANUMERIC, hash_words, mix, text_slices

_PIECE = 1024
_COMPARED_AT_ONCE = 200_000


class Patterns(NamedTuple):
    """All patterns of one length, sorted by the hash of their last block."""

    words: np.ndarray    # one row of word hashes for each pattern
    suffix: np.ndarray   # the last block's hash of each pattern
    jumps: np.ndarray    # block table: how far the search may move on
    block: int
    items: list[list[str]]  # which benchmark items hold the pattern


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5,
                  items_at_once: int = 20_000) -> DataFrame:
    """How much of each document repeats benchmark text.

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.
    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z.  A
    document word is hit if it lies in an occurrence of ``width`` consecutive
    words of an item (of all its words, if an item has fewer).  Returns a
    struct ``row`` with the document's own columns, whatever their names, and
    ``n_words, n_hit, items`` (ids of the items found, sorted as strings) and
    ``contaminated``: n_hit > 0 and 100 * n_hit >= percent * n_words.

    Texts that are null or have no words have no hits; such items match
    nothing.  Repeated items count once; an item without an id marks words but
    is not listed.  The benchmark is searched for in portions of at most
    ``items_at_once`` texts, each broadcast by itself.  What one portion found is
    written before the next, so that a task only ever holds one.
    """
    found = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.text").cast("string").alias("text"), F.lit(0).cast("bigint").alias("doc_words"),
        F.expr("cast(array() as array<struct<begin:bigint,end:bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    for number, portion in enumerate(_portions(benchmark, items_at_once)):
        if number:
            found = staged(found, "portion-hits")
        shared = docs.sparkSession.sparkContext.broadcast(build_patterns(portion, width))
        found = found.mapInArrow(lambda batches, shared=shared: _search(batches, shared.value), found.schema)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return (found.select("row", F.col("doc_words").alias("n_words"), hit.alias("n_hit"), "items")
            .withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {percent} * n_words")))


def _portions(benchmark: DataFrame, size: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items, a bounded number at a time; at least one portion."""
    portion: list[tuple[str | None, str]] = []
    rows = benchmark.select(F.col("item_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    for item in rows.toLocalIterator():
        portion.append(tuple(item))
        if len(portion) == size:
            yield portion
            portion = []
    yield portion


def build_patterns(items: list[tuple[str | None, str]], width: int) -> list[Patterns]:
    """Patterns of the items' word runs, one table for each pattern length."""
    words = hash_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    holders: dict[int, dict[bytes, set[str]]] = {}
    for (item, _), lo, hi in zip(items, words.first.tolist(), words.first[1:].tolist()):
        length = min(width, hi - lo)
        for start in range(lo, hi - length + 1) if length else ():
            own = holders.setdefault(length, {}).setdefault(words.values[start:start + length].tobytes(), set())
            if item is not None:
                own.add(item)
    return [_patterns(length, found) for length, found in sorted(holders.items())]


def _patterns(length: int, found: dict[bytes, set[str]]) -> Patterns:
    rows = np.frombuffer(b"".join(found), np.uint64).reshape(-1, length)
    block = min(3, length)
    slots = 1 << max(12, min(24, (8 * rows.size).bit_length()))
    jumps = np.full(slots, length - block + 1, np.int32)
    for end in range(block, length + 1):
        np.minimum.at(jumps, _block_hash(rows, end - 1, block) & np.uint64(slots - 1), length - end)
    suffix = _block_hash(rows, length - 1, block)
    order = np.argsort(suffix)
    names = [sorted(items) for items in found.values()]
    return Patterns(rows[order], suffix[order], jumps, block, [names[i] for i in order])


def _block_hash(words: np.ndarray, last: np.ndarray | int, block: int) -> np.ndarray:
    """Hash of the ``block`` words that end at ``last`` (along the last axis)."""
    value = np.zeros(1, np.uint64)
    for k in range(block):
        value = value * np.uint64(0xD6E8FEB86659FD93) + words[..., last - k]
    return mix(value)


def occurrences(words: np.ndarray, first: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Start of every pattern occurrence within a text, and the pattern's number."""
    length = patterns.words.shape[1]
    sizes = np.diff(first)
    # Long texts are searched in pieces that overlap by all but one word of a pattern.
    pieces = np.maximum(0, -(-(sizes - length + 1) // _PIECE))
    begin = np.repeat(first[:-1], pieces) + _PIECE * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    stop = np.minimum(begin + _PIECE + length - 1, np.repeat(first[1:], pieces))
    at, slots = begin + length - 1, np.uint64(len(patterns.jumps) - 1)
    ends, suffixes = [], []
    while len(at):
        value = _block_hash(words, at, patterns.block)
        jump = patterns.jumps[value & slots]
        stay = jump == 0
        ends.append(at[stay])
        suffixes.append(value[stay])
        at = at + np.maximum(jump, 1)
        inside = at < stop
        at, stop = at[inside], stop[inside]
    end = np.concatenate([np.zeros(0, np.int64), *ends])
    suffix = np.concatenate([np.zeros(0, np.uint64), *suffixes])
    low, high = (np.searchsorted(patterns.suffix, suffix, side) for side in ("left", "right"))
    found_at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    waiting = np.flatnonzero(high > low)
    while len(waiting):  # each bucket's patterns in turn
        for lo in range(0, len(waiting), _COMPARED_AT_ONCE):
            some = waiting[lo:lo + _COMPARED_AT_ONCE]
            start = end[some] - length + 1
            same = np.ones(len(some), bool)
            for k in range(length):
                same &= words[start + k] == patterns.words[low[some], k]
            found_at.append(start[same])
            found.append(low[some][same])
        low[waiting] += 1
        waiting = waiting[low[waiting] < high[waiting]]
    return np.concatenate(found_at), np.concatenate(found)


def _search(batches: Iterator[pa.RecordBatch], patterns: list[Patterns]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = hash_words(part.column("text"), ALPHANUMERIC)
            covers = np.zeros(len(words.values) + 1, np.int64)
            items: dict[int, set[str]] = {}
            for group in patterns:
                start, which = occurrences(words.values, words.first, group)
                np.add.at(covers, start, 1)
                np.add.at(covers, start + group.words.shape[1], -1)
                owner = np.searchsorted(words.first, start, "right") - 1
                for text, pattern in set(zip(owner.tolist(), which.tolist())):
                    items.setdefault(text, set()).update(group.items[pattern])
            yield _with_findings(part, words.first, np.cumsum(covers)[:-1] > 0, items)


def _with_findings(part: pa.RecordBatch, first: np.ndarray, hit: np.ndarray, items: dict[int, set[str]]) -> pa.RecordBatch:
    """Add new hits and items to those that earlier benchmark portions left."""
    spans, names = part.column("spans").to_pylist(), part.column("items").to_pylist()
    touched = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit)])[first]))
    for text in touched.tolist():
        own = hit[first[text]:first[text + 1]].copy()
        for span in spans[text]:
            own[span["begin"]:span["end"]] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))).tolist()
        spans[text] = [{"begin": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
        names[text] = sorted(set(names[text]) | items.get(text, set()))
    columns = {"row": part.column("row"), "text": part.column("text"), "doc_words": pa.array(np.diff(first)),
               "spans": pa.array(spans, part.schema.field("spans").type), "items": pa.array(names, part.schema.field("items").type)}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

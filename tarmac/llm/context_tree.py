"""Score texts by context-tree weighting, a mixture of byte models of every depth.

A text is its words in lower case with one space between them, then an end
mark.  Each byte is eight binary decisions.  A decision is estimated in the
contexts of the last 0 to 5 bytes by Krichevsky and Trofimov's rule, and a
context's weight against the longer ones is how well its own counts explain the
training texts.  Contexts that training lacks take no part, so a text's
probability sums to one over all texts.

The tree holds every context of the corpus and lives in tables.  It is cut into
bands, and a band into subtrees that at most 2**24 rows can have: weights go up
band by band, mixtures come down.  Texts are read in slices; only a slice's
different byte sequences and words travel to the tree and back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.staging import staged
from tarmac.llm.words import SPACED, hash_words, mix, text_bytes, text_slices, word_starts

_DEPTH = 5
_CUTS = (0, 1, 3, _DEPTH)  # depths where the tree is cut into bands
_SLICE = 64 << 20          # bytes of text that share one look-up
_MARK = 0x0A               # ends a text; also stands before it
_END = np.uint64(1)        # the same mark among the words
_SYMBOL = np.uint64(0xFF)
_IN_WORD = SPACED != 0
_PLAIN = np.where(_IN_WORD, np.arange(256), 0x20).astype(np.uint8)  # lower case, and one kind of space
_PLAIN[65:91] += 32
_STATE = 24                # mixed so far, weight left and last estimate, for eight bits


class Counts(NamedTuple):
    """Different keys in order, and how often each occurs in training."""

    keys: np.ndarray
    n: np.ndarray


def _merged(parts: list[Counts]) -> Counts:
    keys, n = (np.concatenate(column) for column in zip(*parts))
    if not len(keys):
        return Counts(keys, n)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return Counts(keys[first], np.add.reduceat(n[order], first))


def _counted(keys: np.ndarray, trained: np.ndarray) -> Counts:
    """Keys of all texts; only those of training texts count."""
    seen, n = np.unique(keys[trained], return_counts=True)
    others = np.unique(keys[~trained])
    return _merged([Counts(seen, n), Counts(others, np.zeros(len(others), np.int64))])


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text, the text's number and a key.

    The key has the bytes before it, the latest one highest, and the byte itself lowest.
    """
    data, first = text_bytes(texts)
    kept = np.append(_IN_WORD[data], False)
    begins = word_starts(kept[:-1], first)
    text = np.searchsorted(first, begins, "right") - 1
    kept[begins[1:][text[1:] == text[:-1]] - 1] = True  # the space before each word but a text's first
    place = np.flatnonzero(kept)
    upto = np.searchsorted(place, first)
    owner = np.repeat(np.arange(len(texts)), np.diff(upto))
    stream = np.full(len(place) + len(texts) * (_DEPTH + 1), _MARK, np.uint8)
    stream[np.arange(len(place)) + owner * (_DEPTH + 1) + _DEPTH] = _PLAIN[data[place]]

    keys = stream.astype(np.uint64)
    for back in range(1, _DEPTH + 1):
        keys[back:] |= stream[:-back].astype(np.uint64) << np.uint64(8 * (_DEPTH + 1 - back))
    size = np.diff(upto) + 1 + _DEPTH
    is_text = np.ones(len(stream), bool)
    is_text[(np.cumsum(size) - size)[:, None] + np.arange(_DEPTH)] = False
    return np.repeat(np.arange(len(texts)), size - _DEPTH), keys[is_text]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word of each text, and its end, the text's number and a key."""
    words = hash_words(texts, SPACED)
    every = np.arange(len(texts))
    return np.append(words.owner(), every), np.append(words.values | np.uint64(2), np.full(len(texts), _END))


def _into_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of rows that have about ``_SLICE`` bytes of text."""
    number, filled = TaskContext.get().partitionId() << 24, 0
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE // 8):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), number)), *part.columns], ["slice", *part.schema.names])
            filled += part.column("text").nbytes
            if filled >= _SLICE:
                number, filled = number + 1, 0


def _shards(keys: np.ndarray, group: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Order keys by shard, keeping their order within it, and where each shard begins."""
    shard = (mix(group) % np.uint64(shards)).astype(np.int64)
    return np.argsort(shard, kind="stable"), np.append(0, np.cumsum(np.bincount(shard, minlength=shards)))


def _collect_keys(shards: int):
    """A row for each slice and shard, with the slice's different sequences and words in that shard."""
    def packed(number: int, sequences: list[Counts], words: list[Counts]) -> pa.RecordBatch:
        columns = []
        for counts, shift in ((_merged(sequences), _subtree_bits(_CUTS[-2])), (_merged(words), 0)):
            order, first = _shards(counts.keys, counts.keys >> np.uint64(shift), shards)
            for values in (counts.keys[order], counts.n[order]):
                columns.append(pa.array([values[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(np.full(shards, number)), pa.array(np.arange(shards, dtype=np.int64)), *columns],
                                          ["slice", "shard", "sequences", "n_sequences", "words", "n_words"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sequences, words = None, [], []
        for batch in batches:
            numbers = batch.column("slice").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for lo, hi in zip(edges, edges[1:]):
                if hi == lo:
                    continue
                if current is not None and numbers[lo] != current:
                    yield packed(current, sequences, words)
                    sequences, words = [], []
                current = numbers[lo]
                for part in text_slices(batch.slice(lo, hi - lo), "text", 4 << 20):
                    trained = ~part.column("held_out").to_numpy(zero_copy_only=False)
                    for found, (owner, keys) in ((sequences, _sequences(part.column("text"))), (words, _tokens(part.column("text")))):
                        found.append(_counted(keys, trained[owner]))
                        if len(found) > 8:
                            found[:] = [_merged(found)]
        if current is not None:
            yield packed(current, sequences, words)

    return collect


def _subtree_bits(depth: int) -> int:
    """Bits of a key below the context that a subtree at ``depth`` shares, in keys of the next cut."""
    return 8 * (_CUTS[_CUTS.index(depth) + 1] - depth + 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after eight steps up where it is exact to 1e-14."""
    steps = x.copy()
    for i in range(1, 8):
        steps *= x + i
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - np.log(steps)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the rule gives all of a context's decisions."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Band:
    """Complete subtrees between two cuts; a row is a context and the byte after it.

    ``below`` has each row's log-weights from the next band, by bit; the last band has none.
    """

    def __init__(self, counts: Counts, top: int, below: np.ndarray | None):
        self.below, self.bottom = below, _CUTS[_CUTS.index(top) + 1]
        self.rows, self.up = [counts], []
        for _ in range(self.bottom - top):
            low = self.rows[-1]
            shorter, up = np.unique((low.keys >> np.uint64(16) << np.uint64(8)) | (low.keys & _SYMBOL), return_inverse=True)
            total = np.zeros(len(shorter), np.int64)
            np.add.at(total, up, low.n)
            self.rows.append(Counts(shorter, total))
            self.up.append(up)

    def _decisions(self, bit: int):
        """From the longest contexts up: each row's decision, its total, share of ones, weight and log-probability."""
        above = None
        for level, (keys, n) in enumerate(self.rows):
            node = np.append(0, np.cumsum(np.diff(keys >> np.uint64(8 - bit)) != 0))
            first = np.flatnonzero(np.append(True, np.diff(node) != 0))
            total = np.add.reduceat(n, first)
            ones = np.add.reduceat(np.where(keys >> np.uint64(7 - bit) & np.uint64(1), n, 0), first)
            own = _log_estimate(total - ones, ones)
            if level == 0 and self.below is not None:
                weight, log_p = np.zeros(len(first)), self.below[first, bit]
            elif level == 0:
                weight, log_p = np.ones(len(first)), own
            else:
                longer, first_longer = above
                children = np.bincount(node[self.up[level - 1][first_longer]], longer, minlength=len(first))
                log_p = np.logaddexp(own, children) - np.log(2)
                weight = np.exp(own - np.log(2) - log_p)
            yield node, total, (ones + 0.5) / (total + 1), weight, log_p
            above = log_p, first

    def weights(self) -> np.ndarray:
        """Log-probabilities of the subtrees, for each of their top's rows and bit."""
        tops = [list(self._decisions(bit))[-1] for bit in range(8)]
        return np.stack([log_p[node] for node, *_, log_p in tops], axis=1)

    def mixtures(self, state: np.ndarray) -> np.ndarray:
        """Carry the state of the top's rows down through the band."""
        out = np.empty((len(self.rows[0].keys), _STATE))
        for bit in range(8):
            mixed, left, last = state[:, bit], state[:, 8 + bit], state[:, 16 + bit]
            levels = list(zip(self.rows, self._decisions(bit)))
            for level in range(len(levels) - 1, -1, -1):
                (keys, _), (node, total, ones, weight, _) = levels[level]
                if level < len(levels) - 1:
                    mixed, left, last = (x[self.up[level]] for x in (mixed, left, last))
                if level == 0 and self.below is not None:
                    break  # these contexts are the next band's
                p = np.where(keys >> np.uint64(7 - bit) & np.uint64(1), ones[node], 1 - ones[node])
                known, share = total[node] > 0, weight[node]
                mixed = np.where(known, mixed + left * share * p, mixed)
                left = np.where(known, left * (1 - share), left)
                last = np.where(known, p, last)
            out[:, bit], out[:, 8 + bit], out[:, 16 + bit] = mixed, left, last
        return out


def _numbers(column: pa.ChunkedArray, kind=np.uint64) -> np.ndarray:
    """Numbers of all binary values, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _rows(keys: np.ndarray, n: np.ndarray, values: np.ndarray) -> pa.Table:
    lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())
    return pa.table({"key": keys.astype(np.int64), "n": n, "values": lists})


_ROW = "key bigint, n bigint, values array<double>"


def _leaf_weights(table: pa.Table) -> pa.Table:
    """The last band's weights; a row with key -1 has the shard's training tokens and how many differ."""
    counts = _merged([Counts(_numbers(table["sequences"]), _numbers(table["n_sequences"], np.int64))])
    words = _merged([Counts(_numbers(table["words"]), _numbers(table["n_words"], np.int64))])
    sums = _rows(np.array([-1]), np.array([words.n.sum()]), np.full((1, 8), float((words.n > 0).sum())))
    if not len(counts.keys):
        return sums
    band = Band(counts, _CUTS[-2], None)
    return pa.concat_tables([_rows(*band.rows[-1], band.weights()), sums])


def _band(table: pa.Table, top: int) -> Band:
    table = table.sort_by("key")
    return Band(Counts(table["key"].to_numpy().astype(np.uint64), table["n"].to_numpy()), top, _matrix(table["values"], 8))


def _middle_weights(table: pa.Table) -> pa.Table:
    band = _band(table, _CUTS[1])
    return _rows(*band.rows[-1], band.weights())


def _top_mixtures(table: pa.Table) -> pa.Table:
    band = _band(table, 0)
    start = np.repeat([[0.0, 1.0, 0.5]], 8, axis=1)
    return _rows(*band.rows[0], band.mixtures(np.repeat(start, len(band.rows[-1].keys), axis=0)))


def _middle_mixtures(table: pa.Table, above: pa.Table) -> pa.Table:
    band = _band(table, _CUTS[1])
    return _rows(*band.rows[0], band.mixtures(_matrix(above.sort_by("key")["values"], _STATE)))


def _leaf_values(table: pa.Table, above: pa.Table) -> pa.Table:
    """For each slice, the log10-probability of its sequences and the training count of its words."""
    found = [_numbers(table["sequences"]), _numbers(table["words"])]
    counts = _merged([Counts(found[0], _numbers(table["n_sequences"], np.int64))])
    words = _merged([Counts(found[1], _numbers(table["n_words"], np.int64))])
    log_p = np.zeros(0, np.float32)
    if len(counts.keys):
        state = Band(counts, _CUTS[-2], None).mixtures(_matrix(above.sort_by("key")["values"], _STATE))
        log_p = np.log10(state[:, :8] + state[:, 8:16] * state[:, 16:]).sum(axis=1).astype(np.float32)
    columns = {"slice": table["slice"], "sequences": table["sequences"], "words": table["words"]}
    for name, keys, known, values in (("log_p", found[0], counts.keys, log_p), ("n_words", found[1], words.keys, words.n)):
        own = values[np.searchsorted(known, keys)]
        first = np.append(0, np.cumsum([len(x) // 8 for x in table["sequences" if name == "log_p" else "words"].to_pylist()]))
        columns[name] = pa.array([own[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
    return pa.table(columns)


def _score_slice(tokens: int, different: int):
    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        known = []
        for keys, column, kind in (("sequences", "log_p", np.float32), ("words", "n_words", np.int64)):
            keys, value = _numbers(values[keys]), _numbers(values[column], kind)
            order = np.argsort(keys)
            known.append((keys[order], value[order].astype(np.float64)))
        parts = []
        for batch in texts.to_batches():
            for part in text_slices(batch, "text", 4 << 20):
                owner, keys = _sequences(part.column("text"))
                size = np.bincount(owner, minlength=len(part))
                log_p = np.bincount(owner, known[0][1][np.searchsorted(known[0][0], keys)], len(part))
                owner, keys = _tokens(part.column("text"))
                n = known[1][1][np.searchsorted(known[1][0], keys)]
                base = np.log10((n + 1) / (tokens + different + 1))
                parts.append(pa.table({
                    "doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "n_tokens": np.bincount(owner, minlength=len(part)),
                    "n_known": np.bincount(owner[n > 0], minlength=len(part)), "base_score": np.bincount(owner, base, len(part)),
                    "score": log_p, "bits_per_byte": -log_p / np.log10(2) / size}))
        return pa.concat_tables(parts)

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``), learning from those not ``held_out``.

    Returns for each row ``doc_id, held_out, n_tokens`` (words and the end),
    ``n_known`` (those that training has), ``train_tokens, base_score`` (log10
    of the text under the words' smoothed shares), ``score`` (log10 under the
    tree) and ``bits_per_byte``, its code length.  Null, empty and blank texts
    have only the end.  Rows that repeat are scored, and learned from, each time;
    a null ``held_out`` is false.  Without training texts each bit counts one half.
    """
    kind = docs.select("doc_id").dtypes[0][1]
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = staged(texts.mapInArrow(_into_slices, f"slice bigint, doc_id {kind}, held_out boolean, text string"), "text-slices")
    # As many shards as slices: a shard then has about as much to hold as a slice.
    shards = max(8, texts.select("slice").distinct().count())
    keys = staged(texts.mapInArrow(_collect_keys(shards), "slice bigint, shard bigint, sequences binary, n_sequences binary, words binary, n_words binary"), "slice-keys")

    def context(bits: int) -> Column:
        return F.shiftright("key", bits).alias("context")

    leaves = staged(keys.groupBy("shard").applyInArrow(_leaf_weights, _ROW), "leaf-weights")
    sums = leaves.where("key = -1").agg(F.sum("n"), F.sum(F.col("values")[0])).first()
    tokens, different = int(sums[0] or 0), int(sums[1] or 0)
    middle = leaves.where("key >= 0")
    by_byte = middle.groupBy(context(_subtree_bits(_CUTS[1])))
    top = by_byte.applyInArrow(_middle_weights, _ROW).groupBy().applyInArrow(_top_mixtures, _ROW)
    mixtures = by_byte.cogroup(top.groupBy(context(8))).applyInArrow(_middle_mixtures, _ROW)

    def with_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = mix(batch.column("key").to_numpy().astype(np.uint64) >> np.uint64(8)) % np.uint64(shards)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard.astype(np.int64))], [*batch.schema.names, "shard"])

    mixtures = mixtures.mapInArrow(with_shard, _ROW + ", shard bigint")
    values = keys.groupBy("shard").cogroup(mixtures.groupBy("shard")).applyInArrow(
        _leaf_values, "slice bigint, sequences binary, words binary, log_p binary, n_words binary")
    return (texts.groupBy("slice").cogroup(values.groupBy("slice")).applyInArrow(
        _score_slice(tokens, different),
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double")
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score", "bits_per_byte"))

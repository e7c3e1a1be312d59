"""Quality by perplexity under an interpolated modified Kneser-Ney model.

The model learns from trusted documents and knows all their words.  A word that
they lack takes its share of the mass that the discounts leave.

What a word's probability needs hangs on the word before it: how often both
follow each context, how often others do, and how many contexts there are.  So
every word of every text goes, with the two before it, to the group of the word
before.  A group counts what its trusted words show and scores all of them with
that.  Only counts that hang on the word itself come from other groups: how many
different words come before it, and for contexts so common that their words are
dealt over many groups, how often it follows them.  Each group asks for just its
own words, in packed rows by the word's hash, and gets the counts in that order.

The groups take turns, so that the disk holds a part of all words at a time.
Frequent words travel as short places in a list, only the others as their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.staging import staged, staged_for_now
from tarmac.llm.words import Hashes, hash_exact_words, mix, text_slices

_BEGIN, _END = 1, 2  # stand for hashes of words: two before every text, one after it
_TURN = 21  # bits that a hash rotates by when a word follows
_BROADCAST_IDS = 4_000_000
_SLICE = 4 << 20
_TURNS_TO_LEARN, _TURNS_TO_ANSWER, _TURNS_TO_SCORE = 2, 2, 4
_LISTED = 1 << 16  # words and marks that two bytes can tell apart
_OF_TRIGRAMS, _OF_PAIRS, _OF_WORDS, _OF_CONTEXTS, _OF_FIRSTS = range(-5, 0)  # stand for groups: what is summed over all of them
_FOUND = "group int, part int, words binary, key bigint, place int, n bigint"


def _followed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of an n-gram from that of its context and its last word."""
    return ((before << np.uint64(_TURN)) | (before >> np.uint64(64 - _TURN))) ^ word


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word and end of a text: the text, and the hashes of the two words before and its own.

    Texts without words have none.
    """
    words = hash_exact_words(texts)
    sizes = np.diff(words.first)
    first = np.append(0, np.cumsum(np.where(sizes > 0, sizes + 3, 0)))
    values = np.full(first[-1], _BEGIN, np.uint64)
    values[first[1:][sizes > 0] - 1] = _END
    values[np.arange(len(words.values)) + np.repeat(first[:-1] - words.first[:-1] + 2, sizes)] = words.values
    owner = Hashes(values, first).owner()
    start = np.flatnonzero(owner[2:] == owner[:-2])
    return owner[start], values[start], values[start + 1], values[start + 2]


def _among(keys: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which keys are in a short sorted array."""
    if not len(common):
        return np.zeros(len(keys), bool)
    begins = np.zeros(1 << 16, bool)
    begins[common >> np.uint64(48)] = True
    found = begins[keys >> np.uint64(48)]
    some = np.flatnonzero(found)
    found[some] = common[np.minimum(np.searchsorted(common, keys[some]), len(common) - 1)] == keys[some]
    return found


class Groups(NamedTuple):
    """How the words of all texts are dealt."""

    number: int
    parts: int  # that words and documents are cut into by their hashes where groups exchange counts and sums
    common: np.ndarray  # sorted keys of contexts too common for one group
    listed: np.ndarray  # frequent words, which travel as their places here; the first place stands for all others

    def of(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        """By the word before; if that is common by both words before, and then by all three."""
        place = b.copy()
        apart = np.flatnonzero(_among(b, self.common))
        place[apart] ^= mix(a[apart])
        apart = apart[_among(_followed(a[apart], b[apart]), self.common)]
        place[apart] ^= mix(c[apart] + np.uint64(1))
        return (mix(place) % np.uint64(self.number)).astype(np.int32)


def _places(listed: np.ndarray, words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each word's place in the list, or 0."""
    place = table[mix(words) >> np.uint64(44)]
    place[listed[place] != words] = 0
    return place


def _place_table(listed: np.ndarray) -> np.ndarray:
    """Places by the first bits of mixed hashes; where two words share them, the more frequent one stays."""
    table = np.zeros(1 << 20, np.uint16)
    table[mix(listed[:0:-1]) >> np.uint64(44)] = np.arange(len(listed) - 1, 0, -1)
    return table


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``n`` of words that a slice of the texts repeats, ``often`` of contexts that are common there; null counts all words."""
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE):
            _, a, b, _ = _trigrams(part.column("text"))
            for contexts, least in ((b, 3), (_followed(a, b), len(b) + 1)):
                key, n = np.unique(contexts, return_counts=True)
                often, repeated = n * 4000 >= len(b), n >= least
                some = often | repeated
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (key.view(np.int64), n * repeated, n * often)], ["key", "n", "often"])
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([len(b)]), pa.array([0])], ["key", "n", "often"])


def plan_groups(texts: DataFrame, group_words: int) -> Groups:
    """Groups of about ``group_words`` words."""
    counts = texts.select("text").mapInArrow(_count_contexts, "key bigint, n bigint, often bigint").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("often").alias("often"))
    with staged_for_now(counts, "frequent-words") as counts:
        rows = counts.where((F.col("often") * 4 > group_words) | F.col("key").isNull()).collect()
        frequent = counts.where("key is not null and n > 0").orderBy(F.desc("n"), "key").limit(_LISTED - 4).select("key").collect()
    total = sum(r.n for r in rows if r.key is None)
    number = 1 + total // group_words
    common, words = (np.array(keys, np.int64).view(np.uint64) for keys in ([r.key for r in rows if r.key is not None], [r.key for r in frequent]))
    return Groups(number, 1 + number // 4, np.sort(common), np.concatenate([np.array([0, 0, _BEGIN, _END], np.uint64), words]))


def _cut(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Binary rows that begin at these places of an array."""
    offsets = (np.append(first, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(rows: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The array that binary rows were cut from."""
    parts = [np.zeros(0, np.uint8)]
    for chunk in rows.chunks:
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, np.int32)[chunk.offset:chunk.offset + len(chunk) + 1] if len(chunk) else [0]
        if ends[-1] > ends[0]:
            parts.append(np.frombuffer(data, np.uint8)[ends[0]:ends[-1]])
    return np.concatenate(parts).view(kind)


def _deal(texts: DataFrame, groups: Groups, turn: int, turns: int, by_document: bool) -> DataFrame:
    """For the groups whose turn it is, packed: words with the two before them, how often, and in which documents.

    ``a``, ``b`` and ``c`` are places in the list of frequent words; ``others``
    has the hashes of words that are not listed.  Neighbours from one document
    share an entry in ``docs`` and ``runs`` (twice their number, plus 1 if trusted).

    Without documents it is what there is to learn: texts that are not trusted
    then only show which words, and which after common ones, a group will meet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _place_table(groups.listed)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                text, a, b, c = _trigrams(part.column("text"))
                group = groups.of(a, b, c)
                own = np.flatnonzero(group % turns == turn)
                text, a, b, c, group = text[own], a[own], b[own], c[own], group[own]
                doc_id, trusted = (part.column(name).cast(pa.int64()).to_numpy().view(np.uint64)[text] for name in ("doc_id", "trusted"))
                if not by_document:
                    text, doc_id, a = group, np.zeros_like(doc_id), a * trusted
                    b = np.where((trusted > 0) | _among(b, groups.common), b, np.uint64(0))
                key = _followed(_followed(a, b), c) ^ mix(text.astype(np.uint64) + np.uint64(1))
                # One sort by group, then with neighbours that are alike and take less room, then by key.
                near = text.astype(np.uint64) & np.uint64(0xFFFFF) if by_document else b >> np.uint64(44)
                order = np.argsort(group.astype(np.uint64) << np.uint64(44) | near << np.uint64(24) | key >> np.uint64(40))
                first = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]])) if len(order) else order
                place, times = order[first], np.diff(np.append(first, len(order))).astype(np.uint64)
                group, text, trusted = group[place], text[place], trusted[place]
                words = np.stack([a[place], b[place], c[place]], axis=1)
                listed = _places(groups.listed, words, table)
                first = np.flatnonzero(np.diff(group, prepend=-1))
                begins = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0) | (np.diff(trusted.view(np.int64), prepend=-1) != 0))
                sizes = np.diff(np.append(begins, len(group))).astype(np.uint32) * np.uint32(2) + trusted[begins].astype(np.uint32)
                others = np.append(0, np.cumsum((listed == 0).sum(axis=1)))[first]
                runs = np.searchsorted(begins, first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[first]), *(_cut(listed[:, i], first) for i in range(3)), _cut(words[listed == 0], others),
                     _cut(times.astype(np.uint32), first), _cut(doc_id[place[begins]], runs), _cut(sizes, runs)],
                    ["group", "a", "b", "c", "others", "times", "docs", "runs"])

    return texts.mapInArrow(run, "group int, a binary, b binary, c binary, others binary, times binary, docs binary, runs binary")


class Counts(NamedTuple):
    """A group's words, and what the trusted ones show."""

    doc_id: np.ndarray   # of each word
    times: np.ndarray    # that the document has it after the same two
    trigram: np.ndarray  # its place among the different trigrams
    n: np.ndarray        # count of each trigram
    context: np.ndarray  # key of its first two words
    pair: np.ndarray     # place of its last two among the different pairs
    before: np.ndarray   # first word of each pair
    word: np.ndarray     # its second word
    n_before: np.ndarray  # different words before the pair; at the start of a text there is none, and texts count


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Cut all hashes into ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _unpack(rows: pa.ChunkedArray, columns: int, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind).reshape(columns, -1) for x in rows], axis=1)


def _count(dealt: pa.Table, groups: Groups) -> Counts:
    places = np.stack([_joined(dealt.column(name), np.uint16) for name in "abc"], axis=1)
    words = groups.listed[places]
    words[places == 0] = _joined(dealt.column("others"), np.uint64)
    a, b, c = np.ascontiguousarray(words.T)
    runs = _joined(dealt.column("runs"), np.uint32)
    doc_id, trusted = (np.repeat(x, runs >> np.uint32(1)) for x in (_joined(dealt.column("docs"), np.uint64), runs & np.uint32(1)))
    times = _joined(dealt.column("times"), np.uint32)
    context = _followed(a, b)
    _, place, trigram = np.unique(_followed(context, c), return_index=True, return_inverse=True)
    n = np.bincount(trigram, times * trusted)
    b, c = b[place], c[place]
    _, first, pair = np.unique(_followed(b, c), return_index=True, return_inverse=True)
    return Counts(doc_id.view(np.int64), times, trigram, n, context[place], pair, b[first], c[first], np.bincount(pair, np.where(b == _BEGIN, n, n > 0)))


def _asked(counts: Counts, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a group asks others about, sorted by word: words, and the common ones before them or 0; and each pair's place there."""
    before = np.where(_among(counts.before, common), counts.before, np.uint64(0))
    order = np.lexsort((before, counts.word))
    before, word = before[order], counts.word[order]
    new = np.append(True, (before[1:] != before[:-1]) | (word[1:] != word[:-1]))
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return before[new], word[new], place


def _spread(kind: int, key: np.ndarray, n: np.ndarray) -> pa.Table:
    """For each key the sum of its counts, and how many are 1, 2, 3, 4 and more than 2."""
    keys, place = np.unique(key[n > 0], return_inverse=True)
    n = n[n > 0]
    sums = np.concatenate([np.bincount(place, x, len(keys)) for x in (n, n == 1, n == 2, n == 3, n == 4, n > 2)]).astype(np.int64)
    return pa.table({"group": np.full(len(sums), kind, np.int32), "part": pa.nulls(len(sums), pa.int32()), "words": pa.nulls(len(sums), pa.binary()),
                     "key": np.tile(keys, 6).astype(np.uint64).view(np.int64), "place": np.repeat(np.arange(6, dtype=np.int32), len(keys)), "n": sums})


def _packed(group: list[int], part: list[int], words: list[bytes]) -> pa.Table:
    none = pa.nulls(len(group), pa.int64())
    return pa.table({"group": pa.array(group, pa.int32()), "part": pa.array(part, pa.int32()), "words": pa.array(words, pa.binary()),
                     "key": none, "place": none.cast(pa.int32()), "n": none})


def _summarise(dealt: pa.Table, groups: Groups) -> pa.Table:
    """What a group asks, with its own share of the counts, and how its n-grams' counts are spread."""
    counts, group = _count(dealt, groups), dealt.column("group")[0].as_py()
    apart = _among(counts.before, groups.common)
    before, word, place = _asked(counts, groups.common)
    asked = np.stack([before, word, np.bincount(place, np.where(apart, counts.n_before, counts.n_before > 0)).astype(np.uint64)])
    part = _part(word, groups.parts)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    shared = _among(counts.context, groups.common)
    return pa.concat_tables([
        _packed([group] * len(first), part[first].tolist(), [x.tobytes() for x in np.split(asked, first[1:], axis=1)]),
        _spread(_OF_TRIGRAMS, np.zeros_like(counts.context), counts.n), _spread(_OF_PAIRS, np.zeros_like(counts.before[~apart]), counts.n_before[~apart]),
        _spread(_OF_CONTEXTS, counts.context[shared], counts.n[shared])])


def _answer(asked: pa.Table) -> pa.Table:
    """For each group's words, how many different words come before them, and how often they follow the common one."""
    before, word, n = _unpack(asked.column("words"), 3, np.uint64)
    _, first, pair = np.unique(_followed(before, word), return_index=True, return_inverse=True)
    n = np.bincount(pair, n)
    apart = before[first] > 0
    words, place = np.unique(word[first], return_inverse=True)
    alone = np.bincount(place, np.where(apart, n > 0, n))
    answers = np.stack([alone[place[pair]], n[pair]]).astype(np.uint32)
    ends = np.cumsum([len(x.as_buffer()) // 24 for x in asked.column("words")])
    return pa.concat_tables([
        _packed(asked.column("group").to_pylist(), asked.column("part").to_pylist(), [x.tobytes() for x in np.split(answers, ends[:-1], axis=1)]),
        _spread(_OF_WORDS, np.zeros_like(words), alone), _spread(_OF_PAIRS, np.zeros_like(before[first][apart]), n[apart]),
        _spread(_OF_FIRSTS, before[first][apart], n[apart])])


def _discounts(seen: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts of n-grams not seen, seen once, twice, and more often, from their spread."""
    n1, n2, n3, n4 = seen[1:5]
    share = n1 / (n1 + 2 * n2) if n1 else 0.5
    rest = [(i + 1) * share * more / few if few and more else share for i, (few, more) in enumerate(((n1, n2), (n2, n3), (n3, n4)))]
    return [0.0, *(min(max(i + 1 - part, 0.05), i + 0.95) for i, part in enumerate(rest))]


def _left(seen: list[int], discounts: list[float]) -> float:
    """What the discounts take from all counts of a spread."""
    return seen[1] * discounts[1] + seen[2] * discounts[2] + seen[5] * discounts[3]


class Model(NamedTuple):
    """What all groups need to score their words."""

    trigram_discounts: list[float]
    pair_discounts: list[float]
    word_discounts: list[float]
    total: int      # different pairs of words
    unknown: float  # share of a word that trusted texts lack
    contexts: dict[int, tuple[float, float]]  # of common pairs of words: count, and what is taken from it
    firsts: dict[int, tuple[float, float]]    # the same of common words


def _train(texts: DataFrame, groups: Groups) -> tuple[Model, DataFrame]:
    """Learn from the trusted texts: what all groups need, and what each asked for.

    All counts stay in distributed tables; only sums, and the few contexts too
    common for one group, reach the driver.
    """
    turns = min(groups.number, _TURNS_TO_LEARN)
    with ExitStack() as tables:
        found = reduce(DataFrame.unionByName, [
            tables.enter_context(staged_for_now(_deal(texts, groups, turn, turns, by_document=False).groupBy("group").applyInArrow(
                lambda dealt: _summarise(dealt, groups), _FOUND), "word-counts"))
            for turn in range(turns)])
        answers = reduce(DataFrame.unionByName, [
            staged(found.where(F.col("part") % _TURNS_TO_ANSWER == turn).groupBy("part").applyInArrow(_answer, _FOUND), "word-answers")
            for turn in range(_TURNS_TO_ANSWER)])
        sums = found.unionByName(answers).where("part is null").groupBy("group", "key", "place").agg(F.sum("n").alias("n")).collect()
    spread: dict[int, dict[int, list[int]]] = {kind: {} for kind in range(_OF_TRIGRAMS, 0)}
    for r in sums:
        spread[r.group].setdefault(r.key, [0] * 6)[r.place] = r.n

    of_trigrams, of_pairs, of_words = (_discounts(spread[kind].get(0, [0] * 6)) for kind in (_OF_TRIGRAMS, _OF_PAIRS, _OF_WORDS))
    words = spread[_OF_WORDS].get(0, [0] * 6)
    unknown = (_left(words, of_words) / words[0] if words[0] else 1.0) / (words[1] + words[2] + words[5] + 1)
    contexts, firsts = ({key: (float(seen[0]), _left(seen, discounts)) for key, seen in spread[kind].items()}
                        for kind, discounts in ((_OF_CONTEXTS, of_trigrams), (_OF_FIRSTS, of_pairs)))
    return Model(of_trigrams, of_pairs, of_words, words[0] or 1, unknown, contexts, firsts), answers.where("part is not null")


def _interpolated(n: np.ndarray, discounts: list[float], context: np.ndarray, shorter: np.ndarray,
                  known: dict[int, tuple[float, float]]) -> np.ndarray:
    """Probabilities after each context; ``known`` has the sums of contexts whose n-grams are not all here."""
    cut = np.array(discounts)[np.minimum(n, 3).astype(int)]
    keys, place = np.unique(context, return_inverse=True)
    total, left = np.bincount(place, n), np.bincount(place, cut)
    for i in np.flatnonzero(np.isin(keys, np.array(list(known), np.int64).view(np.uint64))):
        total[i], left[i] = known[int(keys[i].view(np.int64))]
    total, left = total[place], left[place]
    return np.where(total > 0, (n - cut + left * shorter) / np.maximum(total, 1), shorter)


def _score(dealt: pa.Table, answers: pa.Table, model: Model, groups: Groups) -> pa.Table:
    """``part, sums``: each document's sums over the group's words, packed by the document's hash."""
    counts, common = _count(dealt, groups), groups.common
    alone, after = _unpack(answers.sort_by("part").column("words"), 2, np.uint32)[:, _asked(counts, common)[2]].astype(np.int64)
    share = (alone - np.array(model.word_discounts)[np.minimum(alone, 3)]) / model.total + model.unknown
    n_before = np.where(_among(counts.before, common), after, counts.n_before)
    of_pairs = _interpolated(n_before, model.pair_discounts, counts.before, share, model.firsts)
    p = _interpolated(counts.n, model.trigram_discounts, counts.context, of_pairs[counts.pair], model.contexts)
    doc_id, place = np.unique(counts.doc_id, return_inverse=True)
    sums = np.stack([doc_id.view(np.float64), np.bincount(place, np.log(p)[counts.trigram] * counts.times), np.bincount(place, counts.times)])
    part = _part(mix(doc_id.view(np.uint64)), groups.parts)
    order = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.diff(part[order], prepend=-1))
    return pa.table({"part": part[order[first]].astype(np.int32), "sums": pa.array([x.tobytes() for x in np.split(sums[:, order], first[1:], axis=1)], pa.binary())})


def _add_up(rows: pa.Table) -> pa.Table:
    """``doc_id, log_p, steps``: each document's sums over all groups that had a turn."""
    doc_id, log_p, steps = _unpack(rows.column("sums"), 3, np.float64)
    doc_id, place = np.unique(doc_id.view(np.int64), return_inverse=True)
    return pa.table({"doc_id": doc_id, "log_p": np.bincount(place, log_p), "steps": np.bincount(place, steps).astype(np.int64)})


def perplexity(docs: DataFrame, group_words: int = 500_000) -> DataFrame:
    """``doc_id, n_words, perplexity`` of every whole text that has words; its end counts as one more.

    ``docs`` needs ``doc_id``, ``text`` and ``trusted``, which is true for texts
    to learn from; it is read once for every turn.  Rows without a doc_id are left out.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("trusted").cast("bigint"))
    groups = plan_groups(texts, group_words)
    model, answers = _train(texts, groups)
    turns = min(groups.number, _TURNS_TO_SCORE)
    sums = [F.sum("log_p").alias("log_p"), F.sum("steps").alias("steps")]
    scored = reduce(DataFrame.unionByName, [
        staged(_deal(texts, groups, turn, turns, by_document=True).groupBy("group").cogroup(answers.where(F.col("group") % turns == turn).groupBy("group"))
               .applyInArrow(lambda dealt, own: _score(dealt, own, model, groups), "part int, sums binary")
               .groupBy("part").applyInArrow(_add_up, "doc_id bigint, log_p double, steps bigint"), "text-scores")
        for turn in range(turns)]).groupBy("doc_id").agg(*sums)
    return scored.select("doc_id", (F.col("steps") - 1).alias("n_words"), F.exp(-F.col("log_p") / F.col("steps")).alias("perplexity"))


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, slack: float = 1.1, prior_words: int = 20,
                  group_words: int = 500_000) -> DataFrame:
    """Accept documents whose perplexity is usual for trusted text of their language.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``lang``; ``labels`` needs
    ``doc_id`` and ``quality`` (1: trusted).  Four fifths of the trusted texts
    train the model; the others, chosen by a hash of the text, give each
    language's limit: ``slack`` times the perplexity that ``quantile`` of them
    stay under.  A few words say little about a text, so every text is judged
    as if it had ``prior_words`` more of its language's median perplexity.
    Returns ``doc_id, lang, n_words, perplexity, judged, limit, accepted``,
    where judged is the perplexity with those words.

    A language without held-out texts, or null, has no limit: its documents are
    accepted, and judged and limit are null to show that they were not judged.
    So are texts without words (null, empty, blank), which have no perplexity.
    """
    chosen = labels.where("quality = 1").select("doc_id", F.lit(True).alias("chosen")).distinct()
    few = chosen.count() <= _BROADCAST_IDS
    docs = docs.where("doc_id is not null").select("doc_id", "lang", "text").join(F.broadcast(chosen) if few else chosen, "doc_id", "left")
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    docs = docs.select("doc_id", "lang", "text", F.coalesce("chosen", F.lit(False)).alias("chosen")).withColumn("trusted", F.col("chosen") & ~held_out)
    if not few:  # so many ids meet the texts in a shuffle, which is not to be repeated
        docs = staged(docs, "marked-texts")
    scored = staged(docs.select("doc_id", "lang", (F.col("chosen") & held_out).alias("held_out")).join(perplexity(docs, group_words), "doc_id", "left")
                    .withColumn("n_words", F.coalesce("n_words", F.lit(0))), "perplexity")
    usual = staged(scored.where("held_out").select("doc_id").join(scored, "doc_id"), "trusted-perplexity")

    judged = F.exp((F.col("n_words") * F.log("perplexity") + prior_words * F.log("middle")) / (F.col("n_words") + prior_words))
    rows = _by_language(scored, usual, _middle("perplexity"), "middle").withColumn("judged", judged)
    usual = _by_language(usual, usual, _middle("perplexity"), "middle").withColumn("judged", judged)
    rows = _by_language(rows, usual, F.percentile_approx("judged", quantile, 10_000) * slack, "limit")
    return rows.select("doc_id", "lang", "n_words", "perplexity", "judged", "limit",
                       F.coalesce(F.col("judged") <= F.col("limit"), F.lit(True)).alias("accepted"))


def _middle(column: str) -> Column:
    return F.percentile_approx(column, 0.5, 10_000)


def _by_language(rows: DataFrame, usual: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a statistic of ``usual`` for each row's language; null if the language has none."""
    return rows.join(F.broadcast(usual.groupBy("lang").agg(value.alias(name))), "lang", "left")

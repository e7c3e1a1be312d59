"""SentencePiece encoding by the best path through a lattice of pieces, and decoding.

A word's lattice has an edge for every substring that is a piece.  Each task
encodes its own texts in slices, and each different word of a slice once, so
neither texts nor words move between machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared_files import map_file
from tarmac.llm.words import text_slices

SPACE = "▁"  # stands for a space in pieces
LONGEST_WORD = 128
_PAIR_BITS = 22
_CHAR_BITS = 21
_SLICE = 8 << 20
_WORDS_AT_ONCE = 250_000
_WORDS_PER_ROW = 100


def _pair_hashes(text: str) -> np.ndarray:
    """A place in the table of pairs for every two neighbouring characters."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _PAIR_BITS)


class Pieces:
    """The piece table of a SentencePiece model."""

    def __init__(self, model_file: str):
        import sentencepiece

        with map_file(model_file) as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        self.names = [model.id_to_piece(i) for i in range(len(model))]
        usable = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.spelled = [name.encode() for name in self.names]
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        scores = np.array([model.get_score(i) for i in range(len(model))])
        if (scores[usable] == np.round(scores[usable])).all():  # merge ranks: Zipf's law, and a cost for each piece
            scores[usable] = -np.log(2 - scores[usable]) - 5
        self.scores = scores
        self.fallback = scores[usable].min() - 10
        self.usable = usable
        self.joined = np.zeros(1 << _PAIR_BITS, bool)
        self.joined[_pair_hashes("\0".join(self.names[i] for i in usable))] = True
        self._build_trie()

    def _build_trie(self) -> None:
        """Number all beginnings of pieces, so that a piece can be found character by character."""
        nodes = {"": 0}
        for i in self.usable:
            for end in range(1, len(self.names[i]) + 1):
                nodes.setdefault(self.names[i][:end], len(nodes))
        steps = np.array([(nodes[begin[:-1]] << _CHAR_BITS) + ord(begin[-1]) for begin in nodes if begin], np.int64)
        order = np.argsort(steps)
        self._steps, self._next = steps[order], order + 1
        self.piece_at = np.full(len(nodes) + 1, -1)  # the last is for node -1
        self.piece_at[[nodes[self.names[i]] for i in self.usable]] = self.usable

    def follow(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The beginnings of pieces that are longer by one character; -1 where no piece goes on so."""
        step = (node << _CHAR_BITS) + char
        place = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
        return np.where(self._steps[place] == step, self._next[place], -1)

    def words(self, text: str) -> list[str]:
        """Cut a text between characters that stand side by side in no piece, so that no piece is cut.

        Pairs with equal hashes share a place; at worst a word is left uncut there.
        """
        cuts = np.concatenate([[0], np.flatnonzero(~self.joined[_pair_hashes(text)]) + 1, [len(text)]])
        long = np.flatnonzero(np.diff(cuts) > LONGEST_WORD)
        if len(long):
            cuts = np.unique(np.concatenate([cuts, *(np.arange(cuts[i], cuts[i + 1], LONGEST_WORD) for i in long)]))
        cuts = cuts.tolist()
        return [text[begin:end] for begin, end in pairwise(cuts)]

    def spell(self, char: int) -> list[int]:
        """Byte pieces of a character that is no piece, or the unknown piece."""
        raw = chr(char).encode("utf-8", "replace")
        return [self.bytes[b] for b in raw] if self.bytes else [self.unknown]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")[1:]

    def decode_all(self, pieces: pa.ListArray) -> pa.Array:
        """The same for many texts: what their pieces spell already stands in one row."""
        spelled = pa.array(self.spelled, pa.large_binary()).take(pieces.flatten())
        _, offsets, data = spelled.buffers()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(pieces), 0).to_pylist()])
        first = np.frombuffer(offsets, np.int64)[ends] if len(spelled) else np.zeros(len(ends), np.int64)
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(first), data])
        try:
            return pc.utf8_slice_codeunits(pc.replace_substring(raw.cast(pa.large_string()), SPACE, " "), 1).cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no text
            return pa.array([self.decode(ids or []) for ids in pieces.to_pylist()], pa.string())


_tables: dict[str, Pieces] = {}


def piece_table(model_file: str) -> Pieces:
    """The piece table, loaded once for each Python worker."""
    if model_file not in _tables:
        _tables[model_file] = Pieces(model_file)
    return _tables[model_file]


def best_paths(words: pa.Array, table: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of each word's best path (Viterbi), and where each word's begin and the last one's end.

    All words advance together by one character.  A character that is no piece
    has the number of pieces plus its code point.
    """
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    first = np.cumsum(size) - size
    start = table.follow(np.zeros(len(chars), np.int64), chars)
    alone = table.piece_at[start]
    cost = np.where(alone >= 0, table.scores[alone], table.fallback)
    alone = np.where(alone >= 0, alone, len(table.names) + chars)

    # The best path to the end of each character: its score, its last piece, and where that begins.
    best, piece, since = np.full(len(chars), -np.inf), np.zeros(len(chars), np.int64), np.zeros(len(chars), np.int64)
    order = np.argsort(-size, kind="stable")
    for begin in range(int(size.max(initial=0))):
        order = order[:np.searchsorted(-size[order], -begin)]  # words that have so many characters and more
        at = end = first[order] + begin
        last, before = first[order] + size[order] - 1, best[at - 1] if begin else np.zeros(len(at))
        node, found, score = start[at], alone[at], cost[at]
        while len(end):
            total = np.where(found >= 0, before + score, -np.inf)
            better = np.flatnonzero(total > best[end])
            to = end[better]
            best[to], piece[to], since[to] = total[better], found[better], at[better]
            on = np.flatnonzero((node >= 0) & (end < last))
            at, end, last, before = at[on], end[on] + 1, last[on], before[on]
            node = table.follow(node[on], chars[end])
            found = table.piece_at[node]
            score = table.scores[found]

    used = np.zeros(len(chars), bool)
    begin, end = first, first + size - 1
    while len(end):
        used[end] = True
        on = since[end] > begin
        begin, end = begin[on], since[end[on]] - 1
    return piece[used], np.concatenate([[0], np.cumsum(used)])[np.append(first, len(chars))]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, pieces``: the piece ids of every whole text.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    A space goes before the text, as the models expect.  A word ends where no
    piece has both neighbouring characters, so words can be encoded one by one;
    where that leaves more than LONGEST_WORD characters, as in a long run of one
    letter, they are encoded in parts of that length.  Characters
    that no piece covers become their UTF-8 bytes' pieces.  Null and empty
    texts have no pieces.

    A unigram model's scores are used as they are.  A BPE model has merge ranks
    instead of probabilities; there a piece's rank gives its probability by
    Zipf's law, and the result can differ from a merge-by-merge encoding.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(lambda batches: _encode(_slices(batches, model_file), model_file), "doc_id bigint, pieces array<int>")


def _slices(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    """For each run of documents, their words as numbers, and then what the numbers stand for, a few words a row."""
    table, names = piece_table(model_file), ["doc_id", "words", "spelled"]
    for batch in batches:
        for part in text_slices(batch, "text", _SLICE):
            numbers: dict[str, int] = {}
            words = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in table.words(SPACE + text.replace(" ", SPACE))), np.int32)
                     if text else np.zeros(0, np.int32) for text in (value.as_py() for value in part.column("text"))]
            ends = pa.array(np.cumsum([0, *map(len, words)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(words))), pa.nulls(len(part), pa.list_(pa.string()))], names)
            ends = np.append(np.arange(0, len(numbers), _WORDS_PER_ROW, np.int32), np.int32(len(numbers)))
            n = len(ends) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int32())), pa.ListArray.from_arrays(pa.array(ends), pa.array(list(numbers), pa.string()))], names)


def _encode(slices: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    """The pieces of each slice's documents, from their word numbers and each word's best path."""
    table = piece_table(model_file)
    for texts in slices:
        ids, cuts = best_paths(next(slices).column("spelled").flatten(), table)
        if len(ids) and ids.max() >= len(table.names):
            ids, cuts = _spelled(ids, cuts, table)
        words, doc_ids = texts.column("words"), texts.column("doc_id")
        word, size = words.flatten().to_numpy(), np.diff(cuts)
        docs = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())]).astype(np.int64)
        runs = np.flatnonzero(np.diff(docs[1:] // _WORDS_AT_ONCE)) + 1
        for lo, hi in pairwise([0, *runs.tolist(), len(doc_ids)]):
            own = word[docs[lo]:docs[hi]]
            ends = np.concatenate([[0], np.cumsum(size[own])]).astype(np.int64)
            place = np.arange(ends[-1]) - np.repeat(ends[:-1] - cuts[own], size[own])
            firsts = ends[docs[lo:hi + 1] - docs[lo]].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [doc_ids[lo:hi], pa.ListArray.from_arrays(pa.array(firsts), pa.array(ids[place].astype(np.int32)))], ["doc_id", "pieces"])


def _spelled(ids: np.ndarray, cuts: np.ndarray, table: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that are no pieces by their byte pieces."""
    spelling = {int(i): table.spell(int(i) - len(table.names)) for i in np.unique(ids[ids >= len(table.names)])}
    parts = [spelling.get(i) or (i,) for i in ids.tolist()]
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return np.fromiter(chain.from_iterable(parts), np.int64), ends[cuts]


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text`` to rows of ``doc_id, pieces``; no pieces give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model_file)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("pieces")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            runs = np.flatnonzero(np.diff(ends // _WORDS_AT_ONCE)) + 1
            for lo, hi in pairwise([0, *runs.tolist(), len(batch)]):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns, table.decode_all(part.column("pieces"))], ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id bigint, pieces array<int>, text string")

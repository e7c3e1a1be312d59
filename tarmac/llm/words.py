"""Word and shingle hashes of whole text columns, vectorised over Arrow buffers.

Words are maximal runs of bytes that are not separators; A-Z can count as a-z.
Working on UTF-8 bytes is exact because every separator is an ASCII byte.
A word's hash is a 64-bit polynomial over its bytes followed by a bijective
mix, so equal words have equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_WORDS_AT_ONCE = 250_000


class Hashes(NamedTuple):
    """Hashes of all texts in order; those of text i are values[first[i]:first[i + 1]]."""

    values: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each hash belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: set[int], fold: bool = True) -> np.ndarray:
    """A 64-bit code for each byte, 0 for separators; ``fold`` codes A-Z as a-z."""
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
    codes[list(separators)] = 0
    if fold:
        codes[65:91] = codes[97:123]
    return codes


# Words between white space.
SPACED = byte_codes({0x20, *range(0x09, 0x0E)})
_NOT_SPACE = SPACED != 0
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Words of letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_codes({*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for lo, hi in zip(edges, edges[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes and where each text begins; null counts as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or first[-1] == first[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[first[0]:first[-1]], first - first[0]


def word_starts(in_word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words begin, given which bytes are in words and where texts begin."""
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    edges = first[first < len(in_word)]
    begins[edges] = in_word[edges]  # a text's first byte never continues the text before
    return np.flatnonzero(begins)


def hash_words(texts: pa.Array, codes: np.ndarray) -> Hashes:
    """The hash of every word of every text."""
    data, first = text_bytes(texts)
    starts = word_starts((codes != 0)[data], first)
    values = np.empty(len(starts), np.uint64)
    for lo in range(0, len(starts), _WORDS_AT_ONCE):
        own = starts[lo:lo + _WORDS_AT_ONCE]
        hi = lo + len(own)
        stop = starts[hi] if hi < len(starts) else len(data)
        lengths = np.diff(np.append(own, stop))
        place = np.arange(own[0], stop) - np.repeat(own, lengths)
        powers = np.full(int(lengths.max()), _MULTIPLIER)
        powers[0] = 1
        terms = codes[data[own[0]:stop]] * np.cumprod(powers, dtype=np.uint64)[place]
        values[lo:hi] = np.add.reduceat(terms, own - own[0])
    return Hashes(mix(values), np.searchsorted(starts, first))


def hash_exact_words(texts: pa.Array) -> Hashes:
    """The hash of every word between white space, with letters as they are, from eight bytes at a time."""
    data, first = text_bytes(texts)
    in_word = _NOT_SPACE[data]
    starts = word_starts(in_word, first)
    ends = in_word.copy()
    ends[:-1] &= ~in_word[1:]
    edges = first[first > 0] - 1
    ends[edges] = in_word[edges]
    size = np.flatnonzero(ends) + 1 - starts
    eight = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    values = mix((eight[starts] & _FIRST_BYTES[np.minimum(size, 8)]) + size.astype(np.uint64) * _GOLDEN)
    done, longer = 8, np.flatnonzero(size > 8)
    while len(longer):
        more = eight[starts[longer] + done] & _FIRST_BYTES[np.minimum(size[longer] - done, 8)]
        values[longer] = mix(values[longer] * _MULTIPLIER + more)
        done += 8
        longer = longer[size[longer] > done]
    return Hashes(values, np.searchsorted(starts, first))


def shingle_sets(words: Hashes, width: int) -> Hashes:
    """Each text's distinct runs of ``width`` words, sorted.

    A text with fewer words, but not none, has its whole word sequence as one.
    """
    counts = np.diff(words.first)
    value = words.values
    runs = np.zeros(max(0, len(value) - width + 1), np.uint64)
    for k in range(width if len(runs) else 0):
        runs = runs * _MULTIPLIER + value[k:k + len(runs)]
    runs = mix(runs)
    sets = []
    for i, n in enumerate(counts.tolist()):
        lo = words.first[i]
        if n >= width:
            own = np.sort(runs[lo:lo + n - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif n:
            whole = np.full(1, n, np.uint64)
            for k in range(lo, lo + n):
                whole = whole * _MULTIPLIER + value[k]
            sets.append(mix(whole))
        else:
            sets.append(value[:0])
    first = np.zeros(len(counts) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=first[1:])
    return Hashes(np.concatenate(sets) if sets else value[:0], first)

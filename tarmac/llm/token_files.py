"""Token-id files: flat unsigned integers with 64-bit document offsets.

A corpus is a set of file pairs.  ``<name>.ids`` holds the token ids of its
documents one after another, as little-endian unsigned integers of 2 bytes, or
4 if the vocabulary needs them.  ``<name>.docs`` holds n document ids (int64)
and n + 1 offsets into the ids (uint64).  Both can be memory-mapped.  The
manifest has one row for each pair, with the number of ids in all pairs before
it: the prefix sum of their sizes.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared_files import create_file, map_file
from tarmac.llm.staging import staged
from tarmac.llm.words import text_slices

_REMEMBERED = 800_000
# White space with the word after it.  A byte-level tokenizer never joins a
# character with white space that follows it, so these encode independently.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class Encoder(dict):
    """Token ids of texts as bytes; remembers a bounded number of words already encoded."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        rules = json.loads(self.tokenizer.to_str())
        splits = rules["pre_tokenizer"] or {}
        self.by_chunk = (splits.get("type") == "ByteLevel" and splits.get("use_regex", True)
                         and not splits.get("add_prefix_space") and not rules["normalizer"])

    def __missing__(self, text: str) -> bytes:
        ids = array(self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(text) < 64 and len(self) < _REMEMBERED:
            self[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _CHUNK.findall(text) if self.by_chunk else [text]))


_encoders: dict[str, Encoder] = {}


def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode whole texts in ascending ``doc_id`` order and write them to ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every
    document ends with ``end_id``; a null or empty text is that id alone.  Rows
    that share a doc_id keep an entry each; those without one are left out.  Returns the manifest: ``ids_file,
    docs_file, id_bytes, first_doc, n_docs, n_ids, start``; an empty table has
    an empty manifest.

    Every task attempt writes files of its own name, and only those that the
    manifest names count, so a lost or repeated task leaves no damage.
    """
    spark = docs.sparkSession
    ordered = (docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    written = staged(ordered.mapInArrow(
        lambda batches: _write(batches, folder, tokenizer_file, end_id),
        "ids_file string, docs_file string, id_bytes int, first_doc bigint, n_docs bigint, n_ids bigint"), "token-files")
    pairs = written.orderBy("first_doc").collect()  # one row for each pair of files
    starts = itertools.accumulate((pair.n_ids for pair in pairs), initial=0)
    return spark.createDataFrame([(*pair, start) for pair, start in zip(pairs, starts)],
                                 f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in written.schema)}, start bigint")


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    name = f"{folder}/{uuid.uuid4().hex}"
    doc_ids, sizes, encoder, ids = [], [], None, None
    for batch in batches:
        for part in text_slices(batch, "text"):
            if encoder is None:
                encoder, ids = _encoder(tokenizer_file), create_file(f"{name}.ids")
                end = np.array([end_id], encoder.dtype).tobytes()
            encoded = list(map(encoder.encode, part.column("text").to_pylist()))
            ids.write(b"".join(itertools.chain.from_iterable((own, end) for own in encoded)))
            doc_ids.append(part.column("doc_id").to_numpy())
            sizes.append(np.array([len(own) // encoder.dtype.itemsize + 1 for own in encoded], np.uint64))
    if encoder is None:
        return
    ids.close()
    all_ids, offsets = np.concatenate(doc_ids), np.cumsum(np.concatenate([np.zeros(1, np.uint64), *sizes]), dtype="<u8")
    with create_file(f"{name}.docs") as index:
        index.write(all_ids.astype("<i8").tobytes() + offsets.tobytes())
    yield pa.RecordBatch.from_pylist([{
        "ids_file": f"{name}.ids", "docs_file": f"{name}.docs", "id_bytes": encoder.dtype.itemsize,
        "first_doc": int(all_ids[0]), "n_docs": len(all_ids), "n_ids": int(offsets[-1])}],
        pa.schema([("ids_file", pa.string()), ("docs_file", pa.string()), ("id_bytes", pa.int32()),
                   ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))


def read_token_files(manifest: DataFrame, ids_at_once: int = 1 << 20) -> DataFrame:
    """Documents of the files that ``manifest`` names.

    Returns ``doc_id, start, n_tokens, ids``: start counts the ids of all
    documents before it, ids are little-endian unsigned 32-bit integers.
    """
    files = manifest.repartition(max(1, manifest.count()))  # a task for each pair of files
    return files.mapInArrow(lambda batches: _read(batches, ids_at_once),
                            "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _read(batches: Iterator[pa.RecordBatch], ids_at_once: int) -> Iterator[pa.RecordBatch]:
    for pair in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        n, width = pair["n_docs"], pair["id_bytes"]
        with map_file(pair["docs_file"]) as index, map_file(pair["ids_file"]) as ids:
            doc_ids = np.frombuffer(index.read_at(8 * n, 0), "<i8")
            offsets = np.frombuffer(index.read_at(8 * n + 8, 8 * n), "<u8").astype(np.int64)
            lo = 0
            while lo < n:
                hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + ids_at_once, "right")) - 1)
                own = offsets[lo:hi + 1]
                wide = np.frombuffer(ids.read_at(int(own[-1] - own[0]) * width, int(own[0]) * width), f"<u{width}").astype("<u4")
                cuts = pa.py_buffer(((own - own[0]) * 4).astype(np.int64))
                packed = pa.Array.from_buffers(pa.large_binary(), hi - lo, [None, cuts, pa.py_buffer(wide)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[lo:hi]), pa.array(pair["start"] + own[:-1]), pa.array(np.diff(own)), packed],
                    ["doc_id", "start", "n_tokens", "ids"])
                lo = hi

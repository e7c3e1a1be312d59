"""Find secrets in texts: fixed patterns, and strings that a tokenizer finds unlikely.

A vocabulary learned from text packs usual words and names into few tokens.  A
random string breaks into pieces of one to three characters, so a low number
of characters per token gives it away.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared_files import map_file
from tarmac.llm.words import text_slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Runs that could be keys: no white space and no sentence punctuation.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
# Digests in hexadecimal (MD5 to SHA-512) and UUIDs name content, they don't open doors.
KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                   r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_vocabularies: dict[str, object] = {}


def vocabulary(rank_file: str):
    """The tiktoken encoding of a rank file, loaded once for each Python worker."""
    if rank_file not in _vocabularies:
        import tiktoken

        with map_file(rank_file) as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.read().splitlines())}
        _vocabularies[rank_file] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _vocabularies[rank_file]


def find_secrets(docs: DataFrame, rank_file: str, chars_per_token: float = 2.0) -> DataFrame:
    """Spans of secrets in each document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, spans``: an array of ``kind, begin, end`` in code points, end
    exclusive, ordered by begin and then kind: ``assign`` (a named credential
    with a value of 8 characters or more), ``access`` (an access key id),
    ``hex`` (32 or more lower-case hexadecimal digits) and ``random``.

    A random span is a run of 20 or more letters, digits and +/_=- with both
    letters and digits, at most ``chars_per_token`` characters per token, no
    known digest or UUID, and outside the other spans.  Null and empty texts
    have no spans.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _scan(batches, rank_file, chars_per_token),
                           f"doc_id {kind}, spans array<struct<kind:string,begin:bigint,end:bigint>>")


def _scan(batches: Iterator[pa.RecordBatch], rank_file: str, chars_per_token: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for part in text_slices(batch, "text"):
            spans = [[dict(zip(("kind", "begin", "end"), span)) for span in secret_spans(text, rank_file, chars_per_token)]
                     for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def secret_spans(text: str, rank_file: str, chars_per_token: float) -> list[tuple[str, int, int]]:
    """The spans of one text."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    fixed, passed, reach = sorted((a, b) for _, a, b in spans), 0, 0
    for m in CANDIDATE.finditer(text):
        while passed < len(fixed) and fixed[passed][0] < m.end():
            reach, passed = max(reach, fixed[passed][1]), passed + 1
        if (MIXED.match(m[0]) and not KNOWN.fullmatch(m[0]) and reach <= m.start()
                and len(m[0]) <= chars_per_token * len(vocabulary(rank_file).encode_ordinary(m[0]))):
            spans.append(("random", m.start(), m.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

"""Byte-level BPE encoding and decoding of whole texts.

Every distinct word is folded once through the ranked merges and remembered
for the rest of its executor process; a text is then the concatenation of its
words' ids.  Decoding concatenates the byte strings of the ids and runs
inside Spark's own expressions.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.llm.bpe import merge, word_pattern

# Remembered words per executor process; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line)}


class _WordIds(dict):
    """Word -> its ids as packed 32-bit integers, computed when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.pairs = {(t[:i], t[i:]): rank for t, rank in ranks.items()
                      for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        tokens = [raw] if raw in self.ranks else merge(raw, self.pairs)
        ids = self[word] = array("i", [self.ranks[t] for t in tokens]).tobytes()
        return ids


@lru_cache(maxsize=2)
def _word_ids(content: bytes) -> _WordIds:
    return _WordIds(parse_ranks(content))


def encode_text(text: str | None, content: bytes) -> bytes:
    """The ids of a text as packed 32-bit integers; null counts as empty."""
    known = _word_ids(content)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    text = text or ""
    return b"".join(map(known.__getitem__, word_pattern(text).findall(text)))


def encode(docs: DataFrame, content: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
           ids: str = "ids") -> DataFrame:
    """The columns ``keep`` of every row and the token ids of its whole text.

    ``content`` is the content of a rank file.  No special tokens are added or
    recognised.  Null and empty texts have no ids; repeated rows are encoded
    each; other columns are left out.
    """
    schema = T.StructType([docs.schema[c] for c in keep]
                          + [T.StructField(ids, T.ArrayType(T.IntegerType()), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [encode_text(t, content) for t in batch.column(len(keep)).to_pylist()]
            ends = pa.array([0, *accumulate(len(p) // 4 for p in packed)], pa.int32())
            flat = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(),
                                         [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.ListArray.from_arrays(ends, flat)],
                names=[*keep, ids])

    return docs.select(*keep, text).mapInArrow(run, schema)


def decode(ids: Column, content: bytes) -> Column:
    """The bytes that an array of ids stands for; an unknown id is an error."""
    ranks = parse_ranks(content)
    by_id = dict.fromkeys(range(max(ranks.values()) + 1), "") | {
        rank: token.hex() for token, rank in ranks.items()}
    pieces = F.split(F.lit(" ".join(by_id.values())), " ")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.element_at(pieces, i + 1)), ""))

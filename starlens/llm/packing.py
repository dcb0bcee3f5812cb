"""Pack tokenised documents into sequences of fixed length without padding between them.

All token streams are thought of as one long stream that is cut every
``length`` tokens. Its order is the order in which the documents are read:
each task numbers the tokens of its own documents, a prefix sum over the
tasks' totals gives every task its place, and then each document's pieces
follow from arithmetic. Nothing is sorted or shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from starlens.llm.text import blocks, byte_table, utf8, words
from starlens.operators.ordering import materialize

LENGTH = 4096
END = 2
VOCABULARY = "word_bpe_49k.json"
_MOST_PIECES = 1_000_000
_LONG_PIECE = 256
_PIECES = byte_table(b" \n")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Token ids of whole texts from a tokenizer that treats blanks and line ends as word borders.

    Natural text repeats its words, so the ids of each different piece between
    blanks are computed once and then looked up by the piece's 64-bit hash. The
    store starts anew when it holds many pieces.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._codes = np.zeros(0, np.uint64)  # sorted; the rest is in the same order
        self._start = self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        found = [x.ids for x in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        start = len(self._ids) + np.cumsum(size) - size
        self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(found), np.uint32, size.sum()))
        at = np.searchsorted(self._codes, codes)
        self._codes, self._start, self._size = (np.insert(a, at, b) for a, b in ((self._codes, codes), (self._start, start), (self._size, size)))

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids together, each row closed by ``end``, and the number of ids of each row."""
        found = words(data, offsets, _PIECES)
        for i in np.flatnonzero(found.end - found.start > _LONG_PIECE):  # only these can be made to share a word hash
            found.hash[i] = int.from_bytes(blake2b(data[found.start[i] : found.end[i]].tobytes(), digest_size=8).digest())
        codes, first, piece = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self._codes) > _MOST_PIECES:
            self._forget()
        at = np.searchsorted(self._codes, codes)
        new = np.flatnonzero(np.append(self._codes, np.uint64(0))[at] != codes) if len(self._codes) else np.arange(len(codes))
        if len(new):
            text = data.tobytes()
            self._learn(codes[new], [text[a:b].decode() for a, b in zip(found.start[first[new]], found.end[first[new]])])
        at = np.searchsorted(self._codes, codes)[piece]
        size = self._size[at]
        ids = self._ids[np.repeat(self._start[at] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        tokens = np.bincount(found.row, size, len(offsets) - 1).astype(np.int64)
        return np.insert(ids, np.cumsum(tokens), end), tokens + 1


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return Encoder(definition)


def tokenised(docs: DataFrame, tokenizer: str, end: int = END, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids, little-endian, two or four bytes each, closed by ``end``.

    Columns: ``doc_id``, ``ids``, ``tokens``, and ``task`` and ``before``, the
    task that read the row and the number of tokens it had before it.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, before = _encoder(definition), TaskContext.get().partitionId(), 0
        for batch in blocks(batches, "text"):
            ids, tokens = encoder.encode(*utf8(batch.column("text")), end)
            ends = np.cumsum(tokens)
            places = before + ends - tokens
            before += int(ends[-1])
            packed = [x.astype("<u2" if x.max() < 65536 else "<u4").tobytes() for x in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(packed, pa.binary()), pa.array(tokens), pa.array(np.full(len(tokens), task, np.int32)), pa.array(places)],
                ["doc_id", "ids", "tokens", "task", "before"],
            )

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = docs.select("doc_id").schema.add("ids", "binary").add("tokens", "long").add("task", "integer").add("before", "long")
    return docs.mapInArrow(encode, schema)


def unpacked(ids: bytes, tokens: int) -> np.ndarray:
    """The token ids that :func:`tokenised` stored."""
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * tokens else "<u4")


def pack(
    docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END, doc_id: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, unless
    ``with_ids`` is false, the piece's ``ids``. Every sequence but the last is
    full. Null and empty texts are one end token. Repeated rows, and rows
    without an id, are packed each. An empty table gives no rows.
    """
    tokens = materialize(tokenised(docs, tokenizer, end, doc_id, text))
    totals = tokens.groupBy("task").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that read documents: small enough to sum in one place and to broadcast.
    places = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("task_start"))
    placed = tokens.join(F.broadcast(places), "task").select("doc_id", "ids", "tokens", (F.col("task_start") + F.col("before")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, values = [], [], []
            for row, (ids, n, at) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ids", "tokens", "at")))):
                ids = unpacked(ids, n).astype("<u4")
                first = length - at % length
                for start, stop in zip([0, *range(first, n, length)], [*range(first, n, length), n]):
                    piece = ids[start:stop].tobytes()
                    rows.append(row)
                    pieces.append(piece)
                    values.append((start, stop - start, zlib.crc32(piece), n, (at + start) // length, (at + start) % length))
            columns = [pa.array(x, pa.int64()) for x in (zip(*values) if values else [[]] * 6)]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.append(0, np.cumsum([len(p) // 4 for p in pieces])).astype(np.int32), np.frombuffer(b"".join(pieces), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *columns], schema.names)

    schema = tokens.select("doc_id").schema
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))
    return placed.mapInArrow(cut, schema)

"""Remove every 50-byte string that an earlier document has too.

Strings are compared in suffix order, but only where a match is possible. Each
string is filed under the least hash of its 24-byte grams, so equal strings meet under one
key; neighbouring strings mostly share theirs and travel as one fragment.

1. A first scan finds the keys that occur in more than one document and marks
   them in a bitmap of fixed size. A full bitmap would only let more through.
2. A second scan sends the marked fragments to their keys. Copies of a fragment
   pass by. Of each different fragment the first is sorted into a suffix array
   with those of its key that could share a string, where equal strings are neighbours.
3. The covered bytes are merged for each document.
"""

from __future__ import annotations

import gc
import hashlib
import time
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.suffix_array import suffix_array
from starlens.llm.text import blocks, byte_table, mix, utf8
from starlens.operators.joins import stored_small

LENGTH = 50
_GRAM = 24
_STEP = 5
_SLOTS = 28
_VALUES = byte_table(b"")
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _fragments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one key: the key, the row, the first and last string's start; and all grams' hashes."""
    none = (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)
    if len(data) < length:
        return none
    grams = _VALUES[data]
    for i, factor in enumerate(_FACTORS):
        step = 1 << i
        grams = grams[:-step] * factor + grams[step:]
    grams = mix((grams[:-16] * _FACTOR + grams[8:-8]) * _FACTOR + grams[16:])
    least = grams
    width, wanted = 1, length - _GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    count = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(count)), count)
    at = np.repeat(offsets[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
    if not len(at):
        return none
    key = least[at]
    first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (rows[1:] != rows[:-1])))
    return key[first], rows[first], at[first], at[np.append(first[1:], len(at)) - 1], grams


def _marks(grams: np.ndarray, key: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Where the gram that gives each fragment its key begins."""
    mark = last.copy()
    for step in range(length - _GRAM, -1, -1):
        at = last + step
        mark = np.where(grams[at] == key, at, mark)
    return mark


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64((1 << _SLOTS) - 1)).astype(np.int64)


def _shared_keys(docs: DataFrame, length: int) -> np.ndarray:
    """A bitmap of the keys that occur in several documents (2**28 bits)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            key, row, *_ = _fragments(*utf8(batch.column("text")), length)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(row))], ["key", "doc_id"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    keys = docs.mapInArrow(scan, f"key long, doc_id {id_type}").groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    slot = F.col("key").bitwiseAND(F.lit((1 << _SLOTS) - 1))
    words = keys.where("low < high").select(
        F.shiftright(slot, 6).cast("int").alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int")).alias("bit"),
    )
    marked = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most 2**22 rows
    bitmap = np.zeros(1 << (_SLOTS - 6), np.int64)
    bitmap[marked["word"].to_numpy()] = marked["bits"].to_numpy()
    return bitmap


def _free_finished_shuffles(docs: DataFrame) -> None:
    """Have Spark delete the first scan's shuffle files, which are larger than the input, before the second adds its own.

    Spark deletes them once the driver has collected what refers to them, first in Python and then in the JVM.
    """
    for _ in range(3):
        gc.collect()
        docs.sparkSession.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def _covered(contents: list[tuple[bytes, object]], length: int) -> Iterator[tuple[int, int, int]]:
    """Which strings of each fragment an earlier document has: fragment, first start, last start.

    The suffixes of all fragments are sorted together; strings that are equal
    then follow one another.
    """
    owner: list[int] = []
    room: list[int] = []  # of each position: up to where its fragment goes
    starts = []
    for i, (content, _) in enumerate(contents):
        starts.append(len(owner))
        owner += [i] * (len(content) + 1)
        room += [len(owner) - 1] * (len(content) + 1)
    joined = b"\n".join(c for c, _ in contents)
    hits: list[int] = []

    def close(equal: list[int]) -> None:
        least = min(contents[owner[p]][1] for p in equal)
        hits.extend(p for p in equal if contents[owner[p]][1] > least)

    equal: list[int] = []
    string = b""
    for p in suffix_array([*joined, -1]):
        if p + length <= room[p]:
            if (here := joined[p : p + length]) != string:
                if len(equal) > 1:
                    close(equal)
                equal, string = [], here
            equal.append(p)
    if len(equal) > 1:
        close(equal)
    first = last = None
    for p in sorted(hits):
        if last is not None and p == last + 1 and owner[p] == owner[last]:
            last = p
            continue
        if last is not None:
            yield owner[first], first - starts[owner[first]], last - starts[owner[first]]
        first = last = p
    if last is not None:
        yield owner[first], first - starts[owner[first]], last - starts[owner[first]]


def _possible(held: list[tuple[bytes, object, int, int]], length: int) -> list[tuple[bytes, object, int, int]]:
    """The parts of a key's fragments that could share a string of ``length`` bytes with another fragment.

    The string holds the gram that both are filed under. Wherever in the string
    the gram lies, one of a few patterns around it must occur in both; a pattern
    also tells where the string can begin. Where the gram repeats, all stays.
    """
    other = length - _GRAM
    needed = [(before, max(0, other - before - _STEP + 1)) for before in range(0, other + 1, _STEP)]
    sides = []
    for fragment, _, _, mark in held:
        gram = fragment[mark : mark + _GRAM]
        if fragment.find(gram) != mark or fragment.find(gram, mark + 1) >= 0:
            return held
        size = len(fragment) - mark - _GRAM
        sides.append([(before, fragment[mark - before : mark + _GRAM + after]) for before, after in needed if before <= mark and after <= size])
    seen = Counter(chain.from_iterable(sides))
    parts = []
    for (fragment, doc, begin, mark), own in zip(held, sides):
        if shared := [before for before, pattern in own if seen[before, pattern] > 1]:
            low = max(0, mark - shared[-1] - _STEP + 1)
            part = fragment[low : mark - shared[0] + length]
            if len(part) >= length:
                parts.append((part, doc, begin + low, mark - low))
    return parts


def _values(column: pa.Array) -> list:
    """The column as Python values; by way of numpy where that gives the same ones, which is much faster."""
    if column.null_count == 0 and (pa.types.is_integer(column.type) or pa.types.is_binary(column.type)):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _match(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From fragments sorted by key, content and document: the bytes that earlier documents have."""
    key = content = None
    held: list[tuple[bytes, object, int, int]] = []  # the different fragments of the key, each with its first document
    out: tuple[list, list, list] = ([], [], [])

    def finish() -> None:
        if len(held) > 1:
            parts: list[tuple[bytes, object, int, int]] = []  # as in ``held``, after what surrounds them was cut off
            for part in sorted(_possible(held, length), key=itemgetter(0, 1)):
                if parts and part[0] == parts[-1][0] and part[1] != parts[-1][1]:
                    for column, value in zip(out, (part[1], part[2], part[2] + len(part[0]))):
                        column.append(value)
                else:
                    parts.append(part)
            if len(parts) > 1:
                for i, first, last in _covered([part[:2] for part in parts], length):
                    for column, value in zip(out, (parts[i][1], parts[i][2] + first, parts[i][2] + last + length)):
                        column.append(value)
        held.clear()

    for batch in batches:
        for k, doc, begin, mark, fragment in zip(*(_values(batch.column(c)) for c in ("key", "doc_id", "begin", "mark", "fragment"))):
            if k != key:
                finish()
                key, content = k, None
            if fragment != content:
                content = fragment
                held.append((fragment, doc, begin, mark))
            elif doc != held[-1][1]:
                for column, value in zip(out, (doc, begin, begin + len(fragment))):
                    column.append(value)
            else:
                held.append((fragment, doc, begin, mark))
        yield _spans(out, batch.schema.field("doc_id").type)
        out = ([], [], [])
    finish()
    if out[0]:
        yield _spans(out, batch.schema.field("doc_id").type)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans in order, those that touch or overlap as one."""
    for batch in batches:
        lists = batch.column("spans")
        spans = lists.flatten()
        begin, stop = (spans.field(i).to_numpy() for i in range(2))
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        order = np.lexsort((begin, row))
        row = row[order]
        shift = row * (stop.max(initial=0) + 1)  # sets the documents apart on one line
        begin, reach = begin[order] + shift, np.maximum.accumulate(stop[order] + shift)
        opens = np.ones(len(row), bool)
        opens[1:] = begin[1:] > reach[:-1]
        closes = np.append(opens[1:], True)[: len(row)]
        merged = pa.StructArray.from_arrays([pa.array((begin - shift)[opens]), pa.array((reach - shift)[closes])], fields=list(spans.type))
        offsets = np.append(0, np.cumsum(np.bincount(row[opens], minlength=len(lists)))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), merged, type=lists.type)], ["doc_id", "spans"])


def _spans(out: tuple[list, list, list], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(out[0], id_type), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64())], ["doc_id", "begin", "stop"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that also start in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` and, if asked for, ``kept``, the remaining bytes.
    Strings are judged on the given texts, overlaps count and matches never
    cross documents. Null texts are empty. Rows that repeat an id count as one
    document, rows without an id are never changed, and each row is returned.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    named = docs.where("doc_id is not null")
    bitmap = docs.sparkSession.sparkContext.broadcast(_shared_keys(named, length))
    _free_finished_shuffles(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            key, row, first, last, grams = _fragments(data, offsets, length)
            slot = _slots(key)
            kept = (bitmap.value[slot >> 6] >> (slot & 63)) & 1 == 1
            key, row, first, last = key[kept], row[kept], first[kept], last[kept]
            mark = _marks(grams, key, last, length) - first
            whole = data.tobytes()
            fragments = [whole[a : b + length] for a, b in zip(first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(first - offsets[row]), pa.array(mark), pa.array(fragments, pa.binary())],
                ["key", "doc_id", "begin", "mark", "fragment"],
            )

    fragments = named.mapInArrow(scan, f"key long, doc_id {id_type}, begin long, mark long, fragment binary").repartition("key")
    spans = fragments.sortWithinPartitions("key", "fragment", "doc_id").mapInArrow(lambda b: _match(b, length), f"doc_id {id_type}, begin long, stop long")
    by_doc = stored_small(spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "stop")).alias("spans")).mapInArrow(_merged, f"doc_id {id_type}, spans array<struct<begin:long,stop:long>>"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                body, kept, at, runs = (body or "").encode(), [], 0, 0
                for span in found or ():
                    kept.append(body[at : span["begin"]])
                    at, runs = span["stop"], runs + 1
                kept = b"".join([*kept, body[at:]])
                rows.append((len(body), len(body) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns][: len(schema)], schema.names)

    schema = docs.select("doc_id").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    if with_text:
        schema = schema.add("kept", "binary")
    return docs.join(by_doc, "doc_id", "left").mapInArrow(cut, schema)

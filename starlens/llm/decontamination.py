"""Find benchmark passages in documents by greedy string tiling.

A document and a benchmark item that share a seed of ``min_match`` words are
compared with running Karp-Rabin greedy string tiling: the longest common runs
of words are marked first, marked words are never used again, and the search
length shrinks until only shorter runs are left. The share of the item's words
that is marked does not depend on the order of its parts, so a passage whose
sentences were moved around is caught as well.

The benchmark is the query set. It is sent to the tasks in blocks of bounded
size, and each block sees all documents, so memory does not depend on either
table. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import text as tx

MIN_MATCH = 5
MIN_COVERAGE = 0.8
BLOCK_ITEMS = 20_000
BLOCK_CHARS = 16 << 20
_SLOTS = np.uint64((1 << 22) - 1)


def tiles(pattern: list[int], text: list[int], min_match: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs as (pattern position, text position, length), longest first.

    Words are integers; negative ones match nothing.
    """
    free_p, free_t = [w >= 0 for w in pattern], [w >= 0 for w in text]
    found: list[tuple[int, int, int]] = []
    size = max(min_match, min(len(pattern), len(text)) // 2)
    while True:
        runs = _common_runs(pattern, text, free_p, free_t, size)
        longest = max((n for n, _, _ in runs), default=0)
        if longest > 2 * size:
            size = longest
            continue
        for n, p, t in sorted(runs, key=lambda run: (-run[0], run[1], run[2])):
            if all(free_p[p : p + n]) and all(free_t[t : t + n]):
                free_p[p : p + n] = free_t[t : t + n] = [False] * n
                found.append((p, t, n))
        if size > min_match:
            size = max(min_match, size // 2)
        elif not runs:
            return found


def _common_runs(pattern, text, free_p, free_t, size) -> list[tuple[int, int, int]]:
    """Maximal common runs of at least ``size`` unmarked words, found by rolling hashes."""
    at: dict[int, list[int]] = defaultdict(list)
    for value, t in _rolling(text, free_t, size):
        at[value].append(t)
    runs = []
    for value, p in _rolling(pattern, free_p, size):
        for t in at.get(value, ()):
            if p and t and free_p[p - 1] and free_t[t - 1] and pattern[p - 1] == text[t - 1]:
                continue
            n = 0
            while p + n < len(pattern) and t + n < len(text) and free_p[p + n] and free_t[t + n] and pattern[p + n] == text[t + n]:
                n += 1
            if n >= size:
                runs.append((n, p, t))
    return runs


def _rolling(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """The Karp-Rabin hash and position of every ``size`` unmarked words in a row."""
    base, prime = 1_000_003, (1 << 61) - 1
    drop = pow(base, size, prime)
    value = run = 0
    for i, word in enumerate(words):
        if not free[i]:
            value = run = 0
            continue
        value = (value * base + word) % prime
        run += 1
        if run > size:
            value = (value - words[i - size] * drop) % prime
        if run >= size:
            yield value, i - size + 1


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    Columns: the two ids, ``item_words``, ``covered_words``, ``coverage`` (at
    least ``min_coverage``) and ``tiles``. Null and empty texts, and items of
    fewer than ``min_match`` words, match nothing. Repeated rows give repeated
    pairs; equal items are reported each. An empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    schema = docs.select("doc_id").schema.add(items.schema["item_id"])
    for name, kind in (("item_words", "integer"), ("covered_words", "integer"), ("coverage", "double"), ("tiles", "integer")):
        schema = schema.add(name, kind)
    parts = [
        docs.mapInArrow(_scanner(block, min_match, min_coverage), schema) for block in _item_blocks(items, block_items)
    ]
    return reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def _item_blocks(items: DataFrame, most: int) -> Iterator[pa.Table]:
    """The benchmark in blocks of at most ``most`` items and BLOCK_CHARS characters (or one item)."""
    ids, texts, chars = [], [], 0
    for row in items.toLocalIterator():
        if ids and (len(ids) >= most or chars + len(row.text) > BLOCK_CHARS):
            yield pa.table({"item_id": ids, "text": texts})
            ids, texts, chars = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        chars += len(row.text)
    if ids:
        yield pa.table({"item_id": ids, "text": texts})


def _scanner(items: pa.Table, min_match: int, min_coverage: float):
    """A function over document batches that holds one block of the benchmark."""
    column = items.column("text").combine_chunks()
    known = tx.words(*tx.utf8(column))
    seeds, whole = tx.shingles(known.hash, known.row, min_match)
    at = np.flatnonzero(whole)
    at = at[np.argsort(seeds[at], kind="stable")]
    seeds, owner = seeds[at], known.row[at]
    first = np.searchsorted(known.row, np.arange(len(column) + 1))
    ids = items.column("item_id").to_pylist()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(int(_SLOTS) + 1, bool)
        slots[seeds & _SLOTS] = True
        for batch in tx.blocks(batches, "text"):
            w = tx.words(*tx.utf8(batch.column("text")))
            grams, whole = tx.shingles(w.hash, w.row, min_match)
            hits = np.flatnonzero(slots[grams & _SLOTS] & whole)
            low, high = (np.searchsorted(seeds, grams[hits], side) for side in ("left", "right"))
            shared: dict[tuple[int, int], list[int]] = defaultdict(list)
            for hit, lo, hi in zip(hits[high > low], low[high > low], high[high > low]):
                for item in np.unique(owner[lo:hi]):
                    shared[int(w.row[hit]), int(item)].append(int(hit))
            out: dict[str, list] = {"row": [], "item": [], "item_words": [], "covered_words": [], "coverage": [], "tiles": []}
            for (row, item), positions in shared.items():
                pattern = known.hash[first[item] : first[item + 1]]
                if min(len(pattern), len(positions) * min_match) < min_coverage * len(pattern):
                    continue
                found = tiles((pattern >> np.uint64(4)).tolist(), _around(w.hash, positions, min_match), min_match)
                covered = sum(n for _, _, n in found)
                if covered and covered >= min_coverage * len(pattern):
                    values = row, item, len(pattern), covered, covered / len(pattern), len(found)
                    for name, value in zip(out, values):
                        out[name].append(value)
            rows, items_found = out.pop("row"), out.pop("item")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array([ids[i] for i in items_found], items.schema.field("item_id").type),
                    *(pa.array(v, pa.float64() if k == "coverage" else pa.int32()) for k, v in out.items()),
                ],
                names=["doc_id", "item_id", *out],
            )

    return scan


def _around(hashes: np.ndarray, positions: list[int], min_match: int) -> list[int]:
    """The words of all seeds in order, with -1 wherever words between them are left out."""
    out: list[int] = []
    end = -1
    for p in positions:
        if p > end:
            out.append(-1)
            end = p
        out.extend((hashes[end : p + min_match] >> np.uint64(4)).tolist())
        end = p + min_match
    return out

"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Each document becomes a 64-bit fingerprint of its word shingles. Two distinct
fingerprints that differ in at most two bits agree on at least four of six
fixed parts of the word, so every such pair meets in one of fifteen buckets
that share 42 or more bits. A bucket can hold no more than 2**22 distinct
fingerprints whatever the data, and equal documents were merged before.

Within a bucket the fingerprints are sorted by Gray rank, which puts similar
bit patterns side by side. Runs of neighbours form a tree: a node keeps the bits that all its
fingerprints share and its ancestors don't. A search adds up the differences
on the way down and leaves a whole group as soon as the sum exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.components import components
from starlens.llm.text import blocks
from starlens.operators.ordering import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_FAN_OUT = 8
_QUERIES = 1 << 15
_SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the shingles' XXH64: a bit is set if it is set in over half of them.

    A-Z count as a-z and ASCII white space separates words. Fewer words than a
    shingle form one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words)]
    if len(words) > shingle_words:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SHINGLES):
        bits = np.unpackbits(hashes[at : at + _SHINGLES].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer, for every row."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.mapInArrow(scan, docs.select("doc_id").schema.add("bits", "long"))


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The position of each 64-bit word in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _levels(values: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The trees of all buckets, leaves first: shared bits, which bits are shared, first child.

    The last level has one node for each bucket.
    """
    ones = some = values
    levels = [(ones, np.full(len(values), 2**64 - 1, np.uint64), np.arange(len(values) + 1))]
    while len(ones) > len(sizes):
        starts = np.cumsum(sizes) - sizes
        groups = -(-sizes // _FAN_OUT)
        within = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
        child = np.repeat(starts, groups) + within * _FAN_OUT
        ones, some = np.bitwise_and.reduceat(ones, child), np.bitwise_or.reduceat(some, child)
        levels.append((ones, ~(ones ^ some), np.append(child, sizes.sum())))
        sizes = groups
    return levels


def links(values: np.ndarray, sizes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in one bucket that differ in at most ``max_bits`` bits.

    ``values`` holds the buckets one after another, each sorted by Gray rank.
    """
    levels = _levels(values, sizes)
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    left, right = [], []
    for at in range(0, len(values), _QUERIES):
        query = np.arange(at, min(at + _QUERIES, len(values)))
        node = bucket[query]
        differences = np.zeros(len(query), np.uint8)
        above = np.zeros(len(query), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            bits, shared, first = levels[depth]
            differences = differences + np.bitwise_count((values[query] ^ bits[node]) & shared[node] & ~above)
            near = differences <= max_bits
            query, node, differences = query[near], node[near], differences[near]
            if depth:
                count = first[node + 1] - first[node]
                above = np.repeat(shared[node], count)
                query, differences = np.repeat(query, count), np.repeat(differences, count)
                node = np.repeat(first[node] - np.cumsum(count) + count, count) + np.arange(len(query))
        left.append(query[node > query])
        right.append(node[node > query])
    return np.concatenate(left), np.concatenate(right)


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the pairs connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_fingerprints(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` apart.

    Pairs that follow from others are left out: within a bucket each group is
    linked to one of its members. Nulls are ignored.
    """
    parts = max_bits + 4
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [
        sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in kept) for kept in combinations(range(parts), parts - max_bits)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    buckets = (
        bits.where("bits is not null").select("bits").distinct()
        .select("bits", F.inline(keys))
        .groupBy("part", "key").agg(F.collect_list("bits").alias("bits")).where(F.size("bits") > 1)
        .select("bits")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("bits")
            values, sizes = column.flatten().to_numpy().view(np.uint64), column.value_lengths().to_numpy().astype(np.int64)
            values = values[np.lexsort((gray_rank(values), np.repeat(np.arange(len(sizes)), sizes)))]
            root = _spanning(*links(values, sizes, max_bits), len(values))
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(values[x].view(np.int64)) for x in (moved, root[moved])], ["a", "b"])

    return buckets.mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that links of at most ``max_bits`` bits reach, itself
    included. Null and empty texts share the fingerprint zero. Repeated rows
    are returned each; rows without an id belong to groups but never name
    one. An empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, doc_id, text, shingle_words))
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(similar_fingerprints(first, max_bits))
    classes = first.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    least = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(least, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

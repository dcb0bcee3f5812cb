"""Remove passages that repeat across documents, by MinHash over paragraphs.

Copied passages often start and end in the middle of a line, so paragraphs are
not taken from the layout. A text is cut at words whose neighbourhood hashes lowest
among the words around it: the same passage is cut at the same words in every
document, and a passage of 50 words holds a few whole paragraphs.

The least hashes of a paragraph's word shingles are its keys, as many as it takes
for similar paragraphs to have one in common for certain. All different paragraphs of
a key that can be similar are compared by their exact Jaccard similarity, links form
components, and the first paragraph of each component stays where it is.

A repeated paragraph is only where a copied passage is found. From there the two texts are
followed word by word in both directions, over changed words too, to where the passage ends.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm import text as tx
from starlens.operators.components import components
from starlens.operators.joins import stored_small
from starlens.operators.ordering import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REACH = 5
MIN_WORDS = 20
FEW = 32
CONTEXT_WORDS = 64
INSIDE_WORDS = 20
MOST_CHANGED = 3


def keys_for(size: np.ndarray | int, similarity: float) -> np.ndarray:
    """How many of its first shingles, in any common order, a set shares at least one of with every similar set.

    Similar sets share at least ``similarity`` times ``size`` shingles, so no more than the others can come before those.
    """
    return size - np.maximum(np.ceil(similarity * size - 1e-9), 1).astype(np.int64) + 1


def _cuts(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The words that start a paragraph: local minima, and the first word of each row."""
    n = len(hashes)
    pair, whole = tx.shingles(hashes, row, 2)
    pair = np.append(np.where(whole, pair, np.uint64(2**64 - 1)), np.full(n - len(pair), 2**64 - 1, np.uint64))
    cut = np.ones(n, bool)
    for step in range(1, REACH + 1):
        if step >= n:
            break
        same = row[step:] == row[:-step]
        cut[step:] &= ~same | (pair[step:] < pair[:-step])
        cut[:-step] &= ~same | (pair[:-step] <= pair[step:])
    cut[0] = True
    cut[1:] |= row[1:] != row[:-1]
    return np.flatnonzero(cut)


def _paragraphs(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """A row for each paragraph and key. Copies within a block are marked ``known`` and spread out."""
    for batch in tx.blocks(batches, "text"):
        data, offsets = tx.utf8(batch.column("text"))
        w = tx.words(data, offsets)
        grams, whole = tx.shingles(w.hash, w.row, SHINGLE_WORDS)
        if not whole.any():
            continue
        first = _cuts(w.hash, w.row)
        last = np.append(first[1:], len(w.hash))
        row = w.row[first]
        stop = np.where(np.append(row[1:] == row[:-1], False), np.append(w.start[first[1:]], 0), offsets[row + 1])
        fits = last - first >= SHINGLE_WORDS
        first, last, row, stop = first[fits], last[fits], row[fits], stop[fits]
        if not len(first):
            continue
        size = last - first - SHINGLE_WORDS + 1
        ends = np.cumsum(size)
        own = grams[np.repeat(first - ends + size, size) + np.arange(size.sum())]
        content = np.add.reduceat(tx.mix(own), ends - size)
        of = np.repeat(np.arange(len(first)), size)
        order = np.lexsort((own, of))
        own, of = own[order], of[order]
        new = np.append(True, (own[1:] != own[:-1]) | (of[1:] != of[:-1]))
        own, of = own[new], of[new]
        size = np.bincount(of, minlength=len(first))
        ends = np.cumsum(size)
        short = (own >> np.uint64(32)).astype("<u4")
        sets = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(short)])
        _, once = np.unique(content, return_index=True)
        known = np.ones(len(first), bool)
        known[once] = False
        copied = np.isin(content, content[known])
        rank = np.arange(len(own)) - (ends - size)[of]
        keyed = np.flatnonzero(rank < np.where(known, 1, keys_for(size, similarity))[of])
        at, leads = of[keyed], rank[keyed] == 0
        key = np.where(known[at], tx.mix(content[at] + at.astype(np.uint64)), own[keyed])
        numbers = (key.view(np.int64), (w.start[first] - offsets[row])[at], (stop - offsets[row])[at])
        key, *numbers = (pa.array(c.astype(np.int64)) for c in numbers)
        yield pa.RecordBatch.from_arrays(
            [key, batch.column("doc_id").take(pa.array(row[at])), *numbers, pa.array(copied[at] & leads), pa.array(known[at]), sets.take(pa.array(at))],
            ["key", "doc_id", "start", "stop", "copied", "known", "grams"],
        )


def _links(group: dict[bytes, int], similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of similar contents that connect all of a key's contents that similar pairs connect.

    ``group`` has a content for each set of shingles. Many sets are filed again under
    their shingles that are rarest among them, so a common phrase doesn't make all its surroundings meet.
    """
    sets, contents = [set(np.frombuffer(s, "<u4").tolist()) for s in group], list(group.values())
    meetings: Collection[Collection[int]] = [range(len(sets))]
    if len(sets) > FEW:
        count, filed = Counter(chain.from_iterable(sets)), defaultdict(list)
        for i, own in enumerate(sets):
            for gram in sorted(own, key=lambda g: (count[g], g))[: keys_for(len(own), similarity)]:
                filed[gram].append(i)
        meetings = filed.values()

    def close(i: int, j: int) -> bool:
        a, b = sets[i], sets[j]
        if min(len(a), len(b)) < similarity * max(len(a), len(b)):
            return False
        both = len(a & b)
        return both >= similarity * (len(a) + len(b) - both)

    for meeting in meetings:
        parts: list[list[int]] = []
        for i in meeting:
            joined, apart = [i], []
            for part in parts:
                j = next((j for j in part if close(i, j)), None)
                if j is None:
                    apart.append(part)
                else:
                    yield contents[i], contents[j]
                    joined = part + joined if len(joined) == 1 else joined + part
            parts = [*apart, joined]


def _first(grams: pa.Array) -> np.ndarray:
    """The first shingle of each set."""
    _, offsets, data = grams.cast(pa.large_binary()).buffers()
    return np.frombuffer(data, "<u4")[np.frombuffer(offsets, np.int64)[grams.offset : grams.offset + len(grams)] // 4]


def _collisions(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and content: the paragraphs that collide, and links of different contents.

    Copies meet at their first key already, so at others a paragraph counts only beside a different one.
    """
    names = ["content", "start", "stop"]

    def found(members: pa.RecordBatch, links: list[tuple[int, int]]) -> pa.RecordBatch:
        none, pairs = pa.nulls(len(links), pa.int64()), np.array(links, np.int64).reshape(-1, 2)
        ids = pa.concat_arrays([members.column("doc_id"), pa.nulls(len(links), members.column("doc_id").type)])
        rest = [pa.concat_arrays([members.column(c), none if c != "content" else pa.array(pairs[:, 0])]) for c in names]
        similar = pa.concat_arrays([pa.nulls(members.num_rows, pa.int64()), pa.array(pairs[:, 1])])
        return pa.RecordBatch.from_arrays([ids, *rest, similar], ["doc_id", *names, "similar_to"])

    held = opened = None  # the last row so far, and the latest key with several contents
    group: dict[bytes, int] = {}
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        held = batch.slice(batch.num_rows - 1)
        key, content = (batch.column(c).to_numpy() for c in ("key", "content"))
        known, copied = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("known", "copied"))
        lead = _first(batch.column("grams")) == key.view(np.uint64) >> np.uint64(32)
        same = (key[1:] == key[:-1]) & ~known[1:] & ~known[:-1]
        differs = same & (content[1:] != content[:-1])
        meets = copied | known
        meets[1:] |= differs | same & lead[1:]
        meets[:-1] |= differs | same & lead[:-1]
        links, grams = [], batch.column("grams")
        for i in (np.flatnonzero(differs) + 1).tolist():
            if opened != key[i]:
                links += _links(group, similarity)
                opened, group = key[i], {grams[i - 1].as_py(): int(content[i - 1])}
            now = int(content[i])
            equal = group.setdefault(grams[i].as_py(), now)
            if equal != now:
                links.append((now, equal))
        yield found(batch.filter(pa.array(meets)), links)
    if held is not None:
        yield found(held.slice(1), list(_links(group, similarity)))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each of a text's ``places`` in reading order, or backwards unless ``after``.

    They start ``INSIDE_WORDS`` before the place, with zeros where the text has no words.
    """
    for batch in tx.blocks(batches, "text"):
        w = tx.words(*(cut := tx.utf8(batch.column("text"))))
        short, bounds = (w.hash >> np.uint64(32)).astype("<u4"), np.searchsorted(w.row, np.arange(batch.num_rows + 1))
        rows, ats, afters, near = [], [], [], []
        for row, places in enumerate(batch.column("places").to_pylist()):
            low, high = bounds[row], bounds[row + 1]
            for place in places:
                at = low + np.searchsorted(w.start[low:high], cut[1][row] + place["at"])
                inside, outside = short[low:at][::-1], short[at:high]
                if not place["after"]:
                    inside, outside = outside, inside
                inside = inside[:INSIDE_WORDS][::-1]
                words = np.concatenate([np.zeros(INSIDE_WORDS - len(inside), "<u4"), inside, outside[:CONTEXT_WORDS]])
                rows.append(row)
                ats.append(place["at"])
                afters.append(place["after"])
                near.append(words.tobytes())
        ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, pa.array(ats, pa.int64()), pa.array(afters, pa.bool_()), pa.array(near, pa.binary())], ["kept_doc", "at", "after", "near"])


def common_words(own: list[int], other: list[int]) -> int:
    """How many first words of ``own`` are a copy of the first words of ``other``.

    A few words may be changed, added or missing if ``SHINGLE_WORDS`` times as many equal words follow.
    """
    i = j = 0
    changes = sorted(((a, b) for a in range(MOST_CHANGED + 1) for b in range(MOST_CHANGED + 1) if a or b), key=lambda c: (max(c), abs(c[0] - c[1])))
    while True:
        while i < len(own) and j < len(other) and own[i] == other[j]:
            i, j = i + 1, j + 1
        for a, b in changes:
            size = SHINGLE_WORDS * max(a, b)
            following = own[i + a : i + a + size]
            if len(following) == size and following == other[j + b : j + b + size]:
                i, j = i + a + size, j + b + size
                break
        else:
            return i


def _reach(inside: list[int], outside: list[int], near: list[int]) -> int:
    """How many words of ``outside`` go on as ``near`` does.

    Similar paragraphs can end a few words apart, so the texts are also lined up from ``inside`` the paragraph.
    """
    lined_up = common_words(inside + outside, near[INSIDE_WORDS - len(inside) :]) - len(inside)
    return max(lined_up, common_words(outside, near[INSIDE_WORDS:]))


def _extended(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The passages of each text, from its ``edges``: runs of repeated paragraphs with the words beside their first copy."""
    for batch in tx.blocks(batches, "text"):
        w = tx.words(*(cut := tx.utf8(batch.column("text"))))
        short, bounds = (w.hash >> np.uint64(32)).astype("<u4"), np.searchsorted(w.row, np.arange(batch.num_rows + 1))
        rows, removed, spans = [], [], []
        for row, edges in enumerate(batch.column("edges").to_pylist()):
            low, high, base = int(bounds[row]), int(bounds[row + 1]), int(cut[1][row])
            found = []
            for edge in edges:
                first, last = (low + int(np.searchsorted(w.start[low:high], base + edge[c])) for c in ("start", "stop"))
                near = np.frombuffer(edge["near"] or b"", "<u4").tolist()
                ahead, inner = 2 * CONTEXT_WORDS, min(INSIDE_WORDS, last - first)
                if edge["after"]:
                    last += _reach(short[last - inner : last].tolist(), short[last : min(last + ahead, high)].tolist(), near)
                else:
                    first -= _reach(short[first : first + inner][::-1].tolist(), short[max(first - ahead, low) : first][::-1].tolist(), near)
                found.append((first, last, edge["kept_in"]))
            passages: list[tuple] = []
            for first, last, kept_in in sorted(found):
                if passages and first <= passages[-1][1]:
                    before = passages.pop()
                    first, last, kept_in = before[0], max(last, before[1]), min(kept_in, before[2])
                passages.append((first, last, kept_in))
            passages = [p for p in passages if p[1] - p[0] >= min_words]
            if passages:
                rows.append(row)
                removed.append(sum(last - first for first, last, _ in passages))
                ends = [int(w.start[last]) if last < high else int(cut[1][row + 1]) for _, last, _ in passages]
                spans.append([{"start": int(w.start[first]) - base, "stop": end - base, "kept_in": kept_in} for (first, _, kept_in), end in zip(passages, ends)])
        ids = batch.column("doc_id")
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kept_in", ids.type)]))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows, pa.int64())), pa.array(removed, pa.int64()), pa.array(spans, kind)], ["doc_id", "removed_words", "spans"])


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, min_words: int = MIN_WORDS
) -> DataFrame:
    """The passages of each document that a document with a smaller id has too.

    A passage is a run of repeated paragraphs with the words around it that are
    copied too. It has at least ``min_words`` words, so greetings, headings and other short common lines stay.
    Returns one row for each document with such passages: ``doc_id``,
    ``removed_words`` and ``spans``, the passages in order as ``start`` and
    ``stop`` (bytes of the UTF-8 text) and ``kept_in``, the document that
    keeps the passage (the smallest, if several do). Repeats within one document don't count. Null, empty
    and very short texts have no passages. Rows without an id are left alone;
    rows that repeat an id count as one document. An empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    schema = "start long, stop long"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(lambda b: _paragraphs(b, similarity), f"key long, doc_id {id_type}, {schema}, copied boolean, known boolean, grams binary")
    # Contents are told apart by a hash that is not moved, as it follows from the shingles.
    rows = rows.repartition("key").withColumn("content", F.xxhash64("grams")).sortWithinPartitions("key", "content")
    met = materialize(rows.mapInArrow(lambda b: _collisions(b, similarity), f"doc_id {id_type}, content long, {schema}, similar_to long"))
    roots = components(met.where("similar_to is not null").select("content", "similar_to"))
    members = met.where("similar_to is null").join(roots, F.col("content") == F.col("node"), "left").select(
        "doc_id", "start", "stop", F.coalesce("root", "content").alias("root"))
    kept = members.groupBy("root").agg(F.min(F.struct("doc_id", "start", "stop")).alias("kept"), F.max("doc_id").alias("last")).where("last > kept.doc_id").drop("last")
    removed = members.join(kept, "root").where("doc_id > kept.doc_id").groupBy("doc_id", "start", "stop").agg(F.min("kept").alias("kept"))
    in_text = Window.partitionBy("doc_id").orderBy("start")
    apart = F.coalesce((F.lag("stop").over(in_text) != F.col("start")).cast("int"), F.lit(1))
    runs = removed.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_text)).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("kept.doc_id").alias("kept_in"), F.min_by("kept", "start").alias("first"), F.max_by("kept", "start").alias("last"))
    sides = [F.struct(F.col(f"{side}.doc_id").alias("kept_doc"), F.col(f"{side}.{end}").alias("at"), F.lit(end == "stop").alias("after")) for side, end in (("first", "start"), ("last", "stop"))]
    edges = materialize(runs.select("doc_id", "start", "stop", "kept_in", F.inline(F.array(*sides))))
    beside = ["kept_doc", "at", "after"]
    places = edges.select(*beside).distinct().groupBy(F.col("kept_doc").alias("doc_id")).agg(F.collect_list(F.struct("at", "after")).alias("places"))
    contexts = docs.join(stored_small(places), "doc_id").mapInArrow(_contexts, f"kept_doc {id_type}, at long, after boolean, near binary")
    copying = docs.join(stored_small(edges.select("doc_id").distinct()), "doc_id", "left_semi")  # no other texts are shuffled
    edges = edges.join(contexts.groupBy(*beside).agg(F.min("near").alias("near")), beside)
    edges = edges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "kept_in", "after", "near")).alias("edges"))
    spans = f"array<struct<start: bigint, stop: bigint, kept_in: {id_type}>>"
    found = copying.join(edges, "doc_id").mapInArrow(lambda b: _extended(b, min_words), f"doc_id {id_type}, removed_words long, spans {spans}")
    return found.dropDuplicates(["doc_id"])


def without_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the spans of :func:`repeated_passages` cut from their texts."""
    spans = stored_small(passages.select(F.col("doc_id").alias("_cut_id"), F.col("spans").alias("_spans")))
    body = F.encode(F.col(text), "UTF-8")
    stops = F.concat(F.array(F.lit(0).cast("long")), F.col("_spans.stop"))
    starts = F.concat(F.col("_spans.start"), F.array(F.octet_length(F.col(text)).cast("long")))
    pieces = F.zip_with(stops, starts, lambda a, b: F.decode(F.substring(body, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8"))
    cut = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(F.array_join(pieces, ""))
    return docs.join(spans, F.col(doc_id) == F.col("_cut_id"), "left").withColumn(text, cut).select(*docs.columns)

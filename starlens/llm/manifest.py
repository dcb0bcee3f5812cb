"""A Merkle tree over a dataset, with a proof for every document.

Each document is a leaf. The leaves of a source form a tree, the sources' roots
form another above them, and its root names the whole dataset. A document's
proof holds the digests beside its path to the root, so anyone who has the root
can check the document alone.

The tree is worked through in the order of its nodes' labels, level by level.
Digests travel as messages to the parent's label: Spark's shuffle is the queue
between blocks of :data:`BLOCK` leaves, a small priority queue that within a
block. Blocks' roots are the leaves of the next round, so a round leaves one
node of thousands. A second sweep goes back in reversed order and hands every
node the end of its proof, from the root down to the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starlens.operators.ordering import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_IN = 3
LEVELS = 7
BLOCK = FAN_IN**LEVELS

PROOF = "array<struct<before: string, after: string>>"
_PROOF_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as its UTF-8 length, a colon and the value, or ``-`` for null."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "").cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the dataset's root if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]).cast("binary"), 256))


def _numbered(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``tree_no``, the place of the row's tree in order, and ``pos``, its place in the tree, both from 0.

    Rows are sorted in ranges, each task numbers its own range, and one row a
    task tells where the next range goes on. No task needs a whole tree.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, at, pos, last = TaskContext.get().partitionId(), -1, 0, None
        for batch in batches:
            trees, places = [], []
            for value in batch.column(tree).to_pylist():
                if at < 0 or value != last:
                    at, pos, last = at + 1, 0, value
                trees.append(at)
                places.append(pos)
                pos += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task] * len(trees), pa.int32()), pa.array(trees, pa.int64()), pa.array(places, pa.int64())],
                [*batch.schema.names, "task", "tree_no", "pos"],
            )

    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(ranges.mapInArrow(number, leaves.select("*").schema.add("task", "integer").add("tree_no", "long").add("pos", "long")))
    ends = rows.groupBy("task").agg(
        F.min(F.struct("tree_no", "pos", tree)).alias("first"), F.max(F.struct("tree_no", "pos", tree)).alias("last")
    )
    starts, before, trees, places = [], None, -1, 0  # of the tree that the range before ended with
    for row in sorted(ends.collect(), key=lambda r: r.task):  # one row a task
        goes_on = before is not None and before.last[tree] == row.first[tree]
        first_tree, first_pos = (trees, places) if goes_on else (trees + 1, 0)
        starts.append((row.task, first_tree, first_pos))
        places = row.last.pos + 1 + (first_pos if row.last.tree_no == 0 else 0)
        before, trees = row, first_tree + row.last.tree_no
    starts = rows.sparkSession.createDataFrame(starts, "task int, first_tree long, first_pos long")
    return rows.join(F.broadcast(starts), "task").select(
        *leaves.columns,
        (F.col("tree_no") + F.col("first_tree")).alias("tree_no"),
        (F.col("pos") + F.when(F.col("tree_no") == 0, F.col("first_pos")).otherwise(0)).alias("pos"),
    )


def _levels(digests: list[str], block: int) -> list[list[str]]:
    """The digests of all levels of a block, leaves first, one node on the last.

    Children are taken from a queue in the order of their labels (level, place)
    and their parent's digest goes back to it under the parent's label. The
    last block of a larger tree is as high as the others.
    """
    height = LEVELS if block or len(digests) == BLOCK else 0
    levels, queue = [digests], [(0, at, digest) for at, digest in enumerate(digests)]
    while len(queue) > 1 or queue[0][0] < height:
        level, at, digest = heapq.heappop(queue)
        run = [digest]
        while queue and len(run) < FAN_IN and queue[0][0] == level:
            run.append(heapq.heappop(queue)[2])
        parent = sha256("".join(run).encode()).hexdigest()
        if len(levels) == level + 1:
            levels.append([])
        levels[level + 1].append(parent)
        heapq.heappush(queue, (level + 1, at // FAN_IN, parent))
    return levels


def _proofs(levels: list[list[str]], above: list[dict[str, str]]) -> list[list[dict[str, str]]]:
    """The proofs of a block's leaves, given that of its root, handed down from the last level to the first."""
    proofs = [above]
    for nodes in reversed(levels[:-1]):
        run = [nodes[at - at % FAN_IN : at - at % FAN_IN + FAN_IN] for at in range(len(nodes))]
        proofs = [
            [{"before": "".join(run[at][: at % FAN_IN]), "after": "".join(run[at][at % FAN_IN + 1 :])}, *proofs[at // FAN_IN]] for at in range(len(nodes))
        ]
    return proofs


def _digests(batch: pa.RecordBatch) -> Iterator[list[str]]:
    """The digests of each row's list of nodes."""
    for row in batch.column("nodes"):
        yield row.values.field("digest").to_pylist()


def prove(nodes: DataFrame, roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node with the proof that leads from it to the dataset's root.

    ``nodes`` has ``tree_no``, ``pos``, ``digest`` and any other columns,
    which are kept. ``roots`` gets the trees' roots as ``tree_no``,
    ``digest`` and returns ``tree_no``, ``proof``, ``subroot`` and ``root``.
    """
    others = [c for c in nodes.columns if c not in ("tree_no", "pos", "digest")]
    blocks = materialize(
        nodes.groupBy("tree_no", F.expr(f"pos div {BLOCK}").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("pos", "digest", *others))).alias("nodes"))  # at most BLOCK nodes
    )

    def up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_levels(x, block)[-1][0] for x, block in zip(_digests(batch), batch.column("block").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("tree_no"), batch.column("block"), pa.array(tops, pa.string())], ["tree_no", "pos", "digest"])

    tops = materialize(blocks.mapInArrow(up, "tree_no long, pos long, digest string"))
    if tops.where("pos > 0").isEmpty():
        above = roots(tops.select("tree_no", "digest")).withColumn("pos", F.lit(0).cast("long"))
    else:
        above = prove(tops, roots)
    above = above.select("tree_no", F.col("pos").alias("block"), "proof", "subroot", "root")

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, digests in enumerate(_digests(batch)):
                tree, block, end, subroot, root = (batch.column(c)[row].as_py() for c in ("tree_no", "block", "proof", "subroot", "root"))
                proofs, n = _proofs(_levels(digests, block), end), len(digests)
                parts = batch.column("nodes")[row].values
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * n, pa.int64()), *(parts.field(c) for c in names), pa.array(proofs, _PROOF_ARROW), *(pa.array([x] * n, pa.string()) for x in (subroot, root))],
                    schema.names,
                )

    names = ["pos", "digest", *others]
    schema = nodes.select("tree_no", *names).schema.add("proof", DataType.fromDDL(PROOF)).add("subroot", "string").add("root", "string")
    return blocks.join(above, ["tree_no", "block"]).mapInArrow(down, schema)


def _dataset_root(roots: DataFrame) -> DataFrame:
    return roots.select("tree_no", F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))


def _source_roots(roots: DataFrame) -> DataFrame:
    """The proofs of the sources' roots in the tree above them."""
    nodes = roots.select(F.lit(0).cast("long").alias("tree_no"), F.col("tree_no").alias("pos"), "digest")
    return prove(nodes, _dataset_root).select(F.col("pos").alias("tree_no"), "proof", F.col("digest").alias("subroot"), "root")


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, doc_id: str = "doc_id", source: str = "source", **keep: Column) -> DataFrame:
    """Every document's ``leaf``, its source's ``subroot``, the dataset's ``root`` and its ``proof``.

    A leaf covers ``fields``. Leaves stand in order of ``doc_id`` within their
    source, and sources in order of their names, nulls first; every
    :data:`FAN_IN` neighbours share a parent. ``proof`` lists, level by level,
    the digests before and after the path to the root. ``keep`` adds columns
    computed from the row. Rows that repeat an id are leaves each, in order of
    their digests; null texts and ids have digests like any other value. An
    empty table gives no rows.
    """
    digest = leaf_digest(*map(F.col, fields))
    kept = F.struct(F.col(doc_id).alias("doc_id"), *[column.alias(name) for name, column in keep.items()])
    leaves = materialize(docs.select(F.col(source).alias("source"), F.col(doc_id).alias("doc_id"), digest.alias("digest"), kept.alias("kept")))
    nodes = _numbered(leaves, "source", ["source", "doc_id", "digest"]).select("tree_no", "pos", "digest", "kept")
    proven = prove(nodes, _source_roots)
    return proven.select("kept.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *[f"kept.{name}" for name in keep])


def check_received(docs: DataFrame, received_text: str, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Whether each document's text, as received, belongs to the dataset that its row describes.

    ``received_text`` is the column with the texts to check. Returns ``doc_id``,
    ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all digests in the
    proof), ``folded_root`` (that follows from the received text) and
    ``verified``.
    """
    received = leaf_digest(*[F.col(received_text if name == "text" else name) for name in FIELDS])
    rows = manifest(docs, FIELDS, doc_id, source, received=received)
    return rows.select(
        "doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), folded_root(F.col("received"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

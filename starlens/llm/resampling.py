"""Draw documents that resemble a target corpus, by importance weights of hashed n-grams.

Words and word pairs are counted in a fixed number of hash buckets, in the raw
documents and in the target. A bucket that is more frequent in the target has a
higher gain, a document's weight is its features' mean gain, and random noise
turns the highest scores into a sample without replacement.

Corpora repeat many of their lines, so texts are cut at line ends: the features
of each distinct line are worked out once, count as often as the line occurs,
and later give the line's gain to every document that has it. Only the pairs of
words across a line end are counted document by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from starlens.operators.ordering import materialize

BUCKETS = 10_000
SHARE = 25
SEED = 7
MIN_WORDS = 20

# Letters, digits and characters beyond ASCII form words; A-Z count as a-z, all else separates.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_COUNTS = "bucket int, n long"


def _key(data: bytes) -> bytes:
    return sha256(data).digest()[:16]


def line_features(line: bytes) -> np.ndarray:
    """The bucket of every word and of every pair of neighbours in a line, the words first."""
    parts = line.translate(_WORDS).split()
    single = list(map(crc32, parts))
    double = map(crc32, [b" " + word for word in parts[1:]], single)
    return (np.array([*single, *double], np.uint32) % BUCKETS).astype("<u2")


def _bucket_counts(counts: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used].astype(np.int64))], ["bucket", "n"])


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document as keys of its lines with words and the buckets of the pairs across line ends."""
    for batch in batches:
        rows = []
        for text in batch.column("text").cast(pa.large_binary()).fill_null(b""):
            text, keys, across, last = text.as_py(), [], [], None
            for line in text.split(b"\n"):
                if parts := line.translate(_WORDS).split():
                    keys.append(_key(line))
                    if last is not None:
                        across.append(crc32(b" " + parts[0], crc32(last)) % BUCKETS)
                    last = parts[-1]
            rows.append((_key(text), keys, np.array(across, "<u2").tobytes()))
        text_key, keys, across = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(text_key, pa.binary()), pa.array(keys, pa.list_(pa.binary())), pa.array(across, pa.binary())],
            ["doc_id", "text_key", "lines", "across"],
        )


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = batch.column("line").cast(pa.large_binary()).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(_key, lines), pa.binary()), batch.column("n"), pa.array([line_features(x).tobytes() for x in lines], pa.binary())],
            ["line", "n", "features"],
        )


def _sum_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's features by bucket; each row's count ``n`` times."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for features, n in zip(batch.column("features"), batch.column("n").to_pylist()):
            found = np.frombuffer(features.as_buffer(), "<u2")
            if len(found) > BUCKETS // 8:
                total += n * np.bincount(found, minlength=BUCKETS)
            else:
                np.add.at(total, found, n)
    yield _bucket_counts(total)


class Features:
    """A corpus' distinct lines and outlines of its documents, stored once.

    ``docs`` has ``doc_id`` and ``text``.
    """

    def __init__(self, docs: DataFrame):
        self.outlines = materialize(
            docs.mapInArrow(_outline, docs.select("doc_id").schema.add("text_key", "binary").add("lines", ArrayType(BinaryType())).add("across", "binary"))
        )
        lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("trim(line) <> ''").groupBy("line").agg(F.count("*").alias("n"))
        self.lines = materialize(lines.mapInArrow(_distinct_lines, "line binary, n long, features binary"))

    def counts(self) -> np.ndarray:
        """How many features fall in each bucket."""
        rows = self.lines.select("features", "n").union(self.outlines.select("across", F.lit(1).cast("long")))
        total = np.zeros(BUCKETS)
        for row in rows.mapInArrow(_sum_buckets, _COUNTS).groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
            total[row.bucket] = row.n
        return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed share in the target to that in the raw text."""
    ratio = (target + 1) * (raw.sum() + BUCKETS) / ((raw + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _gain_of(column: str, gains: np.ndarray):
    """A function for mapInArrow that replaces buckets by the sum of their gains and their number."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_buffer(), "<u2") for x in batch.column(column)]
            values = [np.fromiter((f(x) for x in found), np.int64, len(found)) for f in (lambda x: gains[x].sum(), len)]
            names = [n for n in batch.schema.names if n != column]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *map(pa.array, values)], [*names, "gain", "features"])

    return total


def importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row of ``docs``.

    Both tables have ``doc_id`` and ``text``. A weight is the floored mean gain of a
    document's features, zero without features.
    """
    raw = Features(docs)
    gains = bucket_gains(raw.counts(), Features(target).counts())
    line_gains = raw.lines.select("line", "features").mapInArrow(_gain_of("features", gains), "line binary, gain long, features long")
    # A document's head row counts its copies: rows with one id and text share their lines' sums.
    heads = raw.outlines.select("doc_id", "text_key", "across").mapInArrow(
        _gain_of("across", gains), raw.outlines.select("doc_id", "text_key").schema.add("gain", "long").add("features", "long")
    )
    parts = raw.outlines.select("doc_id", "text_key", F.explode("lines").alias("line")).join(line_gains, "line")
    # A line of w words has 2w - 1 features, so the line ends in a text don't change the sum 2w - 1.
    rows = heads.withColumn("copies", F.lit(1)).union(parts.select("doc_id", "text_key", "gain", "features", F.lit(0)))
    sums = rows.groupBy("doc_id", "text_key").agg(*[F.sum(c).alias(c) for c in ("gain", "features", "copies")])
    features = F.expr("features div copies")
    mean = F.coalesce(F.expr("(gain - pmod(gain, nullif(features, 0))) div nullif(features, 0)"), F.lit(0))
    return sums.select(
        "doc_id", F.expr("(features div copies + 1) div 2").alias("n_words"), features.alias("n_features"), mean.cast("long").alias("weight"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def resample(
    docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
    share: int = SHARE, seed: int = SEED, min_words: int = MIN_WORDS,
) -> DataFrame:
    """Draw ``share`` percent of the documents, those like the target with higher probability.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and,
    for drawn rows, ``rank`` from 1 in order of falling score (ties: smaller
    id first). A score is the weight plus Gumbel noise from ``seed`` and the
    id. Documents with fewer than ``min_words`` words, null texts among
    them, are never drawn and don't count for the share; nor do rows without
    an id, which have no score. Rows that repeat an id share its noise and are
    drawn each. An empty table gives no rows; an empty target weighs only
    how frequent features are.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    weights = importance(docs, target.select(F.lit(0).alias("doc_id"), F.col(target_text).alias("text")))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0**32)))
    scored = materialize(weights.withColumn("score", (F.col("weight") + noise).cast("long")))
    able = scored.where((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull())
    most = able.count() * share // 100
    # Scores are thousandths of logarithms, so there are some ten thousand different ones however many documents.
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = able.groupBy("score").agg(F.count("*").alias("n")).select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"))
    tied = Window.partitionBy("score").orderBy("doc_id", "n_features", "weight")
    ranked = able.join(F.broadcast(places), "score").withColumn("rank", F.col("above") + F.row_number().over(tied))
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = scored.where((F.col("n_words") < min_words) | F.col("doc_id").isNull()).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, F.when(F.col("rank") <= most, F.col("rank")).cast("long").alias("rank")).union(rest)

"""Keep documents that read like trusted text: a Kneser-Ney character model.

For every language an interpolated n-gram model with modified Kneser-Ney
discounts is trained on all trusted documents. Its units are the characters of
the text as they stand. The n-grams of all documents are counted in one table,
which joins turn into probabilities, order by order. The table is dealt to
shards by n-gram. Documents send each shard their n-grams, filed by n-gram with the
documents that use it, and get back the sum of the logarithms: a task holds one
shard's probabilities, never a whole model. A language's threshold is a quantile of
its trusted documents' perplexities.

Insults are a few words in otherwise fluent text, which a mean over characters
hardly registers. Words are therefore also compared between text labelled toxic and
trusted text, by the number of different words before them, as Kneser-Ney
smoothing counts: copies of a toxic document add nothing to its ordinary words.
How typical of toxic text a word must be is set by trusted documents that took no part in the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.text import blocks, utf8, words
from starlens.operators.joins import stored_small
from starlens.operators.ordering import materialize
from starlens.session import new_run_dir

ORDER = 4
QUANTILE = 0.99
MARGIN = 1.15
TOXIC_CONTEXTS = 5
TOXIC_RATIO = 20
CLEAN_QUANTILE = 0.995

UNIT = 16  # bits of a character in an n-gram
FILED_BYTES = 1 << 20
SHARDS = 31
SHARD_GRAMS = 200_000


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every ``ORDER`` characters in a row as one number, and each text's number of them.

    Characters are UTF-16 units, so that four fill a long: a letter of any living script is one, an emoji two.
    """
    coded = [(text or b"").decode("utf-8", "replace").encode("utf-16-le") for text in texts.cast(pa.binary()).to_pylist()]
    size = np.array([len(text) // 2 for text in coded], np.int64)
    units = np.frombuffer(b"".join(coded), "<u2").astype(np.uint64)
    code = units
    for i in range(1, ORDER):
        code = code[:-1] << np.uint64(UNIT) | units[i:]
    count = np.maximum(size - ORDER + 1, 0)
    first = np.repeat(np.cumsum(size) - size - np.cumsum(count) + count, count) + np.arange(count.sum())
    return code[first].view(np.int64), count


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different n-grams of each language with their uses in trusted text, zero for those of other text."""
    for batch in blocks(batches, "text", FILED_BYTES):
        code, count = _grams(batch.column("text"))
        langs, trusted = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("lang", "trusted"))
        for lang in set(langs):
            for good in (True, False):
                gram, n = np.unique(code[np.repeat((langs == lang) & (trusted == good), count)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(gram)), pa.array(gram), pa.array(n * good)], ["lang", "gram", "n"])


def log_probabilities(grams: DataFrame) -> DataFrame:
    """``log``, ln p(last character | the ones before), for every row of ``grams`` (``lang``, ``gram``, ``n`` uses in trusted text).

    Lower orders count after how many characters an n-gram occurs. Each order takes
    the discounts for counts of one, two and more from its counts of counts and
    hands what they free to the next lower order; the lowest is uniform over the
    language's characters and one for all unknown ones. Languages without trusted text are left out.
    """
    n, lower = F.col("n"), F.col("lower")
    orders = [grams]
    for order in range(ORDER - 1, 0, -1):
        end = F.col("gram").bitwiseAND(F.lit((1 << UNIT * order) - 1))
        orders.append(orders[-1].groupBy("lang", end.alias("gram")).agg(F.count_if(n > 0).alias("n")))
    found = None
    for order, rows in enumerate(reversed(orders), 1):
        times = [F.greatest(F.count_if(n == i), F.lit(1)) for i in (1, 2, 3, 4)]
        spared = times[0] / (times[0] + 2 * times[1])
        cuts = [F.least(F.greatest(i - (i + 1) * spared * times[i] / times[i - 1], F.lit(0.1)), F.lit(float(i))).alias(f"cut{i}") for i in (1, 2, 3)]
        seen = F.count_if(n > 0)
        cuts = rows.groupBy("lang").agg(*cuts, seen.alias("seen")).where("seen > 0")
        rows = rows.join(F.broadcast(cuts), "lang")
        if found is None:
            rows = rows.withColumn("lower", 1 / (F.col("seen") + 1))
        else:
            rows = rows.withColumn("end", F.col("gram").bitwiseAND(F.lit((1 << UNIT * (order - 1)) - 1))).join(found, ["lang", "end"])
        cut = F.when(n == 0, 0.0).when(n == 1, F.col("cut1")).when(n == 2, F.col("cut2")).otherwise(F.col("cut3"))
        context = Window.partitionBy("lang", F.shiftrightunsigned("gram", UNIT))
        total, freed = F.sum("n").over(context), F.sum(cut).over(context)
        p = F.when(total > 0, (n - cut + freed * lower) / total).otherwise(lower)
        found = rows.select("lang", F.col("gram").alias("end"), p.alias("lower"))
    return found.select("lang", F.col("end").alias("gram"), F.log("lower").cast("float").alias("log"))


def _bytes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compresses better."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _numbers(data: bytes, kind: type, start: int, n: int) -> np.ndarray:
    """``n`` numbers that :func:`_bytes` wrote at ``start``."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, n * size, start).reshape(size, n).T).view(kind).ravel()


def _filed(code: np.ndarray, row: np.ndarray, shards: int) -> Iterator[tuple[int, int, bytes]]:
    """For each shard its number of different n-grams, of their uses, and both compressed: n-grams, uses of each, steps from row to row."""
    gram, place = np.unique(code, return_inverse=True)
    shard = gram % shards
    order = np.argsort(shard, kind="stable")
    rank = np.empty(len(gram), np.int64)
    rank[order] = np.arange(len(gram))
    gram, rows = gram[order], int(row.max(initial=0)) + 1
    place, row = np.divmod(np.sort(rank[place] * rows + row), rows)
    first = np.searchsorted(place, np.arange(len(gram) + 1))
    step = np.diff(row, prepend=0)
    step[first[:-1]] = row[first[:-1]]
    uses = np.diff(first)
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    for a, b in zip(ends[:-1], ends[1:]):
        data = _bytes(gram[a:b]) + _bytes(uses[a:b].astype(np.uint32)) + _bytes(step[first[a] : first[b]].astype(np.uint32))
        yield b - a, first[b] - first[a], pa.compress(data, "zstd", asbytes=True)


def _sums(grams: int, uses: int, data: bytes, known: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """For each row that :func:`_filed` packed, the sum of its n-grams' ``logs``."""
    data = pa.decompress(data, 12 * grams + 4 * uses, "zstd", asbytes=True)
    gram, n, step = _numbers(data, np.int64, 0, grams), _numbers(data, np.uint32, 8 * grams, grams), _numbers(data, np.uint32, 12 * grams, uses)
    row, first = np.cumsum(step, dtype=np.int64), np.cumsum(n, dtype=np.int64) - n
    row -= np.repeat(row[first] - step[first], n)
    return np.bincount(row, np.repeat(logs[np.searchsorted(known, gram)], n)).astype(np.float32)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's probabilities, which come first, meet the n-grams that documents sent it."""
    shard, known, logs = None, None, None
    for batch in batches:
        sums, sent = [], batch.column("block").is_valid()
        for i, key in enumerate(zip(batch.column("lang").to_pylist(), batch.column("shard").to_pylist())):
            if not sent[i].as_py():
                shard, known, logs = key, *(batch.column(name)[i].values.to_numpy() for name in ("gram", "log"))
            elif key == shard and batch.column("uses")[i].as_py():
                sums.append(_sums(*(batch.column(name)[i].as_py() for name in ("grams", "uses", "filed")), known, logs))
            else:
                sums.append(None)
        rest = batch.filter(sent)
        yield pa.RecordBatch.from_arrays([rest.column("block"), rest.column("lang"), rest.column("docs"), pa.array(sums, pa.list_(pa.float32()))], ["block", "lang", "docs", "sums"])


def _add_up(block: pa.Table) -> pa.Table:
    """The perplexity of a block's documents from what all shards returned."""
    docs = pc.list_flatten(block["docs"]).combine_chunks()
    count = docs.field("count").to_numpy()
    total, known = np.zeros(len(docs)), False
    for sums in block["sums"]:
        if sums.is_valid:
            total[: len(sums)] += sums.values.to_numpy()
            known = True
    value = pa.array(np.exp(-total / np.maximum(count, 1)), mask=(count == 0) | (not known))
    return pa.table([docs.field("doc_id"), pa.repeat(block["lang"][0], len(docs)), value, docs.field("toxicity")], ["doc_id", "lang", "perplexity", "toxicity"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different pairs of a word and the one before it, as hashes."""
    for batch in blocks(batches, "text"):
        found = words(*utf8(batch.column("text")))
        before = np.zeros(len(found.hash), np.uint64)
        before[1:] = np.where(found.row[1:] == found.row[:-1], found.hash[:-1], 0)
        pairs = np.unique(np.stack([found.hash, before], 1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["word", "before"])


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes with their number of uses."""
    for batch in blocks(batches, "text"):
        word, n = np.unique(words(*utf8(batch.column("text"))).hash, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def toxic_vocabulary(toxic: DataFrame, trusted: DataFrame) -> DataFrame:
    """Hashes (``word``) of the words typical of ``toxic`` and not of ``trusted`` (both have ``text``), with their ``ratio``.

    The ratio is a word's share of contexts in toxic text over its share of trusted words. Words are left out
    if they follow fewer than ``TOXIC_CONTEXTS`` different words in toxic text or their ratio is ``TOXIC_RATIO`` or less.
    """
    contexts = materialize(toxic.select("text").mapInArrow(_contexts, "word long, before long").groupBy("word").agg(F.count_distinct("before").alias("contexts")))
    uses = materialize(trusted.select("text").mapInArrow(_uses, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    totals = contexts.agg(F.sum("contexts").alias("all_contexts")).crossJoin(uses.agg(F.sum("n").alias("all_uses")))
    share, usual = F.col("contexts") / F.col("all_contexts"), (F.coalesce("n", F.lit(0)) + 1) / F.col("all_uses")
    often = contexts.where(F.col("contexts") >= TOXIC_CONTEXTS)
    return often.join(uses, "word", "left").crossJoin(F.broadcast(totals)).select("word", (share / usual).alias("ratio")).where(F.col("ratio") > TOXIC_RATIO)


def _vocabulary(folder: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in ascending order and their ratios."""
    if folder is None:
        return np.zeros(0, np.int64), np.zeros(0)
    store, path = FileSystem.from_uri(folder)
    table = pq.read_table(path, filesystem=store).sort_by("word")
    return table["word"].to_numpy(), table["ratio"].to_numpy()


def perplexity(docs: DataFrame, trusted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` per character (null for shorter texts and languages without trusted text) and ``toxicity``, the highest ratio of its words.

    ``trusted`` has the different ids of the documents that the models are trained on.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "character-counts")
    marked = docs.join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left").select("lang", "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    marked.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).write.parquet(folder)
    grams = spark.read.schema("lang string, gram long, n long").parquet(folder)
    shards = SHARDS + 2 * (grams.count() // (2 * SHARD_GRAMS))  # odd, so that all characters of an n-gram count
    logs = log_probabilities(grams).groupBy("lang", F.pmod("gram", F.lit(shards)).cast("int").alias("shard"))
    logs = logs.agg(F.sort_array(F.collect_list(F.struct("gram", "log"))).alias("logs")).select("lang", "shard", "logs.gram", "logs.log")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insults, ratios = _vocabulary(vocabulary)
        block = TaskContext.get().partitionId() << 32
        for batch in blocks(batches, "text", FILED_BYTES):
            toxic = np.zeros(batch.num_rows)
            if len(insults):
                at = 0
                for part in blocks(iter([batch]), "text"):
                    found = words(*utf8(part.column("text")))
                    near = np.minimum(np.searchsorted(insults, found.hash.view(np.int64)), len(insults) - 1)
                    hit = insults[near] == found.hash.view(np.int64)
                    np.maximum.at(toxic, at + found.row[hit], ratios[near[hit]])
                    at += part.num_rows
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                own = np.flatnonzero(langs == lang)
                rows = batch.take(pa.array(own))
                code, count = _grams(rows.column("text"))
                grams, uses, filed = zip(*_filed(code, np.repeat(np.arange(len(own)), count), shards))
                about = pa.StructArray.from_arrays([rows.column("doc_id"), pa.array(count), pa.array(toxic[own])], ["doc_id", "count", "toxicity"])
                about = pa.ListArray.from_arrays(pa.array([0] + [len(own)] * shards, pa.int32()), about)  # with the first shard's row
                columns = {"block": pa.repeat(block, shards), "lang": pa.repeat(lang, shards), "shard": pa.array(range(shards), pa.int32()), "docs": about}
                columns |= {"grams": pa.array(grams, pa.int64()), "uses": pa.array(uses, pa.int64()), "filed": pa.array(filed, pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)
                block += 1

    id_type = docs.schema["doc_id"].dataType.simpleString()
    about = f"docs array<struct<doc_id: {id_type}, count: long, toxicity: double>>"
    sent = docs.select("doc_id", "lang", "text").mapInArrow(send, f"block long, lang string, shard int, {about}, grams long, uses long, filed binary")
    met = logs.unionByName(sent, allowMissingColumns=True).repartition("lang", "shard").sortWithinPartitions("lang", "shard", "block")
    met = met.mapInArrow(_meet, f"block long, lang string, {about}, sums array<float>")
    return met.groupBy("block").applyInArrow(_add_up, f"doc_id {id_type}, lang string, perplexity double, toxicity double")


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    toxic: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    quantile: float = QUANTILE,
    margin: float = MARGIN,
) -> DataFrame:
    """Every document's ``perplexity``, its language's ``threshold``, its ``toxicity`` and whether to ``keep`` it.

    ``trusted`` has the ids of documents whose text is good. The threshold is
    ``margin`` times the ``quantile`` of their perplexities. Documents of a
    language without trusted text, and those too short to score (null and
    empty texts too), are kept. A null language is a language of its own.
    Repeated rows are returned each. ``toxic`` has the ids of readable but toxic
    documents. A document's ``toxicity`` says how typical of them its worst word is, 0 if no word is. It is rejected above
    the ``CLEAN_QUANTILE`` of the half of all trusted documents that the words were not compared with.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(lang, F.lit("")).alias("lang"), F.col(text).alias("text"))
    good = stored_small(trusted.select(F.col(trusted.columns[0]).alias("doc_id")).dropna().distinct())
    vocabulary, held_out = None, F.xxhash64("doc_id") < 0
    if toxic is not None:
        bad = stored_small(toxic.select(F.col(toxic.columns[0]).alias("doc_id")).dropna().distinct())
        vocabulary = new_run_dir(docs.sparkSession, "toxic-words")
        compared = good.where(~held_out)
        toxic_vocabulary(docs.join(bad, "doc_id", "left_semi"), docs.join(compared, "doc_id", "left_semi")).write.parquet(vocabulary)
    scores = materialize(perplexity(docs, good, vocabulary))
    limits = scores.join(good, "doc_id", "left_semi").groupBy("lang").agg((F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("threshold"))
    limits = stored_small(limits)  # one row a language, so that no language's documents meet in one task
    clean = scores.join(good.where(held_out), "doc_id", "left_semi").agg(F.coalesce(F.percentile_approx("toxicity", CLEAN_QUANTILE, 10_000), F.lit(0.0)).alias("clean"))
    keep = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)) & (F.col("toxicity") <= F.col("clean"))
    return scores.join(limits, "lang", "left").crossJoin(F.broadcast(clean)).select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), "perplexity", "threshold", "toxicity", keep.alias("keep"))

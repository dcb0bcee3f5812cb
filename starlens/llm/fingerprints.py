"""Document fingerprints by weighted SimHash, and search within a Hamming radius.

Every expression here is built in: texts are split, hashed, weighted and
counted by generated JVM code.

Each term's 64-bit hash votes on the 64 bits of the fingerprint with the
term's weight. Two votes share one long: the lower half counts bit ``k``, the
upper half bit ``k + 32``, so 32 sums carry all 64 counters. A text has fewer than
2**31 characters, which is more than all its weights together, so no half can
overflow.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.ordering import materialize

SLICE_DOCS = 1000
MOST_SLICES = 100_000
_PAIR = 0x0000000100000001
_LOW = 0xFFFFFFFF


def _votes(term: Column) -> list[Column]:
    """The aggregates that :func:`_bits` turns into a fingerprint: 32 double counters and the total weight.

    Longer words say more about a text than short, frequent ones, so a term
    weighs as much as it has characters.
    """
    code, weight = F.xxhash64(term), F.length(term).cast("long")
    pairs = [F.sum(F.shiftrightunsigned(code, k).bitwiseAND(F.lit(_PAIR)) * weight).alias(f"v{k}") for k in range(32)]
    return [*pairs, F.sum(weight).alias("weight")]


def _bits() -> Column:
    """The fingerprint as a long: a bit is set if terms of over half the weight set it."""
    low = [(F.col(f"v{k}").bitwiseAND(F.lit(_LOW)), k) for k in range(32)]
    high = [(F.shiftrightunsigned(f"v{k}", 32), k + 32) for k in range(32)]
    set_bits = [F.when(count * 2 > F.col("weight"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0)) for count, k in low + high]
    return reduce(Column.bitwiseOR, set_bits)


def as_hex(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def with_next(docs: DataFrame) -> DataFrame:
    """Each row of ``doc_id``, ``text`` beside the text of the next lower id; after the lowest comes the highest.

    Ids are cut into slices of equal width that are ordered within themselves.
    One row from the slice below (below the lowest: the highest id) is copied
    to the end of each slice, marked ``extra``, so texts are shuffled once and
    no task holds more than a slice.
    """
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = low or 0, high or 0
    width = (high - low) // min(MOST_SLICES, rows // SLICE_DOCS + 1) + 1
    own = F.coalesce(F.floor((F.col("doc_id") - low) / width).cast("int"), F.lit(-1))
    tops = docs.groupBy(own.alias("slice")).agg(F.max(F.coalesce("doc_id", F.lit(low - 1))).alias("top"))
    order = Window.partitionBy().orderBy("slice")
    # One row for each slice, at most MOST_SLICES + 1, so this is safe to sort in one task and to broadcast.
    copies = tops.select("top", F.coalesce(F.lead("slice").over(order), F.min("slice").over(Window.partitionBy())).alias("copy_to"))
    placed = docs.join(F.broadcast(copies), F.coalesce("doc_id", F.lit(low - 1)) == F.col("top"), "left").select(
        "doc_id", "text",
        F.explode(F.when(F.col("copy_to").isNull(), F.array(F.struct(own.alias("slice"), F.lit(False).alias("extra"))))
                  .otherwise(F.array(F.struct(own.alias("slice"), F.lit(False).alias("extra")), F.struct(F.col("copy_to").alias("slice"), F.lit(True).alias("extra"))))).alias("at"),
    ).select("doc_id", "text", "at.slice", "at.extra")
    in_slice = Window.partitionBy("slice").orderBy("extra", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    return placed.select("*", F.row_number().over(in_slice).alias("place"), F.lead("text").over(in_slice).alias("next_text"))


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by as many first characters of ``other``, or all it has."""
    size = F.length(text)
    half = F.floor(size / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), size - half), F.substring(F.coalesce(other, F.lit("")), F.lit(1), half))


def compare_edited(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", radius: int = 1) -> DataFrame:
    """Fingerprint every text, a half-replaced version of it and the next document's text.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next`` and ``neighbours``,
    the number of other fingerprints in the table at most ``radius`` bits away
    (there are no more than 64 at one bit, however many similar texts). The replacement
    comes from the next document in descending order of id. Null texts are
    empty; texts without words have the fingerprint zero. Rows without an id
    come last in that order; rows that repeat an id are ordered by their text
    and returned each. An empty table gives no rows.
    """
    rows = with_next(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")))
    changed = rows.select("slice", "place", "doc_id", "extra", "text", edited(F.col("text"), F.col("next_text")).alias("changed"))
    terms = changed.select(
        "slice", "place", "doc_id", "extra", F.length("text").alias("n_chars"), F.sha2("changed", 256).alias("sha"),
        F.posexplode(F.array("text", "changed")).alias("version", "text"),
    ).select("slice", "place", "doc_id", "extra", "n_chars", "sha", "version", F.explode(F.split(F.lower("text"), r"\s+")).alias("term"))
    keys = ["slice", "place", "doc_id", "extra", "n_chars", "sha"]
    prints = terms.groupBy(*keys, "version").agg(*_votes(F.col("term"))).select(*keys, "version", _bits().alias("bits"))
    both = materialize(prints.groupBy(*keys).agg(
        F.max(F.when(F.col("version") == 0, F.col("bits"))).alias("bits"), F.max(F.when(F.col("version") == 1, F.col("bits"))).alias("changed_bits")
    ))
    near = within_radius(both, both, radius).groupBy(F.col("query").alias("bits")).agg(F.count("*").alias("neighbours"))
    following = F.lead("bits").over(Window.partitionBy("slice").orderBy("place"))
    return both.withColumn("next_bits", following).where("not extra").join(near, "bits", "left").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.col("sha").alias("edited_sha256"),
        as_hex(F.col("bits")).alias("fingerprint"), as_hex(F.col("changed_bits")).alias("edited_fingerprint"),
        likeness(F.col("bits"), F.col("changed_bits")).alias("near_edited"), likeness(F.col("bits"), F.col("next_bits")).alias("near_next"),
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
    )


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 1, blocks: int = 8) -> DataFrame:
    """Pairs ``query``, ``match``, ``distance`` of different fingerprints at most ``radius`` bits apart.

    Both tables have a column ``bits``. The 64 bits are cut into ``blocks``
    blocks. Fingerprints within the radius agree on all but ``radius`` of them,
    so one table for each choice of the differing blocks, keyed by the rest,
    finds every pair; a pair is taken from the first table that has it. Equal
    fingerprints are compared once and nulls are ignored.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    free = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in out) for out in combinations(range(blocks), radius)]
    keep = [m - (1 << 64) if m >> 63 else m for m in (~f & (1 << 64) - 1 for f in free)]

    def tables(side: DataFrame, name: str) -> DataFrame:
        keyed = F.array(*[F.struct(F.lit(t).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(keep)])
        return side.select("bits").dropna().distinct().select(F.col("bits").alias(name), F.inline(keyed))

    differ = F.col("query").bitwiseXOR(F.col("match"))
    first = reduce(
        lambda rest, t: F.when(differ.bitwiseAND(F.lit(keep[t])) == 0, t).otherwise(rest), reversed(range(len(keep))), F.lit(-1)
    )
    left, right = tables(queries, "query"), tables(index, "match").withColumnsRenamed({"part": "part2", "key": "key2"})
    near = (F.col("part") == F.col("part2")) & (F.col("key") == F.col("key2")) & (differ != 0) & (F.bit_count(differ) <= radius) & (first == F.col("part"))
    return left.join(right, near).select("query", "match", F.bit_count(differ).alias("distance"))

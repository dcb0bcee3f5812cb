"""Which categories customers buy one after another."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.ordering import materialize

WITHIN_DAYS = 90
SUPPORT_PCT = 5

Batches = Iterator[pa.RecordBatch]


def _followers(tried: dict[tuple[int, ...], list[int]], kinds: int, within: int) -> Callable[[Batches], Batches]:
    """Count, task by task, the customers who follow a sequence of ``tried`` and then buy one of its next categories.

    All customers of a batch are followed at once. A purchase may come next if the sequence
    can end on one of the ``within`` days before it, which running sums over the purchases tell.
    """
    sequences = sorted(tried)

    def count(batches: Batches) -> Batches:
        customers = np.zeros((len(sequences), kinds), np.int64)
        for batch in batches:
            bought = batch.column("purchases")
            value = bought.flatten().to_numpy(zero_copy_only=False)
            buyer = np.repeat(np.arange(len(bought)), np.diff(bought.offsets.to_numpy()))
            category, day = value % kinds, buyer * (1 << 33) + value // kinds
            first, last = np.searchsorted(day, day - within), np.searchsorted(day, day)
            ends = np.zeros(len(day) + 1, np.int32)
            path, following = (), []
            for i, sequence in enumerate(sequences):
                shared = next((n for n, (a, b) in enumerate(zip(path, sequence)) if a != b), min(len(path), len(sequence)))
                del following[shared:]
                for kind in sequence[shared:]:
                    np.cumsum((category == kind) & following[-1] if following else category == kind, out=ends[1:])
                    following.append(ends[last] > ends[first])
                path = sequence
                bought_next = np.zeros((len(bought), kinds), bool)
                bought_next[buyer[following[-1]], category[following[-1]]] = True
                customers[i] += bought_next.sum(0)
        rows = [(sequence, kind, customers[i, kind]) for i, sequence in enumerate(sequences) for kind in tried[sequence] if customers[i, kind]]
        yield pa.RecordBatch.from_arrays([pa.array([[*s, kind] for s, kind, _ in rows], pa.list_(pa.int32())), pa.array([n for *_, n in rows], pa.int64())], ["sequence", "customers"])

    return count


def purchase_sequences(sales: DataFrame, products: DataFrame, within: int = WITHIN_DAYS, support_pct: int = SUPPORT_PCT) -> DataFrame:
    """Sequences of categories that at least ``support_pct`` percent of all buyers follow.

    Each purchase comes 1 to ``within`` days after the one before, with anything
    in between. Sequences grow by one category at a time. Purchases are stored once, in one row
    a customer, and every length counts its followers in place, so only counts are moved.
    A sequence is only tried if both the sequence without its last and the one without its
    first category are common.
    """
    spark = sales.sparkSession
    categories = products.where("category IS NOT NULL").groupBy("product_key").agg(F.min("category").alias("category"))
    names = sorted(r.category for r in categories.select("category").distinct().collect())
    kinds = max(len(names), 1)
    codes = F.broadcast(spark.createDataFrame(list(enumerate(names)), "code int, category string"))
    bought = sales.where("customer_key IS NOT NULL AND order_date IS NOT NULL").select("customer_key", "product_key", "order_date")
    purchase = F.unix_date("order_date").cast("long") * kinds + F.col("code")
    # Codes are joined last: the planner overrates the size of tables joined before, and would move all lines even for a short list of products.
    history = bought.join(categories, "product_key").join(codes, "category").groupBy("customer_key").agg(F.array_sort(F.collect_set(purchase)).alias("purchases"))
    history = materialize(history.select("purchases"))
    buyers = history.count()

    def common(followed: DataFrame) -> dict[tuple[int, ...], int]:
        """The sequences that enough buyers follow: a short list, however many buyers there are."""
        counts = followed.groupBy("sequence").agg(F.sum("customers").alias("customers"))
        return {tuple(r.sequence): r.customers for r in counts.where(F.col("customers") * 100 >= support_pct * buyers).collect()}

    kind = F.explode(F.array_distinct(F.transform("purchases", lambda p: F.pmod(p, F.lit(kinds)))))
    level, found = common(history.select(kind.alias("kind")).select(F.array("kind").alias("sequence"), F.lit(1).alias("customers"))), []
    while level:
        tried = defaultdict(list)
        for sequence in level:
            for code in range(kinds):
                if (*sequence[1:], code) in level:
                    tried[sequence].append(code)
        if not tried:
            break
        longer = common(history.mapInArrow(_followers(dict(tried), kinds, within), "sequence array<int>, customers long"))
        found += [([names[c] for c in s], n, 100 * n / buyers, 100 * n / level[s[:-1]]) for s, n in longer.items()]
        level = longer
    return spark.createDataFrame(found, "sequence array<string>, customers long, support_pct double, continued_pct double")

"""Which products to offer each customer next."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.ordering import materialize

HORIZON_DAYS = 90
OFFERS = 10
TASTES = 8
PRIOR_BUYERS = 2000


def _offers(bought: DataFrame, as_of: date, offers: int, tastes: int, prior: int) -> DataFrame:
    """Each customer's best ``offers`` products not bought by ``as_of``, learned from ``bought`` up to then."""
    known = bought.where(F.col("first") <= F.lit(as_of)).select("customer_key", "product_key")
    baskets = materialize(known.groupBy("customer_key").agg(F.collect_list(F.col("product_key").cast("string")).alias("basket")))
    steps = [HashingTF(inputCol="basket", outputCol="counts", numFeatures=1024), Normalizer(inputCol="counts", outputCol="features")]
    model = Pipeline(stages=[*steps, KMeans(k=tastes, seed=7, maxIter=10, solver="row", predictionCol="taste")]).fit(baskets)
    customers = materialize(model.transform(baskets).select("customer_key", "taste"))
    groups = customers.groupBy("taste").agg(F.count(F.lit(1)).alias("members"))
    own = known.join(customers, "customer_key").groupBy("taste", "product_key").agg(F.count(F.lit(1)).alias("own_buyers"))
    # The catalogue once for each taste: a product's share of buyers in the group, drawn towards its share of all buyers.
    everyone = own.groupBy("product_key").agg(F.sum("own_buyers").alias("buyers")).crossJoin(F.broadcast(groups)).crossJoin(F.broadcast(groups.agg(F.sum("members").alias("all"))))
    share = (F.coalesce("own_buyers", F.lit(0)) + prior * F.col("buyers") / F.col("all")) / (F.col("members") + prior)
    order = Window.partitionBy("taste").orderBy(share.desc(), "product_key")
    ranked = materialize(everyone.join(own, ["taste", "product_key"], "left").select("taste", "product_key", F.row_number().over(order).alias("place")))
    # Of the first places in a taste's list, as many as the customer has bought can be taken, so ten more are enough.
    taken = known.join(customers, "customer_key").join(ranked, ["taste", "product_key"]).groupBy("customer_key", "taste").agg(F.collect_list("place").alias("taken"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("taken") + offers), F.col("taken")), 1, offers)
    return taken.select("customer_key", "taste", F.posexplode(free).alias("rank", "place")).join(ranked, ["taste", "place"]).select(
        F.lit(as_of).alias("as_of"), "customer_key", (F.col("rank") + 1).alias("rank"), "product_key"
    )


def product_recommendations(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS, offers: int = OFFERS, tastes: int = TASTES, prior: int = PRIOR_BUYERS
) -> DataFrame:
    """Ten products for each customer that they have not bought yet, now and one horizon ago.

    Customers are grouped by what they bought. Each group ranks all products by
    how many of its members bought them; ``prior`` is the number of average
    customers added to each group, so that small groups follow the crowd. The
    rows of one horizon ago use only what was known then; ``bought_later`` says
    whether the customer bought the product since.
    """
    lines = sales.where("customer_key IS NOT NULL AND product_key IS NOT NULL AND order_date IS NOT NULL")
    bought = materialize(lines.groupBy("customer_key", "product_key").agg(F.min("order_date").alias("first")))
    latest = lines.agg(F.max("order_date")).first()[0]
    results = []
    for back in (0, horizon_days) if latest else ():
        as_of = latest - timedelta(days=back)
        if bought.where(F.col("first") <= F.lit(as_of)).isEmpty():
            continue
        results.append(_offers(bought, as_of, offers, tastes, prior))
    if not results:
        return bought.select(F.col("first").alias("as_of"), "customer_key", F.lit(1).alias("rank"), "product_key", F.lit(None).cast("boolean").alias("bought_later"))
    later = F.when(F.col("as_of") < F.lit(latest), F.col("first").isNotNull())
    rows = results[0] if len(results) == 1 else results[0].union(results[1])
    return rows.join(bought, ["customer_key", "product_key"], "left").select("as_of", "customer_key", "rank", "product_key", later.alias("bought_later"))

"""Judge URLs by host and path rules.

A URL is expanded into its host suffixes and the folders above its path. Their
SHA-256 digests meet those of the rules in an equi-join on the first 32 bits;
the full digest and the rule's whole path are then confirmed, and the longest
rule decides. The rule list may be of any size: nothing is broadcast unless the
planner finds it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder), 256)


def judge(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = ALLOW) -> DataFrame:
    """One row for each page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits
    its host and all subdomains if the URL's path starts with the rule's path.
    The longest rule wins (host and path together, then the longer host; of
    equal rules ``block``). Pages that no rule fits get ``default`` and a null
    ``rule``, also those with a null or malformed URL. Rules with a null are
    ignored. Repeated pages are returned each.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    folder = F.regexp_extract("path", r"(?s)^(.*/)?", 0)
    known = rules.select("host", "path", "verdict").dropna().select(
        _digest(F.col("host"), folder).alias("rule_digest"),
        F.col("path").alias("rule_path"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"), "verdict",
            F.concat("host", "path").alias("rule"),
        ).alias("found"),
    ).withColumn("rule_short", F.substring("rule_digest", 1, 8))

    labels, steps = F.split("host", r"\."), F.split("path", "/")
    # No rule fits a host suffix or folder deeper than the deepest rule, so long URLs cost no more than short ones.
    deepest = rules.select("host", "path", "verdict").dropna().agg(F.max(F.size(labels)).alias("most_labels"), F.max(F.size(steps)).alias("most_steps"))
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - F.col("most_labels") + 1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    folders = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps), F.col("most_steps")) - 1),
        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, F.greatest(i, F.lit(1))), "/"), F.lit("/"))),
    )
    expressions = (
        pages.select("host", "path").distinct()
        .crossJoin(F.broadcast(deepest.where("most_labels IS NOT NULL")))
        .select("host", "path", F.explode(suffixes).alias("suffix"), folders.alias("folders"))
        .select("host", "path", "suffix", F.explode("folders").alias("folder"))
        .select("host", "path", _digest(F.col("suffix"), F.col("folder")).alias("digest"))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    fits = (F.col("short") == F.col("rule_short")) & (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    best = expressions.join(known, fits).groupBy("host", "path").agg(F.max("found").alias("found"))
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )

"""Each operator over a folder of Parquet tables, with the settings used in production.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url,
html). Every function takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import decontamination, fingerprints, licences, packing, passages, quality, quality_rules, resampling, simhash_dedup, suffix_dedup, url_rules, warc
from starlens.session import new_run_dir
from starlens.sources.star import read_table

URL_RULES = [
    ("com", "/", url_rules.ALLOW),
    ("example.com", "/en/", url_rules.BLOCK),
    ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK),
    ("net", "/fr/", url_rules.BLOCK),
]


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that were labelled good and not toxic."""
    return read_table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that were labelled readable but toxic."""
    return read_table(spark, folder, "labels").where("quality = 1 and toxic = 1").select("doc_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and the rule that allows or blocks it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, folder, "pages"), rules)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages that earlier documents have too, and where they stand."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and report what they hold when read back."""
    archives = new_run_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.archived_pages(spark, archives)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents have."""
    return suffix_dedup.without_repeats(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return packing.pack(read_table(spark, folder, "documents"), packing.default_tokenizer(), with_ids=False)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it compares with an edited text and the next document."""
    return fingerprints.compare_edited(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity under its language's model and whether to keep it."""
    return quality.judge_quality(read_table(spark, folder, "documents"), trusted_documents(spark, folder), toxic_documents(spark, folder))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in documents."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts, its distances to its language and whether to keep it."""
    return quality_rules.judge_rules(read_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

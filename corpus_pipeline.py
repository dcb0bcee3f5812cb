"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before kept and the
folder of tables, and returns the documents it keeps with the same columns. The last
returns the packed pieces. A document leaves or loses text only where a stage's operator found a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import decontamination, packing, passages, quality, simhash_dedup
from starlens.llm.queries import toxic_documents, trusted_documents
from starlens.llm.tables import without_ids
from starlens.session import new_run_dir
from starlens.sources.star import read_table


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time: an executor's JVM and workers each hold several batches outside the heap."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted text of their language, and toxic ones."""
    _small_batches(spark)
    judged = quality.judge_quality(docs, trusted_documents(spark, sf_dir), toxic_documents(spark, sf_dir))
    return without_ids(docs, judged.where("not keep").select("doc_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    _small_batches(spark)
    groups = simhash_dedup.near_duplicates(docs)
    return without_ids(docs, groups.where("doc_id <> component_id").select("doc_id"))


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id has too."""
    _small_batches(spark)
    cut = passages.without_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    _small_batches(spark)
    leaks = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return without_ids(docs, leaks.select("doc_id"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    _small_batches(spark)
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", readable),
    ("near_duplicates", one_of_each),
    ("repeated_passages", new_passages),
    ("benchmark_leaks", unseen_by_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

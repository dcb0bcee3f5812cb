"""Read the three star tables from a folder of Parquet files.

Columns are selected and cast to the declared schema, so a scan reads only
the columns an analysis uses (Catalyst prunes the projection into the Parquet
reader) and every analysis sees the same types whatever the files hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.schema import CUSTOMERS, PRODUCTS, SALES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, conformed to ``schema`` when given."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class Star:
    """The fact table and its two dimensions."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fact_sales", SALES)


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_customers", CUSTOMERS)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_products", PRODUCTS)


def read_star(spark: SparkSession, folder: str) -> Star:
    """All three tables of the star stored as Parquet under ``folder``."""
    return Star(read_sales(spark, folder), read_customers(spark, folder), read_products(spark, folder))


def from_catalog(spark: SparkSession, db: str) -> Star:
    """The star as registered in the catalog namespace ``db``."""
    return Star(
        spark.table(f"{db}.fact_sales"),
        spark.table(f"{db}.dim_customers"),
        spark.table(f"{db}.dim_products"),
    )

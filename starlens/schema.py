"""Declared schemas of the warehouse tables.

Every column is nullable and no key is enforced: keys may repeat and facts may
point at keys no dimension row has. Integers are 64-bit so that sums over a
large fact table cannot overflow; quantity is a small integer holding 0..255.
Text columns are declared ``VARCHAR(50)`` in table DDL.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_LIMIT = 50

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("create_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("maintenance", T.StringType()),
        T.StructField("cost", T.LongType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", T.LongType()),
        T.StructField("quantity", T.ShortType()),
        T.StructField("price", T.LongType()),
    ]
)

# Raw export lines as they land: one row per line of a delivered CSV file.
EXPORT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "fact_sales": SALES,
}


def ddl(schema: T.StructType) -> str:
    """Column list for ``CREATE TABLE``, with text columns as ``VARCHAR(50)``."""
    parts = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType):
            sql_type = f"VARCHAR({TEXT_LIMIT})"
        else:
            sql_type = field.dataType.simpleString().upper()
        parts.append(f"{field.name} {sql_type}")
    return ", ".join(parts)

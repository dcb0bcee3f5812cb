"""Customer records that belong to one person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starlens.operators.components import components
from starlens.operators.ordering import materialize

NO_BIRTHDATE = "1900-01-01"


def plain_name(first: str | None, last: str | None) -> str | None:
    """The full name without case, accents and surplus white space; None if a part is missing or blank."""
    if not (first and last and first.strip() and last.strip()):
        return None
    name = f"{first} {last}"
    for change in (str.casefold, str):  # folding case can bring up accents of its own
        name = "".join(c for c in unicodedata.normalize("NFD", change(name)) if not unicodedata.combining(c))
    return " ".join(name.split())


@F.pandas_udf(StringType())
def _plain_names(first: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([plain_name(a, b) for a, b in zip(first, last)], dtype=object)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect names of one birthdate which differ in at most one character.

    ``names`` has one row for each ``birthdate`` and ``name``, with a number
    ``key``. Two names of one length that differ in one place are equal without
    that place, and a name with a character too many equals the other
    without it. So names meet under their shortened forms, each with one partner
    there, and no pairs are compared.
    """
    places = F.sequence(F.lit(0), F.length("name"))
    without = lambda at: F.when(at == 0, F.col("name")).otherwise(F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, F.length("name"))))
    forms = names.select("key", "birthdate", F.inline(F.transform(places, lambda at: F.struct(at.alias("at"), without(at).alias("form")))))
    # Names that meet here differ in a single character, so a group is no larger than an alphabet times a name.
    same_form = Window.partitionBy("birthdate", "form")
    met = forms.select(
        "key", "at", F.max(F.when(F.col("at") == 0, F.col("key"))).over(same_form).alias("whole"), F.min("key").over(Window.partitionBy("birthdate", "form", "at")).alias("first")
    )
    return met.select(F.col("key").alias("a"), F.explode(F.array("whole", "first")).alias("b")).where("a <> b").distinct()


def resolve_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Each customer key's person, named by its smallest key, and the person's number of keys.

    Keys belong together if they share a customer id, or a birthdate and nearly
    the same name: at most one character differs, apart from case, accents
    and white space. Chains of such matches count as one person.
    """
    known = customers.where("customer_key IS NOT NULL")
    by_id = known.where("customer_id IS NOT NULL").select("customer_id", "customer_key").distinct()
    first_of_id = by_id.groupBy("customer_id").agg(F.min("customer_key").alias("b"))
    named = known.where(f"birthdate <> DATE '{NO_BIRTHDATE}'").select("customer_key", "birthdate", _plain_names("first_name", "last_name").alias("name"))
    named = materialize(named.where("name IS NOT NULL").distinct())
    names = materialize(named.groupBy("birthdate", "name").agg(F.min("customer_key").alias("key")))
    links = (
        by_id.join(first_of_id, "customer_id").select(F.col("customer_key").alias("a"), "b")
        .union(named.join(names, ["birthdate", "name"]).select("customer_key", "key"))
        .union(similar_names(names))
    )
    keys = known.select("customer_key").distinct()
    persons = keys.join(components(links), F.col("customer_key") == F.col("node"), "left").select("customer_key", F.coalesce("root", "customer_key").alias("person_key"))
    records = persons.groupBy("person_key").agg(F.count("*").alias("person_records"))
    return persons.join(records, "person_key").select("customer_key", "person_key", "person_records")

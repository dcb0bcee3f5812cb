"""Persons behind customer keys, against comparing every pair of rows."""

import datetime as dt
import os

import pytest

from starlens.plans.persons import plain_name, resolve_duplicate_customers
from starlens.schema import CUSTOMERS
from starlens.sources.star import read_customers

BORN = dt.date(1980, 5, 17)


def near(a, b):
    """Whether two texts differ by at most one inserted, dropped or replaced character."""
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def by_pairs(rows):
    rows = [r for r in rows if r.customer_key is not None]
    plain = [plain_name(r.first_name, r.last_name) if r.birthdate not in (None, dt.date(1900, 1, 1)) else None for r in rows]
    person = {r.customer_key: r.customer_key for r in rows}
    pairs = [
        (a.customer_key, b.customer_key)
        for i, a in enumerate(rows)
        for j, b in enumerate(rows[:i])
        if (a.customer_id is not None and a.customer_id == b.customer_id) or (plain[i] and plain[j] and a.birthdate == b.birthdate and near(plain[i], plain[j]))
    ]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if person[a] != person[b]:
                person[a] = person[b] = min(person[a], person[b])
                changed = True
    sizes = list(person.values())
    return {key: (root, sizes.count(root)) for key, root in person.items()}


def resolved(customers):
    rows = resolve_duplicate_customers(customers).collect()
    assert len({r.customer_key for r in rows}) == len(rows)
    return {r.customer_key: (r.person_key, r.person_records) for r in rows}


def test_plain_names():
    assert plain_name(" JOSÉ ", "Núñez  Sanz") == plain_name("josé", "núñez sanz") == "jose nunez sanz"
    assert plain_name("Ada", "Strauß") == plain_name("ADA", "STRAUSS")
    assert plain_name("Ada", " ") is plain_name(None, "Lee") is plain_name("Ada", "") is None


def test_made_up_spellings(spark):
    people = [
        (9, 1, "Ann", "Lee", BORN), (8, 2, "ANN", "Leé ", BORN), (7, 3, "Anna", "Lee", BORN), (6, 4, "Anna", "Leer", BORN),  # a chain of single changes
        (20, 5, "Bo", "Ray", BORN), (21, 6, "Ob", "Ray", BORN), (22, 7, "Bo", "Ray", dt.date(1981, 1, 1)), (23, None, "Bo", None, BORN), (24, None, "Bo", " ", BORN),
        (30, 8, "Cy", "Fox", dt.date(1900, 1, 1)), (31, 9, "Cy", "Fox", dt.date(1900, 1, 1)), (32, 8, "Other", "Name", None), (33, 10, "Cy", "Fox", None),
        (9, 1, "Ann", "Lee", BORN), (9, 11, "Zoe", "Wu", BORN), (40, 12, "Zoe", "Wo", BORN), (None, 1, "Ann", "Lee", BORN), (41, 13, "Dee", "Aa", BORN), (42, 14, "Dee", "Aaa", BORN),
    ]
    rows = [(key, number, None, first, last, None, None, None, born, None) for key, number, first, last, born in people]
    customers = spark.createDataFrame(rows, CUSTOMERS)
    got = resolved(customers)
    assert got == by_pairs(customers.collect())
    assert got[9] == got[6] == got[40] == (6, 5)
    assert got[20] != got[21] and got[30] == got[32] == (30, 2) and got[41] == got[42]
    assert resolve_duplicate_customers(customers.where("false")).isEmpty()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_same_as_comparing_all_pairs(spark, data_root, scale):
    customers = read_customers(spark, os.path.join(data_root, scale))
    assert resolved(customers) == by_pairs(customers.collect())

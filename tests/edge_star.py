"""A tiny hand-checkable star with NULLs, unmatched keys, ties and leap days.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from starlens.schema import CUSTOMERS, PRODUCTS, SALES

D = dt.date.fromisoformat
AS_OF = D("2025-02-28")

CUSTOMER_ROWS = [
    (1, 101, "C1", "Ann", "Lee", "DE", "Married", "Female", D("1975-12-31"), D("2020-01-15")),
    (2, 102, "C2", "Ann", "Lee", "DE", "Single", "Female", D("1964-02-29"), D("2020-01-20")),
    (3, 103, "C3", "Bo", None, "FR", "Single", "Male", None, D("2021-03-01")),
    (4, 104, "C4", "Cy", "Ray", "US", "Married", "Male", D("1930-06-01"), None),
]

PRODUCT_ROWS = [
    (10, 1, "P10", "Bike", "A", "Bikes", "Road", "Yes", 1000, "R", D("2019-01-01")),
    (11, 2, "P11", "Helmet", "B", "Gear", "Safety", "No", 100, "S", D("2019-07-01")),
    (12, 3, "P12", "Cap", "B", "Gear", "Wear", "No", None, "S", D("2020-01-01")),
    (13, 4, "P13", "Sticker", "B", "Gear", "Wear", "No", 0, "S", None),
]

SALES_ROWS = [
    ("O1", 10, 1, D("2020-01-31"), D("2020-02-03"), D("2020-02-10"), 4000, 2, 2000),
    ("O1", 11, 1, D("2020-01-31"), D("2020-02-03"), D("2020-02-10"), 151, 1, 151),
    ("O2", 10, 1, D("2021-01-01"), D("2021-01-05"), D("2021-01-11"), 900, 1, 900),
    ("O3", 11, 2, D("2020-02-01"), D("2020-02-03"), D("2020-02-11"), 3000, 20, 150),
    ("O4", 11, 2, D("2022-02-01"), None, D("2022-02-11"), 2000, 20, 100),
    ("O5", 12, 3, D("2020-02-15"), D("2020-02-14"), D("2020-02-25"), 1000, 200, 5),
    ("O6", 12, 3, None, D("2020-03-05"), D("2020-03-12"), 7, 1, 7),
    ("O7", 99, 98, D("2022-02-10"), D("2022-02-12"), D("2022-02-20"), 50, 1, 50),
    ("O8", 97, 96, D("2022-02-11"), D("2022-02-13"), D("2022-02-21"), None, None, None),
]


def edge_star(spark):
    return (
        spark.createDataFrame(SALES_ROWS, SALES),
        spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
        spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
    )

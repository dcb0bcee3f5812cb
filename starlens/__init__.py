"""starlens: star-schema sales analytics on Spark DataFrames.

The package loads a retail sales star (one order-line fact table and the
customer and product dimensions), validates raw CSV exports into it, and runs
business analyses over it: profiling, revenue breakdowns, rankings, trends,
running totals, comparisons with averages, segmentation, shares and Pareto,
and two BI report views. Every analysis is a function from DataFrames to a
DataFrame built from Spark's own operators, so Catalyst plans it and the same
code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"

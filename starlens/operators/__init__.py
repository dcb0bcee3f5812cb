"""General DataFrame operators the analyses are composed of.

They take column names, so they work on any star schema: joining facts to a
dimension while keeping both keys, adding shares of a total, and ordering
operators (running sums, row numbers, tiles) over a whole relation that stay
distributed instead of funnelling every row through one task.
"""

from starlens.operators.joins import join_dimension, pre_aggregate, with_customers, with_products
from starlens.operators.totals import add_share_of_total, with_grand_total
from starlens.operators.ordering import global_position, global_running_sum, tiles

__all__ = [
    "join_dimension",
    "pre_aggregate",
    "with_customers",
    "with_products",
    "add_share_of_total",
    "with_grand_total",
    "global_position",
    "global_running_sum",
    "tiles",
]

"""Reusable relational building blocks over DataFrames."""

from tallyhouse.operators.dedup import first_per_group, keep_latest, keep_one, sort_order
from tallyhouse.operators.joins import join_dimension, keep_with_parent, orphans
from tallyhouse.operators.ordering import ordered, top_rows

__all__ = [
    "first_per_group",
    "join_dimension",
    "keep_latest",
    "keep_one",
    "keep_with_parent",
    "ordered",
    "sort_order",
    "orphans",
    "top_rows",
]

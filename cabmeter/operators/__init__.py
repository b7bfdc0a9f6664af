"""Relational building blocks the analyses are composed from."""

from cabmeter.operators.relational import (
    attach_scalar,
    count_by,
    lookup_join,
    share_of_total,
    top_k,
    union_tagged,
)
from cabmeter.operators.ordering import row_index, sample_exact

__all__ = [
    "attach_scalar",
    "count_by",
    "lookup_join",
    "row_index",
    "sample_exact",
    "share_of_total",
    "top_k",
    "union_tagged",
]

"""Reusable DataFrame -> DataFrame building blocks."""

from larder.operators.counting import count_by, rank_top, rank_top_per_group
from larder.operators.concat import group_concat_sorted
from larder.operators.latest import latest_per_key
from larder.operators.union import tagged_union
from larder.operators.sparse import (
    gram_matrix,
    hot_keys,
    sparse_multiply,
    sparse_partial_products,
    symmetric_gram,
)

__all__ = [
    "count_by",
    "gram_matrix",
    "group_concat_sorted",
    "hot_keys",
    "latest_per_key",
    "rank_top",
    "rank_top_per_group",
    "sparse_multiply",
    "sparse_partial_products",
    "symmetric_gram",
    "tagged_union",
]

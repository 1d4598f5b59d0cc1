"""Column expressions: the uint32 codec and exact summary aggregates."""
from intstats.functions.summary import (
    TOTAL_TYPE,
    exact_total,
    exact_total_uint32,
    merge_aggs,
    summary_aggs,
    with_identity,
    zero_total,
)

__all__ = [
    "TOTAL_TYPE",
    "exact_total",
    "exact_total_uint32",
    "merge_aggs",
    "summary_aggs",
    "with_identity",
    "zero_total",
]

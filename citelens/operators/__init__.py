"""Building blocks that work on any table."""

from citelens.operators.breakdowns import value_counts
from citelens.operators.duplicates import (
    duplicate_copies,
    duplicate_summary,
    expand_rows,
    repeated_keys,
)
from citelens.operators.order_stats import approx_median, exact_median
from citelens.operators.profile import column_profile
from citelens.operators.ranking import top_rows

__all__ = [
    "approx_median",
    "column_profile",
    "duplicate_copies",
    "duplicate_summary",
    "exact_median",
    "expand_rows",
    "repeated_keys",
    "top_rows",
    "value_counts",
]

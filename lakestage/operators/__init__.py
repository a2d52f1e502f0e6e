"""Table-level operators built from Spark joins, aggregates and windows."""

from lakestage.operators.keys import with_json_key, with_staging_key
from lakestage.operators.reconcile import (
    column_diff_by_key,
    missing_rows,
    row_counts_by_side,
    two_way_counts,
)
from lakestage.operators.sizing import broadcast_if_small

__all__ = [
    "broadcast_if_small",
    "column_diff_by_key",
    "missing_rows",
    "row_counts_by_side",
    "two_way_counts",
    "with_json_key",
    "with_staging_key",
]

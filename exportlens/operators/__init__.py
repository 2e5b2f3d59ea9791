"""DataFrame to DataFrame steps: row filters, joins and aggregates."""

from exportlens.operators.aggregates import (any_non_null, chart_series, stack_buckets,
                                             sum_by_bucket, sum_by_key)
from exportlens.operators.joins import (detect_key, join_detected_key, join_inner,
                                        salted_inner_join)
from exportlens.operators.relational import (blank_to_null, exclude_status, not_status,
                                             project_rename, require_rows)

__all__ = [
    "any_non_null", "blank_to_null", "chart_series", "detect_key", "exclude_status",
    "join_detected_key", "join_inner", "not_status", "project_rename", "require_rows",
    "salted_inner_join", "stack_buckets", "sum_by_bucket", "sum_by_key",
]

"""The report's age buckets as Column expressions.

Buckets are left-closed ranges of whole years. Ages below 0, of 200 or more, or
unknown get no bucket. ``pyspark.ml.feature.Bucketizer`` is not used: it puts
the upper edge into the last bin and raises beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report's age buckets in chart order: (label, lowest age, first age above).
AGE_BUCKETS: tuple[tuple[str, int, int], ...] = (
    ("<18", 0, 18),
    ("18-29", 18, 30),
    ("30-44", 30, 45),
    ("45-59", 45, 60),
    ("60+", 60, 200),
)


def _chain(years: Column, buckets, value_of) -> Column:
    expr = None
    for position, (label, low, high) in enumerate(buckets, start=1):
        cond = (years >= F.lit(low)) & (years < F.lit(high))
        value = value_of(position, label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def bucket_label(years: Column, buckets=AGE_BUCKETS) -> Column:
    """The bucket label for whole years, NULL when no bucket holds them."""
    return _chain(years, buckets, lambda _pos, label: F.lit(label))


def bucket_position(years: Column, buckets=AGE_BUCKETS) -> Column:
    """The bucket's place (1-based, int) in chart order, NULL when none."""
    return _chain(years, buckets, lambda pos, _label: F.lit(pos).cast("int"))


def bucket_labels(buckets=AGE_BUCKETS) -> list[str]:
    return [label for label, _low, _high in buckets]

"""Aggregations of the report: keyed sums, bucket sums and the chart series.

All sums run over exact decimals (see ``functions.values``) and are cast to
double only in the final projection. Grouped sums use Spark's partial
aggregation, so a hot key is combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exportlens.functions.buckets import AGE_BUCKETS, bucket_label, bucket_position
from exportlens.functions.values import int_or_null, number_or_default

NULL_LABEL = "nan"


def any_non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: for each name, whether the column exists and holds any value.

    A column the frame lacks gives ``false`` without touching the data.
    """
    present = set(df.columns)
    return df.agg(*[
        ((F.count(F.col(f"`{c}`")) > 0) if c in present else F.lit(False)).alias(c)
        for c in cols])


def sum_by_key(df: DataFrame, key: str, value: str, count_alias: str = "orders",
               total_alias: str = "total") -> DataFrame:
    """Row count and lenient numeric sum per exact key text; NULL is a group."""
    return (df.groupBy(F.col(f"`{key}`").alias(key))
            .agg(F.count(F.lit(1)).alias(count_alias),
                 F.sum(number_or_default(F.col(f"`{value}`"))).cast("double").alias(total_alias)))


def stack_buckets(wide: DataFrame, keep: Sequence[str], prefix: str = "_b",
                  buckets=AGE_BUCKETS, value_alias: str = "total") -> DataFrame:
    """Turn one column per bucket (``_b1`` ... ``_b5``) into one row per bucket.

    Every bucket gets a row, so an empty bucket shows as 0 rather than vanishing.
    """
    parts = ", ".join(f"'{label}', {pos}, {prefix}{pos}"
                      for pos, (label, _lo, _hi) in enumerate(buckets, start=1))
    stacked = wide.selectExpr(*[f"`{k}`" for k in keep],
                              f"stack({len(buckets)}, {parts}) as (age_bucket, position, _v)")
    return stacked.select(*[F.col(f"`{k}`") for k in keep], "age_bucket",
                          F.col("position").cast("int").alias("position"),
                          F.coalesce(F.col("_v"), F.lit(0)).cast("double").alias(value_alias))


def bucket_columns(position: Column, value: Column, buckets=AGE_BUCKETS,
                   prefix: str = "_b") -> list[Column]:
    """Conditional sums, one per bucket, to feed :func:`stack_buckets`."""
    return [F.sum(F.when(position == F.lit(pos), value)).alias(f"{prefix}{pos}")
            for pos in range(1, len(buckets) + 1)]


def sum_by_bucket(df: DataFrame, years: str, value: str, buckets=AGE_BUCKETS) -> DataFrame:
    """Lenient sum per age bucket; unbucketed rows drop out, empty buckets are 0.

    ``years`` holds age text. One aggregate with a conditional sum per bucket,
    then a stack: no join against a label table.
    """
    pos = bucket_position(int_or_null(F.col(f"`{years}`")), buckets)
    wide = df.agg(*bucket_columns(pos, number_or_default(F.col(f"`{value}`")), buckets))
    return stack_buckets(wide, [], buckets=buckets)


def chart_series(totals: DataFrame, key: str, total: str, dimension: str,
                 null_label: str = NULL_LABEL, order: str | None = None) -> DataFrame:
    """The table behind a bar chart: dimension, position, label, total.

    Positions follow ``order`` (default: the key in code-point order, NULL
    last). The input is an aggregate, one row per bar, so the single ordered
    window here sees only the bars.
    """
    order_col = F.col(f"`{order or key}`").asc_nulls_last()
    w = Window.orderBy(order_col)
    return totals.select(
        F.lit(dimension).alias("dimension"),
        F.row_number().over(w).cast("int").alias("position"),
        F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(null_label)).alias("label"),
        F.col(f"`{total}`").cast("double").alias("total"))


def age_dims(age: Column, buckets=AGE_BUCKETS) -> tuple[Column, Column]:
    """(label, position) of the age bucket of an age text column."""
    years = int_or_null(age)
    return bucket_label(years, buckets), bucket_position(years, buckets)

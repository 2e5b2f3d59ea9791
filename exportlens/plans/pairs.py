"""Kept (customer, order) pairs, aggregated without materialising the join.

The report joins customer rows to order rows on equal Id text and keeps pairs
whose order is not cancelled. Repeated rows multiply: a key with m customer
rows and n kept order rows makes m * n pairs. Materialising those pairs puts
every order of a hot customer (a shared guest account holds a tenth of all
orders) into one join task, and copies of a customer row multiply the work.

Instead both sides are first reduced to one row per Id and grouping value:
orders to (Id, order dims) -> n, sum of values; customers to (Id, customer
dims) -> m. Partial aggregation combines hot keys before the shuffle. The join
then matches two small tables, and pairs = m * n, total = m * sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exportlens.functions.values import number_or_default
from exportlens.operators.joins import require_key
from exportlens.operators.relational import not_status

ORDER_STATUS = "Order_Status"
ORDER_TOTAL = "Order_Total"


def column_or_null(df: DataFrame, name: str) -> Column:
    """The named column, or a NULL text column when the frame lacks it."""
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")


def report_sides(customers: DataFrame, orders: DataFrame, customer_key: str | None = None,
                 order_key: str | None = None) -> tuple[DataFrame, DataFrame, str, str]:
    """Detect each side's key (first name containing ``'Id'``) unless given."""
    ck = customer_key or require_key(customers, "Id", "customers table")
    ok = order_key or require_key(orders, "Id", "orders table")
    return customers, orders, ck, ok


def pair_totals(customers: DataFrame, orders: DataFrame,
                customer_dims: Mapping[str, Column], order_dims: Mapping[str, Column],
                customer_key: str | None = None, order_key: str | None = None,
                keep: Column | None = None, with_total: bool = True,
                on: Sequence[str] = ()) -> DataFrame:
    """Pairs and summed order value per combination of the given dimensions.

    ``customer_dims`` / ``order_dims`` map output names to expressions over
    the customer / order rows. ``keep`` filters order rows (default: status not
    exactly ``'CANCELLED'``, NULL kept). ``on`` names columns both sides carry
    (a folder, an export date) that must also match; they lead the output.
    Returns those and the dimension columns plus ``pairs`` (bigint) and, with
    ``with_total``, ``total`` (exact decimal).
    """
    customers, orders, ck, ok = report_sides(customers, orders, customer_key, order_key)
    if keep is None:
        keep = not_status(column_or_null(orders, ORDER_STATUS))

    o_aggs = [F.count(F.lit(1)).alias("_n")]
    if with_total:
        o_aggs.append(F.sum(number_or_default(column_or_null(orders, ORDER_TOTAL))).alias("_v"))
    shared = list(on)
    o = (orders.where(keep & F.col(f"`{ok}`").isNotNull())
         .groupBy(*[F.col(f"`{k}`") for k in shared],
                  F.col(f"`{ok}`").cast("string").alias("_oid"),
                  *[e.alias(n) for n, e in order_dims.items()])
         .agg(*o_aggs))
    c = (customers.where(F.col(f"`{ck}`").isNotNull())
         .groupBy(*[F.col(f"`{k}`").alias(f"_c_{k}") for k in shared],
                  F.col(f"`{ck}`").cast("string").alias("_cid"),
                  *[e.alias(n) for n, e in customer_dims.items()])
         .agg(F.count(F.lit(1)).alias("_m")))
    cond = c["_cid"] == o["_oid"]
    for k in shared:
        cond = cond & (c[f"_c_{k}"] == o[f"`{k}`"])
    j = c.join(o, cond, "inner")
    dims = shared + list(customer_dims) + list(order_dims)
    aggs = [F.sum(F.col("_m") * F.col("_n")).alias("pairs")]
    if with_total:
        aggs.append(F.sum(F.col("_m") * F.col("_v")).alias("total"))
    return j.groupBy(*[F.col(f"`{d}`") for d in dims]).agg(*aggs)


# DuckDB counterparts of the Column expressions, used by the cross-check SQL that
# tests compare each query against. They restate the rules in plain SQL.
_NUMERAL_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def value_sql(x: str) -> str:
    return (f"COALESCE(CASE WHEN regexp_full_match(trim({x}, ' '), '{_NUMERAL_RE}') "
            f"THEN TRY_CAST(trim({x}, ' ') AS DECIMAL(38,6)) END, 0)")


def years_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}, ' '), '{_NUMERAL_RE}') "
            f"THEN TRY_CAST(trunc(TRY_CAST(trim({x}, ' ') AS DECIMAL(38,6))) AS BIGINT) END)")


def bucket_sql(y: str) -> str:
    return (f"(CASE WHEN {y} >= 0 AND {y} < 18 THEN '<18' WHEN {y} >= 18 AND {y} < 30 THEN '18-29' "
            f"WHEN {y} >= 30 AND {y} < 45 THEN '30-44' WHEN {y} >= 45 AND {y} < 60 THEN '45-59' "
            f"WHEN {y} >= 60 AND {y} < 200 THEN '60+' END)")


def position_sql(y: str) -> str:
    return (f"(CASE WHEN {y} >= 0 AND {y} < 18 THEN 1 WHEN {y} >= 18 AND {y} < 30 THEN 2 "
            f"WHEN {y} >= 30 AND {y} < 45 THEN 3 WHEN {y} >= 45 AND {y} < 60 THEN 4 "
            f"WHEN {y} >= 60 AND {y} < 200 THEN 5 END)")


def date_sql(d: str) -> str:
    return (f"(CASE WHEN regexp_full_match({d}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}') THEN "
            f"CAST(try_strptime('20' || substr({d}, 7, 2) || '-' || "
            f"substr({d}, 4, 2) || '-' || substr({d}, 1, 2), '%Y-%m-%d') AS DATE) END)")


def month_sql(d: str) -> str:
    return f"CAST(date_trunc('month', {date_sql(d)}) AS DATE)"


BUCKETS_SQL = "(VALUES ('<18', 1), ('18-29', 2), ('30-44', 3), ('45-59', 4), ('60+', 5)) AS b(age_bucket, position)"

# Every kept pair at row level, with the parsed fields the reports group by.
KEPT_PAIRS_CTE = f"""kept_pairs AS (
  SELECT c.Id AS customer_id, c.gender, c.age, o.Order_Datetime,
         {value_sql('o.Order_Total')} AS v,
         {bucket_sql(years_sql('c.age'))} AS age_bucket,
         {position_sql(years_sql('c.age'))} AS position,
         {month_sql('o.Order_Datetime')} AS order_month
  FROM customer_export c JOIN order_export o ON c.Id = o.Id
  WHERE o.Order_Status IS DISTINCT FROM 'CANCELLED')"""

"""How likely every customer is to order again in a coming month, learned from the months before it.

What tells customers apart is how many orders a month on record they have had, in steps of the square root of two. The chance
is the share of customers at the same rate who did order in earlier months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exportlens.plans.customers import kept_orders
from exportlens.sinks.tables import publish, written_once

#: Latest months to learn from; each gives one example for every customer known by then.
LEARNED_MONTHS = 3
#: The share of all customers counts as much as so many customers of each rate.
PRIOR_CUSTOMERS = 20


def months_with_orders(orders: DataFrame) -> DataFrame:
    """Per customer with a dated order: Id and ``months``, an array of each month with orders (months since year 0) and their number."""
    month = 12 * F.year("order_date") + F.month("order_date") - 1
    monthly = kept_orders(orders).where(F.col("order_date").isNotNull()).groupBy("Id", month.alias("month")).agg(F.count(F.lit(1)).alias("orders"))
    return monthly.groupBy("Id").agg(F.collect_list(F.struct("month", "orders")).alias("months"))


def first_and_last_month(customers: DataFrame) -> tuple[int | None, int | None]:
    """The first and the last month with any order; None without orders."""
    month = F.col("months.month")
    return tuple(customers.agg(F.min(F.array_min(month)), F.max(F.array_max(month))).first())


def _known_before(customers: DataFrame, month: Column, first: int) -> DataFrame:
    """One row per customer and month with orders before it: earlier_orders, their rate, and whether it has orders itself."""
    rows = customers.select("Id", "months", month.alias("month"))
    earlier = F.filter("months", lambda m: m["month"] < F.col("month"))
    rows = rows.select("Id", "month", F.exists("months", lambda m: m["month"] == F.col("month")).alias("ordered"), earlier.alias("earlier"))
    number = F.aggregate("earlier", F.lit(0).cast("bigint"), lambda total, m: total + m["orders"])
    rows = rows.where(F.size("earlier") > 0).withColumn("earlier_orders", number)
    return rows.select(
        "Id", "earlier_orders", "ordered",
        F.round(2 * F.log2(F.col("earlier_orders") / (F.col("month") - first))).cast("int").alias("rate"))


def reorder_chances(customers: DataFrame, month: int, first: int) -> DataFrame:
    """Id, earlier_orders, ordered and probability for every customer with orders before the month.

    customers: as from :func:`months_with_orders`; first: the first month on record. Only orders before the month have a part in the
    probabilities. Where the record is too short to learn from, these are 0.5.
    """
    learned = F.explode(F.sequence(F.lit(max(first + 1, month - LEARNED_MONTHS)), F.lit(month - 1))) if month > first + 1 else F.lit(first)
    shares = _known_before(customers, learned, first).groupBy("rate").agg(F.count(F.lit(1)).alias("n"), F.count_if("ordered").alias("k"))
    seen = shares.agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.min("rate").alias("low"), F.max("rate").alias("high")).first()
    everyone = F.lit(seen["k"] / seen["n"] if seen["n"] else 0.5)
    share = (F.col("k") + PRIOR_CUSTOMERS * everyone) / (F.col("n") + PRIOR_CUSTOMERS)
    known = _known_before(customers, F.lit(month), first)
    if seen["n"]:  # rates beyond those seen count as the nearest one
        known = known.withColumn("rate", F.greatest(F.lit(seen["low"]), F.least(F.lit(seen["high"]), F.col("rate"))))
    return known.join(shares.select("rate", share.alias("share")), "rate", "left").select(
        "Id", "earlier_orders", "ordered", F.coalesce("share", everyone).alias("probability"))


def predict_reorders(orders: DataFrame, table: str, root: str) -> DataFrame:
    """Chances for the latest month on record, to compare with who ordered; those for the month after it go to ``table``.

    The latter (Id, month, probability) are learned from all orders. An empty table of orders gives no rows.
    """
    customers = written_once(months_with_orders(orders))
    first, last = first_and_last_month(customers)
    if last is None:
        first = last = 0
    start = F.make_date(F.lit((last + 1) // 12), F.lit((last + 1) % 12 + 1), F.lit(1))
    publish(reorder_chances(customers, last + 1, first).select("Id", start.alias("month"), "probability"), table, root)
    return reorder_chances(customers, last, first)

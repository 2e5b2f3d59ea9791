"""Who the customers are and how they behave: persons behind several Ids, scores, cohorts.

All jobs read the loaded all-text tables. Orders are first reduced to one row per customer (or customer and month), so
the shared guest account with a tenth of all orders is a single small row in every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlens.functions.values import folded, number_or_default, order_date
from exportlens.operators.graph import group_by_shared_value
from exportlens.operators.relational import exclude_status
from exportlens.plans.pairs import date_sql, value_sql
from exportlens.plans.report import weighted_cumulative


def identity_groups(customers: DataFrame) -> DataFrame:
    """Per customer Id: the person behind it (the smallest Id of the group) and how many Ids the person has.

    Ids belong together when they share an e-mail address, outer spaces and case aside, or are linked through others
    that do. Ids are exact text. NULL and empty addresses link nothing.
    """
    known = customers.where(F.col("Id").isNotNull()).select("Id", F.nullif(folded("Email_Adress"), F.lit("")).alias("address"))
    persons = (known.select("Id").distinct().join(group_by_shared_value(known, "Id", "address"), "Id", "left")
               .select("Id", F.coalesce("root", "Id").alias("person_id")))
    shared = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    return persons.join(shared, "person_id").select("Id", "person_id", "ids")


def kept_orders(orders: DataFrame) -> DataFrame:
    """Orders with an Id that are not cancelled: Id, order_date (NULL when unreadable) and value."""
    return (exclude_status(orders).where(F.col("Id").isNotNull())
            .select("Id", order_date("Order_Datetime").alias("order_date"), number_or_default("Order_Total").alias("value")))


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Per ordering customer: how recent, how many and how valuable their orders are, each scored 1 to 5.

    A score is 1 plus the fifths of the customers that are strictly worse, so equals score equally. Customers
    without a readable date have no recency and don't count for that of others.

    The three measures are ranked together over a histogram of their distinct values, spread over tasks by size.
    """
    per_customer = kept_orders(orders).groupBy("Id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("value").alias("total"), F.max("order_date").alias("last_order"))
    measures = {"recency": F.unix_date("last_order"), "frequency": F.col("orders"), "value": F.col("total")}
    listed = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("decimal(38,6)").alias("amount"))
                       for name, value in measures.items()])
    scored = per_customer.select("*", F.inline(listed)).where(F.col("amount").isNotNull())
    ranks = weighted_cumulative(scored.groupBy("measure", "amount").agg(F.count(F.lit(1)).alias("customers")),
                                "measure", "amount", "customers")
    score = (1 + F.floor(5 * (F.col("_cum") - F.col("customers")) / F.col("_n"))).cast("int")
    latest = F.unix_date(F.lit("1970-01-01").cast("date")) + F.col("_latest")
    ranks = (ranks.select("measure", "amount", score.alias("score"))
             .withColumn("_latest", F.when(F.col("measure") == "recency", F.max("amount").over(Window.partitionBy("measure"))).cast("int")))
    per_measure = scored.join(ranks, ["measure", "amount"])
    of = lambda name: F.max(F.when(F.col("measure") == name, F.col("score"))).alias(f"{name}_score")
    return (per_measure.groupBy("Id", "orders", "total", "last_order")
            .agg((F.max(latest) - F.unix_date("last_order")).cast("int").alias("recency_days"), *[of(name) for name in measures])
            .withColumn("total", F.col("total").cast("double"))
            .select("Id", "orders", "total", "last_order", "recency_days", "recency_score", "frequency_score", "value_score"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and later month: how many of these customers ordered, their share, and for how much.

    Every cohort has a row for each month up to the latest one of any order; months without orders count 0. Orders
    without a readable date are left out.
    """
    monthly = (kept_orders(orders).where(F.col("order_date").isNotNull())
               .groupBy("Id", F.trunc("order_date", "month").alias("month")).agg(F.sum("value").alias("total")))
    first = F.min("month").over(Window.partitionBy("Id"))  # a customer has a row a month, not an order
    active = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("total").alias("total")))
    cohorts = active.where(F.col("month") == F.col("cohort_month")).select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    latest = active.agg(F.max("month").alias("latest"))
    grid = cohorts.join(F.broadcast(latest), F.col("cohort_month") <= F.col("latest")).select(
        "cohort_month", "cohort_customers",
        F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    customers = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", since.alias("months_since"), "cohort_customers", customers.alias("active_customers"),
        (customers / F.col("cohort_customers")).alias("retention"), F.coalesce("total", F.lit(0)).cast("double").alias("total"))


# Cross-check SQL (DuckDB), straight from the rules.

IDENTITY_GROUPS_SQL = """WITH RECURSIVE address AS (
  SELECT DISTINCT Id, nullif(lower(trim(Email_Adress, ' ')), '') AS a FROM customer_export WHERE Id IS NOT NULL),
link AS (SELECT DISTINCT x.Id AS i, y.Id AS j FROM address x JOIN address y ON x.a = y.a),
reached(i, j) AS (SELECT DISTINCT Id, Id FROM address UNION SELECT r.i, l.j FROM reached r JOIN link l ON l.i = r.j)
SELECT i AS Id, min(j) AS person_id, count(*) AS ids FROM reached GROUP BY i"""

_KEPT_ORDERS = f"""kept AS (
  SELECT Id, {date_sql('Order_Datetime')} AS d, {value_sql('Order_Total')} AS v
  FROM order_export WHERE Id IS NOT NULL AND Order_Status IS DISTINCT FROM 'CANCELLED')"""

RFM_SCORES_SQL = f"""WITH {_KEPT_ORDERS},
per AS (SELECT Id, count(*) AS orders, sum(v) AS total, max(d) AS last_order FROM kept GROUP BY Id)
SELECT Id, orders, CAST(total AS DOUBLE) AS total, last_order,
       CAST((SELECT max(last_order) FROM per) - last_order AS INTEGER) AS recency_days,
       CASE WHEN last_order IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (PARTITION BY last_order IS NULL ORDER BY last_order) - 1)
            // count(*) OVER (PARTITION BY last_order IS NULL) AS INTEGER) END AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM per"""

COHORT_RETENTION_SQL = f"""WITH {_KEPT_ORDERS},
dated AS (SELECT Id, CAST(date_trunc('month', d) AS DATE) AS m, v FROM kept WHERE d IS NOT NULL),
cohort AS (SELECT Id, min(m) AS c FROM dated GROUP BY Id),
months AS (SELECT CAST(unnest(r) AS DATE) AS m FROM (
  SELECT range(min(m), max(m) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS r FROM dated))
SELECT c.c AS cohort_month, CAST(datediff('month', c.c, months.m) AS INTEGER) AS months_since, c.n AS cohort_customers,
       count(DISTINCT a.Id) AS active_customers, count(DISTINCT a.Id) / c.n AS retention, CAST(coalesce(sum(a.v), 0) AS DOUBLE) AS total
FROM (SELECT c, count(*) AS n FROM cohort GROUP BY c) c JOIN months ON months.m >= c.c
LEFT JOIN (SELECT cohort.c, dated.* FROM dated JOIN cohort USING (Id)) a ON a.c = c.c AND a.m = months.m
GROUP BY c.c, c.n, months.m"""

"""What customers buy together, and what they could be offered next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlens.functions.values import number_or_default, order_month
from exportlens.operators.joins import salted_inner_join
from exportlens.operators.relational import exclude_status
from exportlens.plans.pairs import month_sql, value_sql
from exportlens.sinks.tables import written_once

#: Customers with more items than this have their pairs of items formed by several tasks.
LARGE_BASKET = 1_000
#: Items in more baskets than this have these scored by several tasks.
COMMON_ITEM = 1_000_000
#: So many pairs of items bought together (some 50 MB in an executor's memory) are sent to all tasks at most.
MOST_SENT_PAIRS = 500_000
#: Rows of (customer's item, item bought along with it) that one task adds up.
ROWS_PER_TASK = 500_000


def split_items(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct item that an order names: the given columns and ``item``, without outer spaces or empty parts."""
    items = F.array_distinct(F.transform(F.split("Items", ";"), lambda item: F.trim(item)))
    return orders.select(*columns, F.explode(items).alias("item")).where("item != ''")


def recommendations(orders: DataFrame, most: int = 5) -> DataFrame:
    """Per customer, up to ``most`` items they have not bought, by how often others bought them with theirs.

    An item's score adds up, over all items the customer bought, the number of customers who bought both. Customers are
    exact Id texts; cancelled orders and repeated purchases don't count. Ties go by item text.

    Customers with the same items get the same offers, so these are worked out once for every distinct set of items.
    Sets count as equal when their sizes and the sums of two hashes are.
    """
    bought = written_once(split_items(exclude_status(orders).where(F.col("Id").isNotNull()), "Id").distinct())
    hashes = [F.sum(F.xxhash64("item", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
    sets = bought.groupBy("Id").agg(F.struct(F.count(F.lit(1)), *hashes).alias("items"))
    baskets = sets.groupBy("items").agg(F.min("Id").alias("basket"), F.count(F.lit(1)).alias("customers"))
    customers = written_once(sets.join(baskets, "items").select("Id", "basket", "customers"))
    contents = written_once(customers.where("Id = basket").join(bought, "Id").select("basket", "customers", "item"))
    together = written_once(
        salted_inner_join(contents, contents.select(F.col("basket").alias("same"), F.col("item").alias("other")), "basket", "same", LARGE_BASKET, distinct=True)
        .groupBy("item", "other").agg(F.sum("customers").alias("together")))
    # An offer is found by way of every item bought along with one of the basket's, so few rows become very many.
    partners = together.groupBy(F.col("other").alias("item")).agg(F.count(F.lit(1)).alias("n"))
    rows = contents.join(partners, "item").agg(F.sum("n")).first()[0] or 0
    owned = contents.select("basket", F.col("item").alias("owned")).repartition(1 + rows // ROWS_PER_TASK, "basket")
    if together.count() <= MOST_SENT_PAIRS:  # every basket is then scored where it lies
        ways = owned.join(F.broadcast(together), F.col("owned") == F.col("other"))
    else:
        ways = salted_inner_join(owned, together, "owned", "other", COMMON_ITEM, distinct=True)
    scores = (ways.groupBy("basket", "item").agg(F.sum("together").alias("score"), F.bool_or(F.col("item") == F.col("owned")).alias("bought"))
              .where("not bought"))
    best = Window.partitionBy("basket").orderBy(F.desc("score"), "item")
    offers = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return customers.select("Id", "basket").join(offers, "basket").select("Id", F.col("rank").cast("int").alias("rank"), "item", "score")


def best_sellers(orders: DataFrame) -> DataFrame:
    """Per month and item: the orders that name it, their value, its rank by orders, and its rank in the month before.

    Cancelled orders and those without a readable date are left out. An order counts in full for each item it names.
    Ties share a rank; ``previous_rank`` is NULL when no order named the item in the month before.
    """
    named = split_items(exclude_status(orders).select("Items", order_month("Order_Datetime").alias("order_month"),
                                                      number_or_default("Order_Total").alias("value"))
                        .where(F.col("order_month").isNotNull()), "order_month", "value")
    totals = named.groupBy("order_month", "item").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").cast("double").alias("total"))
    ranked = totals.withColumn("rank", F.rank().over(Window.partitionBy("order_month").orderBy(F.desc("orders"))).cast("int"))
    before = ranked.select(F.add_months("order_month", 1).alias("order_month"), "item", F.col("rank").alias("previous_rank"))
    return ranked.join(before, ["order_month", "item"], "left")


# Cross-check SQL (DuckDB), straight from the rules.
BEST_SELLERS_SQL = f"""WITH kept AS (
  SELECT {month_sql('Order_Datetime')} AS order_month, {value_sql('Order_Total')} AS v,
         list_distinct(list_transform(string_split(Items, ';'), lambda x: trim(x, ' '))) AS items
  FROM order_export WHERE Order_Status IS DISTINCT FROM 'CANCELLED'),
named AS (SELECT order_month, v, unnest(items) AS item FROM kept WHERE order_month IS NOT NULL),
totals AS (SELECT order_month, item, count(*) AS orders, CAST(sum(v) AS DOUBLE) AS total FROM named WHERE item <> '' GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY order_month ORDER BY orders DESC) AS INTEGER) AS rank FROM totals)
SELECT r.*, p.rank AS previous_rank FROM ranked r
LEFT JOIN ranked p ON p.item = r.item AND p.order_month + INTERVAL 1 MONTH = r.order_month"""

RECOMMENDATIONS_SQL = """WITH named AS (
  SELECT Id, trim(unnest(string_split(Items, ';')), ' ') AS item FROM order_export
  WHERE Id IS NOT NULL AND Order_Status IS DISTINCT FROM 'CANCELLED'),
bought AS (SELECT DISTINCT Id, item FROM named WHERE item <> ''),
together AS (SELECT a.item AS x, b.item AS y, count(*) AS n FROM bought a JOIN bought b USING (Id) GROUP BY ALL),
scored AS (SELECT b.Id, t.x AS item, CAST(sum(t.n) AS BIGINT) AS score FROM bought b JOIN together t ON t.y = b.item GROUP BY ALL),
ranked AS (SELECT Id, CAST(row_number() OVER (PARTITION BY Id ORDER BY score DESC, item) AS INTEGER) AS rank, item, score
           FROM scored ANTI JOIN bought USING (Id, item))
SELECT * FROM ranked WHERE rank <= 5"""

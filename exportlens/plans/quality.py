"""Data-quality views of the loaded tables: what the report silently drops or merges.

Each view is one or two aggregations. Row-level outputs (quarantines) are plain
filters; per-key outputs pre-aggregate before any join, so a hot Id or a block
of repeated rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exportlens.functions.values import (folded, int_or_null, is_numeral, number_as_double, number_or_default)
from exportlens.functions.buckets import bucket_label, bucket_position
from exportlens.operators.relational import CANCELLED
from exportlens.plans.pairs import (KEPT_PAIRS_CTE, ORDER_STATUS, ORDER_TOTAL, bucket_sql,
                                    column_or_null, pair_totals, position_sql, report_sides,
                                    value_sql, years_sql)


def _c(name: str):
    return F.col(f"`{name}`")


def number_or_default_profile(orders: DataFrame, col: str = ORDER_TOTAL) -> DataFrame:
    """One row per distinct total text: its lenient value and row count."""
    return (orders.groupBy(_c(col).alias(col)).agg(F.count(F.lit(1)).alias("rows"))
            .select(col, number_as_double(_c(col)).alias("value"), "rows"))


def int_or_null_profile(customers: DataFrame, col: str = "age") -> DataFrame:
    """One row per distinct age text: whole years (or NULL) and row count."""
    return (customers.groupBy(_c(col).alias(col)).agg(F.count(F.lit(1)).alias("rows"))
            .select(col, int_or_null(_c(col)).alias("years"), "rows"))


def bucketize_profile(customers: DataFrame, col: str = "age") -> DataFrame:
    """One row per distinct age text: its bucket label, position and row count."""
    years = int_or_null(_c(col))
    return (customers.groupBy(_c(col).alias(col)).agg(F.count(F.lit(1)).alias("rows"))
            .select(col, bucket_label(years).alias("age_bucket"),
                    bucket_position(years).alias("position"), "rows"))


def status_value_profile(orders: DataFrame, col: str = ORDER_STATUS) -> DataFrame:
    """Per raw status: rows, whether the report drops it, whether it reads as cancelled."""
    return (orders.groupBy(_c(col).alias(col)).agg(F.count(F.lit(1)).alias("orders"))
            .select(col, "orders",
                    F.coalesce(_c(col) == F.lit(CANCELLED), F.lit(False)).alias("excluded"),
                    F.coalesce(folded(_c(col)) == F.lit("cancelled"), F.lit(False))
                     .alias("looks_cancelled")))


def order_total_by_status(orders: DataFrame, col: str = ORDER_STATUS) -> DataFrame:
    """Order count and lenient total per raw status text, NULL included."""
    return (orders.groupBy(_c(col).alias(col))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(number_or_default(column_or_null(orders, ORDER_TOTAL)))
                  .cast("double").alias("total")))


def gender_value_profile(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per exact gender text: customer rows, kept report pairs and the folded text.

    Both counts are aggregates keyed by gender; they are merged by a union and
    one more grouping instead of a join, which keeps NULL as its own group.
    """
    gender = column_or_null(customers, "gender")
    rows = customers.groupBy(gender.alias("gender")).agg(F.count(F.lit(1)).alias("customers"),
                                                         F.lit(0).cast("bigint").alias("kept_pairs"))
    pairs = (pair_totals(customers, orders, {"gender": gender}, {}, with_total=False)
             .select("gender", F.lit(0).cast("bigint").alias("customers"),
                     F.col("pairs").alias("kept_pairs")))
    return (rows.unionByName(pairs).groupBy("gender")
            .agg(F.sum("customers").alias("customers"), F.sum("kept_pairs").alias("kept_pairs"))
            .select("gender", "customers", "kept_pairs", folded(F.col("gender")).alias("folded")))


def column_fill_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, filled, empty-text and blank counts, any value.

    One aggregate pass per table computes every column's counts at once; a
    ``stack`` turns the wide row into one row per column.
    """
    out = None
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, name in enumerate(df.columns):
            c = _c(name)
            aggs += [F.count(c).alias(f"_f{i}"),
                     F.count(F.when(c == F.lit(""), 1)).alias(f"_e{i}"),
                     F.count(F.when((c != F.lit("")) & c.rlike(r"^\s+$"), 1)).alias(f"_b{i}")]
        wide = df.agg(*aggs)
        parts = ", ".join(f"{_sql_str(name)}, _f{i}, _e{i}, _b{i}"
                          for i, name in enumerate(df.columns))
        long = wide.selectExpr(
            f"{_sql_str(table_name)} as table_name", "_rows as rows",
            f"stack({len(df.columns)}, {parts}) as (column_name, filled, empty_text, blank)")
        long = long.select("table_name", "column_name", "rows", "filled", "empty_text", "blank",
                           (F.col("filled") > 0).alias("any_value"))
        out = long if out is None else out.unionByName(long)
    return out


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def repeated_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, excess copies and rows occurring more than once.

    NULL is equal to NULL. Rows are grouped by a 128-bit digest of all their columns, which
    takes a task a third of the memory that the texts do; partial aggregation folds a large
    block of copies before the shuffle.
    """
    out = None
    for table_name, df in tables.items():
        columns = [_c(c) for c in df.columns]
        # A NULL leaves a hash as it is, so where the NULLs are is hashed too.
        digest = [F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns]) for seed in (1, 2)]
        groups = df.groupBy(*digest).agg(F.count(F.lit(1)).alias("_n"))
        row = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                         F.count(F.lit(1)).alias("distinct_rows"),
                         F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"))
        row = row.select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                         (F.col("rows") - F.col("distinct_rows")).alias("excess_rows"),
                         "repeated_groups")
        out = row if out is None else out.unionByName(row)
    return out


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose Id matches no customer row (or is NULL), per Id: count and total.

    Orders are first reduced to one row per Id, so the anti join sees distinct
    Ids only.
    """
    _c2, _o2, ck, ok = report_sides(customers, orders)
    per_id = (orders.groupBy(_c(ok).cast("string").alias("Id"))
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum(number_or_default(column_or_null(orders, ORDER_TOTAL))).alias("_total")))
    ids = customers.select(_c(ck).cast("string").alias("Id")).where(F.col("Id").isNotNull())
    return (per_id.join(ids, "Id", "left_anti")
            .select("Id", "orders", F.col("_total").cast("double").alias("total")))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer rows (all columns, copies kept) that no order row's Id matches."""
    _c2, _o2, ck, ok = report_sides(customers, orders)
    order_ids = (orders.select(_c(ok).cast("string").alias("_oid"))
                 .where(F.col("_oid").isNotNull()).distinct())
    return customers.join(order_ids, _c(ck).cast("string") == F.col("_oid"), "left_anti")


def duplicate_customer_ids(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Ids on two or more customer rows: row counts, distinct rows and join fan-out."""
    _c2, _o2, ck, ok = report_sides(customers, orders)
    per_row = (customers.where(_c(ck).isNotNull())
               .groupBy(*[_c(c) for c in customers.columns]).agg(F.count(F.lit(1)).alias("_n")))
    per_id = (per_row.groupBy(_c(ck).cast("string").alias("Id"))
              .agg(F.sum("_n").alias("customer_rows"), F.count(F.lit(1)).alias("distinct_rows"))
              .where(F.col("customer_rows") >= 2))
    order_rows = (orders.groupBy(_c(ok).cast("string").alias("Id"))
                  .agg(F.count(F.lit(1)).alias("order_rows")))
    return (per_id.join(order_rows, "Id", "left")
            .select("Id", F.col("customer_rows").cast("bigint").alias("customer_rows"),
                    "distinct_rows",
                    F.coalesce(F.col("order_rows"), F.lit(0)).alias("order_rows"),
                    (F.col("customer_rows") * F.coalesce(F.col("order_rows"), F.lit(0)))
                     .cast("bigint").alias("joined_rows")))


def unparsable_order_totals(orders: DataFrame, col: str = ORDER_TOTAL) -> DataFrame:
    """Order rows whose total is present but not a numeral (counted as 0 by the report)."""
    return orders.where(_c(col).isNotNull() & ~is_numeral(_c(col)))


def unbucketed_ages(customers: DataFrame, col: str = "age") -> DataFrame:
    """Customer rows whose age gets no bucket, with the reason.

    'missing' (NULL or empty), 'unreadable' (not a numeral), 'out_of_range'
    (whole years below 0 or 200 and above, including numerals too large to
    hold). ``'-0.5'`` truncates to 0 and is not listed.
    """
    age = _c(col)
    years = int_or_null(age)
    reason = (F.when(age.isNull() | (age == F.lit("")), F.lit("missing"))
              .when(~is_numeral(age), F.lit("unreadable"))
              .when(years.isNull() | (years < F.lit(0)) | (years >= F.lit(200)),
                    F.lit("out_of_range")))
    return customers.withColumn("reason", reason).where(F.col("reason").isNotNull())


# Cross-check SQL (DuckDB, tables as views under their own names) stating what
# each view above returns.

BLANK_TO_NULL_SQL = """SELECT nullif(Id, '') AS Id, nullif(Order_Datetime, '') AS Order_Datetime,
       nullif(Order_Status, '') AS Order_Status, nullif(Order_Total, '') AS Order_Total,
       nullif(Items, '') AS Items, nullif(Total_sales, '') AS Total_sales,
       nullif(Order_Count, '') AS Order_Count, nullif(Rating, '') AS Rating,
       nullif(Average_Rating, '') AS Average_Rating
FROM order_export"""

EXCLUDE_STATUS_SQL = """SELECT * FROM order_export WHERE Order_Status IS DISTINCT FROM 'CANCELLED'"""

SUM_BY_KEY_SQL = f"""SELECT Id, count(*) AS orders, CAST(sum({value_sql('Order_Total')}) AS DOUBLE) AS total
FROM order_export GROUP BY Id"""

NUMBER_OR_DEFAULT_SQL = f"""SELECT Order_Total, CAST({value_sql('Order_Total')} AS DOUBLE) AS value, count(*) AS rows
FROM order_export GROUP BY Order_Total"""

INT_OR_NULL_SQL = f"""SELECT age, {years_sql('age')} AS years, count(*) AS rows
FROM customer_export GROUP BY age"""

BUCKETIZE_SQL = f"""SELECT age, {bucket_sql(years_sql('age'))} AS age_bucket,
       CAST({position_sql(years_sql('age'))} AS INTEGER) AS position, count(*) AS rows
FROM customer_export GROUP BY age"""

ORDER_TOTAL_BY_STATUS_SQL = f"""SELECT Order_Status, count(*) AS orders,
       CAST(sum({value_sql('Order_Total')}) AS DOUBLE) AS total
FROM order_export GROUP BY Order_Status"""

STATUS_VALUE_PROFILE_SQL = """SELECT Order_Status, count(*) AS orders,
       coalesce(Order_Status = 'CANCELLED', false) AS excluded,
       coalesce(lower(trim(Order_Status, ' ')) = 'cancelled', false) AS looks_cancelled
FROM order_export GROUP BY Order_Status"""

GENDER_VALUE_PROFILE_SQL = f"""WITH {KEPT_PAIRS_CTE},
g AS (SELECT gender, count(*) AS customers FROM customer_export GROUP BY gender),
k AS (SELECT gender, count(*) AS kept_pairs FROM kept_pairs GROUP BY gender)
SELECT g.gender, g.customers, coalesce(k.kept_pairs, 0) AS kept_pairs,
       lower(trim(g.gender, ' ')) AS folded
FROM g LEFT JOIN k ON g.gender IS NOT DISTINCT FROM k.gender"""


def _fill_sql(table: str, columns) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(\"{c}\") AS filled, count(*) FILTER (WHERE \"{c}\" = '') AS empty_text, "
            f"count(*) FILTER (WHERE \"{c}\" <> '' AND regexp_full_match(\"{c}\", '\\s+')) AS blank, "
            f"count(\"{c}\") > 0 AS any_value FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_FILL_PROFILE_SQL = (
    _fill_sql("customer_export", ("Id", "Full_Name", "Address", "age", "gender", "Latitude",
                                  "Longitude", "Email_Adress"))
    + "\nUNION ALL\n"
    + _fill_sql("order_export", ("Id", "Order_Datetime", "Order_Status", "Order_Total", "Items",
                                 "Total_sales", "Order_Count", "Rating", "Average_Rating")))

REPEATED_ROW_COUNTS_SQL = """WITH c AS (SELECT count(*) AS n FROM customer_export GROUP BY ALL_COLUMNS_C),
o AS (SELECT count(*) AS n FROM order_export GROUP BY ALL_COLUMNS_O)
SELECT 'customer_export' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS excess_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM c
UNION ALL
SELECT 'order_export', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE n > 1) FROM o""".replace(
    "ALL_COLUMNS_C", "Id, Full_Name, Address, age, gender, Latitude, Longitude, Email_Adress").replace(
    "ALL_COLUMNS_O", "Id, Order_Datetime, Order_Status, Order_Total, Items, Total_sales, Order_Count, "
                     "Rating, Average_Rating")

ORPHAN_ORDERS_SQL = f"""SELECT o.Id, count(*) AS orders, CAST(sum({value_sql('o.Order_Total')}) AS DOUBLE) AS total
FROM order_export o
WHERE o.Id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_export c WHERE c.Id = o.Id)
GROUP BY o.Id"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """SELECT c.* FROM customer_export c
WHERE c.Id IS NULL OR NOT EXISTS (SELECT 1 FROM order_export o WHERE o.Id = c.Id)"""

DUPLICATE_CUSTOMER_IDS_SQL = """WITH d AS (
  SELECT Id, count(*) AS customer_rows,
         count(DISTINCT (Id, Full_Name, Address, age, gender, Latitude, Longitude, Email_Adress)) AS distinct_rows
  FROM customer_export WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2),
o AS (SELECT Id, count(*) AS order_rows FROM order_export GROUP BY Id)
SELECT d.Id, d.customer_rows, d.distinct_rows, coalesce(o.order_rows, 0) AS order_rows,
       d.customer_rows * coalesce(o.order_rows, 0) AS joined_rows
FROM d LEFT JOIN o ON o.Id = d.Id"""

UNPARSABLE_ORDER_TOTALS_SQL = """SELECT * FROM order_export
WHERE Order_Total IS NOT NULL
  AND NOT regexp_full_match(trim(Order_Total, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"""

UNBUCKETED_AGES_SQL = """SELECT * FROM (
  SELECT *, CASE
    WHEN age IS NULL OR age = '' THEN 'missing'
    WHEN NOT regexp_full_match(trim(age, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'unreadable'
    WHEN TRY_CAST(trim(age, ' ') AS DECIMAL(38,6)) IS NULL
      OR trunc(TRY_CAST(trim(age, ' ') AS DECIMAL(38,6))) < 0
      OR trunc(TRY_CAST(trim(age, ' ') AS DECIMAL(38,6))) >= 200 THEN 'out_of_range' END AS reason
  FROM customer_export) t
WHERE reason IS NOT NULL"""


def unparsable_order_dates(orders: DataFrame, col: str = "Order_Datetime") -> DataFrame:
    """Order rows whose date text is present but is no real ``dd/MM/yy`` date.

    Monthly trends put these rows under a NULL month. reason: 'other_format'
    (a real ``yyyy-MM-dd`` date), 'impossible' (the ``dd/MM/yy`` shape but no
    such day, such as 31/02/22) or 'unreadable' (anything else, empty text
    included).
    """
    text = _c(col)
    shape = text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$")
    iso = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    real = shape & F.try_to_date(text, "dd/MM/yy").isNotNull()
    reason = (F.when(real, F.lit(None)).when(iso, F.lit("other_format"))
              .when(shape, F.lit("impossible")).otherwise(F.lit("unreadable")))
    return orders.where(text.isNotNull()).withColumn("reason", reason).where(
        F.col("reason").isNotNull())


def normalized_id(c: Column) -> Column:
    """Id text without outer spaces and leading zeros (a lone zero stays '0')."""
    t = F.trim(c)
    stripped = F.regexp_replace(t, "^0+", "")
    return F.when((stripped == F.lit("")) & (t != F.lit("")), F.lit("0")).otherwise(stripped)


def orphan_id_candidates(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orphan order Ids that match customer Ids once spaces and leading zeros are ignored.

    One row per (orphan Id text, candidate customer Id text): the orphan's
    order rows and total, so broken links can be repaired before the report
    drops them. Orphans with no candidate are left out. Both sides are
    reduced to distinct Ids before the join on the normalised text.
    """
    orphans = orphan_orders(orders, customers).where(F.col("Id").isNotNull())
    _c2, _o2, ck, _ok = report_sides(customers, orders)
    cust_ids = (customers.select(_c(ck).cast("string").alias("candidate_id"))
                .where(F.col("candidate_id").isNotNull()).distinct()
                .withColumn("_norm", normalized_id(F.col("candidate_id"))))
    return (orphans.withColumn("_norm", normalized_id(F.col("Id")))
            .join(cust_ids, "_norm")
            .select("Id", "orders", "total", "candidate_id"))


UNPARSABLE_ORDER_DATES_SQL = """SELECT * FROM (
  SELECT *, CASE
    WHEN regexp_full_match(Order_Datetime, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
         AND try_strptime('20' || substr(Order_Datetime, 7, 2) || '-' || substr(Order_Datetime, 4, 2)
                          || '-' || substr(Order_Datetime, 1, 2), '%Y-%m-%d') IS NOT NULL THEN NULL
    WHEN regexp_full_match(Order_Datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(Order_Datetime, '%Y-%m-%d') IS NOT NULL THEN 'other_format'
    WHEN regexp_full_match(Order_Datetime, '[0-9]{2}/[0-9]{2}/[0-9]{2}') THEN 'impossible'
    ELSE 'unreadable' END AS reason
  FROM order_export WHERE Order_Datetime IS NOT NULL) t
WHERE reason IS NOT NULL"""

ORPHAN_ID_CANDIDATES_SQL = f"""WITH orphans AS (
  SELECT o.Id, count(*) AS orders, CAST(sum({value_sql('o.Order_Total')}) AS DOUBLE) AS total
  FROM order_export o
  WHERE o.Id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_export c WHERE c.Id = o.Id)
  GROUP BY o.Id),
norm AS (
  SELECT Id, CASE WHEN regexp_replace(trim(Id, ' '), '^0+', '') = '' AND trim(Id, ' ') <> '' THEN '0'
                  ELSE regexp_replace(trim(Id, ' '), '^0+', '') END AS n
  FROM (SELECT DISTINCT Id FROM customer_export WHERE Id IS NOT NULL))
SELECT o.Id, o.orders, o.total, c.Id AS candidate_id
FROM orphans o JOIN norm c
  ON c.n = CASE WHEN regexp_replace(trim(o.Id, ' '), '^0+', '') = '' AND trim(o.Id, ' ') <> '' THEN '0'
                ELSE regexp_replace(trim(o.Id, ' '), '^0+', '') END"""

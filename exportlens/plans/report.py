"""The order-total report and the tables it is built from.

Every query here starts from :func:`exportlens.plans.pairs.pair_totals`, so
the customer/order join is done on per-Id aggregates and never on raw pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlens.functions.buckets import AGE_BUCKETS
from exportlens.functions.values import number_or_default, order_month
from exportlens.operators.aggregates import (NULL_LABEL, age_dims, bucket_columns,
                                             stack_buckets)
from exportlens.operators.relational import not_status
from exportlens.plans.pairs import (BUCKETS_SQL, KEPT_PAIRS_CTE, ORDER_STATUS, ORDER_TOTAL,
                                    column_or_null, month_sql, pair_totals, report_sides,
                                    value_sql)
from exportlens.sinks.tables import written_once

#: Rows of (customer Id, combination of values) that one task counts in all groupings of the cube.
CUBE_ROWS_PER_TASK = 100_000
EMPTY_MESSAGE = ("Nothing to report: among orders that are not cancelled, none has the Id "
                 "of a customer.")


def gender_bucket_crosstab(customers: DataFrame, orders: DataFrame,
                           customer_key: str | None = None,
                           order_key: str | None = None) -> DataFrame:
    """Kept pairs and exact total per (gender text, age bucket), NULLs as groups.

    Columns: gender, age_bucket, position, pairs, total (decimal). Both report
    branches and their checks roll up from this small table.
    """
    label, pos = age_dims(column_or_null(customers, "age"))
    return pair_totals(customers, orders,
                       {"gender": column_or_null(customers, "gender"),
                        "age_bucket": label, "position": pos}, {},
                       customer_key, order_key)


def order_total_by_gender_and_age_bucket(customers: DataFrame, orders: DataFrame) -> DataFrame:
    ct = gender_bucket_crosstab(customers, orders)
    return ct.select("gender", "age_bucket", "pairs", F.col("total").cast("double").alias("total"))


def order_total_by_age_bucket(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Five rows, one per bucket in chart order; empty buckets total 0."""
    ct = gender_bucket_crosstab(customers, orders)
    wide = ct.agg(*bucket_columns(F.col("position"), F.col("total")))
    return stack_buckets(wide, [])


def series_from_crosstab(ct: DataFrame, null_label: str | None = NULL_LABEL,
                         group_cols: Sequence[str] = (), fail_empty: bool = True) -> DataFrame:
    """Choose the report's dimension from the data and return its chart series.

    If any kept pair has a non-NULL gender: one bar per exact gender text in
    code-point order, NULL last and labelled ``null_label``. Otherwise the five
    age buckets in order, 0 for an empty one. With ``fail_empty``, no kept
    pair at all raises.

    With ``group_cols`` (a folder, an export date) each group gets its own
    series and its own choice of dimension; groups without kept pairs give no
    rows. Every row of the cross-tab adds to one gender bar and to the age
    buckets, so one aggregation gives both candidate series and the data is
    read once; a window over a group's bars picks one of them.
    """
    groups = [F.col(f"`{g}`") for g in group_cols]
    value = F.col("total").cast("decimal(38,6)")
    if fail_empty and not group_cols:  # a row without pairs, so that an empty table reaches the check below
        none = ct.sparkSession.range(1).select(F.lit(None).cast("string").alias("gender"), F.lit(None).cast("int").alias("position"),
                                               F.lit(0).cast("bigint").alias("pairs"), F.lit(0).cast("decimal(38,6)").alias("total"))
        ct = ct.select("gender", "position", "pairs", value.alias("total")).unionByName(none)

    def bar(dimension: str, key: Column, place: Column, total: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), key.cast("string").alias("_key"),
                        place.cast("int").alias("_bpos"), total.alias("total"), F.col("pairs").alias("_pairs"))

    bars = [bar("gender", F.col("gender"), F.lit(None), value)]
    bars += [bar("age_bucket", F.lit(label), F.lit(place),
                 F.when(F.col("position") == place, value).otherwise(F.lit(0).cast("decimal(38,6)")))
             for place, (label, _low, _high) in enumerate(AGE_BUCKETS, 1)]
    both = (ct.select(*groups, F.explode(F.array(*bars)).alias("_bar")).select(*groups, "_bar.*")
            .groupBy(*groups, "dimension", "_key", "_bpos")
            .agg(F.sum("total").alias("total"), F.sum("_pairs").alias("_pairs")))
    per_group = Window.partitionBy(*groups)
    gender_bar = (F.col("dimension") == "gender") & (F.col("_pairs") > 0)
    both = (both.withColumn("_has_gender", F.max(gender_bar & F.col("_key").isNotNull()).over(per_group))
            .withColumn("_all_pairs", F.max("_pairs").over(per_group)))
    chosen = both.where(F.when(F.col("_has_gender"), gender_bar).otherwise(F.col("dimension") == "age_bucket"))
    if fail_empty:  # as a filter it also fails where the totals aren't read, as in count()
        failed = F.raise_error(F.lit(EMPTY_MESSAGE)).cast("boolean")
        chosen = chosen.where(F.when(F.col("_all_pairs") == 0, failed).otherwise(F.lit(True)))
    order = per_group.orderBy(F.col("_bpos").asc_nulls_last(), F.col("_key").asc_nulls_last())
    return chosen.select(
        *groups, "dimension",
        F.row_number().over(order).cast("int").alias("position"),
        F.coalesce(F.col("_key"), F.lit(null_label)).alias("label"),
        F.col("total").cast("double").alias("total"))


def order_total_report(customers: DataFrame, orders: DataFrame, customer_key: str | None = None,
                       order_key: str | None = None) -> DataFrame:
    """Total order value by gender, or by age bucket when no kept pair has a gender.

    Keys default to each side's first column whose name contains ``'Id'``. A
    missing ``gender`` column counts as all genders unknown.
    """
    return series_from_crosstab(gender_bucket_crosstab(customers, orders, customer_key, order_key))


def report_reconciliation(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row of control totals; raises when the report's groups do not add up.

    kept_pairs and kept_total come straight from the tables; the gender and
    bucket sums come from the cross-tab the report uses. All sums are exact
    decimals, so equality is checked exactly.
    """
    direct = pair_totals(customers, orders, {}, {})
    direct_row = direct.select(F.col("pairs").alias("kept_pairs"),
                               F.col("total").alias("kept_total"))
    ct = gender_bucket_crosstab(customers, orders)
    rolled = ct.rollup("gender").agg(
        F.grouping_id().alias("_gid"), F.sum("total").alias("_t"), F.sum("pairs").alias("_p"),
        F.sum(F.when(F.col("position").isNotNull(), F.col("total"))).alias("_b"),
        F.sum(F.when(F.col("position").isNull(), F.col("total"))).alias("_u"))
    from_ct = rolled.select(
        F.when(F.col("_gid") == 0, F.col("_t")).alias("gender_total"),
        F.when(F.col("_gid") == 1, F.col("_b")).alias("bucketed_total"),
        F.when(F.col("_gid") == 1, F.col("_u")).alias("unbucketed_total"),
        F.when(F.col("_gid") == 1, F.col("_p")).alias("crosstab_pairs"))
    merged = (direct_row.unionByName(from_ct, allowMissingColumns=True)
              .agg(*[F.coalesce(F.sum(c), F.lit(0).cast(t)).alias(c) for c, t in (
                  ("kept_pairs", "bigint"), ("kept_total", "decimal(38,6)"),
                  ("gender_total", "decimal(38,6)"), ("bucketed_total", "decimal(38,6)"),
                  ("unbucketed_total", "decimal(38,6)"), ("crosstab_pairs", "bigint"))]))
    mismatch = ((F.col("kept_total") != F.col("gender_total"))
                | (F.col("kept_total") != F.col("bucketed_total") + F.col("unbucketed_total"))
                | (F.col("kept_pairs") != F.col("crosstab_pairs")))
    return merged.select(
        F.col("kept_pairs"),
        F.when(mismatch, F.raise_error(F.lit("Report totals do not add up")))
         .otherwise(F.col("kept_total").cast("double")).alias("kept_total"),
        F.col("bucketed_total").cast("double").alias("bucketed_total"),
        F.col("unbucketed_total").cast("double").alias("unbucketed_total"))


def distinct_customers_by_gender(customers: DataFrame, orders: DataFrame,
                                 exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customer Ids and kept pairs per exact gender text.

    The join runs on per-(Id, gender) aggregates, so each output group already
    holds one row per distinct Id: the exact count costs no more than a
    sketch. ``exact=False`` uses ``approx_count_distinct`` with ``rsd``.
    """
    per_id = pair_totals(customers, orders,
                         {"gender": column_or_null(customers, "gender"),
                          "_id": F.col(f"`{report_sides(customers, orders)[2]}`")},
                         {}, with_total=False)
    distinct = (F.count(F.lit(1)) if exact else F.approx_count_distinct("_id", rsd))
    return per_id.groupBy("gender").agg(distinct.cast("double").alias("customers"),
                                        F.sum("pairs").alias("pairs"))


def weighted_cumulative(hist: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Adds ``_cum`` (weight of rows with a value at or below this one in the
    group) and ``_n`` (the group's total weight) to a weighted histogram.

    Values are cut into slices that grow with their magnitude (256 for each
    doubling), so a large group is spread over many tasks. A value alone names
    its slice, whichever task or attempt computes it. Sums run within a slice;
    one small row per (slice, group) gives the offsets of earlier slices, which
    are joined back.
    """
    size = F.floor(F.log2(F.abs(F.col(value)).cast("double") + 1) * 256)
    ranged = hist.withColumn("_slice", F.when(F.col(value) < 0, -size).otherwise(size))
    in_slice = Window.partitionBy("_slice", group)
    ranged = (ranged.withColumn("_lcum", F.sum(weight).over(
                  in_slice.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_stot", F.sum(weight).over(in_slice)))
    slices = ranged.select("_slice", group, "_stot").distinct()
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("_off", F.coalesce(F.sum("_stot").over(earlier), F.lit(0)))
              .withColumn("_n", F.sum("_stot").over(Window.partitionBy(group)))
              .drop("_stot"))
    return (ranged.join(slices, ["_slice", group])
            .withColumn("_cum", F.col("_off") + F.col("_lcum"))
            .drop("_slice", "_lcum", "_stot", "_off"))


def order_total_quantiles_by_age_bucket(customers: DataFrame, orders: DataFrame,
                                        quantiles=(0.5, 0.9)) -> DataFrame:
    """Pairs and order-value quantiles per age bucket, five rows.

    Values are weighted by the pairs they form, without materialising them:
    orders reduce to (Id, value) -> n, customers to (Id, bucket) -> m, and the
    join yields a weighted histogram per bucket. The q-quantile is the smallest
    value whose cumulative weight reaches q of the bucket's pairs (exact, so
    within any allowed error); cumulative weights come from
    :func:`weighted_cumulative`. Empty buckets give NULL quantiles and 0 pairs.
    """
    _label, pos = age_dims(column_or_null(customers, "age"))
    hist = pair_totals(customers, orders, {"position": pos},
                       {"_value": number_or_default(column_or_null(orders, ORDER_TOTAL))},
                       with_total=False).where(F.col("position").isNotNull())
    cum = weighted_cumulative(hist, "position", "_value", "pairs")
    scale = 1000
    q_cols = []
    for i, q in enumerate(quantiles):
        reached = F.col("_cum") * F.lit(scale) >= F.col("_n") * F.lit(int(round(q * scale)))
        q_cols.append(F.min(F.when(reached, F.col("_value"))).alias(f"_q{i}"))
    per = cum.groupBy("position").agg(F.sum("pairs").alias("_pairs"), *q_cols)
    wide = per.agg(*[F.max(F.when(F.col("position") == p, F.col(c))).alias(f"{c}_{p}")
                     for p in range(1, len(AGE_BUCKETS) + 1)
                     for c in ["_pairs"] + [f"_q{i}" for i in range(len(quantiles))]])
    parts = []
    for p, (lab, _lo, _hi) in enumerate(AGE_BUCKETS, start=1):
        cols = ", ".join([f"_pairs_{p}"] + [f"_q{i}_{p}" for i in range(len(quantiles))])
        parts.append(f"'{lab}', {p}, {cols}")
    q_names = ", ".join(f"q{i}" for i in range(len(quantiles)))
    stacked = wide.selectExpr(
        f"stack({len(AGE_BUCKETS)}, {', '.join(parts)}) as (age_bucket, position, pairs, {q_names})")
    names = {0.5: "p50", 0.9: "p90"}
    return stacked.select(
        "age_bucket", F.col("position").cast("int").alias("position"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        *[F.col(f"q{i}").cast("double").alias(names.get(q, f"p{int(q * 100)}"))
          for i, q in enumerate(quantiles)])


def order_total_by_month(orders: DataFrame) -> DataFrame:
    """Orders and value per order month over non-cancelled orders, no join."""
    kept = orders.where(not_status(column_or_null(orders, ORDER_STATUS)))
    return (kept.groupBy(order_month(column_or_null(orders, "Order_Datetime")).alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(number_or_default(column_or_null(orders, ORDER_TOTAL)))
                  .cast("double").alias("total")))


def order_total_by_month_and_gender(customers: DataFrame, orders: DataFrame) -> DataFrame:
    pt = pair_totals(customers, orders, {"gender": column_or_null(customers, "gender")},
                     {"order_month": order_month(column_or_null(orders, "Order_Datetime"))})
    return pt.select("order_month", "gender", "pairs", F.col("total").cast("double").alias("total"))


def order_trends_by_age_bucket(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order month with kept pairs, all five buckets with their totals."""
    _label, pos = age_dims(column_or_null(customers, "age"))
    pt = pair_totals(customers, orders, {"position": pos},
                     {"order_month": order_month(column_or_null(orders, "Order_Datetime"))})
    wide = pt.groupBy("order_month").agg(*bucket_columns(F.col("position"), F.col("total")))
    return stack_buckets(wide, ["order_month"]).select("order_month", "age_bucket", "position",
                                                       "total")


def dashboard_cube(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Kept pairs, distinct customers and value by every subset of month, gender and age bucket.

    The ``by_`` columns tell which dimensions a row is split by. There, NULL is a group of its own (no readable
    date, unknown gender, no bucket); elsewhere it stands for all. The join gives one row per customer Id and
    combination of values. These are dealt by Id to tasks of a bounded number of rows, where each counts in all
    eight groupings, so exact distinct counts need no other shuffle.
    """
    bucket, _pos = age_dims(column_or_null(customers, "age"))
    per_id = written_once(pair_totals(customers, orders,
                                      {"gender": column_or_null(customers, "gender"), "age_bucket": bucket,
                                       "_id": F.col(f"`{report_sides(customers, orders)[2]}`")},
                                      {"order_month": order_month(column_or_null(orders, "Order_Datetime"))}))
    dims = {"by_month": "order_month", "by_gender": "gender", "by_age_bucket": "age_bucket"}
    groupings = F.array(*[
        F.struct(*[F.lit(by).alias(name) for name, by in zip(dims, split)],
                 *[F.when(F.lit(by), F.col(d)).alias(d) for d, by in zip(dims.values(), split)])
        for split in product((False, True), repeat=len(dims))])
    dealt = per_id.repartition(1 + per_id.count() // CUBE_ROWS_PER_TASK, "_id")
    return dealt.select("_id", "pairs", "total", F.inline(groupings)).groupBy(*dims, *dims.values()).agg(
        F.sum("pairs").alias("pairs"), F.count_distinct("_id").alias("customers"), F.sum("total").cast("double").alias("total"))


def kept_pair_rows(customers: DataFrame, orders: DataFrame, hot_rows: int | None = None,
                   keep_status: bool = False, kept_only: bool = True) -> DataFrame:
    """The report query's raw rows: one per (customer row, order row) pair.

    Columns: customer_id, Full_Name, age, gender[, Order_Status], Order_Total,
    all unchanged text. The join is salted for hot keys when ``hot_rows`` is
    given (see :func:`exportlens.operators.joins.salted_inner_join`).
    """
    from exportlens.operators.joins import join_inner

    _c, _o, ck, ok = report_sides(customers, orders)
    c = customers.select(F.col(f"`{ck}`").cast("string").alias("customer_id"),
                         column_or_null(customers, "Full_Name").alias("Full_Name"),
                         column_or_null(customers, "age").alias("age"),
                         column_or_null(customers, "gender").alias("gender"))
    o = orders.select(F.col(f"`{ok}`").cast("string").alias("_oid"),
                      column_or_null(orders, ORDER_STATUS).alias("Order_Status"),
                      column_or_null(orders, ORDER_TOTAL).alias("Order_Total"))
    if kept_only:
        o = o.where(not_status(F.col("Order_Status")))
    c = c.where(F.col("customer_id").isNotNull())
    o = o.where(F.col("_oid").isNotNull())
    joined = join_inner(c, o, "customer_id", "_oid", hot_rows=hot_rows)
    cols = ["customer_id", "Full_Name", "age", "gender"]
    cols += ["Order_Status"] if keep_status else []
    return joined.select(*cols, "Order_Total")


def has_kept_pair(customers: DataFrame, orders: DataFrame) -> bool:
    """Whether any kept pair exists, found with a semi join that stops at one row."""
    _c, _o, ck, ok = report_sides(customers, orders)
    ids = (orders.where(not_status(column_or_null(orders, ORDER_STATUS)))
           .select(F.col(f"`{ok}`").cast("string").alias("_id")).where(F.col("_id").isNotNull()))
    cust = customers.select(F.col(f"`{ck}`").cast("string").alias("_id"))
    return not ids.join(cust, "_id", "left_semi").isEmpty()


def customer_order_rows(customers: DataFrame, orders: DataFrame,
                        hot_rows: int | None = None) -> DataFrame:
    """Kept pair rows before any parsing; an empty result is an error."""
    if not has_kept_pair(customers, orders):
        raise RuntimeError(EMPTY_MESSAGE)
    return kept_pair_rows(customers, orders, hot_rows=hot_rows)



# Cross-check SQL (DuckDB, tables as views under their own names) stating what
# each query above returns, computed at row level without the pre-aggregation.

ORDER_TOTAL_BY_GENDER_AND_AGE_BUCKET_SQL = f"""WITH {KEPT_PAIRS_CTE}
SELECT gender, age_bucket, count(*) AS pairs, CAST(sum(v) AS DOUBLE) AS total
FROM kept_pairs GROUP BY gender, age_bucket"""

ORDER_TOTAL_BY_AGE_BUCKET_SQL = f"""WITH {KEPT_PAIRS_CTE}
SELECT b.age_bucket, CAST(b.position AS INTEGER) AS position,
       CAST(coalesce(sum(p.v), 0) AS DOUBLE) AS total
FROM {BUCKETS_SQL} LEFT JOIN kept_pairs p ON p.position = b.position
GROUP BY b.age_bucket, b.position"""

ORDER_TOTAL_REPORT_SQL = f"""WITH {KEPT_PAIRS_CTE},
flag AS (SELECT coalesce(bool_or(gender IS NOT NULL), false) AS has_gender FROM kept_pairs),
by_gender AS (
  SELECT 'gender' AS dimension,
         CAST(row_number() OVER (ORDER BY gender ASC NULLS LAST) AS INTEGER) AS position,
         coalesce(gender, 'nan') AS label, CAST(sum(v) AS DOUBLE) AS total
  FROM kept_pairs GROUP BY gender),
by_bucket AS (
  SELECT 'age_bucket' AS dimension, CAST(b.position AS INTEGER) AS position, b.age_bucket AS label,
         CAST(coalesce(sum(p.v), 0) AS DOUBLE) AS total
  FROM {BUCKETS_SQL} LEFT JOIN kept_pairs p ON p.position = b.position
  GROUP BY b.age_bucket, b.position)
SELECT * FROM by_gender WHERE (SELECT has_gender FROM flag)
UNION ALL
SELECT * FROM by_bucket WHERE NOT (SELECT has_gender FROM flag)"""

REPORT_RECONCILIATION_SQL = f"""WITH {KEPT_PAIRS_CTE}
SELECT count(*) AS kept_pairs, CAST(coalesce(sum(v), 0) AS DOUBLE) AS kept_total,
       CAST(coalesce(sum(v) FILTER (WHERE position IS NOT NULL), 0) AS DOUBLE) AS bucketed_total,
       CAST(coalesce(sum(v) FILTER (WHERE position IS NULL), 0) AS DOUBLE) AS unbucketed_total
FROM kept_pairs"""

DISTINCT_CUSTOMERS_BY_GENDER_SQL = f"""WITH {KEPT_PAIRS_CTE}
SELECT gender, CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers, count(*) AS pairs
FROM kept_pairs GROUP BY gender"""

ORDER_TOTAL_QUANTILES_BY_AGE_BUCKET_SQL = f"""WITH {KEPT_PAIRS_CTE},
ranked AS (
  SELECT position, v, count(*) OVER (PARTITION BY position) AS n,
         count(*) OVER (PARTITION BY position ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM kept_pairs WHERE position IS NOT NULL),
q AS (
  SELECT position, max(n) AS pairs,
         min(v) FILTER (WHERE cum * 10 >= n * 5) AS p50,
         min(v) FILTER (WHERE cum * 10 >= n * 9) AS p90
  FROM ranked GROUP BY position)
SELECT b.age_bucket, CAST(b.position AS INTEGER) AS position, CAST(coalesce(q.pairs, 0) AS BIGINT) AS pairs,
       CAST(q.p50 AS DOUBLE) AS p50, CAST(q.p90 AS DOUBLE) AS p90
FROM {BUCKETS_SQL} LEFT JOIN q ON q.position = b.position"""

ORDER_TOTAL_BY_MONTH_SQL = f"""SELECT {month_sql('Order_Datetime')} AS order_month, count(*) AS orders,
       CAST(sum({value_sql('Order_Total')}) AS DOUBLE) AS total
FROM order_export WHERE Order_Status IS DISTINCT FROM 'CANCELLED' GROUP BY 1"""

ORDER_TOTAL_BY_MONTH_AND_GENDER_SQL = f"""WITH {KEPT_PAIRS_CTE}
SELECT order_month, gender, count(*) AS pairs, CAST(sum(v) AS DOUBLE) AS total
FROM kept_pairs GROUP BY order_month, gender"""

ORDER_TRENDS_BY_AGE_BUCKET_SQL = f"""WITH {KEPT_PAIRS_CTE},
months AS (SELECT DISTINCT order_month FROM kept_pairs)
SELECT m.order_month, b.age_bucket, CAST(b.position AS INTEGER) AS position,
       CAST(coalesce((SELECT sum(p.v) FROM kept_pairs p
                      WHERE p.order_month IS NOT DISTINCT FROM m.order_month
                        AND p.position = b.position), 0) AS DOUBLE) AS total
FROM months m, {BUCKETS_SQL}"""

DASHBOARD_CUBE_SQL = f"""WITH {KEPT_PAIRS_CTE}
SELECT grouping(order_month) = 0 AS by_month, grouping(gender) = 0 AS by_gender, grouping(age_bucket) = 0 AS by_age_bucket,
       order_month, gender, age_bucket, count(*) AS pairs, count(DISTINCT customer_id) AS customers, CAST(sum(v) AS DOUBLE) AS total
FROM kept_pairs GROUP BY CUBE (order_month, gender, age_bucket)"""

JOIN_INNER_SQL = """SELECT c.Id AS customer_id, c.Full_Name, c.age, c.gender, o.Order_Status, o.Order_Total
FROM customer_export c JOIN order_export o ON c.Id = o.Id"""

CUSTOMER_ORDER_ROWS_SQL = """SELECT c.Id AS customer_id, c.Full_Name, c.age, c.gender, o.Order_Total
FROM customer_export c JOIN order_export o ON c.Id = o.Id
WHERE o.Order_Status IS DISTINCT FROM 'CANCELLED'"""

"""The report on a small hand-made pair of tables with every awkward case."""

import pytest
from pyspark.sql import functions as F

from exportlens.operators.joins import detect_key, join_inner, salted_inner_join
from exportlens.plans import report

CUSTOMERS = [  # made-up customers: decimals, blanks, out-of-range and unreadable ages
    ("1", "A", "17.9", "Female"), ("2", "B", "18", "Male"), ("3", "C", "45", None),
    ("4", "D", "200", "Female"), ("5", "E", "-0.5", "Male"), ("6", "F", "n/a", "Female"),
    ("7", "G", "59", "Male"), ("010", "H", "30", "Male"), (None, "I", "60", "Male"),
]
ORDERS = [  # made-up orders: lower-case status, NULL status, unreadable totals, unmatched keys
    ("1", "COMPLETE", "10"), ("1", None, "2.5"), ("2", "cancelled", "20"), ("2", "CANCELLED", "1000"),
    ("3", "COMPLETE", "1e2"), ("4", "COMPLETE", "7"), ("5", "COMPLETE", "-3"), ("6", "COMPLETE", "1,234"),
    ("6", "COMPLETE", None), ("7", "CANCELLED", "700"), ("10", "COMPLETE", "500"), (None, "COMPLETE", "600"),
]


@pytest.fixture()
def tables(spark):
    c = spark.createDataFrame(CUSTOMERS, "Id string, Full_Name string, age string, gender string")
    o = spark.createDataFrame(ORDERS, "Id string, Order_Status string, Order_Total string")
    return c, o


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_gender_series_orders_by_code_point_with_nan_last(spark, tables):
    got = rows(report.order_total_report(*tables).orderBy("position"))
    assert got == [("gender", 1, "Female", 19.5), ("gender", 2, "Male", 17.0), ("gender", 3, "nan", 100.0)]


def test_age_branch_when_no_gender_is_known(spark, tables):
    c, o = tables
    expected = [("age_bucket", 1, "<18", 9.5), ("age_bucket", 2, "18-29", 20.0),
                ("age_bucket", 3, "30-44", 0.0), ("age_bucket", 4, "45-59", 100.0),
                ("age_bucket", 5, "60+", 0.0)]
    nulled = c.withColumn("gender", F.lit(None).cast("string"))
    assert rows(report.order_total_report(nulled, o).orderBy("position")) == expected
    assert rows(report.order_total_report(c.drop("gender"), o).orderBy("position")) == expected


def test_gender_only_on_cancelled_orders_falls_back(spark, tables):
    c, o = tables
    c2 = c.withColumn("gender", F.when(F.col("Id") == "7", "Male"))
    got = rows(report.order_total_report(c2, o).orderBy("position"))
    assert [r[0] for r in got] == ["age_bucket"] * 5


def test_no_kept_pair_raises(spark, tables):
    c, o = tables
    only_cancelled = o.withColumn("Order_Status", F.lit("CANCELLED"))
    with pytest.raises(Exception, match="Nothing to report"):
        report.order_total_report(c, only_cancelled).collect()
    with pytest.raises(Exception, match="Nothing to report"):
        report.order_total_report(c, only_cancelled).count()
    with pytest.raises(RuntimeError):
        report.customer_order_rows(c, only_cancelled)


def test_crosstab_and_reconciliation_add_up(spark, tables):
    ct = rows(report.order_total_by_gender_and_age_bucket(*tables))
    assert sum(r[2] for r in ct) == 8 and sum(r[3] for r in ct) == 136.5
    assert rows(report.report_reconciliation(*tables)) == [(8, 136.5, 129.5, 7.0)]


def test_quantiles_are_exact_weighted(spark, tables):
    got = {r[0]: tuple(r[1:]) for r in rows(report.order_total_quantiles_by_age_bucket(*tables))}
    assert got["<18"] == (1, 3, 2.5, 10.0)
    assert got["30-44"] == (3, 0, None, None)


def test_key_detection_rules():
    assert detect_key(["\ufeffId", "x"]) == "\ufeffId"
    assert detect_key(["Name", "CustomerId"]) == "CustomerId"
    assert detect_key(["customer_id", "ID"]) is None


def test_salted_join_equals_plain_join(spark):
    # made-up keys: one hot key with many rows, duplicates on both sides, NULL and padded keys
    left = spark.createDataFrame([("70", "g1"), ("70", "g2"), ("1", "a"), (None, "n"), ("070", "z")],
                                 "k string, v string")
    right_rows = [("70", i) for i in range(200)] + [("1", 1), ("1", 2), (None, 3), ("70 ", 4)]
    right = spark.createDataFrame(right_rows, "k2 string, w int")
    plain = sorted(rows(join_inner(left, right, "k", "k2").select("k", "v", "w")))
    salted = sorted(rows(salted_inner_join(left, right, "k", "k2", hot_rows=16)
                         .select("k", "v", "w")))
    assert salted == plain and len(plain) == 2 * 200 + 2


def test_chart_series_and_bucket_operators(spark, tables):
    from exportlens.operators.aggregates import any_non_null, chart_series, sum_by_bucket, sum_by_key
    c, o = tables
    flags = any_non_null(c.withColumn("empty", F.lit(None).cast("string")), ["gender", "empty", "absent"])
    assert rows(flags) == [(True, False, False)]
    totals = sum_by_key(o, "Id", "Order_Total")
    series = rows(chart_series(totals, "Id", "total", "Id").orderBy("position"))
    assert [r[2] for r in series] == ["1", "10", "2", "3", "4", "5", "6", "7", "nan"]
    assert rows(sum_by_bucket(c.join(o, "Id"), "age", "Order_Total"))[0] == ("<18", 1, 9.5)


def test_salted_join_splits_a_hot_left_side(spark):
    # made-up copies: one customer row repeated many times, a few orders for it
    left = spark.createDataFrame([("9", "copy")] * 120 + [("1", "a")], "k string, v string")
    right = spark.createDataFrame([("9", 1), ("9", 2), ("1", 3), ("2", 4)], "k2 string, w int")
    plain = sorted(rows(join_inner(left, right, "k", "k2").select("k", "v", "w")))
    salted = salted_inner_join(left, right, "k", "k2", hot_rows=16)
    assert sorted(rows(salted.select("k", "v", "w"))) == plain and len(plain) == 241
    assert salted.select("k").distinct().count() == 2


def test_results_do_not_depend_on_partitioning(spark, data_root):
    c = spark.read.parquet(f"{data_root}/odd/customer_export.parquet")
    o = spark.read.parquet(f"{data_root}/odd/order_export.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, shuffle in ((1, "1"), (7, "3"), (16, "8")):
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            cc, oo = c.repartition(parts), o.repartition(parts)
            results.append((sorted(rows(report.order_total_by_gender_and_age_bucket(cc, oo)),
                                   key=str),
                            rows(report.order_total_report(cc, oo).orderBy("position"))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_salted_join_deals_a_key_that_is_hot_on_both_sides(spark):
    left = spark.createDataFrame([("9", i) for i in range(70)] + [("1", 0)], "k string, v int")
    right = spark.createDataFrame([("9", i) for i in range(50)] + [("1", 1)], "k2 string, w int")
    salted = rows(salted_inner_join(left, right, "k", "k2", hot_rows=16).select("k", "v", "w"))
    assert sorted(salted) == sorted([("9", v, w) for v in range(70) for w in range(50)] + [("1", 0, 1)])


def test_quantiles_do_not_depend_on_reused_exchanges(spark):
    # made-up histogram: negative, zero, close and far values, with weights
    hist = spark.createDataFrame([(1, v, 1 + v % 3) for v in range(-40, 400, 7)] + [(2, 10**9, 5), (2, 0, 1)], "g int, v long, n long")
    plain = {(g, v): sum(1 + x % 3 for x in range(-40, 400, 7) if x <= v) for g, v in [(1, v) for v in range(-40, 400, 7)]}
    plain |= {(2, 0): 1, (2, 10**9): 6}
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            assert {(r.g, r.v): r._cum for r in report.weighted_cumulative(hist, "g", "v", "n").collect()} == plain
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_report_reads_each_table_once(spark, tables, scratch):
    for name, table in zip(("customers", "orders"), tables):
        table.write.parquet(f"{scratch}/{name}")
    series = report.order_total_report(*(spark.read.parquet(f"{scratch}/{name}") for name in ("customers", "orders")))
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_project_rename_keeps_the_mapped_columns_in_order(spark):
    from exportlens.operators.relational import project_rename
    found = project_rename(spark.createDataFrame([("1", "a", "x")], "`first.Id` string, b string, c string"), {"c": "z", "first.Id": "id"})
    assert found.columns == ["z", "id"] and tuple(found.first()) == ("x", "1")


def test_repeated_rows_are_told_by_digests_and_nulls_keep_their_place(spark):
    from exportlens.plans import quality

    rows = [("a", None), (None, "a"), ("a", None), (None, None), ("ab", "c"), ("a", "bc"), ("", None)]
    counts = quality.repeated_row_counts({"t": spark.createDataFrame(rows, "x string, y string")})
    assert [tuple(r) for r in counts.collect()] == [("t", 7, 6, 1, 1)]
    assert "Aggregate [x" not in counts._jdf.queryExecution().optimizedPlan().toString()

"""Identity groups, scores, cohorts, items and the cube on small built tables."""

from datetime import date

import pytest

from exportlens.plans import customers, items, report


def orders(spark, rows):
    """rows: (Id, date, total, items[, status])"""
    full = [(*row, None)[:5] if len(row) < 5 else row for row in rows]
    return spark.createDataFrame(full, "Id string, Order_Datetime string, Order_Total string, Items string, Order_Status string").repartition(3)


def test_long_chains_and_an_address_of_thousands(spark):
    chain = [(f"{i:05d}", f"{n}@a.test") for i in range(300) for n in (i, i + 1)]
    shared = [(f"s{i}", " Office@B.test ") for i in range(3000)]
    alone = [("x", None), ("y", ""), ("z", " "), (None, "office@b.test"), ("é", "0@Á.test")]
    table = spark.createDataFrame(chain + shared + alone, "Id string, Email_Adress string").repartition(5)
    found = {r.Id: (r.person_id, r.ids) for r in customers.identity_groups(table).collect()}
    assert {found[f"{i:05d}"] for i in range(300)} == {("00000", 300)}
    assert {found[f"s{i}"] for i in range(3000)} == {("s0", 3000)}
    assert [found[i] for i in "xyzé"] == [("x", 1), ("y", 1), ("z", 1), ("é", 1)] and len(found) == 3304


def test_equals_score_alike(spark):
    rows = [(f"{i}", "01/01/22", "5", None) for i in range(6)] + [("a", "31/12/21", "5.0", None), ("b", "bad", "9", None), ("b", None, "x", None)]
    found = {r.Id: r for r in customers.rfm_scores(orders(spark, rows)).collect()}
    assert {(r.recency_score, r.frequency_score, r.value_score, r.recency_days) for i, r in found.items() if i.isdigit()} == {(1, 1, 1, 0)}
    assert (found["a"].recency_score, found["a"].value_score, found["a"].recency_days) == (1, 1, 1)
    assert (found["b"].recency_score, found["b"].recency_days, found["b"].frequency_score, found["b"].value_score) == (None, None, 5, 5)


def test_months_without_orders_stay_in_the_grid(spark):
    rows = [("1", "15/11/21", "10", None), ("2", "30/11/21", "x", None), ("1", "01/02/22", "5", None), ("1", "01/02/22", "5", None), ("3", "01/01/22", "1", None, "CANCELLED")]
    found = customers.cohort_retention(orders(spark, rows)).orderBy("months_since").collect()
    assert [tuple(r) for r in found] == [(date(2021, 11, 1), 0, 2, 2, 1.0, 10.0), (date(2021, 11, 1), 1, 2, 0, 0.0, 0.0),
                                         (date(2021, 11, 1), 2, 2, 0, 0.0, 0.0), (date(2021, 11, 1), 3, 2, 1, 0.5, 10.0)]


def test_large_baskets_and_common_items_are_split(spark, monkeypatch):
    rows = [("guest", None, None, "; ".join(f"item {i}" for i in range(40)))]
    rows += [(f"{i}", None, None, f"item {i % 40};; item {i * 7 % 40} ") for i in range(200)]
    table = orders(spark, rows)
    usual = sorted(tuple(r) for r in items.recommendations(table).collect())
    monkeypatch.setattr(items, "LARGE_BASKET", 7)
    monkeypatch.setattr(items, "COMMON_ITEM", 5)
    assert sorted(tuple(r) for r in items.recommendations(table).collect()) == usual
    assert "guest" not in {row[0] for row in usual} and len({row[0] for row in usual}) == 200


def test_cube_keeps_unknown_values_apart_from_subtotals(spark):
    people = spark.createDataFrame([("1", None, None), ("2", "F", "20")], "Id string, gender string, age string")
    cube = report.dashboard_cube(people, orders(spark, [("1", "bad", "3", None), ("2", "01/01/22", "4", None), ("2", "01/01/22", "4", None)]))
    found = {(r.by_month, r.by_gender, r.by_age_bucket, r.gender): (r.pairs, r.customers, r.total) for r in cube.where("not by_month and not by_age_bucket").collect()}
    assert found == {(False, False, False, None): (3, 2, 11.0), (False, True, False, None): (1, 1, 3.0), (False, True, False, "F"): (2, 1, 8.0)}


def test_an_empty_cube_is_an_error(spark, scratch):
    from exportlens.sinks.tables import publish

    people = spark.createDataFrame([("1", None, None)], "Id string, gender string, age string")
    cube = report.dashboard_cube(people, orders(spark, [("1", None, "3", None, "CANCELLED")]))
    with pytest.raises(RuntimeError, match="Nothing to report"):
        publish(cube, f"{scratch.rsplit('/', 1)[1].replace('-', '_')}.cube", scratch, if_empty=report.EMPTY_MESSAGE)


def test_baskets_with_common_items_are_scored_where_they_lie(spark, monkeypatch):
    table = orders(spark, [(f"{i}", None, None, f"item {i % 6}; item {i * 5 % 7}") for i in range(60)])
    monkeypatch.setattr(items, "COMMON_ITEM", 5)
    offers = items.recommendations(table)
    found = sorted(tuple(r) for r in offers.collect())
    assert "_hot_key" not in offers._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(items, "MOST_SENT_PAIRS", 0)
    assert found and sorted(tuple(r) for r in items.recommendations(table).collect()) == found


def test_cube_counts_a_customer_once_in_every_grouping(spark, monkeypatch):
    monkeypatch.setattr(report, "CUBE_ROWS_PER_TASK", 2, raising=False)
    people = spark.createDataFrame([(f"{i}", "F" if i % 2 else None, "20") for i in range(12)], "Id string, gender string, age string")
    cube = report.dashboard_cube(people, orders(spark, [(f"{i % 12}", f"01/0{1 + i % 5}/22", "1", None) for i in range(60)]))
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.by_month, r.by_gender, r.by_age_bucket, r.gender): (r.pairs, r.customers) for r in cube.where("not by_month").collect()}
    assert found == {(False, by, bucket, None): (30, 6) if by else (60, 12) for by in (False, True) for bucket in (False, True)} | {
        (False, True, bucket, "F"): (30, 6) for bucket in (False, True)}

"""Order changes and facts from small made-up deliveries."""

import uuid
from datetime import date, datetime

from exportlens.plans import history
from exportlens.plans.order_log import order_facts, record_order_changes

FILES = "file_id long, folder string, file_name string, arrived_at timestamp, body string"
FOLDER = "exports/2022-01-03/run-1"


def orders(number, *rows, name="Orders.csv", folder=FOLDER, header="Id,Order_Total"):
    return (number, folder, name, datetime(2022, 1, number), "\n".join([header, *rows]))


def test_every_delivery_logs_what_it_changed(spark, scratch):
    rows = [
        orders(1, "1,10", "1,10", ",5", name="Order.csv"), orders(2, "1,10", ",5", "2,7"), orders(3, "9,9", name="Order.csv"),
        orders(4, "3,3", header="CustomerId,Order_Total"), orders(5), orders(6, "2,7", ",5", "1,10"), orders(7, "2,8", ",5", "1,10"),
        orders(8, "1,1", folder="other"), orders(9, "1,1", folder="other", name="orders.csv"),
    ]
    table = f"t_{uuid.uuid4().hex[:10]}.changes"

    def record(deliveries):
        found = record_order_changes(spark.createDataFrame(deliveries, FILES), table, scratch)
        return sorted((r.file_id, r.Id or "", r.Order_Total, r.change) for r in found.collect())

    expected = [(1, "", "5", 1), (1, "1", "10", 2), (2, "1", "10", -1), (2, "2", "7", 1), (7, "2", "7", -1), (7, "2", "8", 1), (8, "1", "1", 1)]
    assert record(rows) == expected
    assert record(rows) == expected
    assert record(rows[:7]) == expected
    assert record([orders(1, "4,4", folder="third")]) == [(1, "", "5", 1), (1, "1", "10", 2), (1, "4", "4", 1), *expected[2:]]


def test_facts_name_the_customer_as_known_on_the_export_date(spark):
    people = lambda number, day, *rows: (number, f"exports/2022-01-{day:02d}/run-1", "Customers.csv", datetime(2022, 2, number), "\n".join(["Id,gender,age", *rows]))
    rows = [
        orders(1, "1,03/01/22,1e2", "1,03/01/22,1e2", "2,31/02/22,x", ",,", header="Id,Order_Datetime,Order_Total"), orders(2, "1,1", folder="no date"),
        people(1, 1, "1,F,17.9", "1,M,30"), people(2, 5, "1,X,70", "2,X,1"), people(3, 3), people(4, 1, "1,F,1", "1,F,20"),
    ]
    found = sorted(map(tuple, order_facts(spark.createDataFrame(rows, FILES)).collect()), key=lambda r: r[2] or "")
    known = (FOLDER, date(2022, 1, 3), "1", date(2022, 1, 3), None, None, 100.0, date(2022, 1, 1), "F", "18-29")
    nobody = (None, None, None)
    assert found == [(FOLDER, date(2022, 1, 3), None, None, None, None, 0.0, *nobody), known, known,
                     (FOLDER, date(2022, 1, 3), "2", None, None, None, 0.0, *nobody)]
    assert order_facts(spark.createDataFrame([], FILES)).count() == 0


def test_facts_are_the_same_from_many_small_tasks(spark, monkeypatch):
    rows = [orders(number, f"{number},{number}", folder=f"exports/2022-01-{number:02d}/run-1") for number in range(1, 13)]
    found = lambda: sorted((r.folder, r.Id, r.value) for r in order_facts(spark.createDataFrame(rows, FILES)).collect())
    usual = found()
    monkeypatch.setattr(history, "CHARACTERS_PER_TASK", 20)
    assert usual == found() == [(f"exports/2022-01-{n:02d}/run-1", f"{n}", float(n)) for n in range(1, 13)]

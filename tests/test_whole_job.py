"""Loading, reporting and logging all folders as one release."""

from datetime import datetime

import pytest

from exportlens.plans import whole_job
from exportlens.plans.folders import DropSet
from exportlens.sinks.releases import Release, released_table

CUSTOMERS = "Id,gender,age,Notes\n1,Female,30,vip\n2,Male,40,\n"
ORDERS = "CustomerId,Order_Total,Order_Status\n1,10,\n1,5,CANCELLED\n2,7,COMPLETE\n"


def drops(spark, files):
    """files: {(folder, file_name): body}"""
    rows = [(i, folder, name, datetime(2022, 1, 1), body) for i, ((folder, name), body) in enumerate(files.items())]
    return DropSet.from_bodies(spark, spark.createDataFrame(rows, "file_id long, folder string, file_name string, arrived_at timestamp, body string"), staged=True)


def rows(spark, root, table, *columns):
    return sorted((tuple(r) for r in released_table(spark, root, table).select(*columns).collect()), key=str)


def test_log_counts_what_was_loaded(spark, scratch):
    files = {("a", "Customers.csv"): CUSTOMERS, ("a", "Orders.csv"): ORDERS, ("b", "Customers.csv"): CUSTOMERS,
             ("c", "Customers.csv"): "Id,Id\n1,2\n", ("c", "Order.csv"): ORDERS}
    whole_job.run(drops(spark, files), scratch)
    assert rows(spark, scratch, "log", "*") == [("a", "Customers.csv", 2, "Orders.csv", 3, "ok", 2, 17.0), ("b", "Customers.csv", 2, None, 0, "missing_file", 0, None),
                                                ("c", "Customers.csv", 0, "Order.csv", 3, "bad_header", 0, None)]
    assert rows(spark, scratch, "series", "folder", "label", "total")[:2] == [("a", "Female", 10.0), ("a", "Male", 7.0)]
    assert [r[1] for r in rows(spark, scratch, "customers", "Id", "others") if r[0] == "1"] == [{"Notes": "vip"}] * 2


def test_an_empty_load_keeps_old_rows_and_does_not_report_them(spark, scratch):
    whole_job.run(drops(spark, {("a", "Customers.csv"): CUSTOMERS, ("a", "Orders.csv"): ORDERS}), scratch)
    whole_job.run(drops(spark, {("a", "Customers.csv"): "Id,gender\n", ("a", "Orders.csv"): ORDERS.replace("7", "8")}), scratch)
    assert rows(spark, scratch, "log", "customers_rows", "orders_rows", "status", "kept_pairs") == [(0, 3, "no_key", 0)]
    assert rows(spark, scratch, "customers", "Id") == [("1",), ("2",)]
    assert rows(spark, scratch, "orders", "Order_Total") == [("10",), ("5",), ("8",)]


def test_a_stop_between_any_two_writes_leaves_the_last_release(spark, scratch, monkeypatch):
    first = {("a", "Customers.csv"): CUSTOMERS, ("a", "Orders.csv"): ORDERS}
    whole_job.run(drops(spark, first), scratch)
    names = ("customers", "orders", "series", "log")
    before = [rows(spark, scratch, name, "*") for name in names]
    changed = drops(spark, {key: body.replace("Male", "Other") for key, body in first.items()})
    usual = Release.write
    for last in ("customers", "series", "log"):
        def write(self, name, written):
            result = usual(self, name, written)
            if name == last:
                raise InterruptedError
            return result

        monkeypatch.setattr(Release, "write", write)
        with pytest.raises(InterruptedError):
            whole_job.run(changed, scratch)
        assert [rows(spark, scratch, name, "*") for name in names] == before

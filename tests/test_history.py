"""Histories stay right when folders come late, again, or twice."""

import uuid
from datetime import date, datetime

from exportlens.plans import history
from exportlens.plans.folders import DropSet

FILES = "file_id long, folder string, file_name string, arrived_at timestamp, body string"


def customers(spark, number, day, *people):
    """One customers file of a folder; people: (Id, gender)"""
    body = "Id,gender\n" + "".join(f"{i},{gender}\n" for i, gender in people)
    row = (number, f"exports/2022-01-{day:02d}/run-1", "Customers.csv", datetime(2022, 3, 1), body)
    return DropSet.from_bodies(spark, spark.createDataFrame([row], FILES))


def test_a_late_folder_splits_a_version_and_merging_again_changes_nothing(spark, scratch):
    database = f"t_{uuid.uuid4().hex[:10]}"

    def merge(*file):
        found = history.merge_customer_versions(customers(spark, *file), database, scratch)
        return sorted((r.Id, r.gender or "", r.valid_from.day, r.valid_to and r.valid_to.day) for r in found.collect())

    merge(1, 3, ("1", "F"), ("2", "M"))
    assert merge(2, 9, ("1", "F"), ("2", "")) == [("1", "F", 3, None), ("2", "", 9, None), ("2", "M", 3, 9)]
    late = 3, 6, ("1", "X"), ("2", "M")
    split = [("1", "F", 3, 6), ("1", "F", 9, None), ("1", "X", 6, 9), ("2", "", 9, None), ("2", "M", 3, 9)]
    assert merge(*late) == split
    assert merge(*late) == split


def test_later_deliveries_leave_earlier_reports_alone(spark, scratch):
    people, orders = "Id,gender,age\n1,,20\n2,nan,20\n3,F,20\n", "Id,Order_Total\n1,10\n2,20\n3,30\n"
    rows = [(1, "a", "Customers.csv", datetime(2022, 1, 1, 20), people), (2, "a", "Orders.csv", datetime(2022, 1, 2, 20), orders),
            (3, "a", "Orders.csv", datetime(2022, 1, 4), "Id\n"), (4, "a", "Orders.csv", datetime(2022, 1, 5), orders.replace("10", "11"))]
    table = f"t_{uuid.uuid4().hex[:10]}.reports"

    def record(deliveries):
        found = history.record_reports(spark.createDataFrame(deliveries, FILES), table, scratch)
        return sorted((r.report_date, r.position or 0, r.status, r.label, r.total, r.previous_total) for r in found.collect())

    first = record(rows[:2])
    assert first == [(date(2022, 1, 1), 0, "missing_file", None, None, None), (date(2022, 1, 2), 1, "ok", "F", 30.0, None),
                     (date(2022, 1, 2), 2, "ok", "nan", 20.0, None), (date(2022, 1, 2), 3, "ok", "nan", 10.0, None)]
    later = record(rows)
    assert later == first + [(date(2022, 1, 4), 0, "no_key", None, None, None), (date(2022, 1, 5), 1, "ok", "F", 30.0, 30.0),
                             (date(2022, 1, 5), 2, "ok", "nan", 20.0, 20.0), (date(2022, 1, 5), 3, "ok", "nan", 11.0, 10.0)]
    assert record(rows) == later


def test_tasks_parse_a_bounded_amount_of_text(spark, monkeypatch):
    from exportlens.plans import history

    monkeypatch.setattr(history, "CHARACTERS_PER_TASK", 100, raising=False)
    files = spark.range(40).selectExpr("id AS file_id", "'f' AS folder", "'Orders.csv' AS file_name", "timestamp '2022-01-01' AS arrived_at",
                                       "concat('Id,Items\\n', id % 30, ',', repeat('x', 50)) AS body")
    _log, parsed = history.parsed_bodies(files)
    assert parsed.where("row_no = 1").count() == 30 and len(parsed.inputFiles()) > 8

"""Per-folder jobs and the single-folder run on small hand-written drop folders."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from exportlens.plans import folders
from exportlens.sources.drops import locate_first_available

C_HEAD = "Id,Full_Name,Address,age,gender,Latitude,Longitude,Email_Adress"
O_HEAD = "Id,Order_Datetime,Order_Status,Order_Total,Items,Total_sales,Order_Count,Rating,Average_Rating"
# Made-up drop folders: a normal run, one with both orders names, one with a
# CustomerId key, one missing its orders file, one whose orders are all cancelled
# and one whose first-choice orders file is empty.
FILES = {
    ("exports/2021-09-07/run-1", "Customers.csv"):
        f"{C_HEAD}\r\n1,A,x,17.9,Female,,,a@x.test\r\n2,B,x,40,Male,,,b@x.test\r\n",
    ("exports/2021-09-07/run-1", "Orders.csv"):
        f"{O_HEAD}\r\n1,01/09/21,COMPLETE,10,i,1,1,1,1\r\n2,01/09/21,,5,i,1,1,1,1\r\n2,01/09/21,CANCELLED,99,i,1,1,1,1",
    ("exports/2021-09-07/run-2", "Customers.csv"): f"{C_HEAD}\n7,G,x,30,,,,g@x.test\n",
    ("exports/2021-09-07/run-2", "Orders.csv"): f"{O_HEAD}\n7,02/09/21,COMPLETE,3e2,i,1,1,1,1\n",
    ("exports/2021-09-07/run-2", "Order.csv"): f"{O_HEAD}\n7,02/09/21,COMPLETE,1,i,1,1,1,1\n",
    ("exports/2021-09-08/run-3", "Customers.csv"): f"{C_HEAD}\n9,I,x,30,Male,,,i@x.test\n",
    ("exports/2021-09-08/run-3", "Order.csv"):
        "CustomerId,Order_Datetime,Order_Status,Order_Total\n9,03/09/21,COMPLETE,4\n",
    ("exports/2021-09-08/run-4", "Customers.csv"): f"{C_HEAD}\n5,E,x,30,Male,,,e@x.test\n",
    ("exports/2021-09-09/run-5", "Customers.csv"): f"{C_HEAD}\n6,F,x,30,Male,,,f@x.test\n",
    ("exports/2021-09-09/run-5", "Orders.csv"): f"{O_HEAD}\n6,03/09/21,CANCELLED,4,i,1,1,1,1\n",
    ("exports/2021-09-09/run-7", "Customers.csv"): f"{C_HEAD}\n7,G,x,30,Male,,,g@x.test\n",
    ("exports/2021-09-09/run-7", "Orders.csv"): "",
    ("exports/2021-09-09/run-7", "Order.csv"): f"{O_HEAD}\n7,03/09/21,COMPLETE,4,i,1,1,1,1\n",
}


@pytest.fixture()
def drops(spark, scratch):
    log = []
    for i, ((folder, name), text) in enumerate(sorted(FILES.items())):
        path = os.path.join(scratch, folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
        log.append((i, folder, name))
    log_df = spark.createDataFrame(log, "file_id long, folder string, file_name string") \
        .withColumn("arrived_at", F.current_timestamp())
    return folders.DropSet.from_root(spark, scratch, log_df)


def test_csv_to_report_statuses_and_series(drops):
    got = sorted(tuple(r) for r in folders.csv_to_report(drops).collect())
    assert ("exports/2021-09-07/run-1", "ok", "gender", 1, "Female", 10.0) in got
    assert ("exports/2021-09-07/run-1", "ok", "gender", 2, "Male", 5.0) in got
    assert ("exports/2021-09-07/run-2", "ok", "age_bucket", 3, "30-44", 300.0) in got
    assert ("exports/2021-09-08/run-3", "ok", "gender", 1, "Male", 4.0) in got
    assert ("exports/2021-09-08/run-4", "missing_file", None, None, None, None) in got
    assert ("exports/2021-09-09/run-5", "empty", None, None, None, None) in got


def test_load_statuses_reject_unknown_columns(drops, scratch):
    table = f"t_{uuid.uuid4().hex[:8]}.orders"
    st = {r.folder[-5:]: (r.file_name, r.rows_loaded, r.status) for r in
          folders.load_folders_by_replace(drops, "orders", table, f"{scratch}/t").collect()}
    assert st["run-3"] == ("Order.csv", 0, "failed")
    assert st["run-4"] == (None, 0, "missing_file")
    assert st["run-2"] == ("Orders.csv", 1, "loaded")
    final = drops.spark.table(table).collect()
    assert [r.Id for r in final] == ["6"]


def test_locate_names_every_file_tried():
    with pytest.raises(FileNotFoundError, match="Orders.csv or .*Order.csv"):
        locate_first_available(["Customers.csv"], ["Orders.csv", "Order.csv"], "/drop/run-9")


def test_run_folder_twice_gives_same_series(spark, scratch, drops):
    folder = os.path.join(scratch, "exports/2021-09-07/run-1")
    db = f"t_{uuid.uuid4().hex[:8]}"
    first = sorted(tuple(r) for r in folders.run_folder(spark, folder, db, f"{scratch}/w").collect())
    again = sorted(tuple(r) for r in folders.run_folder(spark, folder, db, f"{scratch}/w").collect())
    assert first == again == [("gender", 1, "Female", 10.0), ("gender", 2, "Male", 5.0)]
    assert os.path.exists(os.path.join(folder, "Orders.csv"))


def test_staged_parse_follows_folder_changes(spark, scratch, drops):
    import tempfile
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = folders.DropSet.from_stage(spark, scratch, drops.log, stage)
    n_first = first.recs.count()
    again = folders.DropSet.from_stage(spark, scratch, drops.log, stage)
    assert again.recs.count() == n_first and len(os.listdir(stage)) == 1
    extra = os.path.join(scratch, "exports/2021-09-10/run-6/Customers.csv")
    os.makedirs(os.path.dirname(extra))
    with open(extra, "w", encoding="utf-8") as f:
        f.write(f"{C_HEAD}\n8,H,x,30,Male,,,h@x.test\n")
    changed = folders.DropSet.from_stage(spark, scratch, drops.log, stage)
    assert changed.recs.count() == n_first + 2 and len(os.listdir(stage)) == 2


def test_an_empty_first_choice_is_still_chosen(drops):
    picked = {(r.folder[-5:], r.side): (r.file_name, r.data_rows)
              for r in folders.scan_first_available(drops).collect()}
    assert picked[("run-7", "orders")] == ("Orders.csv", 0)
    assert picked[("run-4", "orders")] == (None, None)
    statuses = {r.folder[-5:]: r.status for r in folders.csv_to_report(drops).collect()}
    assert statuses["run-7"] == "no_key"


def test_scan_first_available_reads_only_the_chosen_file(spark, scratch, drops):
    from exportlens.sources.drops import ORDERS_NAMES, scan_first_available
    name, recs = scan_first_available(spark, os.path.join(scratch, "exports/2021-09-07/run-2"),
                                      ORDERS_NAMES)
    rows = {(r.file_name, r.row_no): r.cells[3] for r in recs.collect()}
    assert name == "Orders.csv" and rows == {("Orders.csv", 0): "Order_Total", ("Orders.csv", 1): "3e2"}
    with pytest.raises(FileNotFoundError, match="run-4/Orders.csv or .*run-4/Order.csv"):
        scan_first_available(spark, os.path.join(scratch, "exports/2021-09-08/run-4"), ORDERS_NAMES)


def test_load_reports_count_the_written_rows_and_are_kept(spark, scratch, drops):
    from exportlens.sources.tables import ORDER_COLUMNS
    table = f"t_{uuid.uuid4().hex[:8]}.orders"
    for load, rows in ((folders.append_deliveries, 7), (folders.replace_deliveries, 1)):
        report = load(drops, ["Orders.csv", "Order.csv"], ORDER_COLUMNS, f"{table}_{rows}", f"{scratch}/{rows}")
        assert sorted(tuple(r)[3:] for r in report.collect()) == [(0, "empty"), (0, "failed"), (1, "loaded"), (1, "loaded"), (1, "loaded"), (1, "loaded"), (3, "loaded")]
        assert spark.table(f"{table}_{rows}").count() == rows and spark.table(f"{table}_{rows}_loads").count() == 7

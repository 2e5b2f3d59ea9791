"""Reorder chances: what they are learned from, and how good they are on months they have not seen."""

import os
import uuid
from datetime import date

from pyspark.sql import functions as F

from exportlens.plans.reorders import predict_reorders
from exportlens.sources.tables import loaded_orders

ORDERS = "Id string, Order_Datetime string, Order_Status string, Order_Total string"


def predicted(spark, rows, scratch):
    table = f"t_{uuid.uuid4().hex[:10]}.reorders"
    found = predict_reorders(spark.createDataFrame(rows, ORDERS), table, scratch)
    return {r.Id: r for r in found.collect()}, {r.Id: r for r in spark.table(table).collect()}


def test_the_latest_month_has_no_part_in_its_own_prediction(spark, scratch):
    months = ["10/21", "11/21", "12/21", "01/22"]
    regular = [(f"r{i}", f"05/{m}", None, "1") for i in range(60) for m in months]
    once = [(f"o{i}", f"05/{months[i % 2]}", "COMPLETE", "1") for i in range(60)]
    odd = [("r1", "05/10/21", None, None), ("x", "05/11/21", "CANCELLED", "1"), ("y", "n/a", None, "1"), (None, "05/11/21", None, "1"), ("new", "09/02/22", None, "1")]
    latest = [(f"r{i}", "06/02/22", None, "1") for i in range(60)]
    found, following = predicted(spark, regular + once + odd + latest, scratch)
    without, _ = predicted(spark, regular + once + odd, scratch)
    assert set(found) == {i for i, *_ in regular + once} and set(following) == {*found, "new"}
    assert found["r1"].earlier_orders == 5 and found["r2"].ordered and not found["o1"].ordered
    assert found["r2"].probability > 0.8 and found["o1"].probability < 0.4
    assert {i: r.probability for i, r in found.items()} == {i: r.probability for i, r in without.items()}
    assert following["r2"].month == date(2022, 3, 1)


def test_short_records_and_none(spark, scratch):
    assert predicted(spark, [], scratch) == ({}, {})
    found, following = predicted(spark, [("a", "05/12/21", None, "1"), ("a", "06/12/21", None, "1")], scratch)
    assert found == {} and following["a"].probability == 0.5 and following["a"].month == date(2022, 1, 1)


def test_better_than_the_true_share_for_everyone(spark, scratch):
    orders = loaded_orders(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    found = predict_reorders(orders, f"t_{uuid.uuid4().hex[:10]}.reorders", scratch)
    outcome = F.col("ordered").cast("double")
    error, share = found.agg(F.avg((outcome - F.col("probability")) ** 2), F.avg(outcome)).first()
    assert error <= 0.8 * share * (1 - share)

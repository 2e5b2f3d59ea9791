"""Plan shape: no Python in the hot path, pruned scans, map-side aggregation."""

from exportlens import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_pre_aggregated(spark, data_root):
    p = plan(jobs.order_total_report(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "partial_sum" in p and "partial_count" in p


def test_scans_read_only_needed_columns(spark, data_root):
    p = plan(jobs.order_total_by_status(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<Order_Status:string,Order_Total:string>" in p


def test_status_filter_reaches_the_scan(spark, data_root):
    p = plan(jobs.order_total_report(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(Id)" in p

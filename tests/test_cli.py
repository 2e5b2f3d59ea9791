"""The command-line entry point."""

from exportlens.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "order_total_report" in listed and listed == job_names()


def test_writes_a_job_result(spark, data_root, scratch):
    out = f"{scratch}/sum_by_key"
    assert main(["sum_by_key", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{data_root}/sf0.001/order_export.parquet").select("Id").distinct().count()

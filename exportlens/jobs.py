"""One function per job over a folder of loaded tables, each ``(spark, data_dir)``.

``data_dir`` holds ``customer_export.parquet`` and ``order_export.parquet``,
the all-text customers and orders tables as loaded from the shop's CSV files,
and ``export_files.parquet``, the log of delivered files with their text.
Each function returns a lazy DataFrame; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exportlens.operators.aggregates import sum_by_key as _sum_by_key
from exportlens.operators.relational import blank_to_null as _blank_to_null
from exportlens.operators.relational import exclude_status as _exclude_status
from exportlens.plans import customers, deliveries, items, quality, reorders, report
from exportlens.session import table_root
from exportlens.sinks.tables import publish
from exportlens.sources.tables import (DELIVERIES_TABLE, loaded_customers, loaded_orders,
                                       read_table)

# Keys with at least this many order rows are salted in joins that output pairs.
HOT_KEY_ROWS = 1_000_000
QUARANTINE_TOTALS = "quarantine.unparsable_order_totals"
DASHBOARD = "dashboard.order_cube"
REORDERS = "predictions.reorders"


def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return loaded_customers(spark, data_dir), loaded_orders(spark, data_dir)


def order_total_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report: order value by gender, or by age bucket when no gender is known."""
    return report.order_total_report(*_both(spark, data_dir))


def order_total_by_gender_and_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.order_total_by_gender_and_age_bucket(*_both(spark, data_dir))


def order_total_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.order_total_by_age_bucket(*_both(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_reconciliation(*_both(spark, data_dir))


def approx_distinct_customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.distinct_customers_by_gender(*_both(spark, data_dir))


def approx_order_total_quantiles_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.order_total_quantiles_by_age_bucket(*_both(spark, data_dir))


def order_total_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.order_total_by_month(loaded_orders(spark, data_dir))


def order_total_by_month_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.order_total_by_month_and_gender(*_both(spark, data_dir))


def order_trends_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.order_trends_by_age_bucket(*_both(spark, data_dir))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (customer row, order row) pair on equal Id text, any status."""
    return report.kept_pair_rows(*_both(spark, data_dir), hot_rows=HOT_KEY_ROWS,
                                 keep_status=True, kept_only=False)


def customer_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.customer_order_rows(*_both(spark, data_dir), hot_rows=HOT_KEY_ROWS)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _blank_to_null(loaded_orders(spark, data_dir))


def exclude_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exclude_status(loaded_orders(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sum_by_key(loaded_orders(spark, data_dir), "Id", "Order_Total")


def number_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.number_or_default_profile(loaded_orders(spark, data_dir))


def int_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.int_or_null_profile(loaded_customers(spark, data_dir))


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bucketize_profile(loaded_customers(spark, data_dir))


def order_total_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_total_by_status(loaded_orders(spark, data_dir))


def status_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_value_profile(loaded_orders(spark, data_dir))


def gender_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gender_value_profile(*_both(spark, data_dir))


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _both(spark, data_dir)
    return quality.column_fill_profile({"customer_export": c, "order_export": o})


def repeated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _both(spark, data_dir)
    return quality.repeated_row_counts({"customer_export": c, "order_export": o})


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _both(spark, data_dir)
    return quality.orphan_orders(o, c)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customers_without_orders(*_both(spark, data_dir))


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_customer_ids(*_both(spark, data_dir))


def unparsable_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of order rows with unreadable totals, published as the catalog
    table ``quarantine.unparsable_order_totals`` (see ``session.table_root``)."""
    rows = quality.unparsable_order_totals(loaded_orders(spark, data_dir))
    return publish(rows, QUARANTINE_TOTALS,
                   f"{table_root(spark)}/quarantine/unparsable_order_totals")


def unbucketed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unbucketed_ages(loaded_customers(spark, data_dir))


def unparsable_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsable_order_dates(loaded_orders(spark, data_dir))


def orphan_id_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _both(spark, data_dir)
    return quality.orphan_id_candidates(o, c)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value and customers by month, gender and age bucket with all subtotals, published as
    the catalog table ``dashboard.order_cube``. Fails, and keeps the old table, when nothing is left to report."""
    cube = report.dashboard_cube(*_both(spark, data_dir))
    return publish(cube, DASHBOARD, f"{table_root(spark)}/dashboard/order_cube", if_empty=report.EMPTY_MESSAGE)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer Ids that belong to one person, by shared e-mail addresses."""
    return customers.identity_groups(loaded_customers(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordering customer scored by recency, frequency and value."""
    return customers.rfm_scores(loaded_orders(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return customers.cohort_retention(loaded_orders(spark, data_dir))


def reorder_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to order in the latest month, and whether they did; the next month's chances are published
    as the catalog table ``predictions.reorders``."""
    return reorders.predict_reorders(loaded_orders(spark, data_dir), REORDERS, f"{table_root(spark)}/predictions/reorders")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five items for every customer that buyers of the same items bought."""
    return items.recommendations(loaded_orders(spark, data_dir))


def best_selling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's items by the orders that name them, with their rank in the month before."""
    return items.best_sellers(loaded_orders(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay and redelivery flag for every delivered export file."""
    return deliveries.late_deliveries(read_table(spark, data_dir, DELIVERIES_TABLE))

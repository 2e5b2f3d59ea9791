"""What every delivery changed in the orders of its drop folder, and the typed order table that results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlens.functions.buckets import bucket_label
from exportlens.functions.values import int_or_null, number_as_double, order_date
from exportlens.plans.folders import export_date
from exportlens.plans.history import customer_versions, parsed_bodies
from exportlens.sinks import tables as sink
from exportlens.sources.drops import CUSTOMERS_NAMES, ORDERS_NAMES, file_facts, fits_columns, table_rows
from exportlens.sources.tables import CUSTOMER_COLUMNS, ORDER_COLUMNS


def loadable_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows (content, row_no, columns) of the parsed bodies that fit the columns and have data."""
    recs = parsed.select(F.col("content").alias("folder"), F.lit("").alias("file_name"), "row_no", "cells")
    facts = file_facts(recs).where(fits_columns(F.col("header"), columns) & (F.col("data_rows") > 0))
    return table_rows(recs, facts, columns).withColumnRenamed("folder", "content").drop("file_name")


def orders_in_force(log: DataFrame, loadable: DataFrame) -> DataFrame:
    """Per delivery of an orders file: the content that holds the folder's orders after and before it.

    log: file_id, folder, file_name, arrived_at, content. The latest body of the first of ORDERS_NAMES that was ever
    delivered counts. One that is not among the loadable contents leaves the orders as they are; ``before`` and ``after`` are
    NULL as long as there are none.
    """
    so_far = Window.partitionBy("folder").orderBy("arrived_at", "file_id")
    latest = [F.last(F.when(F.col("file_name") == name, F.col("content")), ignorenulls=True).over(so_far) for name in ORDERS_NAMES]
    files = log.where(F.col("file_name").isin(*ORDERS_NAMES)).withColumn("_chosen", F.coalesce(*latest))
    files = files.join(loadable.select(F.col("content").alias("_loads")).distinct(), F.col("_chosen") == F.col("_loads"), "left")
    after = files.withColumn("after", F.last("_loads", ignorenulls=True).over(so_far))
    return after.select("file_id", "folder", "arrived_at", "after", F.lag("after").over(so_far).alias("before"))


def order_changes(deliveries: DataFrame) -> DataFrame:
    """Per delivery and distinct order row: how many copies of the row it added (or, below 0, withdrew).

    deliveries: file_id, folder, file_name, arrived_at, body; all those of each folder so far. Summed over a folder's
    deliveries, ``change`` gives its current orders. NULL cells are equal. Bodies that are delivered again are parsed once, and
    a delivery that leaves the file in force alone reads no rows at all.
    """
    log, parsed = parsed_bodies(deliveries.where(F.col("file_name").isin(*ORDERS_NAMES)))
    rows = sink.written_once(loadable_rows(parsed, ORDER_COLUMNS))
    replaced = orders_in_force(log, rows).where(~F.col("after").eqNullSafe(F.col("before")))
    sides = F.array(F.struct(F.col("after").alias("content"), F.lit(1).alias("copies")), F.struct(F.col("before").alias("content"), F.lit(-1).alias("copies")))
    return (replaced.select("folder", "file_id", F.inline(sides)).join(rows, "content")
            .groupBy("folder", "file_id", *ORDER_COLUMNS).agg(F.sum("copies").alias("change")).where("change != 0"))


def record_order_changes(deliveries: DataFrame, table: str, root: str) -> DataFrame:
    """Keep the order changes of the delivered folders in ``table``, and return all it holds.

    The changes of a folder replace those that the table has of it, so the same deliveries add nothing when they are taken in
    again. Other folders' changes stay.
    """
    spark = deliveries.sparkSession
    changes = order_changes(deliveries)
    if spark.catalog.tableExists(table):
        changes = changes.unionByName(spark.table(table).join(deliveries.select("folder").distinct(), "folder", "left_anti"))
    return sink.publish(changes, table, root)


def order_facts(deliveries: DataFrame) -> DataFrame:
    """Every current order with its date and value, and its customer as known on the order's export date.

    deliveries: as in :func:`order_changes`, with the customers files. Repeated, cancelled and unmatched orders stay. A folder's
    customers are those of its latest file that loads. Of a customer's versions the one in force on the export date counts, so
    later exports never change a row. Folders without a real date in their name are left out.
    """
    log, parsed = parsed_bodies(deliveries.where(F.col("file_name").isin(*ORDERS_NAMES, *CUSTOMERS_NAMES)))
    log = log.withColumn("export_date", export_date(F.col("folder"))).where(F.col("export_date").isNotNull())

    rows = sink.written_once(loadable_rows(parsed, ORDER_COLUMNS))
    standing = orders_in_force(log, rows).groupBy("folder").agg(F.max_by("after", F.struct("arrived_at", "file_id")).alias("content"))
    orders = standing.join(rows, "content").withColumn("export_date", export_date(F.col("folder")))

    people = loadable_rows(parsed, CUSTOMER_COLUMNS)
    loaded = log.where(F.col("file_name").isin(*CUSTOMERS_NAMES)).join(people.select("content").distinct(), "content")
    latest = loaded.groupBy("folder", "export_date").agg(F.max_by(F.struct("file_id", "content"), F.struct("arrived_at", "file_id")).alias("file"))
    named = latest.select("folder", "export_date", "file.*").join(people, "content").where(F.col("Id").isNotNull())
    state = F.max_by(F.struct(*CUSTOMER_COLUMNS[1:]), F.struct("folder", "file_id", "row_no")).alias("state")
    versions = customer_versions(named.groupBy("Id", "export_date").agg(state).select("Id", "export_date", "state.*"))
    known = versions.select(F.col("Id").alias("_id"), "valid_from", "valid_to", "gender", bucket_label(int_or_null("age")).alias("age_bucket"))

    held = (F.col("Id") == F.col("_id")) & (F.col("valid_from") <= F.col("export_date")) & (F.col("export_date") < F.coalesce("valid_to", F.lit("9999-12-31").cast("date")))
    return orders.join(known, held, "left").select(
        "folder", "export_date", "Id", order_date("Order_Datetime").alias("order_date"), "Order_Status", "Items",
        number_as_double("Order_Total").alias("value"), "valid_from", "gender", "age_bucket")

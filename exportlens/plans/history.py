"""What held when: versions of every customer, and the report of every drop folder as of each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlens.operators.aggregates import NULL_LABEL
from exportlens.plans.deliveries import utc_date
from exportlens.plans.folders import DropSet, csv_to_report, export_date, latest_customers
from exportlens.sinks import tables as sink
from exportlens.sources.csv_text import body_lines, records
from exportlens.sources.tables import CUSTOMER_COLUMNS

#: Characters of file bodies that one task parses.
CHARACTERS_PER_TASK = 4_000_000


def merge_customer_versions(drops: DropSet, database: str, root: str) -> DataFrame:
    """Take customer exports into the history of all customers; return every version with its dates.

    ``<database>.customer_states`` keeps what each export date's winning row said of a customer (greatest folder name,
    then file_id, then row number). A late folder therefore finds its place at its own date, where it may split a
    version in two, and merging the same folders again changes nothing. ``<database>.customer_versions`` is derived from
    it: a version starts where any column differs from the export before. Exports without the customer end nothing.
    """
    states = latest_customers(drops).withColumn("export_date", export_date(F.col("folder"))).where(F.col("export_date").isNotNull())
    table = f"{database}.customer_states"
    sink.upsert_latest(states, table, f"{root}/customer_states", ["Id", "export_date"], CUSTOMER_COLUMNS[1:], ["folder", "file_id", "row_no"])
    return sink.publish(customer_versions(drops.spark.table(table)), f"{database}.customer_versions", f"{root}/customer_versions")


def customer_versions(states: DataFrame) -> DataFrame:
    """Versions with ``valid_from`` and ``valid_to`` (NULL for the latest) of one row per Id and export_date."""
    in_order = Window.partitionBy("Id").orderBy("export_date")
    content = F.struct(*CUSTOMER_COLUMNS[1:])
    starts = states.withColumn("_same", F.lag(content).over(in_order).eqNullSafe(content)).where(~F.col("_same"))
    return starts.select(*CUSTOMER_COLUMNS, F.col("export_date").alias("valid_from"), F.lead("export_date").over(in_order).alias("valid_to"))


def parsed_bodies(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The deliveries with a digest of their body (``content``) in its place, and the records of every distinct body by content.

    Bodies are much larger parsed than in a shuffle, so tasks get a bounded amount of text.
    """
    files = deliveries.withColumn("content", F.sha2("body", 256))
    characters = deliveries.agg(F.sum(F.length("body").cast("long"))).first()[0] or 0
    bodies = files.select("content", "body").repartition(1 + characters // CHARACTERS_PER_TASK, "content").dropDuplicates(["content"])
    parsed = sink.written_once(records(body_lines(bodies, ["content"]), ["content"]))
    return files.select("file_id", "folder", "file_name", "arrived_at", "content"), parsed


def folders_as_of(deliveries: DataFrame) -> DropSet:
    """Every folder as it stood at the end of each UTC date on which it had a delivery.

    deliveries: file_id, folder, file_name, arrived_at, body. The result's ``folder`` is a struct of folder and
    report_date, so jobs over folders treat each date's state as a folder of its own. Of a file name delivered more than
    once, the latest body so far counts. Equal bodies are parsed once.
    """
    log, parsed = parsed_bodies(deliveries)
    log = log.withColumn("arrived_on", utc_date(F.col("arrived_at")))
    dates = log.select("folder", F.col("arrived_on").alias("report_date")).distinct()
    latest = F.max_by(F.struct("file_id", "arrived_at", "content"), F.struct("arrived_at", "file_id"))
    standing = sink.written_once(
        log.join(dates, "folder").where("arrived_on <= report_date")
        .groupBy(F.struct("folder", "report_date").alias("folder"), "file_name").agg(latest.alias("file")).select("folder", "file_name", "file.*"))
    recs = parsed.join(standing.select("content", "folder", "file_name"), "content").select("folder", "file_name", "row_no", "cells")
    return DropSet(deliveries.sparkSession, standing.drop("content"), recs)


def record_reports(deliveries: DataFrame, table: str, root: str) -> DataFrame:
    """Report every folder as of each date with a delivery, keep the reports in ``table``, and return all it holds.

    The table has one copy of a report per folder and date, however often it is made. ``previous_total`` is that of the
    same gender (NULL matches NULL) or age bucket in the folder's latest earlier report that could finish.
    """
    spark = deliveries.sparkSession
    new = sink.written_once(csv_to_report(folders_as_of(deliveries), null_label=None).select("folder.*", "status", "dimension", "position", "label", "total"))
    if spark.catalog.tableExists(table):
        new = new.unionByName(spark.table(table).join(new.select("folder", "report_date").distinct(), ["folder", "report_date"], "left_anti"))
    return with_previous_totals(sink.publish(new, table, root))


def with_previous_totals(reports: DataFrame) -> DataFrame:
    before = Window.partitionBy("folder").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    last_ok = F.last(F.when(F.col("status") == "ok", F.col("report_date")), ignorenulls=True).over(before)
    dates = reports.select("folder", "report_date", "status").distinct().select("folder", "report_date", last_ok.alias("previous_date"))
    earlier = reports.select(*[F.col(c).alias(f"_{c}") for c in ("folder", "report_date", "dimension", "label")], F.col("total").alias("previous_total"))
    same = ((F.col("folder") == F.col("_folder")) & (F.col("previous_date") == F.col("_report_date"))
            & (F.col("dimension") == F.col("_dimension")) & F.col("label").eqNullSafe(F.col("_label")))
    label = F.when(F.col("status") == "ok", F.coalesce("label", F.lit(NULL_LABEL)))
    return reports.join(dates, ["folder", "report_date"]).join(earlier, same, "left").select(
        "folder", "report_date", "status", "dimension", "position", label.alias("label"), "total", "previous_total")

"""The whole job over all drop folders: load both files of each, report from the loaded tables, and log the run.

One release holds the results: ``customers`` and ``orders`` (all-text rows of every folder), ``series`` (a chart series
per folder) and ``log`` (one row per folder). Each run replaces a folder's rows as a whole. A folder whose load has
no rows or fails keeps its rows from earlier runs, but these are marked with their run and never reported again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.plans.folders import DropSet, chosen_files, folder_crosstab, folder_series, folder_status
from exportlens.sinks.releases import Release, released_table
from exportlens.sinks.tables import written_once
from exportlens.sources.drops import FILE_KEY, cell_named
from exportlens.sources.tables import CUSTOMER_COLUMNS, ORDER_COLUMNS


def run(drops: DropSet, root: str) -> None:
    """Load, report and log all folders, and put the results in force together (see :func:`released_table`)."""
    spark, release, this_run = drops.spark, Release(drops.spark, root), uuid.uuid4().hex
    loaded = {}
    for side, columns in (("customers", CUSTOMER_COLUMNS), ("orders", ORDER_COLUMNS)):
        rows = _file_rows(drops, side, columns).withColumn("run", F.lit(this_run))
        before = released_table(spark, root, side)
        if before is not None:
            rows = rows.unionByName(before.join(_loadable(drops, side).select("folder"), "folder", "left_anti"))
        loaded[side] = release.write(side, rows).where(F.col("run") == this_run)

    statuses = folder_status(drops)
    runnable = statuses.where(F.col("_status").isNull()).select("folder")
    crosstab = written_once(folder_crosstab(*[rows.join(runnable, "folder", "left_semi") for rows in loaded.values()]))
    series = release.write("series", folder_series(statuses, crosstab))

    log = statuses.select("folder", F.col("c_file").alias("customers_file"), F.col("o_file").alias("orders_file"))
    for side, rows in loaded.items():
        log = log.join(rows.groupBy("folder").agg(F.count(F.lit(1)).alias(f"{side}_rows")), "folder", "left")
    pairs = crosstab.groupBy("folder").agg(F.sum("pairs").alias("kept_pairs"), F.sum("total").cast("double").alias("total"))
    log = log.join(series.select("folder", "status").distinct(), "folder").join(pairs, "folder", "left").fillna(
        0, ["customers_rows", "orders_rows", "kept_pairs"])
    release.write("log", log.select("folder", "customers_file", "customers_rows", "orders_file", "orders_rows", "status", "kept_pairs", "total"))
    release.commit()


def _loadable(drops: DropSet, side: str) -> DataFrame:
    """The side's chosen file of each folder, if it has a header that repeats no name, and data rows."""
    chosen = chosen_files(drops).where(F.col("side") == side).select(*FILE_KEY)
    return chosen.join(drops.facts.where("data_rows > 0 and not repeated_name"), FILE_KEY).select(*FILE_KEY, "header", "key_column")


def _file_rows(drops: DropSet, side: str, columns: Sequence[str]) -> DataFrame:
    """Rows of the loadable files: the table's columns by name, the join key, and cells under any other name."""
    rows = drops.recs.where(F.col("row_no") > 0).join(_loadable(drops, side), FILE_KEY)
    names = F.transform("header", lambda name: F.coalesce(name, F.lit("")))
    more = F.array_except(names, F.array(*[F.lit(c) for c in columns]))
    others = F.map_from_arrays(more, F.transform(more, lambda name: cell_named(F.col("cells"), names, name)))
    return rows.select("folder", cell_named(F.col("cells"), F.col("header"), F.col("key_column")).alias("_key"),
                       *[cell_named(F.col("cells"), F.col("header"), c).alias(c) for c in columns], others.alias("others"))

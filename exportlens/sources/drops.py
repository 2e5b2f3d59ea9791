"""Drop folders of CSV exports and the log of their deliveries.

A landing root holds one folder per export run (``exports/<date>/run-<n>``)
with a customers file and an orders file. Every arrival is also recorded in a
delivery log with columns ``file_id, folder, file_name, arrived_at``; a file
delivered again under a new ``file_id`` has the same folder, name and bytes,
so it is read once and its rows are attributed to every delivery.

Per file this module derives the header (a byte-order mark is never part of a
name), its key column, row counts and whether the header fits a table. Rows
are projected onto a table's columns by header name, so reordered or missing
columns line up and absent ones are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlens.sources.csv_text import read_lines, records

FILE_KEY = ["folder", "file_name"]
CUSTOMERS_NAMES: tuple[str, ...] = ("Customers.csv",)
ORDERS_NAMES: tuple[str, ...] = ("Orders.csv", "Order.csv")
KEY_TOKEN = "Id"


def drop_records(spark: SparkSession, root: str, staged: bool = False) -> DataFrame:
    """All records of all files below ``root``: folder, file_name, row_no (0 = header), cells.

    ``staged`` parses once into the checkpoint folder (see ``csv_text.records``).
    """
    return records(read_lines(spark, root), FILE_KEY, staged=staged)


def _sql_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def has_repeated_name(header: Column) -> Column:
    """True when a header names a column twice (empty names count as equal)."""
    names = F.transform(header, lambda n: F.coalesce(n, F.lit("")))
    return F.size(F.array_distinct(names)) < F.size(names)


def fits_columns(header: Column, columns: Sequence[str]) -> Column:
    """True when the header repeats no name and names only the given columns."""
    unknown = F.array_except(F.transform(header, lambda n: F.coalesce(n, F.lit(""))),
                             _sql_array(columns))
    return ~has_repeated_name(header) & (F.size(unknown) == 0)


def cell_named(cells: Column, header: Column, name: Column | str) -> Column:
    """The cell under the first header position named ``name``; NULL when the
    header lacks it or the row is shorter."""
    pos = F.array_position(header, F.lit(name) if isinstance(name, str) else name).cast("int")
    return F.when(pos > 0, F.try_element_at(cells, pos))


def key_column(header: Column, token: str = KEY_TOKEN) -> Column:
    """First header name containing ``token`` (case counts), NULL if none."""
    return F.try_element_at(F.filter(header, lambda n: F.instr(n, token) > 0), F.lit(1))


def file_facts(recs: DataFrame) -> DataFrame:
    """One row per file that has at least a header line.

    Columns: folder, file_name, header (array), key_column, data_rows,
    ragged_rows (rows whose cell count differs from the header's),
    repeated_name (bool). Row counts are pre-aggregated per (file, cell
    count) so the per-file step joins two small tables.
    """
    headers = recs.where(F.col("row_no") == 0).select(*FILE_KEY, F.col("cells").alias("header"))
    shapes = (recs.where(F.col("row_no") > 0)
              .groupBy(*FILE_KEY, F.size("cells").alias("_n")).agg(F.count(F.lit(1)).alias("_rows")))
    joined = headers.join(shapes, FILE_KEY, "left")
    facts = joined.groupBy(*FILE_KEY).agg(
        F.first("header").alias("header"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce(F.sum(F.when(F.col("_n") != F.size("header"), F.col("_rows"))), F.lit(0))
         .cast("bigint").alias("ragged_rows"))
    return facts.select(*FILE_KEY, "header", key_column(F.col("header")).alias("key_column"),
                        "data_rows", "ragged_rows",
                        has_repeated_name(F.col("header")).alias("repeated_name"))


def table_rows(recs: DataFrame, facts: DataFrame, columns: Sequence[str],
               extra: Sequence[str] = ()) -> DataFrame:
    """Data rows projected onto ``columns`` by header name; absent ones are NULL.

    Output: folder, file_name, row_no, ``extra`` fact columns, then ``columns``.
    A name repeated in a header takes its first cell.
    """
    data = recs.where(F.col("row_no") > 0)
    joined = data.join(facts.select(*FILE_KEY, "header", *extra), FILE_KEY)
    projected = [cell_named(F.col("cells"), F.col("header"), c).alias(c) for c in columns]
    return joined.select(*FILE_KEY, "row_no", *extra, *projected)


def cells_long(recs: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per data row and header position: column_no, column_name, value.

    Missing cells are NULL; cells beyond the header are dropped.
    """
    data = recs.where(F.col("row_no") > 0)
    joined = data.join(facts.select(*FILE_KEY, "header"), FILE_KEY)
    exploded = joined.select(*FILE_KEY, "row_no", "cells",
                             F.posexplode("header").alias("_pos", "column_name"))
    return exploded.select(*FILE_KEY, "row_no", (F.col("_pos") + 1).cast("int").alias("column_no"),
                           "column_name",
                           F.try_element_at(F.col("cells"), (F.col("_pos") + 1).cast("int"))
                            .alias("value"))


def first_available(log: DataFrame, names: Sequence[str], side: str) -> DataFrame:
    """Per folder of the log, the first of ``names`` (in order, case counts) delivered.

    Output: folder, side, file_name (NULL when none). A later name is chosen
    only when no earlier one exists, even if the earlier file is empty.
    """
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(names, start=1))):
        rank = F.when(F.col("file_name") == F.lit(name), F.lit(i)).otherwise(rank)
    folders = log.select("folder").distinct()
    candidates = (log.select("folder", "file_name").where(rank.isNotNull())
                  .groupBy("folder").agg(F.min(rank).alias("_rank")))
    picked = folders.join(candidates, "folder", "left")
    name_of = F.try_element_at(_sql_array(names), F.col("_rank"))
    return picked.select("folder", F.lit(side).alias("side"),
                         F.when(F.col("_rank").isNotNull(), name_of).alias("file_name"))


def locate_first_available(available: Sequence[str], names: Sequence[str], where: str) -> str:
    """Single-run lookup: the first of ``names`` present, or raise naming every name tried."""
    for name in names:
        if name in available:
            return name
    tried = " or ".join(f"{where.rstrip('/')}/{n}" for n in names)
    raise FileNotFoundError(f"File not found at {tried}")


def scan_first_available(spark: SparkSession, base: str, names: Sequence[str]) -> tuple[str, DataFrame]:
    """Records of the first of ``names`` that exists in folder ``base``.

    Returns (name, records with folder, file_name, row_no, cells). Only that
    file is read. Works on any Hadoop file system; fails naming every name
    tried when none exists. A later name is never read when an earlier one
    exists, even if the earlier file is empty.
    """
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}")
        if path.getFileSystem(hconf).exists(path):
            return name, records(read_lines(spark, base, name_glob=name, nested=False), FILE_KEY)
    tried = " or ".join(f"{base.rstrip('/')}/{n}" for n in names)
    raise FileNotFoundError(f"File not found at {tried}")


def header_of(recs: DataFrame, where: str) -> list[str]:
    """The header names of a one-file record set (one small row to the driver).

    Raises when the file has no header or its header repeats a name.
    """
    rows = recs.where(F.col("row_no") == 0).select("cells").collect()
    if not rows:
        raise ValueError(f"{where} has no header row, so its columns have no names.")
    header = [h or "" for h in rows[0]["cells"]]
    if len(set(header)) < len(header):
        raise ValueError(f"Header of {where} repeats a column name: {header}")
    return header


def as_table(recs: DataFrame, header: Sequence[str]) -> DataFrame:
    """Data rows of one file as a DataFrame with one text column per header name."""
    names = F.array(*[F.lit(h) for h in header])
    return recs.where(F.col("row_no") > 0).select(
        [cell_named(F.col("cells"), names, h).alias(h) for h in header])


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One headed CSV file as an all-text DataFrame named by its own header.

    No type inference: every column is nullable text, empty cells are NULL,
    nothing is trimmed. Quoted commas, quotes and line breaks are handled as
    in :mod:`exportlens.sources.csv_text`.
    """
    recs = records(read_lines(spark, folder, name_glob=name, nested=False), FILE_KEY)
    return as_table(recs, header_of(recs, f"{folder.rstrip('/')}/{name}"))

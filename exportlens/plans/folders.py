"""Jobs over drop folders: locate, validate, load and report per folder or date.

A :class:`DropSet` is one landing root plus its delivery log. Every job here
answers for all folders in one Spark plan: per-folder choices (which file,
which key, which status) become columns and grouping keys, not a loop on the
driver program. Loads that must end in one table state (a replace per
folder) compute every folder's outcome in the same pass and then publish the
final version once, all-or-nothing. The staged records of a DropSet are the
loaded all-text rows of every file: each file's cells under its own header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlens.operators.aggregates import NULL_LABEL, age_dims
from exportlens.plans.pairs import column_or_null, pair_totals
from exportlens.plans.report import order_total_report, series_from_crosstab
from exportlens.sinks import tables as sink
from exportlens.sources.csv_text import body_lines, records
from exportlens.sources.drops import (CUSTOMERS_NAMES, FILE_KEY, ORDERS_NAMES, cell_named,
                                      cells_long, drop_records, file_facts, first_available,
                                      fits_columns, table_rows)
from exportlens.sources.tables import CUSTOMER_COLUMNS, ORDER_COLUMNS

EXPORT_DATE_REGEX = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


@dataclass
class DropSet:
    """Parsed records and per-file facts of delivered files, and their deliveries.

    ``log`` has one row per delivery: file_id, folder, file_name, arrived_at.
    ``recs`` holds every file's records (folder, file_name, row_no, cells).
    Build it with :meth:`from_stage` (files in drop folders, parsed once per
    folder state), :meth:`from_root` (parsed for this job only) or
    :meth:`from_bodies` (files held as text, such as a stream of arrivals).
    """

    spark: SparkSession
    log: DataFrame
    recs: DataFrame
    facts: DataFrame = field(init=False)

    def __post_init__(self) -> None:
        self.facts = file_facts(self.recs)

    @classmethod
    def from_stage(cls, spark: SparkSession, root: str, log: DataFrame,
                   stage_dir: str) -> "DropSet":
        """Files below ``root``, parsed once per state of the folder.

        The state is a digest of every file's path, size and modification
        time. Its parsed records and per-file facts are written as Parquet
        below ``stage_dir``, with a marker written last; later jobs over the
        same state read them instead of parsing again. Any new, changed or
        removed file gives a new state, which is parsed afresh.
        """
        state = folder_state(spark, root)
        base = f"{stage_dir.rstrip('/')}/{state}"
        if not _path_exists(spark, f"{base}/_COMPLETE"):
            fresh = cls.from_root(spark, root, log, staged=True)
            fresh.recs.write.mode("overwrite").parquet(f"{base}/records")
            fresh.facts.write.mode("overwrite").parquet(f"{base}/facts")
            _touch(spark, f"{base}/_COMPLETE")
        drops = cls(spark, log, spark.read.parquet(f"{base}/records"))
        drops.facts = spark.read.parquet(f"{base}/facts")
        return drops

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, log: DataFrame,
                  staged: bool = True) -> "DropSet":
        """Files below ``root``. With ``staged`` the parsed records are
        checkpointed to ``spark.checkpoint.dir`` (which must be set): jobs read
        them several times, and the cut lineage means a lost executor does not
        send the job back to the raw files."""
        drops = cls(spark, log, drop_records(spark, root, staged=staged))
        if staged:
            drops.facts = drops.facts.checkpoint(eager=True)
        return drops

    @classmethod
    def from_bodies(cls, spark: SparkSession, files: DataFrame, staged: bool = False) -> "DropSet":
        """Files given as rows (file_id, folder, file_name, arrived_at, body).

        A path delivered more than once is parsed once (redeliveries are
        identical); every delivery stays in the log. ``staged`` checkpoints the
        parse as in :meth:`from_root`.
        """
        one_per_path = files.dropDuplicates(FILE_KEY).select(*FILE_KEY, "body")
        recs = records(body_lines(one_per_path, FILE_KEY), FILE_KEY, staged=staged)
        log = files.select("file_id", *FILE_KEY, "arrived_at")
        drops = cls(spark, log, recs)
        if staged:
            drops.facts = drops.facts.checkpoint(eager=True)
        return drops


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def _touch(spark: SparkSession, path: str) -> None:
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def folder_state(spark: SparkSession, root: str) -> str:
    """Digest of every file below ``root``: path, size and modification time.

    Computed by Spark over the file listing (the binary-file source with its
    content column unread), so no file is opened and the driver receives one
    row.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
                     .alias("h"),
                    F.sum(F.hash("path", "length", "modificationTime").cast("decimal(38,0)"))
                     .alias("g")).first()
    return f"{row['n']}-{row['h']}-{row['g']}".replace("-", "x")


def _named(header: str, cells: str, name: str) -> Column:
    """The cell under header ``name`` (first occurrence), NULL when absent."""
    return cell_named(F.col(cells), F.col(header), name)


def scan_csv_text(drops: DropSet) -> DataFrame:
    """One row per delivery, data row and header position, all text."""
    cells = cells_long(drops.recs, drops.facts)
    return (drops.log.select("file_id", *FILE_KEY).join(cells, FILE_KEY)
            .select("file_id", "row_no", "column_no", "column_name", "value"))


def chosen_files(drops: DropSet) -> DataFrame:
    """Per folder and side, the first delivered name among the side's names."""
    return (first_available(drops.log, CUSTOMERS_NAMES, "customers")
            .unionByName(first_available(drops.log, ORDERS_NAMES, "orders")))


def scan_first_available(drops: DropSet) -> DataFrame:
    """Per folder and side: the chosen file and its data rows (NULL when none)."""
    picked = chosen_files(drops).join(drops.facts.select(*FILE_KEY, "data_rows"), FILE_KEY, "left")
    return picked.select("folder", "side", "file_name",
                         F.when(F.col("file_name").isNotNull(),
                                F.coalesce(F.col("data_rows"), F.lit(0).cast("bigint")))
                          .alias("data_rows"))


def _kind(file_name: Column) -> Column:
    return (F.when(file_name.isin(*CUSTOMERS_NAMES), F.lit("customers"))
            .when(file_name.isin(*ORDERS_NAMES), F.lit("orders")).otherwise(F.lit("other")))


def export_validation(drops: DropSet) -> DataFrame:
    """Per delivery: kind, header check, key column, data rows and ragged rows."""
    v = drops.log.join(drops.facts, FILE_KEY, "left").withColumn("kind", _kind(F.col("file_name")))
    ok = (F.when(F.col("kind") == "customers", fits_columns(F.col("header"), CUSTOMER_COLUMNS))
          .when(F.col("kind") == "orders", fits_columns(F.col("header"), ORDER_COLUMNS)))
    return v.select("file_id", "kind",
                    F.coalesce(ok & F.col("header").isNotNull(), F.lit(False)).alias("header_ok"),
                    "key_column",
                    F.coalesce(F.col("data_rows"), F.lit(0).cast("bigint")).alias("data_rows"),
                    F.coalesce(F.col("ragged_rows"), F.lit(0).cast("bigint")).alias("ragged_rows"))


def ragged_rows(drops: DropSet) -> DataFrame:
    """Rows whose cell count differs from their header's, with file_id and row number."""
    data = drops.recs.where(F.col("row_no") > 0)
    bad = (data.join(drops.facts.select(*FILE_KEY, "header"), FILE_KEY)
           .where(F.size("cells") != F.size("header")))
    return (drops.log.select("file_id", *FILE_KEY).join(bad, FILE_KEY)
            .select("file_id", "row_no", F.size("cells").alias("cells_written"),
                    F.size("header").alias("header_cells"), "cells"))


def _side_facts(drops: DropSet, side: str, prefix: str) -> DataFrame:
    chosen = chosen_files(drops).where(F.col("side") == side).drop("side")
    f = chosen.join(drops.facts, FILE_KEY, "left")
    return f.select("folder", F.col("file_name").alias(f"{prefix}file"),
                    F.col("header").alias(f"{prefix}header"),
                    F.col("key_column").alias(f"{prefix}key"),
                    F.col("data_rows").alias(f"{prefix}rows"),
                    F.col("repeated_name").alias(f"{prefix}dup"))


def _keyed_rows(drops: DropSet, side_facts: DataFrame, prefix: str,
                named: Sequence[str]) -> DataFrame:
    """Data rows of each folder's chosen file: folder, _key (detected key cell), named cells."""
    data = drops.recs.where(F.col("row_no") > 0)
    chosen = side_facts.select("folder", F.col(f"{prefix}file").alias("file_name"),
                               F.col(f"{prefix}header").alias("_header"),
                               F.col(f"{prefix}key").alias("_keyname"))
    rows = data.join(chosen, FILE_KEY)
    key = cell_named(F.col("cells"), F.col("_header"), F.col("_keyname"))
    return rows.select("folder", key.alias("_key"),
                       *[_named("_header", "cells", n).alias(n) for n in named])


def join_detected_key(drops: DropSet) -> DataFrame:
    """Per folder: each side's detected key and the number of pairs joined on it."""
    cf, of = _side_facts(drops, "customers", "c_"), _side_facts(drops, "orders", "o_")
    keys = cf.join(of, "folder")
    c = (_keyed_rows(drops, cf, "c_", []).where(F.col("_key").isNotNull())
         .groupBy("folder", "_key").agg(F.count(F.lit(1)).alias("_m")))
    o = (_keyed_rows(drops, of, "o_", []).where(F.col("_key").isNotNull())
         .groupBy("folder", "_key").agg(F.count(F.lit(1)).alias("_n")))
    pairs = (c.join(o, ["folder", "_key"])
             .groupBy("folder").agg(F.sum(F.col("_m") * F.col("_n")).alias("_pairs")))
    both = F.col("c_key").isNotNull() & F.col("o_key").isNotNull()
    return (keys.join(pairs, "folder", "left")
            .select("folder", F.col("c_key").alias("customers_key"),
                    F.col("o_key").alias("orders_key"),
                    F.when(both, F.coalesce(F.col("_pairs"), F.lit(0))).cast("bigint")
                     .alias("joined_rows")))


def folder_status(drops: DropSet) -> DataFrame:
    """Per folder: the first failing check of a report run, NULL when it can run."""
    cf, of = _side_facts(drops, "customers", "c_"), _side_facts(drops, "orders", "o_")
    s = cf.join(of, "folder")
    no_key = (F.col("c_header").isNull() | F.col("o_header").isNull()
              | (F.coalesce(F.col("c_rows"), F.lit(0)) == 0)
              | (F.coalesce(F.col("o_rows"), F.lit(0)) == 0)
              | F.col("c_key").isNull() | F.col("o_key").isNull())
    status = (F.when(F.col("c_file").isNull() | F.col("o_file").isNull(), F.lit("missing_file"))
              .when(F.coalesce(F.col("c_dup"), F.lit(False)) | F.coalesce(F.col("o_dup"), F.lit(False)),
                    F.lit("bad_header"))
              .when(no_key, F.lit("no_key")))
    return s.withColumn("_status", status)


def folder_crosstab(custs: DataFrame, ords: DataFrame) -> DataFrame:
    """Kept pairs and totals per folder, gender and age bucket, of rows with a folder and their join key as ``_key``."""
    label, pos = age_dims(F.col("age"))
    return pair_totals(custs, ords, {"gender": F.col("gender"), "age_bucket": label, "position": pos},
                       {}, customer_key="_key", order_key="_key", on=["folder"])


def folder_series(statuses: DataFrame, crosstab: DataFrame, null_label: str | None = NULL_LABEL) -> DataFrame:
    """Status and chart series per folder; one that cannot finish gives one row with its status."""
    series = series_from_crosstab(crosstab, null_label, group_cols=["folder"], fail_empty=False)
    out = statuses.select("folder", "_status").join(series, "folder", "left")
    status = F.coalesce(F.col("_status"),
                        F.when(F.col("position").isNotNull(), F.lit("ok")).otherwise(F.lit("empty")))
    ok = status == F.lit("ok")
    return out.select("folder", status.alias("status"),
                      *[F.when(ok, F.col(c)).alias(c) for c in ("dimension", "position", "label", "total")])


def csv_to_report(drops: DropSet, null_label: str | None = NULL_LABEL) -> DataFrame:
    """The report of every folder at once: status and chart series per folder.

    Each folder's customers and orders files are joined on their detected
    keys (folder and key must match), cancelled orders dropped, and the
    series chosen per folder (gender, or age buckets when no kept pair has a
    gender). A folder that cannot finish gives one row with its status.
    """
    st = folder_status(drops)
    runnable = st.where(F.col("_status").isNull()).select("folder")
    custs = _keyed_rows(drops, _side_facts(drops, "customers", "c_"), "c_", ["gender", "age"])
    ords = _keyed_rows(drops, _side_facts(drops, "orders", "o_"), "o_", ["Order_Status", "Order_Total"])
    return folder_series(st, folder_crosstab(custs.join(runnable, "folder", "left_semi"),
                                             ords.join(runnable, "folder", "left_semi")), null_label)


def _load_outcome(file_name: Column, columns: Sequence[str]) -> Column:
    """What loading a file with facts ``header`` and ``data_rows`` comes to: 'missing_file', then 'failed' (a
    repeated or unknown column name), then 'empty' (no header or no data rows), else 'loaded'."""
    header = F.col("header")
    return (F.when(file_name.isNull(), F.lit("missing_file"))
            .when(header.isNotNull() & ~fits_columns(header, columns), F.lit("failed"))
            .when(header.isNull() | (F.coalesce(F.col("data_rows"), F.lit(0)) == 0), F.lit("empty"))
            .otherwise(F.lit("loaded")))


def _written_loads(drops: DropSet, loads: DataFrame, key: str, columns: Sequence[str], table: str, root: str,
                   count: str) -> tuple[DataFrame, DataFrame]:
    """Write the rows of every load at once; return them with their ``key``, and the report on all loads.

    loads: one row per load with its key, FILE_KEY and status. The report adds the rows that were written for each
    load, counted in the written files, and is kept as ``<table>_loads``.
    """
    loaded = loads.where(F.col("status") == "loaded").select(F.col(key).alias("_load"), *FILE_KEY)
    rows = table_rows(drops.recs, drops.facts, columns).join(loaded, FILE_KEY)
    written = sink.written_once(rows.select(*columns, "_load"))
    counts = written.groupBy(F.col("_load").alias(key)).agg(F.count(F.lit(1)).alias(count))
    report = loads.join(counts, key, "left").fillna(0, [count])
    return written, sink.publish(report.select(*loads.columns[:-1], count, "status"), f"{table}_loads", f"{root}_loads")


def load_folders_by_replace(drops: DropSet, side: str, table: str, root: str) -> DataFrame:
    """Replace ``table`` from each folder's file in folder order; return per-folder outcomes.

    Only a 'loaded' folder changes the table, so it ends with the rows of the last loaded folder. All loads are
    written together and that last one is put in place, all-or-nothing; a run with no loadable folder keeps the
    table's old rows. The outcomes (folder, file_name, rows_loaded, status) are kept as ``<table>_loads``.
    """
    columns = CUSTOMER_COLUMNS if side == "customers" else ORDER_COLUMNS
    chosen = chosen_files(drops).where(F.col("side") == side).drop("side").join(drops.facts, FILE_KEY, "left")
    loads = chosen.select(*FILE_KEY, _load_outcome(F.col("file_name"), columns).alias("status"))
    written, report = _written_loads(drops, loads, "folder", columns, table, root, "rows_loaded")
    _keep_last(written, columns, table, root)
    return report


def _keep_last(written: DataFrame, columns: Sequence[str], table: str, root: str) -> None:
    last = written.agg(F.max("_load")).first()[0]
    sink.load_replace(written.where(F.col("_load") == F.lit(last)).select(*columns), table, root)


def _accepted(drops: DropSet, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Files with one of ``names`` whose header fits ``columns`` and has data rows."""
    return (drops.facts.where(F.col("file_name").isin(*names)
                              & fits_columns(F.col("header"), columns)
                              & (F.col("data_rows") > 0))
            .select(*FILE_KEY))


def delivery_rows(drops: DropSet, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of every accepted delivery of ``names``: a redelivery repeats its rows.

    Output: file_id, folder, file_name, row_no and ``columns``.
    """
    accepted = _accepted(drops, names, columns)
    rows = table_rows(drops.recs.join(accepted, FILE_KEY, "left_semi"), drops.facts, columns)
    deliveries = drops.log.where(F.col("file_name").isin(*names)).select("file_id", *FILE_KEY)
    return deliveries.join(rows, FILE_KEY).select("file_id", *FILE_KEY, "row_no", *columns)


def _delivery_loads(drops: DropSet, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every delivery of ``names`` with what loading it comes to."""
    return (drops.log.where(F.col("file_name").isin(*names)).join(drops.facts, FILE_KEY, "left")
            .select("file_id", *FILE_KEY, _load_outcome(F.col("file_name"), columns).alias("status")))


def append_deliveries(drops: DropSet, names: Sequence[str], columns: Sequence[str], table: str,
                      root: str) -> DataFrame:
    """Append every accepted delivery to ``table``; return rows appended and status per delivery.

    All deliveries go in one append (a bag, so the order of appends does not
    change the table). Rejected headers and empty files append nothing. The report is kept as ``<table>_loads``.
    """
    written, report = _written_loads(drops, _delivery_loads(drops, names, columns), "file_id", columns, table, root, "rows_appended")
    sink.load_append(written.select(*columns), table, root)
    return report


def replace_deliveries(drops: DropSet, names: Sequence[str], columns: Sequence[str], table: str,
                       root: str) -> DataFrame:
    """Replace ``table`` from each delivery in file_id order; return rows loaded and status per delivery.

    The table ends with the rows of the last delivery that replaced, put in place all-or-nothing. The report is
    kept as ``<table>_loads``.
    """
    written, report = _written_loads(drops, _delivery_loads(drops, names, columns), "file_id", columns, table, root, "rows_loaded")
    _keep_last(written, columns, table, root)
    return report


def latest_customers(drops: DropSet) -> DataFrame:
    """Customer rows of accepted 'Customers.csv' files with their merge order.

    Output: the eight columns plus folder, file_id (the path's latest
    delivery; redeliveries are identical) and row_no. NULL Ids are skipped.
    """
    accepted = _accepted(drops, CUSTOMERS_NAMES, CUSTOMER_COLUMNS)
    rows = table_rows(drops.recs.join(accepted, FILE_KEY, "left_semi"), drops.facts,
                      CUSTOMER_COLUMNS)
    latest_id = drops.log.groupBy(*FILE_KEY).agg(F.max("file_id").alias("file_id"))
    return (rows.join(latest_id, FILE_KEY).where(F.col("Id").isNotNull())
            .select(*CUSTOMER_COLUMNS, "folder", "file_id", "row_no"))


def merge_customer_exports(drops: DropSet, table: str, root: str) -> DataFrame:
    """Upsert every customer export into the current customer table; return it.

    Per Id the row from the greatest folder name, then file_id, then row
    number wins. Merging the same folders again changes nothing.
    """
    sink.upsert_latest(latest_customers(drops), table, root, "Id", CUSTOMER_COLUMNS[1:],
                       ["folder", "file_id", "row_no"])
    return drops.spark.table(table).select(*CUSTOMER_COLUMNS)


def export_date(folder: Column) -> Column:
    return F.try_to_date(F.regexp_extract(folder, EXPORT_DATE_REGEX, 1), "yyyy-MM-dd")


def accepted_rows(drops: DropSet, names: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of every file among ``names`` whose header fits ``columns``, each path once.

    Output: folder, file_name, row_no and ``columns``.
    """
    accepted = _accepted(drops, names, columns)
    return table_rows(drops.recs.join(accepted, FILE_KEY, "left_semi"), drops.facts, columns)


def daily_tables(drops: DropSet) -> tuple[DataFrame, DataFrame]:
    """Each export date's customers (every accepted 'Customers.csv', each path once)
    and orders (each folder's chosen orders file when accepted), keyed by export_date."""
    acc_c = _accepted(drops, CUSTOMERS_NAMES, CUSTOMER_COLUMNS)
    custs = (table_rows(drops.recs.join(acc_c, FILE_KEY, "left_semi"), drops.facts,
                        CUSTOMER_COLUMNS)
             .withColumn("export_date", export_date(F.col("folder"))))
    chosen = (first_available(drops.log, ORDERS_NAMES, "orders").where(F.col("file_name").isNotNull())
              .select(*FILE_KEY))
    acc_o = _accepted(drops, ORDERS_NAMES, ORDER_COLUMNS).join(chosen, FILE_KEY, "left_semi")
    ords = (table_rows(drops.recs.join(acc_o, FILE_KEY, "left_semi"), drops.facts, ORDER_COLUMNS)
            .withColumn("export_date", export_date(F.col("folder"))))
    return custs, ords


def daily_series(custs: DataFrame, ords: DataFrame) -> DataFrame:
    """Per export date, order_total_report's series over that date's tables."""
    label, pos = age_dims(column_or_null(custs, "age"))
    ct = pair_totals(custs, ords, {"gender": column_or_null(custs, "gender"),
                                   "age_bucket": label, "position": pos}, {},
                     customer_key="Id", order_key="Id", on=["export_date"])
    return series_from_crosstab(ct, group_cols=["export_date"], fail_empty=False)


def daily_folder_ingest(drops: DropSet, root: str, dates: Sequence[str] | None = None) -> DataFrame:
    """Load each export date's files and its series into history tables keyed by date.

    The history tables (``customers_by_date``, ``orders_by_date`` and
    ``series_by_date`` below ``root``) are partitioned by export date and
    written with dynamic partition overwrite, so rerunning some ``dates``
    replaces only those dates' rows. Returns the series history.
    """
    custs, ords = daily_tables(drops)
    if dates is not None:
        wanted = [F.to_date(F.lit(d)) for d in dates]
        custs = custs.where(F.col("export_date").isin(*wanted))
        ords = ords.where(F.col("export_date").isin(*wanted))
    sink.overwrite_partitions(custs.select(*CUSTOMER_COLUMNS, "folder", "export_date"),
                              f"{root}/customers_by_date", ["export_date"])
    sink.overwrite_partitions(ords.select(*ORDER_COLUMNS, "folder", "export_date"),
                              f"{root}/orders_by_date", ["export_date"])
    history = sink.overwrite_partitions(
        daily_series(custs, ords).select("dimension", "position", "label", "total", "export_date"),
        f"{root}/series_by_date", ["export_date"])
    return history.select("export_date", "dimension", "position", "label", "total")


def report_over_appended_history(drops: DropSet, database: str, root: str) -> DataFrame:
    """Append every customers and orders delivery, then run the report over both tables."""
    custs_t, ords_t = f"{database}.customers_history", f"{database}.orders_history"
    append_deliveries(drops, CUSTOMERS_NAMES, CUSTOMER_COLUMNS, custs_t, f"{root}/customers_history")
    append_deliveries(drops, ORDERS_NAMES, ORDER_COLUMNS, ords_t, f"{root}/orders_history")
    spark = drops.spark
    return order_total_report(spark.table(custs_t), spark.table(ords_t))


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder``, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path) if st.isFile()]


def run_folder(spark: SparkSession, folder: str, database: str, root: str) -> DataFrame:
    """The whole job for one drop folder, as a scheduled run performs it.

    Locates the customers file and the orders file (failing with every name
    tried), loads each into an all-text table with the file's own columns by
    all-or-nothing replace, runs the report over the two tables (failing when
    no joined, filtered row exists) and publishes the series as
    ``<database>.report_series``. The input files are only read, so a rerun
    gives the same result.
    """
    from exportlens.sources.csv_text import read_lines
    from exportlens.sources.drops import as_table, header_of, locate_first_available

    names = list_file_names(spark, folder)
    picked = {"customers": locate_first_available(names, CUSTOMERS_NAMES, folder),
              "orders": locate_first_available(names, ORDERS_NAMES, folder)}
    lines = read_lines(spark, folder, nested=False).where(F.col("file_name").isin(*picked.values()))
    recs = records(lines, FILE_KEY, staged=True)
    for side, name in picked.items():
        one_file = recs.where(F.col("file_name") == name)
        rows = as_table(one_file, header_of(one_file, f"{folder}/{name}"))
        if sink.load_replace(rows, f"{database}.{side}", f"{root}/{side}").status != "loaded":
            raise ValueError(f"{folder}/{name} has no rows; the table keeps its old ones, which this report must not use.")
    report = order_total_report(spark.table(f"{database}.customers"), spark.table(f"{database}.orders"))
    return sink.publish(report, f"{database}.report_series", f"{root}/report_series")

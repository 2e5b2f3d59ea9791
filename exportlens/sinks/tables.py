"""Loading all-text rows into catalog tables: append, all-or-nothing replace, upsert.

Tables are external Parquet tables whose data lives in versioned folders under
a root the caller chooses (on a cluster, a shared file system). A replace or an
upsert writes a complete new version first and only then repoints the table,
so readers never see a partial table and a failed or empty load leaves the old
rows in place. Older versions are kept for readers still using them.

Row counts come from an ``Observation`` on the write itself, never from a
second scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from exportlens.session import table_root


def written_once(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept as files of their own in the session's shared folder.

    For a result that later steps read several times, or a loop: the plan doesn't grow, and a
    lost executor doesn't send the job back to the start.
    """
    path = f"{table_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class LoadResult:
    table: str
    rows_loaded: int
    status: str


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_table(spark: SparkSession, table: str, columns: Sequence[str], root: str,
                 partition_by: Sequence[str] = (), typed: dict[str, str] | None = None) -> None:
    """Create the namespace and an empty all-text table if they do not exist.

    ``typed`` gives non-text types for some columns (such as a date key).
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    if spark.catalog.tableExists(table):
        return
    typed = typed or {}
    cols = ", ".join(f"`{c}` {typed.get(c, 'STRING')}" for c in columns)
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({cols}) USING parquet{part} "
              f"LOCATION '{root.rstrip('/')}/v-{uuid.uuid4().hex}'")


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def align_to(df: DataFrame, columns: Sequence[str], reject_unknown: bool = True) -> DataFrame:
    """Match columns by name: reordered ones line up, absent ones become NULL.

    An unknown column is an error (``reject_unknown``) rather than silently dropped.
    """
    unknown = [c for c in df.columns if c not in columns]
    if unknown and reject_unknown:
        raise ValueError(f"Columns not in the table: {unknown}")
    present = set(df.columns)
    return df.select([F.col(f"`{c}`") if c in present else F.lit(None).cast("string").alias(c)
                      for c in columns])


def load_append(df: DataFrame, table: str, root: str) -> LoadResult:
    """Append rows by column name, keeping duplicates; create the table if absent."""
    spark = df.sparkSession
    ensure_table(spark, table, df.columns, root)
    aligned = align_to(df, table_columns(spark, table))
    obs = Observation()
    aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    rows = int(obs.get["rows"])
    return LoadResult(table, rows, "loaded" if rows else "empty")


def load_counted(df: DataFrame, table: str, root: str, mode: str = "replace",
                 on_error: str = "raise") -> LoadResult:
    """Load by ``mode`` ('append' or 'replace') and report (table, rows loaded, status).

    Status is 'loaded', 'empty' (nothing to write; a replace keeps the old
    rows) or, with ``on_error="report"``, 'failed' with 0 rows instead of an
    exception. The count comes from the write itself.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    if mode == "replace":
        return load_replace(df, table, root, on_error=on_error)
    try:
        return load_append(df, table, root)
    except Exception:
        if on_error == "report":
            return LoadResult(table, 0, "failed")
        raise


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def load_replace(df: DataFrame, table: str, root: str, on_error: str = "raise") -> LoadResult:
    """Full refresh that keeps the table's columns and is all-or-nothing.

    The rows are written to a new version folder; only when that write
    succeeded with at least one row is the table repointed to it. An empty or
    failed load leaves the previous rows. ``on_error="report"`` returns status
    ``failed`` with 0 rows instead of raising.
    """
    spark = df.sparkSession
    ensure_table(spark, table, df.columns, root)
    staged = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    try:
        aligned = align_to(df, table_columns(spark, table))
        obs = Observation()
        aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(staged)
        rows = int(obs.get["rows"])
    except Exception:
        _remove_own_folder(spark, staged)
        if on_error == "report":
            return LoadResult(table, 0, "failed")
        raise
    if rows == 0:
        _remove_own_folder(spark, staged)
        return LoadResult(table, 0, "empty")
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{staged}'")
    spark.catalog.refreshTable(table)
    return LoadResult(table, rows, "loaded")


def publish(df: DataFrame, table: str, root: str, partition_by: Sequence[str] = (),
            if_empty: str | None = None) -> DataFrame:
    """Write ``df`` as a complete new version of ``table`` and repoint it; return the table.

    Used for results (a report series, a quarantine) that must appear whole
    or not at all: a rerun after a stop simply publishes again. With ``if_empty``, a
    result without rows raises that message and the table keeps its old rows.
    """
    spark = df.sparkSession
    typed = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    ensure_table(spark, table, df.columns, root, partition_by, typed)
    staged = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).parquet(staged)
    if if_empty and not obs.get["rows"]:
        _remove_own_folder(spark, staged)
        raise RuntimeError(if_empty)
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{staged}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Replace only the partitions present in ``df`` of the table stored at ``path``.

    A history table keyed by, say, export date: rerunning some dates rewrites
    those dates' folders and leaves every other date as it was (dynamic
    partition overwrite, set on this write only). Rows are grouped by key
    first so each partition folder is written by one task. Returns the whole
    table as stored.
    """
    out = df.repartition(*[F.col(f"`{p}`") for p in partition_by])
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return df.sparkSession.read.parquet(path)


def upsert_latest(incoming: DataFrame, table: str, root: str, key: str | Sequence[str],
                  value_cols: Sequence[str], order_cols: Sequence[str]) -> LoadResult:
    """Merge rows into ``table`` by ``key`` (one column or several): new keys are inserted, existing replaced.

    For each key the row with the greatest ``order_cols`` wins, whether it is
    already in the table or incoming, so merging the same input again changes
    nothing. The table keeps ``order_cols`` to make that possible. The merge is
    one grouped aggregation (``max_by``), combined map-side for hot keys, and
    is published as a new version.
    """
    spark = incoming.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    all_cols = [*keys, *value_cols, *order_cols]
    typed = {f.name: f.dataType.simpleString() for f in incoming.schema.fields}
    ensure_table(spark, table, all_cols, root, typed=typed)
    current = spark.table(table).select(*[F.col(f"`{c}`") for c in all_cols])
    merged_in = incoming.select(*[F.col(f"`{c}`") for c in all_cols])
    both = current.unionByName(merged_in)
    winner = F.max_by(F.struct(*[F.col(f"`{c}`") for c in list(value_cols) + list(order_cols)]),
                      F.struct(*[F.col(f"`{c}`") for c in order_cols]))
    merged = (both.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(winner.alias("_w"))
              .select(*keys, *[F.col("_w")[c].alias(c) for c in list(value_cols) + list(order_cols)]))
    staged = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    obs = Observation()
    merged.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(staged)
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{staged}'")
    spark.catalog.refreshTable(table)
    return LoadResult(table, int(obs.get["rows"]), "loaded")

"""Several tables that change together or not at all.

A release is a folder of Parquet tables. It is in force once its name stands among the committed ones, which takes the
creation of one empty file. A job that stops earlier, between any two writes, leaves the last release in force, and
readers never see tables of two runs side by side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Release:
    """A new release below ``root``: write its tables, then commit it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.name = spark, root.rstrip("/"), uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write one of the release's tables and return it as written."""
        path = f"{self.root}/{self.name}/{table}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self) -> None:
        """Put all tables in force at once."""
        last = _committed(self.spark, self.root)
        number = int(last[-1].split("-")[0]) + 1 if last else 1
        path, fs = _path(self.spark, f"{self.root}/committed/{number:012d}-{self.name}")
        fs.create(path, False).close()


def released_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table of the release in force, or None before the first one."""
    committed = _committed(spark, root.rstrip("/"))
    return spark.read.parquet(f"{root.rstrip('/')}/{committed[-1].split('-')[1]}/{table}") if committed else None


def _committed(spark: SparkSession, root: str) -> list[str]:
    path, fs = _path(spark, f"{root}/committed")
    return sorted(file.getPath().getName() for file in fs.listStatus(path)) if fs.exists(path) else []


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

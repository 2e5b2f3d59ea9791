"""Writing rows to a relational table through Spark's JDBC sink.

Rows go in batched inserts (``batchsize``) from every partition in parallel.
Each partition commits on its own, so the write as a whole is not atomic: a
failed job can leave some partitions' rows. Replace with ``mode="overwrite"``
and ``truncate=True`` keeps the table definition (nullable text columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def text_column_types(columns: Sequence[str], size: int = 32_000) -> str:
    """``createTableColumnTypes`` making every column nullable text of ``size`` characters."""
    return ", ".join(f'"{c}" VARCHAR({size})' for c in columns)


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                batchsize: int = 10_000, properties: dict[str, str] | None = None,
                column_types: str | None = None, partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; ``partitions`` caps concurrent connections."""
    out = df.coalesce(partitions) if partitions else df
    writer = (out.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batchsize)).option("truncate", "true"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()

"""Reading a relational table in parallel through Spark's JDBC source.

All-text tables have no numeric column to split on, so parallel reads use
predicates: disjoint ranges of a text key plus one for NULL keys. Every row
falls into exactly one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def text_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """WHERE clauses splitting ``column`` at the sorted ``boundaries``, NULLs last.

    Each range leaves out the earlier ones (``NOT (col < '3') AND col < '6'``), so
    they are disjoint and cover every row whatever order the database gives text.
    """
    quoted = f'"{column}"'
    below = [f"{quoted} < '" + b.replace("'", "''") + "'" for b in sorted(boundaries)]
    ranges = [[f"NOT ({earlier})" for earlier in below[:i]] + below[i:i + 1] for i in range(len(below) + 1)]
    return [" AND ".join([*parts, f"{quoted} IS NOT NULL"]) for parts in ranges] + [f"{quoted} IS NULL"]


def read_table(spark: SparkSession, url: str, table: str, predicates: Sequence[str] | None = None,
               properties: dict[str, str] | None = None, fetchsize: int = 10_000) -> DataFrame:
    """The table as a DataFrame, one partition per predicate when given."""
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    return spark.read.jdbc(url, table, properties=props)

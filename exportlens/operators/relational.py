"""Row-level steps: projections, the status filter and the empty-result check."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exportlens.functions.values import blank_to_null as _blank

CANCELLED = "CANCELLED"


def blank_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Empty-text cells become NULL in the given (default: all string) columns.

    Nothing is trimmed: ``' '`` and ``'0'`` stay as they are. Names and column
    order are kept. One ``select``, so it fuses with the scan.
    """
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.select([
        _blank(F.col(f"`{name}`")).alias(name) if name in targets else F.col(f"`{name}`")
        for name in df.columns])


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the mapped columns, renamed ``{source: target}``, in mapping order."""
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def not_status(status: Column | str, value: str = CANCELLED) -> Column:
    """Predicate keeping rows whose status is not exactly ``value``; NULL is kept.

    Case- and space-sensitive: ``'cancelled'`` and ``'CANCELLED '`` are kept.
    A bare ``!=`` would drop NULL statuses.
    """
    s = F.col(status) if isinstance(status, str) else status
    return ~s.eqNullSafe(F.lit(value))


def exclude_status(df: DataFrame, col: str = "Order_Status", value: str = CANCELLED) -> DataFrame:
    """Drop rows whose status is exactly ``value`` (default ``'CANCELLED'``), keep NULL."""
    return df.filter(not_status(F.col(f"`{col}`"), value))


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Eager check: raise when ``df`` has no row (one short job), else return it."""
    if df.isEmpty():
        raise RuntimeError(message)
    return df

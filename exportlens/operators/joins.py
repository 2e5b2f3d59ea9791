"""Joins on text keys, key detection and a salted join for hot keys.

Keys are compared as exact text: ``'010'`` never matches ``'10'`` and NULL
matches nothing. When one side's key is not a string both sides are cast, so
Spark does not coerce the text to a number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def detect_key(columns: Sequence[str], token: str = "Id") -> str | None:
    """First column name, in schema order, containing ``token`` (case counts).

    A byte-order mark never belongs to a name, so ``'\\ufeffId'`` is found too.
    ``'CustomerId'`` qualifies; ``'customer_id'`` and ``'ID'`` do not.
    """
    for name in columns:
        if token in name.replace(BOM, ""):
            return name
    return None


def require_key(df: DataFrame, token: str = "Id", side: str = "table") -> str:
    key = detect_key(df.columns, token)
    if key is None:
        raise ValueError(f"Could not detect a key column containing {token!r} in the {side}: "
                         f"{df.columns}")
    return key


def _text(df: DataFrame, name: str):
    c = df[f"`{name}`"]
    dtype = dict(df.dtypes).get(name, "string")
    return c if dtype == "string" else c.cast("string")


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               hot_rows: int | None = None) -> DataFrame:
    """Inner equi-join on exact text keys; duplicates on both sides multiply.

    With ``hot_rows`` set, keys holding at least that many rows on either
    side are salted (see :func:`salted_inner_join`). Without it, adaptive execution
    picks broadcast or sort-merge and splits skewed partitions itself.
    """
    if hot_rows is not None:
        return salted_inner_join(left, right, left_key, right_key, hot_rows)
    return left.join(right, _text(left, left_key) == _text(right, right_key), "inner")


def _hot_keys(df: DataFrame, key, side: str, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows, with the number of salts for them."""
    return (df.select(key.alias("_hot_key")).where(F.col("_hot_key").isNotNull())
            .groupBy("_hot_key").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows)
            .select("_hot_key", F.ceil(F.col("_rows") / hot_rows).alias(f"_{side}_salts")))


def _salted_side(df: DataFrame, key, hot: DataFrame, side: str, other: str, distinct: bool) -> DataFrame:
    """Adds the key, one salt of the side's own for each row (by its position in
    the input partition, or by its content), and a copy of the row for each salt of the other side."""
    own, others = (F.coalesce(f"_{s}_salts", F.lit(1)).cast("long") for s in (side, other))
    number = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]) if distinct else F.monotonically_increasing_id()
    return (df.withColumn(f"_{side}_key", key)
            .join(hot, F.col(f"_{side}_key") == hot["_hot_key"], "left")
            .withColumn(f"_{side}_own", F.pmod(number, own))
            .withColumn(f"_{side}_copy", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
            .drop("_hot_key", "_left_salts", "_right_salts"))


def salted_inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      hot_rows: int = 1_000_000, distinct: bool = False) -> DataFrame:
    """Inner join that spreads every hot key over several tasks.

    A key holding more than ``hot_rows`` rows on a side (a shared guest account,
    a block of copies of one row) gets one salt for so many rows of that side.
    The side's rows are dealt over its salts, and the other side's rows for the
    key are repeated once per salt. A key hot on both sides is dealt both ways,
    so each task sees about ``hot_rows`` rows of either. Other keys join with
    salt 0. The list of hot keys has at most one row for every ``hot_rows`` rows;
    Spark sends it to all tasks while it is small and joins it like any other table
    when it is not. The salt comes from the row's position in its input partition,
    which a re-run of the same scan reproduces, so lost tasks recompute the same rows.
    The result of a shuffle may come back in another order: there, pass ``distinct``
    if no two rows are equal, and the salt comes from the row's content.
    """
    lk, rk = _text(left, left_key), _text(right, right_key)
    hot = _hot_keys(left, lk, "left", hot_rows).join(_hot_keys(right, rk, "right", hot_rows), "_hot_key", "full")
    joined = _salted_side(left, lk, hot, "left", "right", distinct).join(
        _salted_side(right, rk, hot, "right", "left", distinct),
        F.expr("_left_key = _right_key AND _left_own = _right_copy AND _left_copy = _right_own"), "inner")
    return joined.drop(*[f"_{side}_{name}" for side in ("left", "right") for name in ("key", "own", "copy")])


def join_detected_key(left: DataFrame, right: DataFrame, token: str = "Id",
                      left_key: str | None = None, right_key: str | None = None) -> DataFrame:
    """Join on each side's first column whose name contains ``token``.

    An explicit key overrides detection. Fails when a side has no such column.
    """
    lk = left_key or require_key(left, token, "left table")
    rk = right_key or require_key(right, token, "right table")
    return join_inner(left, right, lk, rk)

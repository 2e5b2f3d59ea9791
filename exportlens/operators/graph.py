"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.sinks.tables import written_once


def group_by_shared_value(members: DataFrame, member: str, value: str) -> DataFrame:
    """(member, root) for every member that shares a value with another one, directly or through others.

    ``root`` is the smallest member of the group. Members without company are left out, as are NULLs.

    First every member is linked to the smallest one with the same value, so a value shared by thousands gives as many
    links, not a pair for each two of them. Then each round hangs every member's neighbours on the smallest of
    them, in turn for larger and for smaller neighbours, until all hang on their root: the longest chain shrinks by a
    constant factor each time. Both steps take minima, which are combined before the shuffle, and join them back to
    the links, where adaptive execution splits a member with very many neighbours.
    """
    pairs = members.select(F.col(f"`{member}`").alias("member"), F.col(f"`{value}`").alias("value")).dropna().distinct()
    lowest = pairs.groupBy("value").agg(F.min("member").alias("root"))
    links = written_once(pairs.join(lowest, "value").where("member != root").select("member", "root").distinct())
    state = None
    while state != (state := _digest(links)):
        both = links.union(links.select("root", "member"))
        low = both.groupBy("member").agg(F.least(F.min("root"), "member").alias("low"))
        upward = both.join(low, "member").where("root > member").select(F.col("root").alias("member"), F.col("low").alias("root")).distinct()
        low = upward.groupBy("member").agg(F.min("root").alias("low"))
        across = upward.join(low, "member").where("root != low").select(F.col("root").alias("member"), F.col("low").alias("root"))
        links = written_once(across.union(low).distinct())
    return links.select(F.col("member").alias(member), "root")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("member", "root").cast("decimal(20,0)"))).first())

"""Connected components of a link table, computed by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the smallest node it is connected to.

    Each pass hangs every node on its smallest neighbour, first from larger neighbours, then from
    smaller ones, until only stars are left (a number of passes logarithmic in the longest chain).
    Minima are pre-aggregated before the shuffle and the joins can be split where a node has very many
    links. NULL ends and self links are ignored; an empty table gives an empty one.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while not _only_stars(edges):
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        hung = (
            both.join(lowest, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        lowest = hung.groupBy("node").agg(F.min("root").alias("low"))
        edges = stored(
            hung.join(lowest, "node").where(F.col("root") != F.col("low"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(lowest)
            .distinct()
        )
    return edges


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one root, and no root on another."""
    ends = edges.select("node", "root").union(edges.select("root", F.lit(None).cast("long")))
    hung = F.max("root").isNotNull() & ((F.min("root") < F.max("root")) | (F.count("*") > F.count("root")))
    return ends.groupBy("node").agg(hung.alias("hung")).where("hung").isEmpty()

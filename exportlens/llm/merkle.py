"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is among them.

Rows are leaves of one tree per part of the dataset (such as a language), whose roots are the leaves of the tree above.
A tree is built in blocks of 256 neighbouring nodes. A block keeps each of its levels as one string of hex digests, so
parents are hashes of fixed-width substrings, and the siblings of a node are the substrings beside it in its pair.
The blocks' roots are the nodes of the next layer, until one block holds a whole tree. No task sees more than a block,
however large a part is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exportlens.llm.storage import stored

#: Levels of a block, which holds 2 ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 8
BLOCK = 1 << BLOCK_LEVELS

#: The level above: the digest of every pair of 64-character digests, or of the last one alone.
PARENTS = """cast(array_join(transform(sequence(0, (length({level}) - 1) div 128),
    pair -> sha2(substring({level}, pair * 128 + 1, 128), 256)), '') as binary)"""

#: All levels of a block. A tree of one block ends at its root; in a larger one, each block has all its levels.
LEVELS = f"""aggregate(sequence(1, {BLOCK_LEVELS}),
    array(cast(array_join(transform(members, member -> member.node), '') as binary)),
    (levels, n) -> if(size <= {BLOCK} and length(element_at(levels, -1)) = 64, levels,
                      concat(levels, array({PARENTS.format(level="element_at(levels, -1)")}))))"""

#: What stands left and right of a block's n-th node, and then of its ancestors, in their pairs.
SIBLINGS = """transform(slice(levels, 1, size(levels) - 1), (level, up) -> struct(
    cast(substring(level, shiftright(n, up + 1) * 128 + 1, shiftright(n, up) % 2 * 64) as string) as left,
    cast(substring(level, shiftright(n, up) * 64 + 65, 64 - shiftright(n, up) % 2 * 64) as string) as right))"""


def leaf(*values: Column) -> Column:
    """Digest of a row's values, each written as its length in bytes, a colon and its text; NULL is written as `-`."""
    texts = [value.cast("string") for value in values]
    written = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def manifest(rows: DataFrame, part: str, key: str, leaf: str) -> DataFrame:
    """All rows and columns, with subroot (the digest of the row's part), root (that of the dataset) and siblings.

    The names are those of columns: part is what the dataset is divided by, key orders the rows of a part, leaf is a row's
    digest. Parts and keys ascend, NULL first. `siblings` leads from a leaf to the root: at every level, the digest left
    and the digest right of it in its pair, '' where there is none (see `folded`). Rows of equal key are ordered by leaf,
    so equal rows, however often they come, give the same manifest in any order. An empty table gives an empty one. Columns
    may have any names but subroot, root and siblings, and any type that can be sorted.
    """
    nodes = rows.select(F.col(part).alias("part"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("row"))
    leaves = stored(_tree(stored(nodes)))
    parts = leaves.groupBy("part").agg(F.first("root").alias("node"))
    above = _tree(parts.select(F.lit(0).alias("part"), F.col("part").alias("key"), "node", F.struct("part").alias("row")))
    above = above.select(F.col("row.part").alias("of"), F.col("root").alias("top"), F.col("siblings").alias("more"))
    return leaves.join(above, F.col("part").eqNullSafe(F.col("of"))).select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("siblings", "more").alias("siblings")
    )


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to: the dataset's root only if the leaf is the one in the manifest."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest for all siblings of a row, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda beside: F.concat(beside["left"], beside["right"])), "").cast("binary"), 256)


def _tree(nodes: DataFrame) -> DataFrame:
    """(part, row, root, siblings) of nodes (part, key, node, row): one tree for each part."""
    return _climbed(_numbered(nodes))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Adds each node's place in its part by key, and the part's size.

    The rows are sorted over all tasks at once; one small row for each task and part then tells how many came before.
    """
    order = ["part", "key", "node"]
    placed = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order).select("part", "node", "row", F.monotonically_increasing_id().alias("at")))
    task = F.expr("shiftright(at, 33)")
    whole = Window.partitionBy("of")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(task.alias("task"), F.col("part").alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "task", "of", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")
    )
    return placed.join(runs, (task == F.col("task")) & F.col("part").eqNullSafe(F.col("of"))).select(
        "part", (F.col("at") + F.col("shift")).alias("place"), "size", "node", "row"
    )


def _climbed(nodes: DataFrame) -> DataFrame:
    """(part, row, root, siblings) of nodes (part, place, size, node, row), from blocks and the layers above them."""
    blocks = nodes.groupBy("part", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("members")
    )
    blocks = stored(blocks.select("part", "size", "block", "members", F.expr(LEVELS).alias("levels")))
    top = F.element_at("levels", -1).cast("string")
    if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        blocks = blocks.withColumn("root", top).withColumn("more", F.expr("cast(array() as array<struct<left: string, right: string>>)"))
    else:
        roots = blocks.select("part", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), top.alias("node"), F.struct("block").alias("row"))
        above = _climbed(roots).select(F.col("part").alias("of"), F.col("row.block").alias("number"), "root", F.col("siblings").alias("more"))
        blocks = blocks.join(above, F.col("part").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
    return blocks.select("part", "root", "more", F.expr(f"inline(transform(members, (member, n) -> struct(member.row as row, {SIBLINGS} as own)))")).select(
        "part", "row", "root", F.concat("own", "more").alias("siblings")
    )

"""Near-duplicate documents by a chosen-path set similarity join on word shingles.

A document's set holds its distinct shingles of five lower-cased words. Two documents are linked when
their sets have a Jaccard similarity of at least 0.75, and linked documents form groups.

1. Every distinct set gets a sketch of minwise tokens. Documents with equal sets are one from here on.
2. Each of ten trees puts a set into the root node named by one of its minwise tokens. Similar sets share
   such a token with a probability equal to their similarity, so all ten trees miss a pair at the
   threshold about once in a million.
3. Each set is compared with its node's first. Where few sets then still lie outside the node's largest group, these are
   compared with all others; in a small node that is every pair. Marks rule out nearly all pairs below the threshold
   before anything is written, and each link is confirmed on the full sets.
4. Large nodes that still hold many unconnected sets branch by one or two further minwise tokens (4/3 on
   average: a pair at the threshold is expected to stay together, yet rows don't multiply). After four branchings they
   are treated the same way again, until no such node is left.

Pairs that other links already connect are skipped, so a group of thousands of copies costs about one
comparison a copy, and no step gathers a group in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.llm.graph import components
from exportlens.llm.storage import rows_with, stored
from exportlens.llm.words import Words, blocks, mix, split_words, windows

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES = 10
#: Minwise tokens that name nodes.
SKETCH_TOKENS = 64
#: Small sets tell for each of 512 classes of shingles whether they have an odd number of them. Two sets differ in at least as
#: many shingles as classes.
CLASSES = [f"c{i}" for i in range(8)]
#: Large sets have marks, four bits of each of 128 minwise tokens.
MARKS = [f"m{i}" for i in range(8)]
#: Sets of more shingles have marks.
SMALL_SET = 500
#: Sets of up to so many have classes: all that can be linked with one without marks.
CLASSED_SET = 100 * SMALL_SET // SIMILARITY_PERCENT + 1
MARKED_TOKENS = 16 * len(MARKS)
#: A pair at the threshold differs in 30 of 128 marks on average, and in more than 54 less than once in a million times.
MOST_DIFFERENT_MARKS = 54
#: Sets outside a node's largest group that are compared with all of the node.
FEW_OUTSIDERS = 2000
#: Times that a large node branches before its sets are compared again.
BRANCHINGS = 4
#: Sets still together after so many rounds of branching agree in nearly every token; they are compared in full.
DEEPEST = 15

_FACTORS = np.random.default_rng(5).integers(0, 2**64, MARKED_TOKENS, dtype=np.uint64) | np.uint64(1)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups: doc_id, n_shingles, component_id, kept.

    docs: doc_id, text; other columns are ignored. component_id is the smallest doc_id of the document's
    group, and that document is kept. A text of one to four words is one shingle. A NULL text or one
    without words has no shingle and stands alone. Rows repeated under one doc_id are one document and
    give one row (one for each distinct set if their texts differ). An empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(
        docs.mapInArrow(_sketch, f"doc_id long, n_shingles long, low long, high long, tokens array<int>, {' long, '.join(CLASSES + MARKS)} long")
    )
    same = ["low", "high", "n_shingles"]
    sets = stored(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("tokens", *CLASSES, *MARKS)])
    )
    groups = _groups(docs, sets)
    members = sketches.select("doc_id", *same).distinct().join(sets.select("id", *same), same, "left")
    root = F.coalesce("root", "id", "doc_id")
    return members.join(groups, members["id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", root.alias("component_id"), (F.col("doc_id") == root).alias("kept")
    )


def _groups(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, root) for every set that is linked to another."""
    trees = sets.select("id", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token"))
    rows = trees.select(F.xxhash64("tree", "token").alias("path"), "id")
    marks = sets.select("id", "n_shingles", *CLASSES, *MARKS)
    groups = sets.select(F.col("id").alias("node"), F.col("id").alias("root")).limit(0)
    few = F.col("outsiders") <= FEW_OUTSIDERS
    for depth in count():
        rows = stored(_unconnected(rows, groups))
        if rows.isEmpty():
            return groups
        compared = few if 0 < depth < DEEPEST else F.lit(depth > 0)
        pairs = stored(_alike_pairs(rows, compared, marks))
        if number := pairs.count():
            links = stored(_linked(pairs, number, docs))
            if not links.isEmpty():
                groups = components(links.union(groups.select("node", "root")))
        left = rows.where(~compared).select("path", "id")
        if left.isEmpty():
            return groups
        left = stored(_unconnected(left, groups))
        branches = left.where(~few).select("path", "id")
        for _ in range(BRANCHINGS):
            branches = _branches(branches, sets)
        rows = left.where(few).select("path", "id").union(branches)


def _unconnected(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows (path, id) of nodes that hold sets of more than one group, with each set's group (root), the
    node's largest group (main), the number of sets outside it, and the node's first set."""
    placed = rows.join(groups, rows["id"] == groups["node"], "left").select("path", "id", F.coalesce("root", "id").alias("root"))
    sizes = placed.groupBy("path", "root").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    nodes = sizes.groupBy("path").agg(
        F.max_by("root", "n").alias("main"), (F.sum("n") - F.max("n")).alias("outsiders"), F.min("first").alias("first")
    )
    return placed.join(nodes.where("outsiders > 0"), "path")


def _alike_pairs(nodes: DataFrame, few, marks: DataFrame) -> DataFrame:
    """Unconnected pairs a < b to compare: with few sets outside its main group, these with all of a node; else each set
    with the node's first. Pairs whose sizes or marks rule out a link are left out."""
    def classes(name: str):
        return F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))

    def different(name: str):
        bits = F.col(name).bitwiseXOR(F.col(f"other_{name}"))
        pairs_of_bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(pairs_of_bits.bitwiseOR(F.shiftrightunsigned(pairs_of_bits, 2)).bitwiseAND(F.lit(0x1111111111111111)))

    sets = nodes.join(marks, "id")
    others = sets.where(F.when(few, F.expr("root != main")).otherwise(F.expr("id = first")))
    others = others.select(*(F.col(c).alias(f"other_{c}") for c in ("path", "id", "root", "n_shingles", *CLASSES, *MARKS)))
    sizes = [F.col("n_shingles"), F.col("other_n_shingles")]
    most = (100 - SIMILARITY_PERCENT) * (sizes[0] + sizes[1])  # of linked sets' shingles, so many hundredths lie in one of them only
    classed = (F.greatest(*sizes) > CLASSED_SET) | ((100 + SIMILARITY_PERCENT) * reduce(add, map(classes, CLASSES)) <= most)
    marked = (F.least(*sizes) <= SMALL_SET) | (reduce(add, map(different, MARKS)) <= MOST_DIFFERENT_MARKS)
    alike = (100 * F.least(*sizes) >= SIMILARITY_PERCENT * F.greatest(*sizes)) & classed & marked
    pairs = sets.join(others, (F.col("path") == F.col("other_path")) & F.expr("root != other_root") & alike)
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _branches(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Each row in one or two child nodes, named by minwise tokens that the parent's path selects."""
    def child(n: int):
        place = F.pmod(F.xxhash64("path", F.lit(n)), F.lit(SKETCH_TOKENS)).cast("int")
        return F.xxhash64("path", place, F.get("tokens", place))

    both = F.pmod(F.xxhash64("path", F.lit("branches")), F.lit(3)) == 0
    children = F.when(both, F.array(child(0), child(1))).otherwise(F.array(child(0)))
    return nodes.join(sets, "id").select(F.explode(F.array_distinct(children)).alias("path"), "id")


def _linked(pairs: DataFrame, number: int, docs: DataFrame) -> DataFrame:
    """Those of so many pairs whose full sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    shingles = stored(rows_with(docs, "doc_id", ids, 2 * number).mapInArrow(_shingle_sets, "id long, shingles binary"))

    def sets(side: str) -> DataFrame:
        own = rows_with(shingles, "id", pairs.select(F.col(side).alias("id")), number)
        return own.select(F.col("id").alias(side), F.col("shingles").alias(f"{side}_set"))

    return pairs.join(sets("b"), "b").join(sets("a"), "a").mapInArrow(_compare, "a long, b long")


def shingle_hashes(texts: pa.Array) -> Words:
    """The distinct shingles of each text, sorted."""
    words = split_words(texts, lower=True)
    shingles = windows(words, SHINGLE_WORDS)
    sets = []
    for row, n in enumerate(words.counts):
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(shingles.hashes[shingles.first[row] : shingles.first[row + 1]]))
        else:
            own = words.hashes[words.first[row] : words.first[row + 1]]
            sets.append(mix(np.cumsum(own * np.arange(3, 3 + 2 * n, 2, dtype=np.uint64))[-1:]))
    first = np.cumsum([0, *map(len, sets)])
    return Words(np.concatenate(sets) if sets else np.zeros(0, np.uint64), first)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in blocks(whole)):
        sets = shingle_hashes(batch["text"])
        filled = np.flatnonzero(sets.counts)
        first = sets.first[filled]
        tokens = np.zeros((len(sets.counts), MARKED_TOKENS), np.int32)
        sums = np.zeros((2, len(sets.counts)), np.int64)
        if len(filled):
            for i, factor in enumerate(_FACTORS):
                tokens[filled, i] = (np.minimum.reduceat(sets.hashes * factor, first) >> np.uint64(20)).astype(np.uint32).view(np.int32)
            sums[0, filled] = np.add.reduceat(sets.hashes, first).view(np.int64)
            sums[1, filled] = np.add.reduceat(mix(sets.hashes), first).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(len(tokens) + 1, dtype=np.int32) * SKETCH_TOKENS, tokens[:, :SKETCH_TOKENS].ravel())
        bits = (tokens & 15).astype(np.uint64).reshape(-1, len(MARKS), 16) << np.arange(0, 64, 4, dtype=np.uint64)
        size = sets.counts[:, None]
        classes = np.where(size <= CLASSED_SET, _odd_classes(sets), np.uint64(0)).view(np.int64)
        marks = np.where(size > SMALL_SET, bits.sum(axis=2, dtype=np.uint64), np.uint64(0)).view(np.int64)
        columns = [batch["doc_id"].cast(pa.int64()), sets.counts, sums[0], sums[1], lists, *classes.T.copy(), *marks.T.copy()]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "low", "high", "tokens", *CLASSES, *MARKS])


def _odd_classes(sets: Words) -> np.ndarray:
    """A bit for each class of shingles that a set has an odd number of."""
    classes = 64 * len(CLASSES)
    row = np.repeat(np.arange(len(sets.counts)), sets.counts)
    numbers = np.bincount(row * classes + (sets.hashes % np.uint64(classes)).astype(np.int64), minlength=len(sets.counts) * classes)
    return np.packbits((numbers & 1).astype(np.uint8)).view(np.uint64).reshape(-1, len(CLASSES))


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in blocks(whole)):
        sets = shingle_hashes(batch["text"])
        rows = [sets.hashes[a:b].tobytes() for a, b in zip(sets.first[:-1], sets.first[1:])]
        yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(rows, pa.binary())], ["id", "shingles"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch["a_set"], batch["b_set"]):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= SIMILARITY_PERCENT * max(len(x), len(y)) else 0
            linked.append(100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both))
        yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

"""The manifest against a plain-Python tree."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from exportlens.llm import merkle


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """(root, siblings of every node), level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for node, place in enumerate(at):
            start = place // 2 * 2
            paths[node] += nodes[start:place] + nodes[place + 1 : start + 2]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0] if nodes else None, paths


def expected(rows):
    """{(doc_id, text, lang): (leaf, subroot, root, proof)}"""
    leaves = sorted(((lang is not None, (lang or "").encode()), (doc_id is not None, doc_id or 0), digest(written(doc_id), written(text)), (doc_id, text, lang))
                    for doc_id, text, lang in rows)
    parts = [list(part) for _, part in groupby(leaves, key=lambda row: row[0])]
    trees = [tree([row[2] for row in part]) for part in parts]
    root, above = tree([subroot for subroot, _ in trees])
    return {row[3]: (row[2], subroot, root, digest(*path, *more))
            for part, (subroot, paths), more in zip(parts, trees, above) for row, path in zip(part, paths)}


def manifest(spark, rows):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, lang string, part int, node string").repartition(3)
    docs = docs.withColumn("digest", merkle.leaf(F.col("doc_id"), F.col("text")))
    return merkle.manifest(docs, part="lang", key="doc_id", leaf="digest")


@pytest.mark.parametrize("sizes", [[], [1], [2], [3], [1, 1, 1], [700, 5, 257, 256, 1], [513]])
def test_equals_a_plain_tree(spark, sizes):
    numbers = iter(random.Random(1).sample(range(10**6), sum(sizes)))
    names = [None, "de", "é", "Z", "a"]
    rows = [(next(numbers), random.Random(i).choice([None, "", "é" * i, "text"]), lang) for size, lang in zip(sizes, names) for i in range(size)]
    found = manifest(spark, rows)
    found = found.select("*", merkle.proof_digest(F.col("siblings")).alias("proof"), merkle.folded(F.col("digest"), F.col("siblings")).alias("back"))
    found = found.collect()
    assert {(r.doc_id, r.text, r.lang): (r.digest, r.subroot, r.root, r.proof) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.back == r.root and r.part == 1 and r.node == "x" for r in found)


def test_a_changed_row_leads_to_another_root(spark):
    found = manifest(spark, [(n, f"text {n}", "en") for n in range(20)])
    changed = merkle.leaf(F.col("doc_id"), F.concat("text", F.lit(".")))
    assert found.where(merkle.folded(changed, F.col("siblings")) == F.col("root")).count() == 0


def test_repeated_rows_and_missing_keys(spark):
    rows = [(1, "a", "en"), (1, "a", "en"), (1, "b", "en"), (None, "c", "en"), (None, None, None)]
    found = manifest(spark, rows).select("*", merkle.folded(F.col("digest"), F.col("siblings")).alias("back")).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1 and all(r.back == r.root for r in found)
    again = manifest(spark, rows[::-1]).first()
    assert again.root == found[0].root

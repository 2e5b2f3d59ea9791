"""Queries over a small folder of tables, against a plain statement of what they return."""

import hashlib
import zlib

import pytest

from exportlens.llm import queries
from test_alignment import expected, files, libraries, listed
from test_merkle import digest, tree, written

TEXTS = [None, "", "Plain text.", "été  à la\nplage", "a▁b", "x" * 900]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, TEXTS[i % len(TEXTS)], [None, "en", "fr"][i % 3], "web", None if i % 11 == 0 else i) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 0, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, rows


def test_dataset_manifest(spark, folder):
    path, rows = folder
    leaf = lambda row, more=0: digest(*map(written, (row[0], row[3], row[2], row[4] if row[4] is None else row[4] + more, row[1])))
    parts = [[row for row in rows if row[2] == lang] for lang in (None, "en", "fr")]
    trees = [tree([leaf(row) for row in part]) for part in parts]
    root, above = tree([subroot for subroot, _ in trees])
    found = {r.doc_id: r for r in queries.dataset_manifest(spark, path).collect()}
    for part, (subroot, paths), more in zip(parts, trees, above):
        for row, siblings in zip(part, paths):
            same = zlib.crc32(str(row[0]).encode()) % 7 > 0 or row[4] is None
            r = found.pop(row[0])
            assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) == (leaf(row), subroot, root, digest(*siblings, *more), same)
            assert (r.folded_root == root) == same
    assert not found


def test_tokenizer_alignment(spark, folder, libraries):
    path, rows = folder
    found = {r.doc_id: r for r in queries.tokenizer_alignment(spark, path).collect()}
    for doc_id, text, *_ in rows:
        groups, r = expected(text, libraries), found[doc_id]
        sha = hashlib.sha256(listed(groups).encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups), sha)


def test_document_toxicity(spark, folder):
    path, rows = folder
    found = {r.doc_id: r for r in queries.document_toxicity(spark, path).collect()}
    assert {i: r.held_out for i, r in found.items()} == {row[0]: zlib.crc32(str(row[0]).encode()) % 3 == 1 for row in rows}
    assert all(r.predicted == 0 and 0 <= r.score < 0.7 for r in found.values())

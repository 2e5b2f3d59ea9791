"""Toxicity from document labels, on texts made up for the test."""

import random

import pytest

from exportlens.llm import toxicity

#: Insults made up for the test; other forms of the last one occur only with various endings.
BAD = ["glorp", "kmerk", "vratzo", "vratzi", "vratzu", "vratze"]


@pytest.fixture(scope="module")
def corpus(prose):
    """600 labelled texts of several sentences, of which every fifth has an insult in one sentence: (id, text, toxic, span)."""
    rows, chosen = [], random.Random(5)
    for i in range(600):
        sentences = [prose(chosen.randint(4, 12), (i, n).__hash__()) + "." for n in range(chosen.randint(1, 9))]
        at = chosen.randrange(len(sentences))
        insult = f"{BAD[i // 5 % len(BAD)]}{chosen.choice(['', 'n', 'st'])} " if i % 5 == 0 else ""
        sentences[at] = f"Été {insult}{sentences[at]}"
        start = len(" ".join(sentences[:at])) + (at > 0)
        rows.append((i, " ".join(sentences), int(i % 5 == 0), (start, start + len(sentences[at]) - 1)))
    return rows


@pytest.fixture(scope="module")
def model(spark, table, corpus):
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic, _ in corpus if i < 400] + [(1, None), (9999, 1)], "doc_id long, toxic int")
    return toxicity.fit(table([row[:2] for row in corpus]), labels)


def test_unseen_documents_and_their_sentences(table, corpus, model):
    found = {r.doc_id: r for r in toxicity.toxicity(table([row[:2] for row in corpus]), model).collect()}
    for i, _, toxic, span in corpus[400:]:
        assert (found[i].score >= 0.7) == bool(toxic)
        assert [(s.start, s.end) for s in found[i].sentences] == ([span] if toxic else [])


def test_odd_texts(table, prose, model):
    rows = [(1, None), (2, ""), (3, "... \n 12"), (4, "GLORP"), (4, "GLORP"), (5, prose(50_000, 1)), (6, prose(50_000, 1) + " glorp")]
    found = sorted((r.doc_id, r.score >= 0.7, len(r.sentences)) for r in toxicity.toxicity(table(rows), model).collect())
    assert found == [(1, False, 0), (2, False, 0), (3, False, 0), (4, True, 1), (4, True, 1), (5, False, 0), (6, True, 1)]
    assert toxicity.toxicity(table([]), model).count() == 0


def test_without_toxic_labels_all_is_clean(spark, table):
    docs = table([(1, "a b c"), (2, None)])
    for labels in ([], [(1, 0)], [(1, None)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(r.score < 0.01 for r in toxicity.toxicity(docs, model).collect())

"""Toxic texts and the sentences that make them so, learned from labels of whole documents.

A document is a bag of sentences, and it is toxic if at least one of them is (multiple-instance learning). A sentence's
probability comes from its words and their beginnings, which catch inflected and compound forms. Those of a document
are combined by noisy-or: it is clean only if every sentence is, and if it isn't toxic for reasons that no sentence shows.
Training raises just the sentences that explain a toxic label best, so they can be located afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.llm.words import blocks, hash_spans, utf8

#: Labelled documents that a model is trained on, at most. They are chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
#: A longer sentence is judged in parts of so many words.
SENTENCE_WORDS = 50
#: Bytes of the word beginnings that are looked at, besides whole words.
BEGINNINGS = range(4, 11)
#: Toxic documents that a word or beginning must be in, and how surely it is more frequent in them (log likelihood ratio).
LEAST_DOCUMENTS = 3
LEAST_EVIDENCE = 12.0
#: Strength of the prior that a word says nothing, and steps of the training.
PRIOR = 0.02
STEPS = 400
#: Sentences of at least this probability are reported.
OFFENDING = 0.5

_STOPS = np.isin(np.arange(256), list(b".!?\n"))
_LETTERS = np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)])
_WHOLE = np.uint64(0x9E3779B97F4A7C15)


class ToxicityModel(NamedTuple):
    """Hashes of telling words and beginnings in ascending order, their weights, and two log odds: of a sentence with
    telling words before these are weighed, and of a label that no sentence explains."""

    features: np.ndarray
    weights: np.ndarray
    sentence: float
    unexplained: float


class _Sentences(NamedTuple):
    """The words of several texts (spans of data), the sentence that each is in, and the text that each sentence is in."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sentence: np.ndarray
    owner: np.ndarray


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents (doc_id, text) whose label (doc_id, toxic) is known.

    At most TRAINING_DOCUMENTS of them are used, some more or less as their ids' hashes fall. NULL labels and labels of
    unknown documents are ignored. Without toxic documents, everything is judged clean.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    share = min(1.0, TRAINING_DOCUMENTS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    features = _telling_features(sample)
    bags = sample.mapInArrow(_evidence_of(features), "toxic int, sentences array<int>, features array<int>").toArrow()
    return _trained(features, bags)


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, and sentences.

    docs: doc_id, text; other columns are ignored. `sentences` holds those that are likely toxic themselves: start and end in
    code points, end exclusive, and their own score. NULL texts and texts without words have no sentences and the lowest
    score. Every row gives one row; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole)):
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *_judged(batch["text"], shared.value)], ["doc_id", "score", "sentences"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, sentences array<struct<start: int, end: int, score: double>>")


def _sentences(texts: pa.Array) -> _Sentences:
    """Words are runs of letters, with the capitals of Western European languages lowered."""
    data, bounds = utf8(texts)
    after_c3 = np.append(False, data[:-1] == 0xC3)
    capital = ((data >= 65) & (data <= 90)) | (after_c3[: len(data)] & (data >= 0x80) & (data <= 0x9E) & (data != 0x97))
    data = data + capital * np.uint8(32)
    inside = np.concatenate([[False], _LETTERS[data], [False]])
    edges = np.zeros(len(data) + 1, bool)
    edges[bounds] = True
    starts = np.flatnonzero(inside[1:] & (edges | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edges | ~inside[1:]))
    text = np.searchsorted(bounds, starts, "right") - 1
    stops = np.append(0, np.cumsum(_STOPS[data]))[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(stops) > 0) | (np.diff(text) > 0)
    first = np.flatnonzero(new)
    new |= (np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))) % SENTENCE_WORDS == 0
    return _Sentences(data, starts, ends, np.cumsum(new) - 1, text[new])


def _features(words: _Sentences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of each distinct word: (place among the distinct words, hash), and which of these each word is."""
    hashes, example, which = np.unique(hash_spans(words.data, words.starts, words.ends), return_index=True, return_inverse=True)
    starts, lengths = words.starts[example], (words.ends - words.starts)[example]
    places, found = [np.arange(len(hashes))], [hashes ^ _WHOLE]
    for size in BEGINNINGS:
        longer = np.flatnonzero(lengths > size)
        places.append(longer)
        found.append(hash_spans(words.data, starts[longer], starts[longer] + size))
    return np.concatenate(places), np.concatenate(found), which


def _expanded(places: np.ndarray, values: np.ndarray, which: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (group, value) of all words, given the values of each distinct word."""
    order = np.argsort(places, kind="stable")
    sizes = np.bincount(places, minlength=which.max(initial=-1) + 1)
    counts = sizes[which]
    shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(counts) - counts)
    values = values[order][np.repeat(shift, counts) + np.arange(counts.sum())]
    names, numbers = np.unique(values, return_inverse=True)
    keys = np.unique(np.repeat(groups, counts) * max(len(names), 1) + numbers)
    return keys // max(len(names), 1), names[keys % max(len(names), 1)]


def _telling_features(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of the words and beginnings that are clearly more frequent in toxic documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole)):
            toxic = batch["toxic"].to_numpy() > 0
            words = _sentences(batch["text"])
            places, features, which = _features(words)
            text, features = _expanded(places, features, which, words.owner[words.sentence])
            names, which = np.unique(features, return_inverse=True)
            bad = np.bincount(which[toxic[text]], minlength=len(names))
            yield pa.record_batch([names.view(np.int64), bad, np.bincount(which, minlength=len(names))], ["feature", "toxic", "n"])

    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum((F.col("toxic") > 0).cast("long")), F.lit(0)).alias("toxic")).first()
    rate = totals["toxic"] / max(totals["n"], 1)
    if not 0 < rate < 1:
        return np.zeros(0, np.uint64)
    counts = sample.mapInArrow(count, "feature long, toxic long, n long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    part = F.col("toxic") / F.col("n")
    surprise = F.col("toxic") * F.log(part / rate) + F.when(part < 1, (F.col("n") - F.col("toxic")) * F.log((1 - part) / (1 - rate))).otherwise(0)
    telling = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (part > rate)).where(2 * surprise >= LEAST_EVIDENCE)
    return np.sort(telling.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def _evidence(words: _Sentences, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sentence, place of the feature) of all telling features, each once in a sentence."""
    places, found, which = _features(words)
    at = np.minimum(np.searchsorted(features, found), max(len(features) - 1, 0))
    known = features[at] == found if len(features) else np.zeros(len(found), bool)
    return _expanded(places[known], at[known], which, words.sentence)


def _evidence_of(features: np.ndarray):
    """Gives each document's label and the telling features in its sentences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole)):
            words = _sentences(batch["text"])
            sentence, feature = _evidence(words, features)
            bounds = np.searchsorted(words.owner[sentence], np.arange(len(batch) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(bounds, values.astype(np.int32)) for values in (sentence, feature)]
            yield pa.record_batch([batch["toxic"], *lists], ["toxic", "sentences", "features"])

    return run


def _trained(features: np.ndarray, bags: pa.Table) -> ToxicityModel:
    """Weights of the greatest posterior likelihood, by gradient steps whose size adapts to each weight (Adam)."""
    if not len(features):
        return ToxicityModel(features, np.zeros(0), 0.0, -20.0)
    bags = bags.combine_chunks()
    toxic = bags["toxic"].to_numpy() > 0
    sizes = bags["features"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(toxic)), sizes)
    feature, number = (bags[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("features", "sentences"))
    keys, sentence = np.unique(owner << 32 | number, return_inverse=True)
    owner = keys >> 32
    values = np.append(np.zeros(len(features)), [-2.0, -4.0])  # weights, then the two log odds
    mean, spread = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, STEPS + 1):
        odds = np.bincount(sentence, values[feature], len(keys)) + values[-2]
        likely, unexplained = _probability(odds), _probability(values[-1])
        clean = np.bincount(owner, np.log1p(-likely), len(toxic)) + np.log1p(-unexplained)
        # How much one sentence's log odds change the document's log likelihood, for each unit of its own probability.
        pull = np.where(toxic, np.exp(clean) / -np.expm1(clean), -1.0)
        slope = pull[owner] * likely
        gradient = np.append(np.bincount(feature, slope[sentence], len(features)), [slope.sum(), (pull * unexplained).sum()])
        gradient[:-2] -= PRIOR * values[:-2]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(features, values[:-2], values[-2], values[-1])


def _probability(odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _judged(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, pa.Array]:
    words = _sentences(texts)
    sentence, feature = _evidence(words, model.features)
    found, which = np.unique(sentence, return_inverse=True)
    likely = _probability(np.bincount(which, model.weights[feature], len(found)) + model.sentence)
    clean = np.bincount(words.owner[found], np.log1p(-likely), len(texts)) + np.log1p(-_probability(model.unexplained))
    offending, likely = found[likely >= OFFENDING], likely[likely >= OFFENDING]
    characters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    _, bounds = utf8(texts)
    owner = words.owner[offending]
    first, last = np.searchsorted(words.sentence, offending), np.searchsorted(words.sentence, offending, "right") - 1
    places = [pa.array(characters[at] - characters[bounds[owner]], pa.int32()) for at in (words.starts[first], words.ends[last])]
    spans = pa.StructArray.from_arrays([*places, pa.array(likely)], ["start", "end", "score"])
    return -np.expm1(clean), pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), spans)

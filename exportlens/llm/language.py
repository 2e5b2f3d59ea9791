"""Language identification as mixture inference over character trigrams.

Each learned language is a smoothed distribution over hashed trigrams. A document is a mixture of languages
whose proportions are estimated by expectation maximisation. Its language set is the one with the best
penalised likelihood: languages leave the set as long as that costs less likelihood than their parameter is
worth, so a stray name or quotation doesn't make a text bilingual.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.llm.words import blocks

#: Text looked at together; its trigrams take some hundred times its size in memory.
BLOCK_BYTES = 1 << 20
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
ROUNDS = 8
#: Log likelihood that one more language has to gain, for each of a text's doublings in length.
PENALTY = 2.0
UNDETERMINED = "und"
#: How far a text's mean log probability may lie below its languages' usual one, in standard deviations of a trigram's:
#: as much as whole texts differ, and more for short texts, whose mean varies with the trigrams they happen to have.
TEXTS_DIFFER = 0.75
SHORT_TEXTS_DIFFER = 2.0

_FACTORS = np.random.default_rng(7).integers(0, 2**32, 3, dtype=np.uint32) | np.uint32(1)


class LanguageModel:
    """Log probabilities of hashed trigrams: one row a bucket, one column a language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.seen = counts.sum(axis=1) > 0
        smoothed = counts + 0.5
        self.probabilities = (smoothed / smoothed.sum(axis=0)).astype(np.float32)
        logs, weights = np.log(self.probabilities), counts / np.maximum(counts.sum(axis=0), 1)
        #: Mean and standard deviation of a trigram's log probability in the labelled texts of each language.
        self.usual = (weights * logs).sum(axis=0)
        self.spread = np.sqrt((weights * (logs - self.usual) ** 2).sum(axis=0))


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows (text, lang); NULL languages are left out.

    Trigrams are counted inside each task, so what is shuffled and collected is at most one number for each
    language and bucket, whatever the number of documents.
    """
    counts = (
        labelled.where("lang is not null").select("text", "lang")
        .mapInArrow(_count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    table = np.zeros((BUCKETS, len(languages)))
    column = np.searchsorted(languages, counts["lang"].to_numpy())
    table[counts["bucket"].to_numpy(), column.astype(int)] = counts["n"].to_numpy()
    return LanguageModel(languages, table)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score, languages, known.

    docs: doc_id, text; other columns are ignored. lang_pred is the language with the largest share, score
    that share, and languages maps each language of the document's set to its share. known is the share of
    trigrams that occur in the training text of any language: low for a language or script not learned. NULL texts
    and texts without a letter are `und` with score 0, as is everything if no language was learned. On a tie
    the language first in the alphabet wins. Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole, most=BLOCK_BYTES)):
            yield _predicted(batch, shared.value)[0]

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string,double>, known double"
    )


def in_learned_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows, with all their columns, whose text is in learned languages: it has a letter, and its trigrams are about as
    likely under its language set as those of the labelled texts are. More labelled texts don't loosen this."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole, most=BLOCK_BYTES)):
            found, typical = _predicted(batch, shared.value)
            yield batch.filter(pc.and_(pc.not_equal(found["lang_pred"], UNDETERMINED), pa.array(typical)))

    return docs.mapInArrow(keep, docs.schema)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every trigram of lower-cased letters, other characters read as one space."""
    texts = [" " + (text or "").lower() for text in texts]
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    owner = np.repeat(np.arange(len(texts)), sizes)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[np.cumsum(sizes) - sizes] = True
    codes, owner = np.where(letter, codes, 32)[kept].astype(np.uint32), owner[kept]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = codes[:-2] * _FACTORS[0] + codes[1:-1] * _FACTORS[1] + codes[2:] * _FACTORS[2]
    inside = owner[:-2] == owner[2:]
    return owner[:-2][inside], (mixed[inside] >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in (part for whole in batches for part in blocks(whole, most=BLOCK_BYTES)):
        owner, bucket = _trigrams(batch["text"].to_pylist())
        languages, which = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
        for number, language in enumerate(languages.tolist()):
            found = np.bincount(bucket[which[owner] == number], minlength=BUCKETS)
            totals[language] = totals.get(language, 0) + found
    for language, found in totals.items():
        filled = np.flatnonzero(found)
        yield pa.record_batch([pa.array([language] * len(filled), pa.string()), filled.astype(np.int32), found[filled]], ["lang", "bucket", "n"])


def _proportions(counts: np.ndarray, first: np.ndarray, likely: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text by expectation maximisation, and the log likelihoods."""
    sizes = np.diff(np.append(first, len(counts)))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        parts = likely * np.repeat(shares, sizes, axis=0)
        parts *= (counts / parts.sum(axis=1))[:, None]
        shares = np.add.reduceat(parts, first, axis=0)
        shares /= shares.sum(axis=1, keepdims=True)
    mixed = (likely * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(counts * np.log(mixed), first)


def _mixtures(counts: np.ndarray, first: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Shares of each text's languages, 0 for those outside its set."""
    n_languages = likely.shape[1]
    price = PENALTY * np.log2(1 + np.add.reduceat(counts, first))
    alone = np.add.reduceat(counts[:, None] * np.log(likely), first, axis=0)
    shares = np.eye(n_languages)[alone.argmax(axis=1)]
    every, together = _proportions(counts, first, likely, np.ones_like(shares))
    left = np.flatnonzero(together - alone.max(axis=1) > price)  # one language alone doesn't explain these
    sizes = np.diff(np.append(first, len(counts)))
    shares[left], best = every[left], together
    while len(left):
        rows = np.repeat(first[left] - np.cumsum(sizes[left]) + sizes[left], sizes[left]) + np.arange(sizes[left].sum())
        fewer = shares[left] > 0
        fewer[np.arange(len(left)), np.where(fewer, shares[left], 2).argmin(axis=1)] = False
        tried, likelihood = _proportions(counts[rows], np.cumsum(sizes[left]) - sizes[left], likely[rows], fewer)
        better = best[left] - likelihood <= price[left]
        left, tried = left[better], tried[better]
        shares[left], best[left] = tried, likelihood[better]
        left = left[(tried > 0).sum(axis=1) > 1]
    return shares


def _typical(counts: np.ndarray, first: np.ndarray, likely: np.ndarray, shares: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Whether each text is about as likely under its language set as labelled texts are."""
    sizes, n = np.diff(np.append(first, len(counts))), np.add.reduceat(counts, first)
    mean = np.add.reduceat(counts * np.log((likely * np.repeat(shares, sizes, axis=0)).sum(axis=1)), first) / n
    usual = (shares * (model.usual + np.log(np.where(shares > 0, shares, 1)))).sum(axis=1)
    return mean >= usual - shares @ model.spread * (TEXTS_DIFFER + SHORT_TEXTS_DIFFER / np.sqrt(n))


def _predicted(batch: pa.RecordBatch, model: LanguageModel) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows of identify(), and whether each text is typical of its languages."""
    texts = batch["text"].to_pylist()
    n = len(texts)
    languages, scores, sets, known = [UNDETERMINED] * n, np.zeros(n), [[] for _ in range(n)], np.zeros(n)
    typical = np.zeros(n, bool)
    owner, bucket = _trigrams(texts)
    if len(owner) and model.languages:
        pairs, counts = np.unique(owner * BUCKETS + bucket, return_counts=True)
        owner, bucket = pairs // BUCKETS, pairs % BUCKETS
        rows, first = np.unique(owner, return_index=True)
        likely = model.probabilities[bucket]
        shares = _mixtures(counts.astype(np.float32), first, likely)
        typical[rows] = _typical(counts, first, likely, shares, model)
        known[rows] = np.add.reduceat(counts * model.seen[bucket], first) / np.add.reduceat(counts, first)
        for row, own in zip(rows.tolist(), shares):
            languages[row], scores[row] = model.languages[own.argmax()], min(1.0, own.max())
            sets[row] = [(model.languages[i], float(own[i])) for i in np.flatnonzero(own)]
    columns = [batch["doc_id"].cast(pa.int64()), pa.array(languages), scores, pa.array(sets, pa.map_(pa.string(), pa.float64())), known]
    return pa.record_batch(columns, ["doc_id", "lang_pred", "score", "languages", "known"]), typical

"""How the tokens of two tokenizers lie on each other in the same text.

Wherever a token of either ends at the same byte, the text is cut, so the tokens fall into groups that cover the same
bytes. The cuts are found by divide and conquer: the common end nearest to an interval's middle is looked up by bisection,
and both halves are divided in turn, all intervals of a block of text at once; one without a common end inside is a group.

No token of these tokenizers reaches from a word to the space after it, so texts are aligned by their distinct words,
each of which is encoded by the tokenizers themselves and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from exportlens.llm.storage import stored
from exportlens.llm.word_ids import WordIds
from exportlens.llm.words import blocks, hash_spans, utf8

#: Pairs of ids with at least this share of all links are sent to all executors: by that share, 100,000 pairs at most.
COMMON = 1 / 100_000

#: Words given to the tokenizers together; their answers take some kilobytes a word.
WORDS_AT_ONCE = 5_000

#: Text aligned at once; it takes some hundred times its size in memory.
BLOCK_BYTES = 1 << 20

#: What follows an id in the list of groups, as the last two bits of its entry: more ids of the first tokenizer, those of the
#: second, more of these, or the next group.
SEPARATORS = b",|,;"
FIRST_ENDS, SECOND_ENDS = 1, 3
#: Stands for a word that a tokenizer changes.
CHANGED = np.uint32(2**32 - 1)


def common_ends(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The tokens of the first sequence that end where one of the second does, given the ends of both in ascending order.

    Both sequences must end at the same place.
    """
    start, end = np.zeros(1, np.int64), np.full(1, len(first) - 1)
    cuts = [end]
    while len(start := start[inside := start < end]):
        end = end[inside]
        cut = _nearest_common_end(first, second, start, end)
        divided = cut >= 0
        start, end, cut = start[divided], end[divided], cut[divided]
        cuts.append(cut)
        start, end = np.append(start, cut + 1), np.append(cut, end)
    return np.sort(np.concatenate(cuts))


def _nearest_common_end(first: np.ndarray, second: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each interval of tokens, the one nearest to its middle that ends with one of the second sequence, or -1."""
    middle, found = (start + end) // 2, np.full(len(start), -1)
    open_, reach = np.arange(len(start)), 1
    while len(open_):
        low, high = np.maximum(start[open_], middle[open_] - reach), np.minimum(end[open_], middle[open_] + reach + 1)
        sizes = high - low
        begins = np.cumsum(sizes) - sizes
        tokens = np.arange(sizes.sum()) + np.repeat(low - begins, sizes)
        common = second[np.searchsorted(second, first[tokens])] == first[tokens]
        away = tokens - np.repeat(middle[open_], sizes)
        nearest = np.minimum.reduceat(np.where(common, 2 * np.abs(away) + (away > 0), 2**60), begins)
        some = nearest < 2**60
        found[open_[some]] = middle[open_[some]] + np.where(nearest[some] % 2, nearest[some] // 2, -(nearest[some] // 2))
        open_ = open_[~some & ((low > start[open_]) | (high < end[open_]))]
        reach *= 4
    return found


class Aligner:
    """Aligns a byte-level BPE file of the tokenizers library with a SentencePiece model that has byte pieces."""

    def __init__(self, byte_level: str, pieces: str):
        self.first, self.second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.first.encode_special_tokens = True
        byte, vocabulary = _byte_of_letters(), self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(byte.get(letter, 0) for letter in token)
        model, ids = self.second, range(self.second.get_piece_size())
        self.second_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        numbers = [str(i).encode() + b"." for i in range(max(len(self.first_bytes), len(self.second_bytes)))]
        self.space = model.piece_to_id("▁")
        self.digits = np.array([len(number) for number in numbers])
        self.written, self.begins = np.frombuffer(b"".join(numbers), np.uint8), np.cumsum(self.digits) - self.digits
        self.words = WordIds(self._align_words)

    def align(self, texts: pa.Array) -> list[np.ndarray | pa.Array]:
        """For each text: the numbers of tokens and groups, the groups as text, and the links with their frequency."""
        data, bounds = utf8(pc.binary_join_element_wise(" ", pc.fill_null(texts.cast(pa.string()), ""), ""))
        starts = np.flatnonzero(_word_starts(data, bounds))
        ends = np.append(starts[1:], len(data))
        entries, first = self.words.encode(data, starts, ends, hash_spans(data, starts, ends))
        owner = np.repeat(np.arange(len(texts)), np.diff(first[np.searchsorted(starts, bounds)]))
        aligned = np.diff(bounds) > 1
        aligned[owner[entries == CHANGED]] = False
        entries, owner = entries[aligned[owner]], owner[aligned[owner]]
        kind, ids = entries & 3, entries >> 2
        count = lambda which: np.bincount(owner[which], minlength=len(texts))
        links = _links_by_text(owner[kind == SECOND_ENDS], ids[kind == FIRST_ENDS], ids[kind == SECOND_ENDS], len(texts))
        return [count(kind <= FIRST_ENDS), count(kind > FIRST_ENDS), count(kind == SECOND_ENDS), self._listed(ids, kind, count(kind >= 0)), links]

    def _listed(self, ids: np.ndarray, kind: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The ids as text with their separators, without the last one."""
        sizes = self.digits[ids]
        ends = np.cumsum(sizes)
        letters = self.written[np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(sizes.sum())]
        letters[ends - 1] = np.frombuffer(SEPARATORS, np.uint8)[kind]
        bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))]
        whole = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)])
        return pc.ascii_rtrim(whole, ";").cast(pa.string())

    def _align_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The entries of each word's groups, one word after the other, and their numbers."""
        parts = [self._align_some(words[at : at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)]
        return tuple(np.concatenate(columns) for columns in zip(*parts))

    def _align_some(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        first = [encoding.ids for encoding in self.first.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)]
        second = self.second.encode([word[1:].decode() for word in words], num_threads=1)  # the library adds the first space
        second = [ids or [self.space] for ids in second]  # but not to an empty text
        one, other = self.first_bytes.__getitem__, self.second_bytes.__getitem__
        same = np.array([b"".join(map(one, a)) == word == b"".join(map(other, b)) for word, a, b in zip(words, first, second)])
        a, b = (np.fromiter(chain.from_iterable(ids for ids, kept in zip(side, same) if kept), np.int64) for side in (first, second))
        counts = np.where(same, [len(a) + len(b) for a, b in zip(first, second)], 1)
        entries = np.full(counts.sum(), CHANGED)
        if same.any():
            entries[np.repeat(same, counts)] = self._grouped(a, b)
        return entries, counts

    def _grouped(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The entries of two sequences of ids that cover the same bytes: group by group, first those of the first one."""
        ends = [np.cumsum(np.array([len(text) for text in table])[ids]) for table, ids in ((self.first_bytes, first), (self.second_bytes, second))]
        cuts = common_ends(*ends)
        entries = np.zeros(len(first) + len(second), np.uint32)
        last = cuts, np.searchsorted(ends[1], ends[0][cuts])
        before = np.append(0, last[1][:-1] + 1), last[0] + 1  # tokens of the other sequence that stand before each group's
        for side, ids in enumerate((first, second)):
            kind = np.full(len(ids), 2 * side)
            kind[last[side]] += 1
            entries[np.arange(len(ids)) + np.repeat(before[side], np.diff(last[side], prepend=-1))] = ids << 2 | kind
        return entries


def _byte_of_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible characters for themselves, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a word begins at each byte: at a space after a character that is surely no white space, and at each text's start.

    Non-ASCII white space begins with C2, E1, E2 or E3; after any character with these, a word just goes on.
    """
    begins = data == 32
    before = [np.concatenate([np.zeros(n, np.uint8), data[:-n]])[: len(data)] for n in (1, 2, 3)]
    begins &= (before[0] > 32) & (before[0] != 127)
    begins &= (before[0] < 128) | ((before[1] != 0xC2) & ~np.isin(before[2], [0xE1, 0xE2, 0xE3]))
    begins[bounds[:-1]] = True
    return begins


def _links_by_text(owner: np.ndarray, first: np.ndarray, second: np.ndarray, texts: int) -> pa.Array:
    """For each text, the distinct pairs of ids with their frequency."""
    pairs, which = np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)
    keys, times = np.unique(owner * max(len(pairs), 1) + which, return_counts=True)
    owner, pairs = keys // max(len(pairs), 1), pairs[keys % max(len(pairs), 1)]
    columns = [pa.array(values, pa.int32()) for values in (pairs >> 32, pairs & 0xFFFFFFFF, times)]
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32), pa.StructArray.from_arrays(columns, ["a", "b", "n"]))


@cache
def _aligner(byte_level: str, pieces: str) -> Aligner:
    """Loaded once in each worker, which has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Aligner(byte_level, pieces)


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per document: doc_id, n_first, n_second, n_groups, groups, links.

    docs: doc_id, text; other columns are ignored. byte_level and pieces: paths of the two tokenizers' files. A space is put
    before every text, as the second tokenizer does itself. `groups` lists the ids of each group, in order: those of the
    first tokenizer, `|`, those of the second, and `;` between groups. `links` holds the pairs of ids that end at the same
    byte, each with its frequency n in the text. NULL and empty texts, and those that a tokenizer changes, have no tokens:
    all numbers are 0 and the lists empty. Every row gives one row; an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in (part for whole in batches for part in blocks(whole, most=BLOCK_BYTES)):
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *aligner.align(batch["text"])], names)

    names = ["doc_id", "n_first", "n_second", "n_groups", "groups", "links"]
    schema = "doc_id long, n_first long, n_second long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Adds to each document how usual its links are in the whole corpus; `links` goes.

    n_links is the number of its links. count_sum adds up how often each link's pair of ids is linked anywhere, and n_best
    counts the links whose pair is the most frequent one for its second id, ties included. All three are 0 without links.

    Pairs that hold many of the links are few, so they go to all executors. The rare ones are joined by a shuffle, in
    which no pair can be frequent.
    """
    documents = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    links = documents.select("row", F.inline("links"))
    pairs = stored(links.groupBy("a", "b").agg(F.sum("n").alias("count")))
    best = pairs.groupBy("b").agg(F.max("count").alias("most"))  # a row for each id of a vocabulary at most
    pairs = pairs.join(F.broadcast(best), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    frequent = (pairs.agg(F.sum("count")).first()[0] or 0) * COMMON
    common = F.broadcast(pairs.where(F.col("count") >= frequent))

    def by_row(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(
            F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
        )

    rare = links.join(common, ["a", "b"], "left_anti").join(pairs.where(F.col("count") < frequent), ["a", "b"])
    measures = ["n_links", "n_best", "count_sum"]
    totals = by_row(links.join(common, ["a", "b"])).union(by_row(rare)).groupBy("row").agg(*[F.sum(name).alias(name) for name in measures])
    return documents.drop("links").join(totals, "row", "left").drop("row").fillna(0, measures)

"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

A text is cut before every run of spaces and around every line break, so each unit is a word with the spaces before it.
Long units are cut further, but only between characters that no piece has side by side, which changes no segmentation.
Distinct units of equal length are segmented together: one step advances all of them by a character, hashes the
substrings that end there, looks them up among the sorted hashes of the pieces, and stores the best predecessor.
Characters that no piece covers are written as byte pieces, so every text decodes to itself.

The segmentation is the most likely one under the pieces' log probabilities. A BPE model file holds merge ranks in
their place; these become log probabilities by Zipf's law, as a piece's rank follows its frequency.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from exportlens.llm.word_ids import WordIds
from exportlens.llm.words import blocks, hash_spans, utf8

#: Log probability of a byte piece, below that of any other: bytes are used only where no piece fits.
BYTE_SCORE = -25.0
#: Longer units are cut wherever no piece can span the cut.
LONG_UNIT = 256

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The pieces of a model file: their sorted hashes with scores and ids, and the text of every id."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = np.array([model.get_score(i) for i in ids])
        plain = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) and scores[i] > -1e8 for i in ids])
        if (scores[plain] == np.round(scores[plain])).all():
            scores = -np.log(2.0 - scores)
            scores -= np.log(np.exp(scores[plain]).sum())
        texts = [model.id_to_piece(i).replace("▁", " ") for i in ids]
        self.texts = [bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.encode() if plain[i] else b"" for i, t in enumerate(texts)]
        self.bytes = np.zeros(256, np.uint32)
        for i in ids:
            if model.is_byte(i):
                self.bytes[self.texts[i][0]] = i
        own = np.flatnonzero(plain)
        hashes = np.array([_hashes(np.array([[ord(c) for c in texts[i]]], np.uint64))[-1][0] for i in own], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.scores = hashes[order], own[order], scores[own][order]
        self.longest = max(len(texts[i]) for i in own)
        self.neighbours = {texts[i][at : at + 2] for i in own for at in range(len(texts[i]) - 1)}
        self.lengths = np.array([len(t) for t in self.texts])
        self.flat = np.frombuffer(b"".join(self.texts), np.uint8)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.units = WordIds(self.encode_units)

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each unit's best segmentation, one unit after the other, and their numbers."""
        texts = [unit.decode() for unit in units]
        parts = [(row, part) for row, text in enumerate(texts) for part in self._parts(text)]
        by_length = defaultdict(list)
        for place, (_, part) in enumerate(parts):
            by_length[len(part)].append(place)
        found = []
        for length, places in by_length.items():
            codes = np.frombuffer("".join(parts[p][1] for p in places).encode("utf-32-le"), np.uint32).reshape(-1, length)
            found.append(self._segment(np.array(places), codes))
        place, at, ids = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((at, place))
        rows = np.array([row for row, _ in parts])[place]
        return ids[order].astype(np.uint32), np.bincount(rows, minlength=len(units))

    def _parts(self, text: str) -> list[str]:
        """The text itself, or if it is long, its parts between characters that are neighbours in no piece."""
        if len(text) <= LONG_UNIT:
            return [text]
        cuts = [0, *(at for at in range(1, len(text)) if text[at - 1 : at + 1] not in self.neighbours), len(text)]
        return [text[start:end] for start, end in zip(cuts, cuts[1:])]

    def _segment(self, places: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, position, id) of the pieces of equally long units, given as rows of code points."""
        n, length = codes.shape
        best = np.full((length + 1, n), -np.inf)
        best[0] = 0
        back, piece = np.zeros((length + 1, n), np.int32), np.zeros((length + 1, n), np.int64)
        for end in range(1, length + 1):
            best[end], back[end], piece[end] = best[end - 1] + BYTE_SCORE, end - 1, -1
            for size, hashes in enumerate(_hashes(codes[:, max(0, end - self.longest) : end]), 1):
                where = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                score = np.where(self.hashes[where] == hashes, best[end - size] + self.scores[where], -np.inf)
                better = score > best[end]
                best[end][better], back[end][better], piece[end][better] = score[better], end - size, self.ids[where[better]]
        found, rows, end = [], np.arange(n), np.full(n, length)
        while len(rows):
            ids, start = piece[end, rows], back[end, rows]
            known = ids >= 0
            found.append((places[rows[known]], start[known] * 4, ids[known]))
            for row, at in zip(rows[~known].tolist(), start[~known].tolist()):
                raw = np.frombuffer(chr(codes[row, at]).encode(), np.uint8)
                found.append((np.full(len(raw), places[row]), at * 4 + np.arange(len(raw)), self.bytes[raw].astype(np.int64)))
            rows, end = rows[start > 0], start[start > 0]
        return tuple(np.concatenate(x) for x in zip(*found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and where each text's begin. A space is put before every text, as the library does."""
        data, bounds = utf8(pc.binary_join_element_wise(" ", pc.fill_null(texts.cast(pa.string()), ""), ""))
        line = data == 10
        space = data == 32
        begins = line | space
        begins[1:] &= ~(space[1:] & space[:-1])
        begins[1:] |= line[:-1]
        begins[bounds[:-1]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        ids, first = self.units.encode(data, starts, ends, hash_spans(data, starts, ends))
        return ids, first[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts that begin at `first` in the ids; the last entry is the end."""
        lengths = self.lengths[ids]
        ends = np.append(0, np.cumsum(lengths))
        data = self.flat[np.repeat(self.first[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[first].astype(np.int64)
        whole = pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        return pc.utf8_slice_codeunits(whole, 1).cast(pa.string())


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the last 1, 2, ... characters of every row."""
    total, power, found = np.zeros(len(codes), np.uint64), np.ones(1, np.uint64), []
    for column in reversed(range(codes.shape[1])):
        power = power * _FACTOR
        total = total + (codes[:, column].astype(np.uint64) + np.uint64(1)) * power
        found.append(total ^ (total >> np.uint64(29)))
    return found


def encode(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: doc_id and `pieces`, its piece ids.

    docs: doc_id, text; other columns are ignored. model: path of a SentencePiece model file with byte pieces. A NULL
    text gives NULL. An empty one gives what a lone space does, and decodes to an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in (part for whole in batches for part in blocks(whole)):
            ids, first = pieces.encode(batch["text"])
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), _lists(ids, first, batch["text"])], ["doc_id", "pieces"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, pieces array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """One row per encoded document: doc_id and its text; NULL pieces give a NULL text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                lists = part["pieces"]
                first = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
                texts = pieces.decode(lists.flatten().to_numpy(), first)
                yield pa.record_batch([part["doc_id"], pc.if_else(lists.is_null(), None, texts)], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: doc_id, pieces as from encode(), n_pieces, and whether they decode to the same text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in (part for whole in batches for part in blocks(whole)):
            ids, first = pieces.encode(batch["text"])
            same = pc.equal(pieces.decode(ids, first), pc.fill_null(batch["text"], ""))
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), _lists(ids, first, batch["text"]), np.diff(first), same], names)

    names = ["doc_id", "pieces", "n_pieces", "restored"]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, pieces array<int>, n_pieces long, restored boolean")


def _lists(ids: np.ndarray, first: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(first.astype(np.int32), ids.view(np.int32), mask=texts.is_null())


@cache
def _pieces(path: str) -> Pieces:
    """Loaded once in each worker."""
    return Pieces(path)

"""Token ids of texts by way of their distinct words, each of which is encoded once and remembered."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Distinct words a worker remembers, some 50 bytes each. Then it forgets all and goes on.
REMEMBERED_WORDS = 2_000_000


class WordIds:
    """Ids of words. encode_new: gives the ids of some words, one after the other, and how many each has."""

    def __init__(self, encode_new: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode_new = encode_new
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words (spans of data, with their hashes) in order, and where each word's begin, the end included."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        words, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, starts, ends, words, example)
        place = np.searchsorted(self.hashes, words)
        counts = self.counts[place][which]
        first = np.append(0, np.cumsum(counts))
        shift = self.first[place][which] - first[:-1]
        return self.ids[np.repeat(shift, counts) + np.arange(first[-1])], first

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, example: np.ndarray) -> None:
        place = np.searchsorted(self.hashes, words)
        new = np.ones(len(words), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != words[inside]
        if not new.any():
            return
        text = data.tobytes()
        spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist())
        ids, counts = self.encode_new([text[start:end] for start, end in spans])
        first = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.append(self.ids, ids)
        self.hashes = np.insert(self.hashes, place[new], words[new])
        self.first = np.insert(self.first, place[new], first)
        self.counts = np.insert(self.counts, place[new], counts)

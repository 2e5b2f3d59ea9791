"""Simple-8b packing of ids into 64-bit words, encoded and decoded with numpy for many blocks at once.

A word holds a selector in its top four bits and as many ids as fit in the other 60, each with the width that
the selector names. Ids are packed in blocks of BLOCK ids and every block begins with a new word, so blocks can be
decoded together, or one without the others. An id of more than 60 bits is an escape: its word holds the
place of the id in a list kept beside the words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
#: Ids in a word for each selector; the last two are one id of up to 60 bits and an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS) - 1
_ROOM = BLOCK + int(COUNTS.max())
_LIMITS = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))
_SHORT = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), "right").astype(np.uint8)


class Packed(NamedTuple):
    """n ids: the words, the first word of each block, and ids that don't fit in a word."""

    n: int
    words: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray


def pack(ids: np.ndarray) -> Packed:
    ids = ids.astype(np.uint64)
    n_blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((n_blocks, _ROOM), np.uint64)
    whole = np.zeros(n_blocks * BLOCK, np.uint64)
    whole[: len(ids)] = ids
    padded[:, :BLOCK] = whole.reshape(n_blocks, BLOCK)
    choice = _selectors(_bit_lengths(padded.ravel())).reshape(n_blocks, _ROOM)

    ends = np.minimum(BLOCK, len(ids) - BLOCK * np.arange(n_blocks))
    at, left, steps = np.zeros(n_blocks, np.int64), np.arange(n_blocks), []
    while len(left):  # one word of every unfinished block at a time
        selector = choice[left, at[left]]
        steps.append((left, at[left], selector))
        at[left] += COUNTS[selector]
        left = left[at[left] < ends[left]]
    if not steps:
        return Packed(0, np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64))
    block, place, selector = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(block, kind="stable")
    start, selector = (block * _ROOM + place)[order], selector[order]
    words, flat = selector.astype(np.uint64) << np.uint64(60), padded.ravel()
    for number in np.unique(selector):
        rows = np.flatnonzero(selector == number)
        if number == ESCAPE:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        for i in range(COUNTS[number]):
            words[rows] |= flat[start[rows] + i] << np.uint64(i * WIDTHS[number])
    offsets = np.cumsum(np.bincount(block, minlength=n_blocks))
    return Packed(len(ids), words, np.append(0, offsets[:-1]).astype(np.int32), flat[start[selector == ESCAPE]])


def _bit_lengths(ids: np.ndarray) -> np.ndarray:
    if len(ids) and ids.max() < len(_SHORT):
        return _SHORT[ids]
    return np.searchsorted(_LIMITS, ids, "right").astype(np.uint8)


def _selectors(widths: np.ndarray) -> np.ndarray:
    """For each place, the selector that packs the most ids beginning there."""
    widest, size = widths, 1  # of the ids from each place on
    choice = np.where(widths > 60, ESCAPE, ESCAPE - 1).astype(np.uint8)
    for number in reversed(range(ESCAPE - 1)):
        grown = widest.copy()
        for i in range(size, int(COUNTS[number])):
            np.maximum(grown[:-i], widths[i:], out=grown[:-i])
        widest, size = grown, int(COUNTS[number])
        choice[widest <= WIDTHS[number]] = number
    return choice


def unpack(packed: Packed) -> np.ndarray:
    selector = (packed.words >> np.uint64(60)).astype(np.int64)
    n_blocks = len(packed.offsets)
    upto = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    block = np.repeat(np.arange(n_blocks), np.diff(np.append(packed.offsets, len(selector))))
    start = upto - upto[packed.offsets][block] + block * _ROOM
    ids = np.zeros(n_blocks * _ROOM, np.uint64)
    for number in np.unique(selector):
        rows = np.flatnonzero(selector == number)
        payload = packed.words[rows] & np.uint64((1 << 60) - 1)
        if number == ESCAPE:
            ids[start[rows]] = packed.escapes[payload.astype(np.int64)]
            continue
        width = int(WIDTHS[number])
        for i in range(COUNTS[number]):
            ids[start[rows] + i] = (payload >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    return ids.reshape(n_blocks, _ROOM)[:, :BLOCK].ravel()[: packed.n]

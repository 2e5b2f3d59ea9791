"""Benchmark decontamination: passages of test items in training documents, found with an FM-index.

Training text is indexed shard by shard (a few megabytes of whole documents). All phrases of ten item
words are searched backwards through the index together, their occurrences are located, and overlapping
ones merge into the spans to remove.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.llm.fm_index import FMIndex
from exportlens.llm.words import blocks

PHRASE_WORDS = 10
#: Item text broadcast at once. A larger benchmark is searched in several passes over each shard.
ITEM_BYTES_AT_ONCE = 32 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
_SPAN = "struct<start:long,end:long,first_word:long,end_word:long>"
_END, _OTHER = 0, 1


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items, spans, contaminated.

    docs: doc_id, text. items: item_id, text. Other columns are ignored. Words are lower-cased runs of
    digits, a-z and non-ASCII characters. A phrase is ten consecutive words of an item; an item with fewer
    words is one phrase. n_hit counts the document's words inside any occurrence of a phrase, items lists the
    ids (as text, sorted) of items with an occurring phrase, and spans the merged passages to remove, in code points
    and in words, ends exclusive. NULL and empty texts have no words: as documents they come back clean, as
    items they match nothing. Repeated rows are treated alike. Without items every document is clean.
    """
    table = docs.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("items"), F.array().cast(f"array<{_SPAN}>").alias("spans"),
    )
    context = docs.sparkSession.sparkContext
    for some in _item_blocks(items):
        schema = f"doc_id long, text string, n_words long, items array<string>, spans array<{_SPAN}>"
        table = table.mapInArrow(_search(context.broadcast(_phrases(some))), schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return table.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans", (F.size("spans") > 0).alias("contaminated"))


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        if size > ITEM_BYTES_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((item_id or "", text))
        size += len(text)
    yield block


def _phrases(items: list[tuple[str, str]]) -> tuple[dict[bytes, int], list[tuple[np.ndarray, list[list[str]]]]]:
    """Numbers of the items' words, and for each phrase length the phrases and the items of each."""
    numbers: dict[bytes, int] = {}
    owners: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = [numbers.setdefault(w, len(numbers) + 2) for w in text.encode().translate(_WORD_BYTES).split()]
        size = min(len(words), PHRASE_WORDS)
        for at in range(len(words) - size + 1 if size else 0):
            owners[size][tuple(words[at : at + size])].add(item_id)
    return numbers, [(np.array(list(x), np.int64), [sorted(ids) for ids in x.values()]) for x in owners.values()]


def _search(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in blocks(batch):
                yield _marked(shard, *shared.value)

    return search


def _marked(shard: pa.RecordBatch, numbers: dict[bytes, int], phrases: list[tuple[np.ndarray, list[list[str]]]]) -> pa.RecordBatch:
    texts = shard["text"].to_pylist()
    words = [(text or "").encode().translate(_WORD_BYTES).split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    first = np.concatenate([[0], np.cumsum(counts + 1)])  # each document ends with a word that no item has
    flat = chain.from_iterable(chain(w, (None,)) for w in words)
    symbols = np.fromiter(map(numbers.get, flat, repeat(_OTHER)), np.int64, first[-1])
    covered = np.zeros(len(symbols) + 1, np.int64)
    items = [set(x or ()) for x in shard["items"].to_pylist()]
    for row, spans in enumerate(shard["spans"].to_pylist()):
        for span in spans or ():
            covered[first[row] + span["first_word"]] += 1
            covered[first[row] + span["end_word"]] -= 1
    places = np.flatnonzero((symbols != _OTHER) | np.append(True, symbols[:-1] != _OTHER))  # runs of others as one
    index = FMIndex(np.append(symbols[places], _END)) if phrases else None
    for some, owners in phrases:
        which, at = index.find(some)
        at = places[at]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + some.shape[1], -1)
        rows = np.searchsorted(first, at, "right") - 1
        for row, phrase in np.unique(np.stack([rows, which], 1), axis=0).tolist():
            items[row].update(owners[phrase])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]])))
    spans: list[list[dict]] = [[] for _ in texts]
    for start, end in edges.reshape(-1, 2).tolist():
        row = int(np.searchsorted(first, start, "right")) - 1
        spans[row].append({"first_word": start - int(first[row]), "end_word": end - int(first[row])})
    for text, own in zip(texts, spans):
        if own:
            bounds = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
            for span in own:
                span |= {"start": bounds[span["first_word"]][0], "end": bounds[span["end_word"] - 1][1]}
    columns = [shard["doc_id"], shard["text"], counts, [sorted(x) for x in items], spans]
    return pa.record_batch([pa.array(x, t) if isinstance(x, list) else x for x, t in zip(columns, _TYPES)], _NAMES)


_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_NAMES = ["doc_id", "text", "n_words", "items", "spans"]
_LONG = pa.int64()
_TYPES = [
    _LONG, pa.string(), _LONG, pa.list_(pa.string()),
    pa.list_(pa.struct([("start", _LONG), ("end", _LONG), ("first_word", _LONG), ("end_word", _LONG)])),
]

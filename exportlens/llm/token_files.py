"""Token-id files: documents encoded by a public tokenizer, packed with Simple-8b, in doc_id order.

The files are Parquet, so Spark writes them with its commit protocol to any storage it reaches. A row is a
chunk of whole documents with about a million ids:

    shard, chunk        order of the chunks; shards follow each other by doc_id
    doc_ids, lengths    the documents and their numbers of ids, end id included
    words               the packed ids, little-endian 64-bit words
    offsets             first word of every block of 1024 ids
    escapes             ids of more than 60 bits
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exportlens.llm.simple8b import Packed, pack, unpack
from exportlens.llm.word_ids import WordIds
from exportlens.llm.words import blocks, hash_spans, utf8, word_spans

CHUNK_IDS = 1 << 20
_SCHEMA = (
    "shard int, chunk int, n_ids long, doc_ids array<long>, lengths array<int>, words binary, offsets array<int>, escapes array<long>"
)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encode every document, append end_id, and write the ids in ascending doc_id order.

    docs: doc_id, text; other columns are ignored. tokenizer: path of a `tokenizers` file that drops white space and
    ends words at punctuation. NULL and empty texts hold the end id alone. Repeated rows are written as
    often as they come. An empty table gives files without rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = _encoder(tokenizer), TaskContext.get().partitionId()
        parts, size, number = [], 0, 0
        for batch in (part for whole in batches for part in blocks(whole)):
            ids, first = words.encode(batch["text"])
            parts.append((batch["doc_id"], np.diff(first) + 1, np.insert(ids, first[1:], end_id)))
            size += len(parts[-1][2])
            if size >= CHUNK_IDS:
                yield _chunk(shard, number, parts)
                parts, size, number = [], 0, number + 1
        if parts:
            yield _chunk(shard, number, parts)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids.

    start is the number of ids of all documents before it, and ids holds little-endian unsigned 32-bit integers
    (`numpy.frombuffer(ids, "<u4")`).
    """
    chunks = spark.read.schema(_SCHEMA).parquet(folder)
    in_shard = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard, not a document
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    starts = chunks.select("shard", "chunk", F.coalesce(F.sum("n_ids").over(in_shard), F.lit(0)).alias("start")).join(shards, "shard")
    documents = chunks.mapInArrow(_decode, "shard int, chunk int, doc_id long, place long, ids binary")
    starts = starts.select("shard", "chunk", (F.col("base") + F.col("start")).alias("first"))
    return documents.join(starts, ["shard", "chunk"]).select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


def _chunk(shard: int, number: int, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    doc_ids, lengths, ids = zip(*parts)
    packed = pack(np.concatenate(ids))
    row = {
        "shard": shard, "chunk": number, "n_ids": packed.n, "doc_ids": pa.concat_arrays(doc_ids).to_pylist(),
        "lengths": np.concatenate(lengths), "words": packed.words.astype("<u8").tobytes(), "offsets": packed.offsets,
        "escapes": packed.escapes.view(np.int64),
    }
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    return pa.record_batch([pa.array([value], kind) for value, kind in zip(row.values(), kinds)], list(row))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            get = {name: batch[name][row] for name in batch.schema.names}
            array = lambda name: get[name].values.to_numpy()
            packed = Packed(get["n_ids"].as_py(), np.frombuffer(get["words"].as_buffer(), "<u8"), array("offsets"), array("escapes").view(np.uint64))
            ids, lengths = unpack(packed).astype("<u4"), array("lengths")
            ends = np.cumsum(lengths, dtype=np.int64)
            data = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)])
            same = [np.full(len(lengths), get[name].as_py(), np.int32) for name in ("shard", "chunk")]
            yield pa.record_batch([*same, get["doc_ids"].values, ends - lengths, data], ["shard", "chunk", "doc_id", "place", "ids"])


class _Encoder:
    """Encodes texts by their distinct words.

    That gives the ids of the whole text, since no token of these tokenizers reaches across white space, or
    from a letter to the punctuation after it, and upper case counts as lower.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordIds(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin."""
        data, bounds = utf8(texts)
        starts, ends = word_spans(data, bounds)
        last = ends - 1
        cut = _ENDING[data[last]] & (last > starts)
        cut[cut] = _LETTER[data[last[cut] - 1]]
        starts, ends = np.sort(np.append(starts, last[cut])), np.sort(np.append(ends, last[cut]))
        ids, first = self.words.encode(data, starts, ends, hash_spans(data, starts, ends, lower=True))
        return ids, first[np.searchsorted(starts, bounds)]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for at in range(0, len(words), 200):
            texts = [word.decode() for word in words[at : at + 200]]
            encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            begins = [start for start, _ in encoding.offsets]
            ends = np.cumsum([len(text) + 1 for text in texts])
            ids += encoding.ids
            counts.append(np.diff(np.searchsorted(begins, ends), prepend=0))
        return np.array(ids, np.uint32), np.concatenate(counts)


_ENDING = np.isin(np.arange(256), list(b".,;:!?"))
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


@cache
def _encoder(path: str) -> _Encoder:
    """Loaded once in each worker."""
    return _Encoder(path)

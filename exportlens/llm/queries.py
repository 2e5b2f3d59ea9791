"""Each operator applied to its whole table, with the measures that a report on the corpus needs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlens.llm import merkle, pieces, toxicity
from exportlens.llm.alignment import align, with_link_counts
from exportlens.llm.decontamination import contamination
from exportlens.llm.html_text import main_text
from exportlens.llm.language import fit, identify
from exportlens.llm.near_duplicates import near_duplicates
from exportlens.llm.quality import MEASURES, quality
from exportlens.llm.secrets import find_secrets
from exportlens.llm.storage import new_folder
from exportlens.llm.token_files import read_token_files, write_token_files


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their words inside benchmark passages, the items these belong to, and the spans."""
    found = contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated", "spans"
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as SentencePiece ids, with the proof that these decode to the same text."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.round_trip(_read(spark, folder, "documents"), model)


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: numbers by pattern, a digest of the pattern matches, and all spans."""
    found = find_secrets(_read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_spans(base).cast("binary"), 256).alias("base_sha256"), _spans(F.col("spans")).alias("spans"),
    )


def _spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    return near_duplicates(_read(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token-id files, and list from these files where each lies and its checksum."""
    path = new_folder(spark, "token-ids")
    write_token_files(_read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that has not seen a quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _read(spark, folder, "documents")
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return quality(_read(spark, folder, "documents")).select("doc_id", *MEASURES, failed.alias("base_failed"), "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(_read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, and what it says of a copy in which a seventh of them has another n_chars."""
    docs = _read(spark, folder, "documents")
    digest = lambda n_chars: merkle.leaf(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(changed, digest(F.col("n_chars") + 1)).alias("copy"))
    found = merkle.manifest(rows, part="lang", key="doc_id", leaf="leaf")
    found = found.withColumn("folded_root", merkle.folded(F.coalesce("copy", "leaf"), F.col("siblings")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in every document, and how usual these matches are."""
    aligned = align(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document and its offending sentences, from a model that has not seen a third of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _read(spark, folder, "documents")
    model = toxicity.fit(docs, _read(spark, folder, "labels").where(~held_out))
    found = toxicity.toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")

"""From raw documents to training sequences: one stage after the other, each over all that the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlens.llm import pieces
from exportlens.llm.decontamination import contamination
from exportlens.llm.language import fit, in_learned_languages
from exportlens.llm.near_duplicates import near_duplicates
from exportlens.llm.queries import tokenizer_file
from exportlens.llm.secrets import redact_secrets
from exportlens.llm.storage import new_folder


def in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones are in; texts without letters and unknown languages go.

    Where no document has a label, nothing is known about languages, and all stay."""
    model = fit(docs)
    return in_learned_languages(docs, model) if model.languages else docs


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("kept"), "doc_id", "left_semi").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked in their text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def as_sentence_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as piece ids."""
    return pieces.round_trip(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", in_known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secret masking", without_secrets),
    ("sentence pieces", as_sentence_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in the folder; each stage's table is written to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs

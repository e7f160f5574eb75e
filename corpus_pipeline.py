"""Prepare a text corpus for training, stage by stage.

Each stage works on every document that the stage before it kept:

1. documents that fail the quality rules go,
2. lines that many documents share are cut,
3. of each group of near copies one document stays,
4. documents that hold a benchmark item go,
5. what is left is encoded as SentencePiece ids.

A stage is a function of (spark, docs, sf_dir); its result is written as
Parquet in the shared folder and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import decontaminate, linedup, neardup, pieces, quality
from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels")
    return quality.keep_good(docs, quality.trusted_sample(labels), quality.poor_sample(labels))


def cut_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their remaining text; ``n_chars`` follows the text."""
    cut = linedup.without_common_lines(docs).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return neardup.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pieces.encode_documents(docs, pieces.load_pieces())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the encoded documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = spark.read.parquet(write_parquet(stage(spark, docs, sf_dir), f"{folder}/{number}"))
    return docs

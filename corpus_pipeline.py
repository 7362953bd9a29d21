"""Preparation of a text corpus in stages, from raw documents to token ids.

Every stage takes the documents that the one before it kept.  Its result is written as
Parquet and read again, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import bpe, decontamination, lines, simhash, toxicity
from rentwise.llm.queries import fold, tokenizer_file
from rentwise.sources.store import workspace
from rentwise.sources.tables import table_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids``; documents without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity model, fitted to the labelled ones, does not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.without_toxic(docs, labels, fold(4) != 2)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each repeated line staying only in its first place; ``n_chars`` follows the text."""
    cleaned = lines.without_repeated_lines(docs)
    changed = F.when(F.col("lines_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies."""
    groups = simhash.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return _without(docs, decontamination.find_leaks(docs, benchmark))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, for training."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = workspace(spark, "pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to token ids: a training corpus in five stages.

Each stage takes what the one before it kept and calls one operator of
``tabwise.llm``. Between stages the documents are written as Parquet to the
shared work folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwise.llm import decontamination, exact_dedup, quality, simhash, tokens
from tabwise.llm.common import written
from tabwise.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops what the quality classifier, learned from the folder's labels, rejects."""
    return quality.drop_poor(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of all documents that are equal but for white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns texts into token ids and checks that they decode to the same text."""
    return tokens.tokenized(docs, tokens.vocabulary_path())


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("near-duplicate search", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the encoded documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs

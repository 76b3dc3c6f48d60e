"""Prepare a table of documents for training: filter, deduplicate and pack it.

Each stage takes a session, the documents that the stage before kept, and the folder
of tables. Its result is written as Parquet and read again before the next stage, so
a lost executor costs one stage at most. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkshape.llm import languages, near_copies, packing, rules
from sparkshape.session import fresh_path
from sparkshape.sources.files import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the model knows."""
    return languages.keep_identified(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that too many documents of a source repeat, and drop documents that fail the rules."""
    return rules.keep_by_rules(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and give every piece its place in a sequence."""
    return packing.pack_table(docs)


STAGES = [
    ("languages", identify_languages),
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

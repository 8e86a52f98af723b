"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table. All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.mixing import mix_sources, repetition_rates, temperature_weights
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.queries import packing_tokenizer, table
from tallyspark.llm.repeats import without_repeats
from tallyspark.llm.simhash import drop_near_duplicates
from tallyspark.llm.storage import stage
from tallyspark.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    return drop_toxic(docs, table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that occur more than once, from about fifty words on."""
    return without_repeats(docs, length=270)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Thin large sources, repeat small ones, and shuffle."""
    return mix_sources(docs, repetition_rates(docs, temperature_weights(docs)))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of equal length."""
    return pack_documents(docs, packing_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over ``documents``; each but the last is written before the next reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)

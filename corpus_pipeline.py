"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, tables_folder)`` and works on all that the stage before it
kept. Its result is written as Parquet and read again, so a stage that fails can be run
again without those before it, and no stage repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import mixing, packing, quality_rules, radix_dedup, simhash_dedup
from playlens.llm.jobs import WORD_END, WORD_TOKENIZER
from playlens.llm.tokens import tokenizer_path
from playlens.session import scratch_path
from playlens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the default quality policy accepts."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return radix_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The sources at their target weights; a document may be cut, or come up to three times."""
    return mixing.mix_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids in training sequences, a row per piece of a document."""
    return packing.pack(docs, tokenizer_path(WORD_TOKENIZER), WORD_END)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        table = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(table)
        docs = spark.read.parquet(table)
    return docs

"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
it as Parquet to the shared folder and the next stage reads that table, so a
stage that fails can start again from its predecessor's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm import exact, mixing, near_copies, packing, rules
from cartlens.llm.shared import documents, stage_table
from cartlens.llm.tokens import default_tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return rules.passing(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.without_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and small sources up to twice, at the weights of the mix."""
    return mixing.mix_sources(docs, max_passes=2.0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return packing.pack_documents(docs, default_tokenizer(), 4096)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder; returns the last one's rows."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name)
    return docs

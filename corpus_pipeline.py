"""A training corpus in five stages: language, near duplicates, benchmarks, secrets, packing.

Every stage is a function ``(spark, docs, tables_folder)``. It reads all that the
stage before it kept, and its result is written as Parquet before the next one
starts. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import held_out, read_table, stored
from rechargeflow.llm.decontamination import decontaminate
from rechargeflow.llm.language import keep_known_languages, train_profiles
from rechargeflow.llm.packing import pack_with_vocabulary
from rechargeflow.llm.secrets import redacted
from rechargeflow.llm.simhash import drop_near_duplicates


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents in no known language: no text, no letters, or unlike every profile."""
    return keep_known_languages(docs, train_profiles(docs.where(~held_out(F.col("doc_id")))))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents that hold passages of the benchmark."""
    return decontaminate(docs, read_table(spark, tables, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    clean = docs.withColumn("text", redacted(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents into training sequences, similar ones together."""
    return pack_with_vocabulary(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents of a tables folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return docs

"""Corpus tables, shared storage of intermediate results, and small column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.session import checkpoint_root, work_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One corpus table of a tables folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """The same rows, kept in the shared checkpoint folder and cut from their lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written as a Parquet table in the shared work folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC32 of its id as text is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))

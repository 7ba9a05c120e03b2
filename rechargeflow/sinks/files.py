"""Parquet writers whose re-runs never duplicate rows.

* ``write_batch`` overwrites one ``batch_id=<n>`` partition of its run, so a
  stream batch replayed after a crash replaces its own earlier output.
* ``replace_partitions`` uses dynamic partition overwrite: the partitions
  (e.g. days) present in the new rows are replaced, all others kept.
* ``read_partitioned`` reads such a table back with its partition columns as
  strings, so keys like ``20260601`` are not turned into numbers.

Partitioned writes first rebalance the rows by the partition columns: each
write task then holds rows of one partition value, so a table gets a few
files per day instead of one per task and day, and adaptive execution splits
a heavy day into tasks of the advisory size instead of one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_batch(df: DataFrame, table_path: str, batch_id: int, run: str | None = None) -> None:
    """Writes ``df`` as the ``batch_id`` partition of a table, replacing an earlier attempt.

    Batch ids restart at 0 with every new checkpoint. A table that outlives its
    checkpoints needs ``run``, a name that each checkpoint has for itself.
    """
    part = f"run={run}/" if run else ""
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{part}batch_id={int(batch_id)}")


def replace_partitions(df: DataFrame, table_path: str, partition_cols: Sequence[str]) -> None:
    """Replaces exactly the partitions present in ``df``; other partitions stay."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(table_path)
    )


def write_partitioned(df: DataFrame, table_path: str, partition_cols: Sequence[str]) -> None:
    """Writes a fresh table partitioned by ``partition_cols``."""
    df.hint("rebalance", *partition_cols).write.mode("overwrite").partitionBy(*partition_cols).parquet(table_path)


def read_partitioned(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Reads a partitioned table with an explicit schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", table_path).parquet(table_path)


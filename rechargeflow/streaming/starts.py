"""What a stream starts with: the dimension it joins, and earlier results if it has a new checkpoint."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rechargeflow.session import work_dir


def checkpoint_run(spark: SparkSession, checkpoint: str) -> str:
    """The name of the run that a checkpoint belongs to: the query id that Spark keeps in it."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


def has_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a stream has started on this checkpoint folder."""
    try:
        checkpoint_run(spark, checkpoint)
    except AnalysisException:
        return False
    return True


def starting_rows(rows: DataFrame | None, checkpoint: str, name: str = "totals") -> DataFrame | None:
    """A copy of ``rows``, kept beside the checkpoint when its first query starts.

    Later queries on the checkpoint get that copy, whatever rows they are given, so
    results that were written back meanwhile are not added to themselves.
    """
    if rows is None:
        return None
    spark, path = rows.sparkSession, f"{checkpoint.rstrip('/')}-start/{name}"
    if not has_checkpoint(spark, checkpoint):
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def static_dimension(dimension: DataFrame) -> DataFrame:
    """The dimension as a stream joins it: written once to the work folder, and kept in memory.

    A stream-static join re-runs its static side in every micro-batch. The copy saves
    parsing the dimension's file each time, and lets a stream join a dimension whose own
    plan, such as the numbering of its lines, streams don't support.
    """
    path = work_dir(dimension.sparkSession, "dimension")
    dimension.write.parquet(path)
    return dimension.sparkSession.read.schema(dimension.schema).parquet(path).persist(StorageLevel.MEMORY_AND_DISK)

"""Province lookup: a left equi-join of facts to the province dimension.

The join carries no broadcast hint by default: Spark's planner broadcasts the
dimension only while its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks the
actual size at run time), falling back to a shuffle join beyond it. A caller
that wants an explicit bound passes ``max_broadcast_rows``: the dimension is
then counted and broadcast only when it has at most that many rows. Codes
match exactly; an unknown or missing code keeps the row and gets the empty
name, so all unknown codes form one ``''`` group in roll-ups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast; a province table has a few dozen.
BROADCAST_ROW_LIMIT = 200_000

UNKNOWN_PROVINCE = ""


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting stops after ``max_rows + 1`` rows, so the check stays cheap even on
    a large input. Streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attach_province(
    df: DataFrame,
    dimension: DataFrame,
    code_col: str = "province_code",
    name_col: str = "province",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Adds ``name_col``: the dimension name of ``code_col``, or ``''`` when unknown or null."""
    dim = dimension.select(
        F.col("province_code").alias("_dim_code"), F.col("province").alias("_dim_name")
    )
    if max_broadcast_rows is not None:
        dim = bounded_broadcast(dim, max_broadcast_rows)
    joined = df.join(dim, df[code_col] == dim["_dim_code"], "left")
    return joined.withColumn(
        name_col, F.coalesce(F.col("_dim_name"), F.lit(UNKNOWN_PROVINCE))
    ).drop("_dim_code", "_dim_name")


def province_code_lookup(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    """Messages per raw province code (null included) with the resolved name.

    Counts are taken before the join, so only one row per distinct code meets
    the dimension.
    """
    counts = (
        decoded.where(F.col("is_object"))
        .groupBy("province_code")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return attach_province(counts, dimension).select("province_code", "province", "records")

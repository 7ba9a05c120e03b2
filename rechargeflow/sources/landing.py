"""Landing an archived topic as a folder of message files for a file stream.

A file stream reads a landing folder a few files per micro-batch. Writing an
archived log there, range-partitioned by publish time, replays the topic in
roughly its arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.schema import LOG_TABLE_SCHEMA
from rechargeflow.sources.log import BATCH_INTERVAL_SECONDS, RECORDS_PER_SECOND_PER_PARTITION


def land_messages(log: DataFrame, landing_dir: str, files: int) -> None:
    """Writes the log's messages into ``landing_dir`` as ``files`` Parquet files."""
    columns = [f.name for f in LOG_TABLE_SCHEMA.fields]
    (
        log.select(*columns)
        .repartitionByRange(files, "publish_ts", "msg_id")
        .write.mode("append")
        .parquet(landing_dir)
    )


def land_within_limit(log: DataFrame, landing_dir: str,
                      per_partition: int = RECORDS_PER_SECOND_PER_PARTITION * BATCH_INTERVAL_SECONDS) -> None:
    """Writes the log's messages into files with at most so many of each topic partition.

    A file stream that takes one file per batch then has the intake limit of the live job,
    counted in messages. Files are cut at message positions: a position is used once, so a
    range of so many positions can't hold more messages. Each file covers the same range
    of all partitions, counted from the partition's first position.
    """
    first = log.groupBy(F.col("topic").alias("_topic"), F.col("msg_partition").alias("_partition")).agg(F.min("msg_offset").alias("_first"))
    same = log["topic"].eqNullSafe(first["_topic"]) & log["msg_partition"].eqNullSafe(first["_partition"])
    cut = F.floor((F.col("msg_offset") - F.col("_first")) / per_partition)
    columns = [f.name for f in LOG_TABLE_SCHEMA.fields]
    placed = log.join(first, same).select(*columns, cut.alias("intake"))
    # All rows of a range go to one task, which writes one file for it.
    placed.repartition("intake").write.mode("append").partitionBy("intake").parquet(landing_dir)

"""Stateful streaming views: running totals and the live province leaderboard.

Both aggregate the notification facts of the stream with Spark's state store
and **no watermark**, so a message arriving days late is still added to its
own request-time bucket. The state holds one row per day and hour bucket (or
per province), which grows slowly with calendar time, and lives in the
query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargeflow.operators import reports, rollups
from rechargeflow.operators.decode import decode_log
from rechargeflow.operators.facts import accepted_fact_rows, classify
from rechargeflow.operators.lookup import BROADCAST_ROW_LIMIT, attach_province
from rechargeflow.schema import RECHARGE_NOTIFY_REQ
from rechargeflow.sinks import files
from rechargeflow.streaming.starts import starting_rows, static_dimension

PRODUCTION_TRIGGER = {"processingTime": "5 seconds"}


def stream_facts(stream: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Notification facts of a message stream (province attached when a dimension is given)."""
    facts = accepted_fact_rows(classify(decode_log(stream)), RECHARGE_NOTIFY_REQ)
    if dimension is not None:
        facts = attach_province(facts, static_dimension(dimension), max_broadcast_rows=BROADCAST_ROW_LIMIT)
    return facts


def running_totals(facts: DataFrame) -> DataFrame:
    """Streaming totals per (grain, bucket): each fact counts in its day and its hour."""
    keys = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("day").alias("bucket")),
        F.struct(F.lit("hour").alias("grain"), F.col("hour").alias("bucket")),
    )
    keyed = facts.select(F.inline(keys), "is_success", "amount", "latency_ms")
    return rollups.sum_measures(keyed, "grain", "bucket")


def start_running_totals(stream: DataFrame, snapshots_path: str, checkpoint: str,
                         trigger: dict | None = None, earlier: DataFrame | None = None) -> StreamingQuery:
    """Keeps running day and hour totals; each batch stores the complete current totals.

    The query runs in ``complete`` mode: the state holds one row per day and
    hour bucket, and every batch writes all of them into its own ``batch_id``
    partition, so a reader needs only the newest partition. With a new checkpoint
    and folder the totals start from zero, or go on from ``earlier`` totals, such
    as those that :func:`latest_totals` reads from the old folder.
    """
    totals = running_totals(stream_facts(stream))
    base = starting_rows(earlier, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch if base is None else rollups.resum_measures(batch.unionByName(base), "grain", "bucket")
        files.write_batch(rows, snapshots_path, batch_id)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or PRODUCTION_TRIGGER))
        .start()
    )


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The partition written by the newest batch of a ``batch_id``-partitioned table.

    Only the partition column is read to find the newest batch; then only
    that partition's files are read.
    """
    newest = spark.read.parquet(path).select(F.max(F.col("batch_id").cast("bigint"))).first()[0]
    return spark.read.parquet(f"{path.rstrip('/')}/batch_id={newest}")


def latest_totals(spark: SparkSession, snapshots_path: str) -> DataFrame:
    """Current running totals: the newest batch's complete snapshot."""
    return latest_batch(spark, snapshots_path).select(
        "grain", "bucket", "orders", "successes", "amount", "latency_ms"
    )


def start_province_leaderboard(stream: DataFrame, dimension: DataFrame, rankings_path: str,
                               checkpoint: str, k: int = 10, trigger: dict | None = None,
                               earlier: DataFrame | None = None) -> StreamingQuery:
    """Keeps per-province totals and stores the complete top-k ranking after every batch.

    The aggregate runs in ``complete`` mode, so each batch sees the accumulated
    totals of all provinces (a few dozen rows) and ranks those, never a single
    batch's deltas. With a new checkpoint and folder the ranking starts anew, or
    goes on from ``earlier`` totals: ``province`` and the four measures.
    """
    totals = rollups.sum_measures(stream_facts(stream, dimension), "province")
    base = starting_rows(earlier, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch if base is None else rollups.resum_measures(batch.unionByName(base), "province")
        files.write_batch(reports.ranked_province_totals(rows, k), rankings_path, batch_id)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or PRODUCTION_TRIGGER))
        .start()
    )


def latest_ranking(spark: SparkSession, rankings_path: str) -> DataFrame:
    """The ranking stored by the newest batch."""
    return latest_batch(spark, rankings_path).select("rank", "province", "orders", "successes", "success_rate")

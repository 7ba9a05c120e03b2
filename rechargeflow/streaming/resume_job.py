"""Restarting the notification job from the offsets that its consumer group stored.

A start without a checkpoint keeps a copy of the offsets and counters it begins
with. A later start on the same checkpoint goes on from that copy, so counters
that were written back before a crash are not added to twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.operators import counters, rollups
from rechargeflow.plans.tables import TableFolder
from rechargeflow.schema import TOTAL_AMOUNT_TYPE
from rechargeflow.session import work_dir
from rechargeflow.sources.log import file_log_stream, read_log_table
from rechargeflow.sources.offset_index import OffsetIndex
from rechargeflow.sources.offsets import unread_messages
from rechargeflow.streaming import notify_job
from rechargeflow.streaming.replays import FILES_PER_BATCH, RUN_TO_END
from rechargeflow.streaming.starts import checkpoint_run, has_checkpoint, starting_rows


def resume_notify_job(spark: SparkSession, log_stream: DataFrame, dimension: DataFrame, offsets: DataFrame,
                      counter_snapshot: DataFrame, tables: notify_job.NotifyJobTables,
                      group: str = notify_job.KPI_GROUP) -> DataFrame:
    """Adds the group's unread messages to the job's tables and to the stored counters; returns the counters.

    The province tables keep what earlier runs stored. After them the counters are
    written, to ``counters`` (one row a key) and ``counter_hash`` beside the checkpoint,
    and last the group's offsets, to ``offset_hash``. These two hashes are what the
    next run with a new checkpoint starts from.
    """
    state = f"{tables.checkpoint.rstrip('/')}-state"
    offsets = starting_rows(offsets, tables.checkpoint, "offsets")
    counter_snapshot = starting_rows(counter_snapshot, tables.checkpoint, "counters")

    unread = unread_messages(log_stream, offsets, group)
    notify_job.start_notify_stream_job(spark, unread, dimension, tables, trigger=RUN_TO_END, group=group).awaitTermination()

    added = notify_job.run_deltas(spark, tables, checkpoint_run(spark, tables.checkpoint))
    keys = F.explode(F.array("day", "hour")).alias("counter_key")
    added = rollups.resum_measures(added.select(keys, "orders", "successes", "amount", "latency_ms"), "counter_key")
    totals = counters.upsert_counters(counters.all_stored_counters(counter_snapshot), added, "counter_key")
    totals.write.mode("overwrite").parquet(f"{state}/counters")
    totals = spark.read.parquet(f"{state}/counters")
    counters.all_counter_hash_rows(totals).write.mode("overwrite").parquet(f"{state}/counter_hash")
    notify_job.committed_offset_hash(spark, tables, offsets).write.mode("overwrite").parquet(f"{state}/offset_hash")
    return totals


def notify_stream_resume_job(spark: SparkSession, tables: str, files_per_batch: int = FILES_PER_BATCH,
                             out: notify_job.NotifyJobTables | None = None, index_path: str | None = None) -> DataFrame:
    """Day and hour counters after the archived log's unread messages have streamed in.

    With ``index_path``, the folder of an offset index that is kept up to date here, the
    first start on a checkpoint opens only those files of the log that hold unread messages.
    """
    folder = TableFolder(spark, tables)
    out = out or notify_job.NotifyJobTables(f"{work_dir(spark, 'resumed-stream')}/sinks")
    path, only = folder.path("topup_log"), None
    if index_path and not has_checkpoint(spark, out.checkpoint):
        index = OffsetIndex(spark, index_path)
        index.update(path)
        only = index.unread_files(folder.consumer_offsets(), notify_job.KPI_GROUP)
    stream = file_log_stream(spark, path, files_per_batch, only=only)
    return resume_notify_job(spark, stream, folder.dimension(), folder.consumer_offsets(), folder.counter_snapshot(), out)


def multi_topic_resume_job(spark: SparkSession, tables: str, files_per_batch: int = FILES_PER_BATCH,
                           out: notify_job.NotifyJobTables | None = None, offsets: DataFrame | None = None,
                           group: str = notify_job.KPI_GROUP) -> DataFrame:
    """Streams the unread messages of the log and the retry topic; one row per topic and partition.

    The facts of both topics go to the counters and the province tables, and after these the
    group's new offsets are stored (see :func:`resume_notify_job`). ``offsets`` are the offsets
    to start from, by default those of the tables folder. ``next_offset`` is what the group
    stores afterwards; the other numbers are of the messages read.
    """
    folder = TableFolder(spark, tables)
    out = out or notify_job.NotifyJobTables(f"{work_dir(spark, 'resumed-topics')}/sinks")
    paths = [folder.path(name) for name in ("topup_log", "topup_retry_log")]
    first, second = (file_log_stream(spark, path, files_per_batch) for path in paths)
    no_counters = spark.createDataFrame([], "counter_key string, field string, field_value string")
    resume_notify_job(spark, first.unionByName(second), folder.dimension(), offsets or folder.consumer_offsets(), no_counters, out, group)

    run = checkpoint_run(spark, out.checkpoint)
    measures = ("messages", "orders", "successes", "amount", "latency_ms")
    read = notify_job.read_sink(spark, out, out.offsets).where(F.col("run") == run).groupBy("offset_field").agg(
        *[F.sum(name).alias(name) for name in measures])
    stored = spark.read.parquet(f"{out.checkpoint.rstrip('/')}-state/offset_hash").where(F.col("group_id") == group)
    present = reduce(DataFrame.unionByName, (read_log_table(spark, path).select("topic", "msg_partition") for path in paths)).distinct()
    field = F.concat_ws("-", "topic", F.col("msg_partition").cast("string"))
    rows = present.withColumn("offset_field", field).join(read, "offset_field", "left").join(stored, "offset_field", "left")
    types = {"amount": TOTAL_AMOUNT_TYPE}
    return rows.select(
        "topic", "msg_partition", *[F.coalesce(name, F.lit(0)).cast(types.get(name, "bigint")).alias(name) for name in measures],
        F.trim("offset_value").try_cast("bigint").alias("next_offset"))

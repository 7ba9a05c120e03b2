"""Day and hour counters that follow the stream, and expire 48 hours after their last write.

The query's state holds, for every counter key and 48-hour slice of publish time, the
first and the last write and the sums of the facts written there. That is all that the
expiry rule needs, whatever the order in which messages are read, so the counters equal
those of a batch run over the same messages. A batch that is repeated after a crash
starts from the state before it and adds nothing.

After each batch the state is stored as a snapshot, and the counters that it changed are
set in a key-value store, each with the time at which it expires.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargeflow.operators import counters
from rechargeflow.operators.decode import decode_log
from rechargeflow.operators.facts import classify, fact_columns, is_fact_of
from rechargeflow.plans.tables import TableFolder
from rechargeflow.schema import RECHARGE_NOTIFY_REQ
from rechargeflow.session import work_dir
from rechargeflow.sinks import files
from rechargeflow.sinks.key_value import write_counter_hashes
from rechargeflow.sources.log import file_log_stream
from rechargeflow.streaming.replays import FILES_PER_BATCH, RUN_TO_END
from rechargeflow.streaming.starts import starting_rows
from rechargeflow.streaming.views import PRODUCTION_TRIGGER, latest_batch

# A key that every message writes: its last write is the time up to which the stream was read.
CLOCK = "clock"


def counter_writes(stream: DataFrame) -> DataFrame:
    """Every message written to the clock, and every notification fact also to its day and its hour."""
    day, hour, _, success, amount, latency = fact_columns()
    rows = classify(decode_log(stream, keep=("msg_id", "publish_ts"))).select(
        "publish_ts", is_fact_of(RECHARGE_NOTIFY_REQ).alias("is_fact"), day, hour, success, amount, latency)
    clock, by_day, by_hour = (
        F.struct(F.lit(grain).alias("grain"), bucket.alias("bucket"))
        for grain, bucket in ((CLOCK, F.lit("")), ("day", F.col("day")), ("hour", F.col("hour"))))
    keys = F.when(F.col("is_fact"), F.array(clock, by_day, by_hour)).otherwise(F.array(clock))
    return rows.select(F.inline(keys), F.col("publish_ts").alias("written_at"), "is_success", "amount", "latency_ms")


def counters_at_clock(slices: DataFrame, ttl_seconds: int = counters.COUNTER_TTL_SECONDS) -> DataFrame:
    """The counters alive when the stream was last read: ``counter_key, field, field_value, expires_at``."""
    as_of = slices.where(F.col("grain") == CLOCK).agg(F.max("last_write")).first()[0] or dt.datetime(1970, 1, 1)
    lives = counters.current_lives(slices.where(F.col("grain") != CLOCK), ttl_seconds)
    alive = lives.where(F.col("last_write_ts") >= F.lit(as_of - dt.timedelta(seconds=ttl_seconds))).withColumn(
        "expires_at", F.timestamp_add("SECOND", F.lit(ttl_seconds), "last_write_ts"))
    entries = [
        counters.counter_hash_rows(alive.where(F.col("grain") == grain), "bucket", length, "expires_at")
        for grain, length in (("day", counters.DAY_KEY_LENGTH), ("hour", counters.HOUR_KEY_LENGTH))]
    return entries[0].unionByName(entries[1]).withColumn("field_value", F.col("field_value").cast(counters.COUNTER_TYPE))


def changed_counters(now: DataFrame, before: DataFrame) -> DataFrame:
    """All fields of the counters of which any field or the expiry has changed."""
    return now.join(now.exceptAll(before).select("counter_key").distinct(), "counter_key", "left_semi")


def start_live_counters(stream: DataFrame, snapshots_path: str, checkpoint: str,
                        client_factory: Callable[[], object] | None = None, trigger: dict | None = None,
                        earlier: DataFrame | None = None) -> StreamingQuery:
    """Keeps the counters of a message stream; returns the running query.

    ``client_factory`` gives the client of a key-value store with ``hset`` and ``expireat``. A query with a
    new checkpoint starts from zero, or goes on from ``earlier``: the snapshot of another folder, read with
    :func:`latest_slices`.
    """
    spark = stream.sparkSession
    base = starting_rows(earlier, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        slices = batch if base is None else counters.merged_slices(batch.unionByName(base))
        files.write_batch(slices, snapshots_path, batch_id)
        if client_factory is None:
            return
        now = counters_at_clock(spark.read.parquet(f"{snapshots_path}/batch_id={batch_id}"))
        try:
            before = counters_at_clock(spark.read.parquet(f"{snapshots_path}/batch_id={batch_id - 1}"))
        except AnalysisException:
            before = now.limit(0)
        write_counter_hashes(changed_counters(now, before), client_factory, ttl_seconds=None)

    return (
        counters.counter_slices(counter_writes(stream)).writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or PRODUCTION_TRIGGER))
        .start()
    )


def latest_slices(spark: SparkSession, snapshots_path: str) -> DataFrame:
    """The newest snapshot of a query's state."""
    return latest_batch(spark, snapshots_path)


def live_counter_stream_job(spark: SparkSession, tables: str, client_factory: Callable[[], object] | None = None,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Day and hour counters after the whole log has streamed in, without those that have expired by then."""
    root = work_dir(spark, "live-counters")
    stream = file_log_stream(spark, TableFolder(spark, tables).path("topup_log"), files_per_batch)
    start_live_counters(stream, f"{root}/snapshots", f"{root}/_checkpoint", client_factory, RUN_TO_END).awaitTermination()
    return counters_at_clock(latest_slices(spark, f"{root}/snapshots"))

"""Runs of the streaming jobs over an archived log, to completion.

Each function streams the archived ``topup_log`` in place with an
``availableNow`` trigger, a fixed number of files per batch, waits for the job to
finish, and returns what its sinks hold. They are backfills and drills: the
production deployment uses the same job functions with the Kafka source and a
processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir
from rechargeflow.sinks.database import ReportDatabase
from rechargeflow.sources.landing import land_within_limit
from rechargeflow.sources.log import file_log_stream
from rechargeflow.streaming import notify_job, views

FILES_PER_BATCH = 64
RUN_TO_END = {"availableNow": True}


class CrashDrill(RuntimeError):
    """Raised inside a batch to stop the stream abruptly during a drill."""


def _archive(spark: SparkSession, tables: str, files_per_batch: int) -> DataFrame:
    return file_log_stream(spark, TableFolder(spark, tables).path("topup_log"), files_per_batch)


def run_notify_job(spark: SparkSession, tables: str, files_per_batch: int = FILES_PER_BATCH,
                   root: str | None = None, compact_every: int | None = None,
                   database: ReportDatabase | None = None, intake_limit: int | None = None) -> notify_job.NotifyJobTables:
    """Replays the archived log through the notification job until it is fully read.

    With ``intake_limit``, no batch has more messages of any topic partition. The log is
    then cut into files of that size first, and ``files_per_batch`` isn't used.
    """
    root = root or work_dir(spark, "notify-stream")
    out = notify_job.NotifyJobTables(f"{root}/sinks")
    if intake_limit:
        land_within_limit(TableFolder(spark, tables).log(), f"{root}/landing", intake_limit)
        stream = file_log_stream(spark, f"{root}/landing")
    else:
        stream = _archive(spark, tables, files_per_batch)
    query = notify_job.start_notify_stream_job(
        spark, stream, TableFolder(spark, tables).dimension(), out,
        trigger=RUN_TO_END, compact_every=compact_every, database=database,
    )
    query.awaitTermination()
    return out


def notify_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Totals per (day, hour, province) held by the notification job's sinks after a full replay."""
    return notify_job.stored_totals(spark, run_notify_job(spark, tables))


def notify_stream_database_job(spark: SparkSession, tables: str, database: ReportDatabase | None = None) -> DataFrame:
    """Streams the whole log into the three province tables of a database; returns what they gained, summed over batches.

    Without a database the same rows are returned and nothing is written there.
    """
    reports = notify_job.province_tables(spark, run_notify_job(spark, tables, database=database))
    named = [rows.withColumn("table_name", F.lit(name)) for name, rows in reports.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return every.select("table_name", "day", "hour", "provience", "totalOrder", "totalSuccessOrder", "failureAmount", "money")


def stream_batch_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """The per-batch deltas the notification job stored, tagged with batch id."""
    return notify_job.stored_deltas(spark, run_notify_job(spark, tables))


def crash_drill(spark: SparkSession, tables: str, crash_after_batch: int = 0,
                files_per_batch: int = FILES_PER_BATCH) -> notify_job.NotifyJobTables:
    """Runs the notification job, kills it inside one batch, and resumes it from its checkpoint.

    The first run stops abruptly inside batch ``crash_after_batch``, after its
    sink writes but before Spark records the batch as done. The second run
    starts from the same checkpoint, replays that batch (replacing its earlier
    writes) and reads the rest. Raises an error if the log ends before that batch.
    """
    out = notify_job.NotifyJobTables(f"{work_dir(spark, 'crash-drill')}/sinks")
    dimension = TableFolder(spark, tables).dimension()

    def crash(batch_id: int) -> None:
        if batch_id == crash_after_batch:
            raise CrashDrill(f"stopping inside batch {batch_id}")

    first = notify_job.start_notify_stream_job(
        spark, _archive(spark, tables, files_per_batch), dimension, out, trigger=RUN_TO_END, after_sinks=crash
    )
    try:
        first.awaitTermination()
    except StreamingQueryException as error:
        if CrashDrill.__name__ not in str(error):
            raise
    else:
        raise RuntimeError(f"the stream ended before batch {crash_after_batch}")
    second = notify_job.start_notify_stream_job(
        spark, _archive(spark, tables, files_per_batch), dimension, out, trigger=RUN_TO_END
    )
    second.awaitTermination()
    return out


def stream_crash_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Sink totals after a crash drill; they equal an uninterrupted run."""
    return notify_job.stored_totals(spark, crash_drill(spark, tables))


def stream_running_totals(spark: SparkSession, tables: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running day and hour totals after the whole log has streamed in."""
    root = work_dir(spark, "running-totals")
    query = views.start_running_totals(
        _archive(spark, tables, files_per_batch), f"{root}/snapshots", f"{root}/_checkpoint", trigger=RUN_TO_END
    )
    query.awaitTermination()
    return views.latest_totals(spark, f"{root}/snapshots")


def stream_top_provinces(spark: SparkSession, tables: str, k: int = 10, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The live top-k province ranking as it stands after the whole log has streamed in."""
    root = work_dir(spark, "leaderboard")
    query = views.start_province_leaderboard(
        _archive(spark, tables, files_per_batch), TableFolder(spark, tables).dimension(), f"{root}/rankings",
        f"{root}/_checkpoint", k, trigger=RUN_TO_END,
    )
    query.awaitTermination()
    return views.latest_ranking(spark, f"{root}/rankings")

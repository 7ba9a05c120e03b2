"""The streaming KPI job over top-up notifications.

The job reads the log topic (Kafka, or a landing folder of message files),
and for each micro-batch, in one ``foreachBatch`` callback:

1. decodes and classifies each message once (defined on the stream itself)
   and keeps the batch in memory for the callback (a batch is bounded by the
   intake cap);
2. writes rejected messages, with their reason, to the quarantine table;
3. sums the batch's notification facts once at the finest grain
   (day, hour, province) and derives every sink from that small result:
   day counters, hour counters (``_hour2`` fields), failures by hour and
   province (``table12``), orders and successes by day and province
   (``table13``) and successes and amount by hour and province
   (``table14``), each row tagged with its batch id;
4. adds the three province tables to a relational database, if one is given;
5. only after all sinks are written, records the batch's next offsets per
   partition for the consumer group, and then lists the batch as finished.

Every sink writes its batch into its own ``run=<name>/batch_id=<n>`` partition
with overwrite; the run is named after the checkpoint, so a new checkpoint adds
to what earlier ones stored. Spark's checkpoint records which batches are done; a batch that
was running when the job stopped is replayed with the same input on restart
and replaces its own partial output, so no batch is lost or counted twice.
Totals are sums of the stored per-batch deltas, which do not depend on how
the stream was cut into batches. Readers follow the list of finished batches, so
they see all of a batch's tables or none. Late messages are added to their own
request-time bucket: nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargeflow.operators import counters, rollups
from rechargeflow.operators.decode import decode_log
from rechargeflow.operators.facts import classify, fact_columns, is_fact_of, rejected_lines
from rechargeflow.operators.lookup import BROADCAST_ROW_LIMIT, attach_province
from rechargeflow.schema import RECHARGE_NOTIFY_REQ, TOTAL_AMOUNT_TYPE
from rechargeflow.sinks import files, layouts
from rechargeflow.sinks.database import ReportDatabase
from rechargeflow.sources import offsets as offset_store
from rechargeflow.streaming.starts import checkpoint_run, static_dimension

KPI_GROUP = "topup-kpi"
PRODUCTION_TRIGGER = {"processingTime": "5 seconds"}
_DELTA_SCHEMA = (
    "run string, batch_id bigint, day string, hour string, province string, orders bigint, successes bigint, "
    "amount decimal(38,2), latency_ms bigint"
)


@dataclass(frozen=True)
class NotifyJobTables:
    """Folders of one deployment of the notification job.

    A job that starts over, for example from stored offsets, takes a new
    ``checkpoint_dir`` and keeps the same ``root``.
    """

    root: str
    checkpoint_dir: str | None = None

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.checkpoint_dir or self._p("_checkpoint")

    @property
    def deltas(self) -> str:
        return self._p("deltas")

    @property
    def day_counters(self) -> str:
        return self._p("day_counters")

    @property
    def hour_counters(self) -> str:
        return self._p("hour_counters")

    @property
    def failures_table(self) -> str:
        return self._p("table12")

    @property
    def province_orders_table(self) -> str:
        return self._p("table13")

    @property
    def hourly_amount_table(self) -> str:
        return self._p("table14")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def offsets(self) -> str:
        return self._p("offsets")

    @property
    def compacted(self) -> str:
        return self._p("deltas_compacted")

    @property
    def finished(self) -> str:
        return self._p("finished_batches")


def classified_messages(stream: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each message of the stream, decoded and classified once, in a compact form.

    Columns: the message coordinates, ``reject_reason`` and the raw ``value``
    (kept only for rejected messages), ``is_fact`` (an accepted notification),
    and the fact's time keys, measures and province. Defined on the stream, so
    the decoding expressions are analysed once, not again for every batch.
    """
    classified = classify(decode_log(stream, keep=("msg_id", "topic", "msg_partition", "msg_offset")))
    rejected = F.col("reject_reason").isNotNull()
    day, hour, _, success, amount, latency = fact_columns()
    rows = classified.select(
        "msg_id",
        "topic",
        "msg_partition",
        "msg_offset",
        "reject_reason",
        F.when(rejected, F.col("value")).alias("value"),
        is_fact_of(RECHARGE_NOTIFY_REQ).alias("is_fact"),
        day,
        hour,
        "province_code",
        success,
        amount,
        latency,
    )
    return attach_province(rows, static_dimension(dimension), max_broadcast_rows=BROADCAST_ROW_LIMIT)


def write_notify_batch(
    batch: DataFrame,
    batch_id: int,
    tables: NotifyJobTables,
    run: str,
    group: str = KPI_GROUP,
    after_sinks: Callable[[int], None] | None = None,
    compact_every: int | None = None,
    database: ReportDatabase | None = None,
) -> None:
    """Writes one micro-batch of classified messages into all sinks (see the module doc)."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cube = rollups.with_failures(
            rollups.sum_measures(batch.where(F.col("is_fact")), "day", "hour", "province")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The first write computes and caches the batch and its cube.
            files.write_batch(cube, tables.deltas, batch_id, run)
            day = rollups.resum_measures(cube, "day")
            hour = rollups.resum_measures(cube, "hour")
            daily_orders = rollups.resum_measures(cube, "day", "province")
            reports = {
                tables.failures_table: layouts.failures_table(cube),
                tables.province_orders_table: layouts.province_orders_table(daily_orders),
                tables.hourly_amount_table: layouts.hourly_amount_table(cube),
            }
            sinks = [
                (rejected_lines(batch), tables.quarantine),
                (counters.counter_hash_rows(day, "day", counters.DAY_KEY_LENGTH), tables.day_counters),
                (counters.counter_hash_rows(hour, "hour", counters.HOUR_KEY_LENGTH), tables.hour_counters),
                *((rows, path) for path, rows in reports.items()),
            ]
            # The remaining sinks read only cached data; their small jobs run concurrently.
            with ThreadPoolExecutor(max_workers=len(sinks)) as pool:
                for done in [pool.submit(files.write_batch, df, path, batch_id, run) for df, path in sinks]:
                    done.result()
            if database is not None:
                database.add_batch(run, batch_id, {path.rsplit("/", 1)[-1]: rows for path, rows in reports.items()})
        finally:
            cube.unpersist()
        if after_sinks is not None:
            after_sinks(batch_id)
        read = offset_store.committed_offsets(batch, group, F.count(F.lit(1)).alias("messages"), *_fact_sums())
        files.write_batch(read, tables.offsets, batch_id, run)
        files.write_batch(batch.sparkSession.range(1).coalesce(1), tables.finished, batch_id, run)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_deltas(batch.sparkSession, tables, batch_id, run)
    finally:
        batch.unpersist()


def _fact_sums() -> list[Column]:
    """The four measures over those rows of a batch that are facts."""
    fact = F.col("is_fact")
    sums = {name: F.coalesce(F.sum(F.when(fact, F.col(column))), F.lit(0)) for name, column in (
        ("successes", "is_success"), ("amount", "amount"), ("latency_ms", "latency_ms"))}
    return [F.count_if(fact).alias("orders"), sums["successes"].cast("bigint").alias("successes"),
            sums["amount"].cast(TOTAL_AMOUNT_TYPE).alias("amount"), sums["latency_ms"].cast("bigint").alias("latency_ms")]


def start_notify_stream_job(
    spark: SparkSession,
    stream: DataFrame,
    dimension: DataFrame,
    tables: NotifyJobTables,
    trigger: dict | None = None,
    group: str = KPI_GROUP,
    after_sinks: Callable[[int], None] | None = None,
    query_name: str | None = None,
    compact_every: int | None = None,
    database: ReportDatabase | None = None,
) -> StreamingQuery:
    """Starts the job on a stream of log messages; returns the running query.

    ``dimension`` is a small static table joined to the stream.
    ``after_sinks`` runs after a batch's sinks are written and before its
    offsets are recorded (a hook for monitoring, or for crash drills).
    With ``compact_every``, every that many batches the deltas so far are summed
    into a snapshot (see :func:`compact_deltas`). With ``database``, every batch is
    also added to the three province tables there.
    """
    messages = classified_messages(stream, dimension)

    run: list[str] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        if not run:
            run.append(checkpoint_run(spark, tables.checkpoint))
            # A batch may be finished here and still be repeated, if Spark stopped before it took note.
            if finished_batches(spark, tables).get(run[0], -1) >= batch_id:
                return
        write_notify_batch(batch, batch_id, tables, run[0], group, after_sinks, compact_every, database)

    writer = (
        messages.writeStream.foreachBatch(process)
        .option("checkpointLocation", tables.checkpoint)
        .trigger(**(trigger or PRODUCTION_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _newest(spark: SparkSession, path: str, column: str) -> dict[str, int]:
    """For every run under ``path``, its greatest value of a partition column."""
    try:
        parts = spark.read.parquet(path)
    except AnalysisException:
        return {}
    newest = parts.groupBy(F.col("run").cast("string").alias("run")).agg(F.max(F.col(column).cast("bigint")).alias("newest"))
    return {r["run"]: r["newest"] for r in newest.collect()}


def finished_batches(spark: SparkSession, tables: NotifyJobTables) -> dict[str, int]:
    """The last batch of every run whose tables are all written; those before it are finished too."""
    return _newest(spark, tables.finished, "batch_id")


def read_sink(spark: SparkSession, tables: NotifyJobTables, path: str) -> DataFrame:
    """The rows of one of the job's tables from finished batches, with ``run`` and ``batch_id``."""
    rows, finished = spark.read.parquet(path), finished_batches(spark, tables)
    run, batch = F.col("run").cast("string"), F.col("batch_id").cast("bigint")
    whole = reduce(or_, ((run == name) & (batch <= last) for name, last in finished.items()), F.lit(False))
    return rows.where(whole).withColumns({"run": run, "batch_id": batch})


def compact_deltas(spark: SparkSession, tables: NotifyJobTables, upto_batch: int, run: str | None = None) -> None:
    """Sums a run's batches ``<= upto_batch`` into one snapshot partition; by default of the checkpoint's run.

    It adds the batches since the run's newest snapshot to that snapshot, so
    batches that a snapshot covers can be expired by the storage's retention.
    Readers combine the newest snapshot with the batches after it. Nothing is
    deleted, and a batch that a snapshot covers already is not added again.
    """
    run = run or checkpoint_run(spark, tables.checkpoint)
    done = _newest(spark, tables.compacted, "upto_batch").get(run, -1)
    if done >= upto_batch:
        return
    rows = _current_deltas(spark, tables).where((F.col("run") == run) & (F.col("batch_id") <= F.lit(upto_batch)))
    # One file for the few rows of a snapshot, so readers find it whole.
    rollups.resum_measures(rows, "day", "hour", "province").coalesce(1).write.mode("overwrite").parquet(
        f"{tables.compacted}/run={run}/upto_batch={int(upto_batch)}")


def _current_deltas(spark: SparkSession, tables: NotifyJobTables) -> DataFrame:
    """The newest snapshot of every run and its finished batches after it, with ``run`` and ``batch_id``.

    Only their folders are opened, however many batches lie before the snapshots.
    """
    parts = []
    snapshots = _newest(spark, tables.compacted, "upto_batch")
    for run, last in finished_batches(spark, tables).items():
        upto = snapshots.get(run, -1)
        if upto >= 0:
            parts.append((run, upto, [f"{tables.compacted}/run={run}/upto_batch={upto}"]))
        if last > upto:
            parts.append((run, None, [f"{tables.deltas}/run={run}/batch_id={i}" for i in range(upto + 1, last + 1)]))
    rows = spark.createDataFrame([], _DELTA_SCHEMA)
    for run, upto, folders in parts:
        read = spark.read.option("basePath", folders[0].rsplit("/", 1)[0]).parquet(*folders)
        batch = F.col("batch_id") if upto is None else F.lit(upto)
        rows = rows.unionByName(read.select(F.lit(run).alias("run"), batch.cast("bigint").alias("batch_id"), *rows.columns[2:]))
    return rows


def run_deltas(spark: SparkSession, tables: NotifyJobTables, run: str) -> DataFrame:
    """What one run has added so far, with ``day``, ``hour``, ``province`` and the measures."""
    return _current_deltas(spark, tables).where(F.col("run") == run)


def stored_totals(spark: SparkSession, tables: NotifyJobTables) -> DataFrame:
    """Totals held by the sinks: the compacted snapshot plus later per-batch deltas, per (day, hour, province)."""
    deltas = _current_deltas(spark, tables)
    summed = rollups.resum_measures(deltas, "day", "hour", "province")
    return rollups.with_failures(summed).select(
        "day", "hour", "province", "orders", "successes", "failures", "amount", "latency_ms"
    )


def province_tables(spark: SparkSession, tables: NotifyJobTables) -> dict[str, DataFrame]:
    """The three province tables summed over all finished batches, by name.

    They come from the snapshots, so few files are read however many batches there were.
    """
    totals = stored_totals(spark, tables)
    hourly = rollups.with_failures(rollups.resum_measures(totals, "hour", "province"))
    return {
        "table12": layouts.failures_table(hourly),
        "table13": layouts.province_orders_table(rollups.resum_measures(totals, "day", "province")),
        "table14": layouts.hourly_amount_table(hourly),
    }


def stored_deltas(spark: SparkSession, tables: NotifyJobTables) -> DataFrame:
    """The per-batch deltas as stored, with their batch id."""
    return read_sink(spark, tables, tables.deltas).select(
        "batch_id",
        "day",
        "hour",
        "province",
        "orders",
        "successes",
        "failures",
        "amount",
        "latency_ms",
    )


def stored_counter_totals(spark: SparkSession, path: str) -> DataFrame:
    """Counter hash entries summed over batches: ``counter_key, field, field_value``."""
    entries = spark.read.parquet(path)
    return entries.groupBy("counter_key", "field").agg(
        F.sum(F.col("field_value").cast("decimal(38,2)")).cast("string").alias("field_value")
    )


def committed_offset_hash(spark: SparkSession, tables: NotifyJobTables, stored: DataFrame) -> DataFrame:
    """The group's offset hash after the recorded batches: the furthest position per field wins."""
    kept = stored.select("group_id", "offset_field", "offset_value").dropDuplicates(["group_id", "offset_field"])
    if not finished_batches(spark, tables):
        return kept
    latest = read_sink(spark, tables, tables.offsets).groupBy("group_id", "offset_field").agg(
        F.max(F.col("offset_value").cast("bigint")).cast("string").alias("offset_value")
    )
    return kept.join(latest, ["group_id", "offset_field"], "left_anti").unionByName(latest)

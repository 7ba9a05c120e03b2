"""Counter maintenance: adding a log's measures to the stored counters, and expiry.

The counter store is modelled as a folder with the stored snapshot and one
delta partition per applied input (``run_id=<id>``). Applying an input writes
its partition with overwrite, so applying the same log or stream batch again
replaces its delta instead of adding it twice. Current totals are the
snapshot plus the sum of all deltas, written back as hash entries.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargeflow.operators import counters, rollups
from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir


def _safe_run_id(run_id: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", run_id)


class CounterStore:
    """A counter hash family (day or hour keys) kept as snapshot + per-run deltas."""

    def __init__(self, spark: SparkSession, path: str, key_length: int):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key_length = key_length

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Stores the counters found before the first run (a hash dump)."""
        counters.stored_counters(snapshot, self.key_length).write.mode("overwrite").parquet(
            f"{self.path}/snapshot"
        )

    def apply(self, deltas: DataFrame, key_col: str, run_id: str) -> None:
        """Records one input's deltas; applying the same ``run_id`` again replaces them."""
        d = deltas.select(
            F.col(key_col).alias("counter_key"), "orders", "amount", "successes", "latency_ms"
        )
        d.write.mode("overwrite").parquet(f"{self.path}/deltas/run_id={_safe_run_id(run_id)}")

    def totals(self) -> DataFrame:
        """Current counters: snapshot plus all recorded deltas, one row per key."""
        snapshot = self.spark.read.parquet(f"{self.path}/snapshot")
        deltas = self.spark.read.parquet(f"{self.path}/deltas").drop("run_id")
        summed = rollups.resum_measures(deltas, "counter_key")
        return counters.upsert_counters(snapshot, summed, "counter_key")

    def write_back(self) -> DataFrame:
        """Writes the current totals as hash entries (``counter_key, field, field_value``)."""
        totals = self.totals()
        hash_rows = counters.counter_hash_rows(
            totals.select(
                "counter_key",
                F.col("total_order").alias("orders"),
                F.col("total_money").alias("amount"),
                F.col("total_success_order").alias("successes"),
                F.col("total_millis_time").alias("latency_ms"),
            ),
            "counter_key",
            self.key_length,
        ).where(F.col("field_value").isNotNull())
        hash_rows.write.mode("overwrite").parquet(f"{self.path}/hash")
        return self.spark.read.parquet(f"{self.path}/hash")


def _upsert(spark: SparkSession, tables: str, key_col: str, key_length: int, store_path: str | None) -> DataFrame:
    folder = TableFolder(spark, tables)
    store = CounterStore(spark, store_path or work_dir(spark, f"{key_col}-counter-store"), key_length)
    store.load_snapshot(folder.counter_snapshot())
    deltas = rollups.sum_measures(folder.notification_facts(), key_col)
    run_id = folder.path("topup_log")
    store.apply(deltas, key_col, run_id)
    store.write_back()
    return store.totals()


def daily_counter_upsert(spark: SparkSession, tables: str, store_path: str | None = None) -> DataFrame:
    """Day counters after adding the log's daily notification measures."""
    return _upsert(spark, tables, "day", counters.DAY_KEY_LENGTH, store_path)


def hourly_counter_upsert(spark: SparkSession, tables: str, store_path: str | None = None) -> DataFrame:
    """Hour counters (``_hour2`` fields) after adding the log's hourly notification measures."""
    return _upsert(spark, tables, "hour", counters.HOUR_KEY_LENGTH, store_path)


def counter_expiry(spark: SparkSession, tables: str, ttl_seconds: int = counters.COUNTER_TTL_SECONDS) -> DataFrame:
    """Day and hour counters alive at the log's last publish time under idle expiry."""
    folder = TableFolder(spark, tables)
    as_of = folder.log().agg(F.max("publish_ts").alias("as_of")).first()["as_of"] or datetime.datetime(1970, 1, 1)
    facts = folder.notification_facts(keep=("publish_ts",))
    live = counters.live_counters(counters.day_and_hour_writes(facts), as_of, ttl_seconds)
    return live.select("grain", "bucket", "orders", "successes", "amount", "latency_ms", "last_write_ts")


def repaired_counters(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored counters with the days that a log covers replaced by totals recomputed from it.

    ``stored`` and ``fresh`` have one row per day or hour key; ``fresh`` holds the log's
    measures. A stored hour of a covered day without messages gets zeros. Other days stay
    as they are. ``excess_order`` is what the repair took off the stored orders.
    """
    columns = counters.COUNTER_FIELDS
    recounted = fresh.select("counter_key", *[F.col(measure).alias(f"new_{column}") for column, _, measure in columns])
    joined = stored.join(recounted, "counter_key", "full_outer").withColumn("day", F.substring("counter_key", 1, 8))
    covered = joined.withColumn("covered", F.max(F.col("new_total_order").isNotNull()).over(Window.partitionBy("day")))
    total = {
        column: F.when(F.col("covered"), F.coalesce(F.col(f"new_{column}"), F.lit(0))).otherwise(F.col(column))
        .cast(counters.COUNTER_TYPE)
        for column, _, _ in columns
    }
    excess = (F.col("total_order") - total["total_order"]).cast(counters.COUNTER_TYPE)
    return covered.select("counter_key", *[c.alias(name) for name, c in total.items()], excess.alias("excess_order"))


def counter_repair_job(spark: SparkSession, tables: str, store_path: str | None = None) -> DataFrame:
    """Repairs counters that a restart counted twice and writes them back.

    ``store_path`` gets the table ``repair``, which is returned, and ``hash``, the
    repaired counters in the layout of the counter snapshot.
    """
    folder, out = TableFolder(spark, tables), store_path or work_dir(spark, "counter-repair")
    keys = F.explode(F.array("day", "hour")).alias("counter_key")
    hours = rollups.sum_measures(folder.notification_facts(), "day", "hour")
    fresh = rollups.resum_measures(hours.select(keys, "orders", "successes", "amount", "latency_ms"), "counter_key")
    repaired_counters(counters.all_stored_counters(folder.counter_snapshot()), fresh).write.mode("overwrite").parquet(f"{out}/repair")
    repaired = spark.read.parquet(f"{out}/repair")
    counters.all_counter_hash_rows(repaired).write.mode("overwrite").parquet(f"{out}/hash")
    return repaired

"""KPIs of top-up notifications (the stage the streaming job measures), over a whole log.

These are the batch forms of the streaming job's tables and reports: the
same facts and roll-ups, computed over an archived log. Each function takes
a session and a folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rechargeflow.operators import counters, reports, rollups
from rechargeflow.plans.tables import TableFolder, open_tables
from rechargeflow.session import work_dir


def _facts(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    return open_tables(spark, tables).notification_facts()


def notification_facts(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """One typed fact per accepted top-up notification message."""
    return _facts(spark, tables)


def _store_counters(spark: SparkSession, totals: DataFrame, key_col: str, key_length: int,
                    counters_path: str | None, name: str) -> DataFrame:
    """Writes a roll-up as counter hash entries and returns the roll-up read back."""
    path = counters_path or work_dir(spark, name)
    totals.write.mode("overwrite").parquet(f"{path}/totals")
    stored = spark.read.parquet(f"{path}/totals")
    counters.counter_hash_rows(stored, key_col, key_length).write.mode("overwrite").parquet(f"{path}/hash")
    return stored


def daily_overview(spark: SparkSession, tables: str | TableFolder, counters_path: str | None = None) -> DataFrame:
    """Network-wide totals per day, also stored as day counter entries."""
    totals = rollups.daily_overview(_facts(spark, tables))
    return _store_counters(spark, totals, "day", counters.DAY_KEY_LENGTH, counters_path, "day-counters")


def hourly_overview(spark: SparkSession, tables: str | TableFolder, counters_path: str | None = None) -> DataFrame:
    """Network-wide totals per hour, also stored as hour counter entries (``_hour2`` fields)."""
    totals = rollups.hourly_overview(_facts(spark, tables))
    return _store_counters(spark, totals, "hour", counters.HOUR_KEY_LENGTH, counters_path, "hour-counters")


def hourly_failures_by_province(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Orders and failures per hour and province (rows without failures kept)."""
    return rollups.hourly_failures_by_province(_facts(spark, tables))


def daily_orders_by_province(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Orders and successes per day and province."""
    return rollups.daily_orders_by_province(_facts(spark, tables))


def hourly_amount_by_province(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Successes and amount per hour and province."""
    return rollups.hourly_amount_by_province(_facts(spark, tables))


def daily_kpis(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Daily orders, amount, success rate and mean latency of successes."""
    return reports.daily_kpis(_facts(spark, tables))


def hourly_trend(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Hourly orders and success rate, ordered by hour."""
    return reports.hourly_trend(_facts(spark, tables))


def hourly_distribution(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Hourly successes and amount over all provinces."""
    return reports.hourly_distribution(_facts(spark, tables))


def top_provinces(spark: SparkSession, tables: str | TableFolder, k: int = 10) -> DataFrame:
    """Top k provinces by orders over all days, with success rate."""
    return reports.province_ranking(_facts(spark, tables), k)


def top_provinces_per_day(spark: SparkSession, tables: str | TableFolder, k: int = 10) -> DataFrame:
    """Top k provinces by orders within each day, with success rate."""
    return reports.province_ranking_per_day(_facts(spark, tables), k)


def latency_quantiles_by_day(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Approximate p50 / p90 / p99 latency of successes per day."""
    return reports.latency_quantiles_by_day(_facts(spark, tables))


def daily_province_success_rate(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Success rate per day and province."""
    return reports.daily_province_success_rate(_facts(spark, tables))

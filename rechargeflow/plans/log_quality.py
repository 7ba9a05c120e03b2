"""Inspection of the raw log and the dimension: decoding, quarantine, stages, codes,
and feed-quality reports (order funnel, message lateness).

Each function takes a session and a folder of input tables and returns a
DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rechargeflow.operators import decode, facts, lookup, quality, rollups
from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir


def log_line_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every message with ``is_object`` and the seven fields the KPI jobs read."""
    return decode.decoded_lines(TableFolder(spark, tables).log())


def rejected_log_lines(spark: SparkSession, tables: str, quarantine_path: str | None = None) -> DataFrame:
    """Writes the quarantine table (``msg_id, reason, value``) and returns it.

    Rejected messages are kept, with the first reason that applies, instead of
    failing the job. The table goes to ``quarantine_path`` or a fresh folder
    under the session's checkpoint directory.
    """
    path = quarantine_path or work_dir(spark, "quarantine")
    facts.rejected_log_lines(TableFolder(spark, tables).log()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stage_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Each object message's canonical stage (NULL when its service name matches none)."""
    return decode.stage_routing(TableFolder(spark, tables).log())


def province_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The province code -> name table, one row per code, later lines winning."""
    return TableFolder(spark, tables).dimension()


def province_code_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per raw province code with the resolved name (``''`` when unknown)."""
    folder = TableFolder(spark, tables)
    return lookup.province_code_lookup(folder.decoded(), folder.dimension())


def stage_volume_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Messages and successes per request day and stage, over all five stages."""
    return rollups.stage_volume_by_day(TableFolder(spark, tables).decoded())


def order_funnel_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct orders reaching each stage per request day, with the share of created orders."""
    decoded = decode.decode_log(TableFolder(spark, tables).log(), extra_fields=quality.ORDER_ID_FIELD)
    return quality.order_funnel(decoded)


def notification_lateness_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """How late top-up result messages are published after the result, per request day."""
    return quality.notification_lateness(TableFolder(spark, tables).notification_facts(keep=("publish_ts",)))

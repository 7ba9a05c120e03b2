"""The batch KPI job over a log file of top-up requests, and the daily table reload.

``run_request_batch_job`` reads log lines once, quarantines rejected lines,
exports the request facts as a detail table partitioned by day, and writes
the per-minute and daily province tables. Every table is written with dynamic
partition overwrite (by day, or by run for the quarantine), so running the
job again on the same input replaces its own rows instead of appending them.

The lines are decoded exactly once: the classified lines (typed fields,
reject reason, raw value only when rejected) are staged as Parquet in a fresh
folder under the session's checkpoint directory, and every output is derived
from that staged table. This keeps the costly JSON parse to one pass and cuts
the lineage, so a lost executor recomputes from the staged files rather than
from the raw log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargeflow.operators import rollups
from rechargeflow.operators.decode import decode_log
from rechargeflow.operators.facts import accepted_fact_rows, classify
from rechargeflow.operators.lookup import attach_province
from rechargeflow.plans.tables import TableFolder
from rechargeflow.schema import FACT_COLUMNS, SEND_RECHARGE_REQ
from rechargeflow.session import work_dir
from rechargeflow.sinks import files, layouts


@dataclass(frozen=True)
class BatchJobOutputs:
    """Where one run of the batch job wrote its tables."""

    quarantine: str
    facts: str
    daily_table: str
    minute_table: str


MINUTE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.StringType()),
        T.StructField("minute", T.StringType()),
        T.StructField("provience", T.StringType()),
        T.StructField("totalOrder", T.LongType()),
        T.StructField("totalSuccessOrder", T.LongType()),
        T.StructField("money", T.DecimalType(38, 2)),
        T.StructField("day", T.StringType()),
    ]
)
DAILY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("provience", T.StringType()),
        T.StructField("totalOrder", T.LongType()),
        T.StructField("totalSuccessOrder", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)


def run_request_batch_job(
    spark: SparkSession,
    lines: DataFrame,
    dimension: DataFrame,
    out_dir: str,
    run_key: str,
    id_col: str = "line_id",
) -> BatchJobOutputs:
    """Runs the batch job over ``lines`` (``id_col, value``) and writes its tables under ``out_dir``.

    ``run_key`` names the input (e.g. the log file); the quarantine keeps one
    partition per run key, so a rerun of the same input replaces its rejects.
    """
    out = out_dir.rstrip("/")
    outputs = BatchJobOutputs(
        quarantine=f"{out}/quarantine",
        facts=f"{out}/request_facts",
        daily_table=f"{out}/daily_province_table",
        minute_table=f"{out}/minute_province_table",
    )

    classified = classify(decode_log(lines, keep=(id_col,)))
    rejected = F.col("reject_reason").isNotNull()
    staged_path = work_dir(spark, "batch-job-staged")
    (
        classified.where(rejected | (F.col("stage") == F.lit(SEND_RECHARGE_REQ)))
        .select(
            F.col(id_col).alias("msg_id"),
            "reject_reason",
            F.when(rejected, F.col("value")).alias("value"),
            "stage",
            "request_id",
            "request_ts",
            "end_ts",
            "province_code",
            "ok",
            "charge_fee",
        )
        .write.mode("overwrite")
        .parquet(staged_path)
    )
    staged = spark.read.parquet(staged_path)

    quarantine = staged.where(F.col("reject_reason").isNotNull()).select(
        "msg_id", F.col("reject_reason").alias("reason"), "value", F.lit(run_key).alias("run_key")
    )
    files.replace_partitions(quarantine, outputs.quarantine, ["run_key"])

    facts = attach_province(accepted_fact_rows(staged, SEND_RECHARGE_REQ), dimension).select(*FACT_COLUMNS)
    files.replace_partitions(facts, outputs.facts, ["day"])

    minute = rollups.minute_requests_by_province(facts)
    files.replace_partitions(layouts.minute_province_table(minute), outputs.minute_table, ["day"])
    daily = minute.groupBy("day", "province").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("successes").cast("bigint").alias("successes"),
    )
    files.replace_partitions(layouts.daily_province_table(daily), outputs.daily_table, ["day"])
    return outputs


def read_minute_table(spark: SparkSession, path: str) -> DataFrame:
    """The minute table with the roll-up's column names."""
    t = files.read_partitioned(spark, path, MINUTE_TABLE_SCHEMA)
    return t.select(
        "day",
        "hour",
        "minute",
        t["provience"].alias("province"),
        t["totalOrder"].alias("orders"),
        t["totalSuccessOrder"].alias("successes"),
        t["money"].alias("amount"),
    )


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """The daily table with the roll-up's column names."""
    t = files.read_partitioned(spark, path, DAILY_TABLE_SCHEMA)
    return t.select(
        "day",
        t["provience"].alias("province"),
        t["totalOrder"].alias("orders"),
        t["totalSuccessOrder"].alias("successes"),
    )


def request_batch_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Runs the batch job on the archived log's messages and returns the minute table it wrote."""
    folder = TableFolder(spark, tables)
    lines = folder.log().select(F.col("msg_id").alias("line_id"), "value")
    outputs = run_request_batch_job(
        spark, lines, folder.dimension(), out_dir or work_dir(spark, "request-batch-job"), run_key="topup_log")
    return read_minute_table(spark, outputs.minute_table)


# The daily province table as it is stored: archive rows and reloaded days alike.
DAILY_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("provience", T.StringType()),
        T.StructField("total_order", T.LongType()),
        T.StructField("total_success_order", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)


def reload_daily_province_table(spark: SparkSession, table_path: str, new_rows: DataFrame) -> DataFrame:
    """Replaces the days present in ``new_rows`` in the stored table; other days stay as they are."""
    rows = new_rows.select(
        "provience",
        F.col("total_order").cast("bigint").alias("total_order"),
        F.col("total_success_order").cast("bigint").alias("total_success_order"),
        "day",
    )
    files.replace_partitions(rows, table_path, ["day"])
    stored = files.read_partitioned(spark, table_path, DAILY_ARCHIVE_SCHEMA)
    return stored.select("day", "provience", "total_order", "total_success_order")


def daily_rows_for_reload(daily_requests: DataFrame) -> DataFrame:
    """Daily request roll-up rows in the stored table's layout."""
    return daily_requests.select(
        "day",
        F.col("province").alias("provience"),
        F.col("orders").alias("total_order"),
        F.col("successes").alias("total_success_order"),
    )


def daily_province_table_rerun(spark: SparkSession, tables: str, table_path: str | None = None) -> DataFrame:
    """Restores the daily table from its archive, reloads the log's days, and returns the table."""
    folder = TableFolder(spark, tables)
    path = table_path or work_dir(spark, "daily-province-reload")
    archive = folder.daily_province_archive()
    files.write_partitioned(
        archive.select(
            "provience",
            F.col("total_order").cast("bigint").alias("total_order"),
            F.col("total_success_order").cast("bigint").alias("total_success_order"),
            "day",
        ),
        path,
        ["day"],
    )
    fresh = daily_rows_for_reload(rollups.daily_requests_by_province(folder.request_facts()))
    return reload_daily_province_table(spark, path, fresh)

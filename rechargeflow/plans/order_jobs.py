"""Jobs over orders and their payments: what was paid but not delivered, how fast, and what was logged twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargeflow.functions.measures import charge_amount, is_decimal_text, is_success, success_latency_ms
from rechargeflow.functions.timestamps import compact_timestamp
from rechargeflow.operators.decode import decode_log, evaluate_once
from rechargeflow.operators.lookup import attach_province
from rechargeflow.operators.quality import ORDER_ID_FIELD
from rechargeflow.plans.tables import TableFolder
from rechargeflow.schema import PAY_NOTIFY_REQ, RECHARGE_NOTIFY_REQ, STAGES
from rechargeflow.session import work_dir


def payment_stage_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Payment notifications per request day and province, with the latency of the successful ones."""
    folder = TableFolder(spark, tables)
    paid = decode_log(folder.log()).where(F.col("stage") == F.lit(PAY_NOTIFY_REQ))
    timed = evaluate_once(
        paid, F.col("request_id"), F.col("province_code"), is_success(F.col("business_result")).alias("ok"),
        compact_timestamp(F.col("request_id")).alias("request_ts"),
        compact_timestamp(F.col("receive_notify_time")).alias("end_ts"),
    ).where(F.col("request_ts").isNotNull() & F.col("end_ts").isNotNull())
    measured = timed.select(
        F.substring("request_id", 1, 8).alias("day"), "province_code", F.col("ok").cast("long").alias("ok"),
        success_latency_ms(F.col("ok"), F.col("request_ts"), F.col("end_ts")).alias("latency_ms"))
    return attach_province(measured, folder.dimension()).groupBy("day", "province").agg(
        F.count("*").alias("orders"), F.sum("ok").alias("successes"), F.sum("latency_ms").cast("long").alias("latency_ms"),
        F.try_divide(F.sum("latency_ms").cast("double"), F.sum("ok").cast("double")).alias("avg_latency_ms"))


def duplicate_message_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per request day, the messages that repeat an earlier one and the time since the one before.

    Equal messages are compared within an hour first, then hour by hour, so a line
    that the collector writes very often is spread over many tasks.
    """
    request = F.col("request_id")
    messages = decode_log(TableFolder(spark, tables).log(), keep=("publish_ts",)).select(
        F.when(F.length(request) >= 8, F.substring(request, 1, 8)).alias("day"), F.sha2("value", 256).alias("message"),
        F.unix_micros("publish_ts").alias("at"), F.date_trunc("hour", "publish_ts").alias("hour"))
    in_hour = Window.partitionBy("message", "hour").orderBy("at")
    hours = messages.withColumn("gap", F.col("at") - F.lag("at").over(in_hour)).groupBy("message", "hour").agg(
        F.first("day").alias("day"), F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.max("gap").alias("gap"))
    by_hour = Window.partitionBy("message").orderBy("hour")
    return (
        hours.withColumn("gap", F.greatest("gap", F.col("first") - F.lag("last").over(by_hour)))
        .groupBy("message").agg(F.first("day").alias("day"), F.sum("n").alias("n"), F.max("gap").alias("gap"),
                                (F.max("last") - F.min("first")).alias("span"))
        .groupBy("day").agg(
            F.sum("n").alias("messages"), F.sum(F.col("n") - 1).alias("repeats"),
            # The delays of equal messages add up to the time from the first to the last.
            F.try_divide(F.sum("span") / 1e6, F.sum(F.col("n") - 1)).alias("avg_delay_s"),
            (F.max("gap") / 1e6).alias("max_delay_s"))
    )


def _succeeded(stage: str) -> Column:
    return (F.col("stage") == F.lit(stage)) & F.col("ok")


def _amount(stage: str) -> Column:
    """The greatest valid fee among an order's successful messages of a stage."""
    counted = _succeeded(stage) & is_decimal_text(F.col("charge_fee"))
    return F.max(F.when(counted, charge_amount(F.col("ok"), F.col("charge_fee"))))


def order_reconciliation_job(spark: SparkSession, tables: str, unfinished_path: str | None = None) -> DataFrame:
    """One row per order with its furthest stage and amounts.

    Orders that were paid but not topped up are also written to a table of their
    own, for retries and refunds.
    """
    log = TableFolder(spark, tables).log()
    decoded = decode_log(log, keep=("publish_ts",), extra_fields=ORDER_ID_FIELD).where(
        F.col("stage").isNotNull() & (F.col("order_id") != ""))
    step = F.array_position(F.lit(list(STAGES)), F.col("stage"))
    orders = decoded.withColumn("ok", is_success(F.col("business_result"))).groupBy("order_id").agg(
        F.max_by("stage", step).alias("last_stage"),
        F.max(_succeeded(PAY_NOTIFY_REQ)).alias("paid"), F.max(_succeeded(RECHARGE_NOTIFY_REQ)).alias("topped_up"),
        _amount(PAY_NOTIFY_REQ).alias("paid_amount"), _amount(RECHARGE_NOTIFY_REQ).alias("topped_up_amount"),
        F.max("publish_ts").alias("last_publish_ts"))
    path = work_dir(spark, "orders")
    orders.write.parquet(path)
    stored = spark.read.schema(orders.schema).parquet(path)
    stored.where("paid and not topped_up").write.parquet(unfinished_path or work_dir(spark, "orders-to-retry"))
    return stored

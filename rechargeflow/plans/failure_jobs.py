"""Failed top-ups: why they fail, what retries rescue, and what is owed to customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargeflow.functions.measures import charge_amount, is_decimal_text, is_success
from rechargeflow.operators.decode import decode_log
from rechargeflow.operators.facts import accepted_fact_rows, classify
from rechargeflow.operators.lookup import attach_province
from rechargeflow.operators.quality import ORDER_ID_FIELD
from rechargeflow.plans.tables import TableFolder
from rechargeflow.schema import PAY_NOTIFY_REQ, RECHARGE_NOTIFY_REQ, TOTAL_AMOUNT_TYPE
from rechargeflow.session import work_dir
from rechargeflow.sources.log import read_log_table

MESSAGE_FIELD = (("result_message", "retMsg"),)
GATEWAY_FIELD = (("gateway_id", "gateway_id"),)


def failure_cause_report(spark: SparkSession, tables: str) -> DataFrame:
    """Failures per day, province and status code, with their share of all top-ups and the money not delivered.

    Facts are summed by message text first, so a frequent code is combined in every task.
    """
    folder = TableFolder(spark, tables)
    decoded = decode_log(folder.log(), extra_fields=MESSAGE_FIELD).where(F.col("stage") == F.lit(RECHARGE_NOTIFY_REQ))
    facts = accepted_fact_rows(classify(decoded), RECHARGE_NOTIFY_REQ, ("business_result", "charge_fee", "result_message"))
    lost = F.when(is_decimal_text(F.col("charge_fee")), charge_amount(F.lit(True), F.col("charge_fee"))).otherwise(0)
    summed = facts.groupBy("day", "province_code", "is_success", F.col("business_result").alias("result_code"), "result_message").agg(
        F.count(F.lit(1)).alias("n"), F.sum(lost).alias("lost"))
    summed = attach_province(summed, folder.dimension()).groupBy("day", "province", "is_success", "result_code", "result_message").agg(
        F.sum("n").alias("n"), F.sum("lost").alias("lost"))
    # The most frequent text wins, then the first in code-point order.
    place = F.when(F.col("result_message").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("result_message").alias("text")))
    codes = summed.groupBy("day", "province", "is_success", "result_code").agg(
        F.sum("n").alias("failures"), F.sum("lost").cast(TOTAL_AMOUNT_TYPE).alias("lost_amount"), F.min(place)["text"].alias("message"))
    share = F.col("failures") / F.sum("failures").over(Window.partitionBy("day", "province"))
    return codes.withColumn("failure_share", share).where("is_success = 0").select(
        "day", "province", "result_code", "failures", "failure_share", "lost_amount", "message")


def _first(value: Column, when: Column) -> Column:
    """The value of an order's earliest message for which a condition holds; equal times go by message id."""
    return F.min_by(F.when(when, value), F.when(when, F.struct("publish_ts", "msg_id")))


def retry_recovery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Failed top-ups per day and province, how many of them a retry rescued, for how much money and how fast."""
    folder = TableFolder(spark, tables)

    def facts(name: str) -> DataFrame:
        decoded = decode_log(read_log_table(spark, folder.path(name)), ("msg_id", "publish_ts"), extra_fields=ORDER_ID_FIELD)
        rows = decoded.where((F.col("stage") == F.lit(RECHARGE_NOTIFY_REQ)) & (F.col("order_id") != ""))
        return accepted_fact_rows(classify(rows), RECHARGE_NOTIFY_REQ, ("publish_ts", "order_id"))

    everything = F.lit(True)
    first = F.struct("day", "province_code", "end_ts")
    failed = facts("topup_log").groupBy("order_id").agg(
        F.max("is_success").alias("ok"), _first(first, everything).alias("first")).where("ok = 0").select("order_id", "first.*")
    rescued = F.col("is_success") == 1
    retried = facts("topup_retry_log").groupBy("order_id").agg(
        F.max("is_success").alias("recovered"), _first(F.struct("amount", F.col("end_ts").alias("recovered_ts")), rescued).alias("rescue")
    ).select("order_id", "recovered", "rescue.*")
    orders = attach_province(failed.join(retried, "order_id", "left"), folder.dimension())
    seconds = (F.unix_millis("recovered_ts") - F.unix_millis("end_ts")) / 1000
    return orders.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("failed_orders"), F.count("recovered").alias("retried_orders"),
        F.count_if(F.col("recovered") == 1).alias("recovered_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_AMOUNT_TYPE).alias("recovered_amount"), F.avg(seconds).alias("avg_recovery_s"))


def gateway_settlement_job(spark: SparkSession, tables: str, refunds_path: str | None = None) -> DataFrame:
    """What each payment gateway collected per day, how much of it was topped up and how much is to be refunded.

    The orders to refund are written to a table of their own, with their gateway and amount.
    """
    folder = TableFolder(spark, tables)
    ok, stage = is_success(F.col("business_result")), F.col("stage")

    def messages(name: str) -> DataFrame:
        decoded = decode_log(read_log_table(spark, folder.path(name)), ("msg_id", "publish_ts"), extra_fields=ORDER_ID_FIELD + GATEWAY_FIELD)
        return decoded.where(ok & (F.col("order_id") != ""))

    request = F.col("request_id")
    paid = stage == F.lit(PAY_NOTIFY_REQ)
    fee = F.when(paid & is_decimal_text(F.col("charge_fee")), charge_amount(ok, F.col("charge_fee")))
    bill = F.struct("gateway_id", F.when(F.length(request) >= 8, F.substring(request, 1, 8)).alias("day"))
    # A retry's payment messages are no payments of their own, only its top-ups count.
    log = messages("topup_log").where(stage.isin(PAY_NOTIFY_REQ, RECHARGE_NOTIFY_REQ))
    both = log.unionByName(messages("topup_retry_log").where(stage == F.lit(RECHARGE_NOTIFY_REQ)))
    orders = both.groupBy("order_id").agg(
        F.max(paid).alias("paid"), F.max(stage == F.lit(RECHARGE_NOTIFY_REQ)).alias("topped_up"), F.max(fee).alias("amount"),
        _first(bill, paid).alias("bill")).where("paid").select("order_id", "topped_up", "amount", "bill.*")
    path = work_dir(spark, "paid-orders")
    orders.write.parquet(path)
    orders = spark.read.schema(orders.schema).parquet(path)
    orders.where("not topped_up").select("order_id", "day", "gateway_id", "amount").write.parquet(refunds_path or work_dir(spark, "refunds"))

    def sums(name: str, counted: Column) -> list[Column]:
        amount = F.coalesce(F.sum(F.when(counted, F.col("amount"))), F.lit(0)).cast(TOTAL_AMOUNT_TYPE)
        return [F.count_if(counted).alias(f"{name}_orders"), amount.alias(f"{name}_amount")]

    return orders.groupBy("day", "gateway_id").agg(
        *sums("paid", F.lit(True)), *sums("delivered", F.col("topped_up")), *sums("refund", ~F.col("topped_up")),
        F.count_if(F.col("amount").isNull()).alias("unpriced_orders"))

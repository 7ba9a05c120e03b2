"""Quarantine and typed facts of the measured stages.

``classify`` adds the typed times, the success flag and a ``reject_reason``
to decoded lines. A line is rejected, with the first reason that applies, when
it is not a JSON object (``not_json``) or, for the two measured stages only,
when its request id (``bad_request_id``) or its stage's end time
(``bad_end_time``) is not a valid 17-digit time, or when a success carries no
usable fee (``bad_fee``). A failure with a bad fee is accepted: its amount is 0.

``stage_facts`` turns the accepted lines of one stage into facts with the
province name attached; ``notification_facts`` and ``request_facts`` are the
two stages the KPI jobs measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.functions.measures import (
    charge_amount,
    is_decimal_text,
    is_success,
    success_latency_ms,
)
from rechargeflow.functions.timestamps import compact_timestamp
from rechargeflow.operators.decode import decode_log, evaluate_once
from rechargeflow.operators.lookup import attach_province
from rechargeflow.schema import (
    END_TIME_COLUMN,
    FACT_COLUMNS,
    KPI_STAGES,
    RECHARGE_NOTIFY_REQ,
    SEND_RECHARGE_REQ,
)

REJECT_REASONS: tuple[str, ...] = ("not_json", "bad_request_id", "bad_end_time", "bad_fee")


def _end_time_text(stage: Column) -> Column:
    expr = None
    for name, column in END_TIME_COLUMN.items():
        cond = stage == F.lit(name)
        expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
    return expr


def classify(decoded: DataFrame) -> DataFrame:
    """Adds ``request_ts``, ``end_ts``, ``ok`` and ``reject_reason`` (NULL when accepted)."""
    stage = F.col("stage")
    typed = evaluate_once(
        decoded,
        *[F.col(c) for c in decoded.columns],
        compact_timestamp(F.col("request_id")).alias("request_ts"),
        compact_timestamp(_end_time_text(stage)).alias("end_ts"),
        is_success(F.col("business_result")).alias("ok"),
        is_decimal_text(F.col("charge_fee")).alias("_fee_ok"),
    )
    measured = F.coalesce(stage.isin(*KPI_STAGES), F.lit(False))
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(measured & F.col("request_ts").isNull(), F.lit("bad_request_id"))
        .when(measured & F.col("end_ts").isNull(), F.lit("bad_end_time"))
        .when(measured & F.col("ok") & ~F.col("_fee_ok"), F.lit("bad_fee"))
    )
    return typed.withColumn("reject_reason", reason).drop("_fee_ok")


def rejected_lines(classified: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """The quarantine: ``id, reason, value`` of every rejected line, value unchanged."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        id_col, F.col("reject_reason").alias("reason"), "value"
    )


def fact_columns() -> list[Column]:
    """Time keys and measures of a classified line (meaningful for accepted lines)."""
    ok = F.col("ok")
    return [
        F.substring("request_id", 1, 8).alias("day"),
        F.substring("request_id", 1, 10).alias("hour"),
        F.substring("request_id", 1, 12).alias("minute"),
        ok.cast("int").alias("is_success"),
        charge_amount(ok, F.col("charge_fee")).alias("amount"),
        success_latency_ms(ok, F.col("request_ts"), F.col("end_ts")).alias("latency_ms"),
    ]


def is_fact_of(stage: str) -> Column:
    """True for an accepted line of ``stage``; never null."""
    if stage not in END_TIME_COLUMN:
        raise ValueError(f"no end-time field is known for stage {stage!r}")
    return F.coalesce((F.col("stage") == F.lit(stage)) & F.col("reject_reason").isNull(), F.lit(False))


def accepted_fact_rows(classified: DataFrame, stage: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines of one measured stage as facts without the province name."""
    rows = classified.where(is_fact_of(stage))
    day, hour, minute, success, amount, latency = fact_columns()
    return rows.select(
        "msg_id", "request_id", day, hour, minute, "request_ts", "end_ts", "province_code",
        success, amount, latency, *keep,
    )


def stage_facts(log: DataFrame, dimension: DataFrame, stage: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Facts of one stage from raw log messages, province attached; ``keep`` adds log columns."""
    return decoded_stage_facts(decode_log(log, keep=("msg_id", *keep)), dimension, stage, keep)


def decoded_stage_facts(decoded: DataFrame, dimension: DataFrame, stage: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Facts of one stage from decoded messages, province attached."""
    # Other stages go before the times are parsed.
    facts = accepted_fact_rows(classify(decoded.where(F.col("stage") == F.lit(stage))), stage, keep)
    return attach_province(facts, dimension).select(*FACT_COLUMNS, *keep)


def notification_facts(log: DataFrame, dimension: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Facts of top-up notifications; the end time is ``receiveNotifyTime``."""
    return stage_facts(log, dimension, RECHARGE_NOTIFY_REQ, keep)


def request_facts(log: DataFrame, dimension: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Facts of top-up requests; the end time is ``endReqTime``."""
    return stage_facts(log, dimension, SEND_RECHARGE_REQ, keep)


def rejected_log_lines(log: DataFrame) -> DataFrame:
    """Quarantine of a log table: ``msg_id, reason, value``."""
    return rejected_lines(classify(decode_log(log)))

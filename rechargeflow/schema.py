"""Names shared by every job: log fields, order stages and output columns."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a log line that the KPI jobs read, as (column name, JSON key).
# The JSON keys are the service's own spelling ("bussinessRst" included).
LOG_FIELDS: tuple[tuple[str, str], ...] = (
    ("service_name", "serviceName"),
    ("business_result", "bussinessRst"),
    ("charge_fee", "chargefee"),
    ("request_id", "requestId"),
    ("province_code", "provinceCode"),
    ("receive_notify_time", "receiveNotifyTime"),
    ("end_req_time", "endReqTime"),
)

# The five stages of a top-up order, in lifecycle order.
MAKE_NEW_ORDER = "makeNewOrder"
SEND_PAY_REQ = "sendPayReq"
PAY_NOTIFY_REQ = "payNotifyReq"
SEND_RECHARGE_REQ = "sendRechargeReq"
RECHARGE_NOTIFY_REQ = "reChargeNotifyReq"
STAGES: tuple[str, ...] = (
    MAKE_NEW_ORDER,
    SEND_PAY_REQ,
    PAY_NOTIFY_REQ,
    SEND_RECHARGE_REQ,
    RECHARGE_NOTIFY_REQ,
)

# Stages the KPI jobs measure, with the decoded column holding each stage's end time.
END_TIME_COLUMN: dict[str, str] = {
    SEND_RECHARGE_REQ: "end_req_time",
    RECHARGE_NOTIFY_REQ: "receive_notify_time",
}
KPI_STAGES: tuple[str, ...] = tuple(END_TIME_COLUMN)

# Business status meaning success.
SUCCESS_CODE = "0000"

# Message columns of the log topic, as a Kafka source or an archived table gives them.
LOG_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# One typed fact per accepted message of a measured stage.
FACT_COLUMNS: tuple[str, ...] = (
    "msg_id",
    "request_id",
    "day",
    "hour",
    "minute",
    "request_ts",
    "end_ts",
    "province_code",
    "province",
    "is_success",
    "amount",
    "latency_ms",
)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_AMOUNT_TYPE = "decimal(38,2)"

# The four measures every roll-up returns.
MEASURES: tuple[str, ...] = ("orders", "successes", "amount", "latency_ms")

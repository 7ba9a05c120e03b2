"""Small hand-built log lines for tests.

All records here are made up for the tests: phone-free, with invented ids.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from rechargeflow.schema import LOG_TABLE_SCHEMA

BASE_TS = dt.datetime(2026, 6, 1, 0, 0, 0)


def compact(ts: dt.datetime) -> str:
    """17-digit yyyyMMddHHmmssSSS text of a naive UTC datetime."""
    return ts.strftime("%Y%m%d%H%M%S") + f"{ts.microsecond // 1000:03d}"


def record(stage: str, start: dt.datetime, end: dt.datetime | None, code: str | None = "100",
           fee="1000", status: str | None = "0000", serial: int = 1, **extra) -> dict:
    """One log record of a stage; the end time goes to the stage's end-time field."""
    rec = {"serviceName": stage, "bussinessRst": status, "chargefee": fee,
           "requestId": compact(start) + f"{serial:015d}", "provinceCode": code}
    if end is not None:
        key = "endReqTime" if stage.lower() == "sendrechargereq" else "receiveNotifyTime"
        rec[key] = compact(end)
    rec.update(extra)
    return {k: v for k, v in rec.items() if v is not None}


def line(rec: dict) -> str:
    return json.dumps(rec, ensure_ascii=False, separators=(",", ":"))


def log_frame(spark: SparkSession, values: list[str], start_id: int = 1,
              publish: list[dt.datetime] | None = None) -> DataFrame:
    """A log table of the given lines, one message each, on partitions 0..2."""
    rows = []
    for i, v in enumerate(values):
        pub = publish[i] if publish else BASE_TS + dt.timedelta(seconds=i)
        rows.append((start_id + i, "topup-log", i % 3, 100 + i, pub, v))
    return spark.createDataFrame(rows, LOG_TABLE_SCHEMA)


def dimension_frame(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(pairs, "province_code string, province string")

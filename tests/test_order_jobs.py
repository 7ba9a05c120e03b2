"""Order jobs on made-up messages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import line, log_frame, record
from rechargeflow.plans import order_jobs
from rechargeflow.session import work_dir

START = dt.datetime(2026, 6, 1, 10, 0, 0)


def _tables(spark, records, publish):
    tables = work_dir(spark, "order-tables")
    log_frame(spark, [r if isinstance(r, str) else line(r) for r in records], publish=publish).write.parquet(f"{tables}/topup_log.parquet")
    spark.createDataFrame([(1, "100 North")], "line_no long, line string").write.parquet(f"{tables}/province_lines.parquet")
    return tables


def test_orders_repeats_and_payment_latency(spark):
    end = START + dt.timedelta(seconds=2)
    paid = record("payNotifyReq", START, None, fee="1000.50", orderId="A", receiveNotifyTime="20260601100002000")
    failed = record("payNotifyReq", START, None, status="9", orderId="B", receiveNotifyTime="20260601100002000", code="9")
    records = [paid, paid, paid, failed, record("reChargeNotifyReq", START, end, orderId="B"), "junk", record("makeNewOrder", START, None, orderId="")]
    minutes = (0, 1, 90, 0, 0, 0, 0)
    tables = _tables(spark, records, [START + dt.timedelta(minutes=m) for m in minutes])
    unfinished = work_dir(spark, "unfinished")
    orders = {r.order_id: r for r in order_jobs.order_reconciliation_job(spark, tables, unfinished).collect()}
    assert [tuple(orders["A"])[1:6], tuple(orders["B"])[1:6]] == [
        ("payNotifyReq", True, False, Decimal("1000.50"), None), ("reChargeNotifyReq", False, True, None, Decimal("1000.00"))]
    assert len(orders) == 2 and [r.order_id for r in spark.read.parquet(unfinished).collect()] == ["A"]
    report = {r.day: tuple(r)[1:] for r in order_jobs.duplicate_message_report(spark, tables).collect()}
    assert report == {"20260601": (6, 2, 2700.0, 5340.0), None: (1, 0, None, None)}
    latency = {r.province: tuple(r)[2:] for r in order_jobs.payment_stage_latency(spark, tables).collect()}
    assert latency == {"North": (3, 3, 6000, 2000.0), "": (1, 0, 0, None)}

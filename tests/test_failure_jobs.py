"""The table of refunds, on made-up orders of two payment gateways."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import line, log_frame, record
from rechargeflow.plans import failure_jobs
from rechargeflow.session import work_dir

START = dt.datetime(2026, 6, 1, 10, 0, 0)


def test_orders_to_refund_have_a_table_of_their_own(spark):
    def payment(order, fee, gateway):
        return line(record("payNotifyReq", START, None, fee=fee, orderId=order, gateway_id=gateway))

    def top_up(order):
        return line(record("reChargeNotifyReq", START, START, orderId=order))

    # Order B is topped up by a retry only, C has no valid price, and D was never paid.
    log = [payment("A", "10", "x"), payment("A", "30", "later"), payment("B", "5.5", "x"), payment("C", "?", None), top_up("D")]
    tables, refunds = work_dir(spark, "gateway-tables"), work_dir(spark, "refunds")
    log_frame(spark, log).write.parquet(f"{tables}/topup_log.parquet")
    log_frame(spark, [top_up("B"), payment("D", "1", "x")], start_id=50).write.parquet(f"{tables}/topup_retry_log.parquet")
    rows = {r.gateway_id: tuple(r)[2:] for r in failure_jobs.gateway_settlement_job(spark, tables, refunds).collect()}
    assert rows == {"x": (2, Decimal("35.50"), 1, Decimal("5.50"), 1, Decimal("30.00"), 0),
                    None: (1, Decimal("0.00"), 0, Decimal("0.00"), 1, Decimal("0.00"), 1)}
    owed = spark.read.parquet(refunds).orderBy("order_id").collect()
    assert [tuple(r) for r in owed] == [("A", "20260601", "x", Decimal("30.00")), ("C", "20260601", None, None)]

"""Feed-quality reports against brute-force computations on the collected rows."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from rechargeflow.operators import quality
from rechargeflow.plans import log_quality
from rechargeflow.plans.tables import TableFolder


def test_lateness_matches_brute_force(spark, sf_odd):
    facts = TableFolder(spark, sf_odd).notification_facts(keep=("publish_ts",))
    rows = facts.select("day", (F.unix_micros("publish_ts") - F.unix_micros("end_ts")).alias("us")).collect()
    delays = collections.defaultdict(list)
    for r in rows:
        delays[r.day].append(r.us / 1_000_000)
    got = {r.day: r for r in log_quality.notification_lateness_by_day(spark, sf_odd).collect()}
    assert set(got) == set(delays)
    for day, values in delays.items():
        values.sort()
        g = got[day]
        assert g.facts == len(values)
        assert abs(g.max_delay_s - values[-1]) < 1e-6
        for t in quality.LATE_AFTER_SECONDS:
            assert getattr(g, f"late_over_{t}s") == sum(v > t for v in values)
        rank = math.ceil(0.99 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - g.p99_delay_s) < 1e-6]
        assert ranks and min(abs(x - rank) for x in ranks) <= 0.01 * len(values) + 1


def test_funnel_shares_are_bounded_by_creation(spark, sf_odd):
    funnel = log_quality.order_funnel_by_day(spark, sf_odd)
    created = funnel.where("stage = 'makeNewOrder' AND day IS NOT NULL").collect()
    assert created and all(r.share_of_created == 1.0 for r in created)
    assert funnel.where("orders > messages").count() == 0


def test_funnel_shares_count_created_orders_only(spark):
    # Made-up orders: A is created and paid, B is created, C is paid without a creation message.
    rows = [("makeNewOrder", "A"), ("sendPayReq", "A"), ("sendPayReq", "A"), ("makeNewOrder", "B"), ("sendPayReq", "C")]
    decoded = spark.createDataFrame([(s, o, "20260601100000000") for s, o in rows], "stage string, order_id string, request_id string")
    got = {r.stage: (r.orders, r.messages, r.share_of_created) for r in quality.order_funnel(decoded).collect()}
    assert got == {"makeNewOrder": (2, 2, 1.0), "sendPayReq": (2, 3, 0.5)}

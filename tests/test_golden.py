"""Hand-worked golden values and edge cases of the KPI rules.

The sample below is a small made-up day: five top-up notifications and ten
top-up requests in one hour, all successes, with known start and end times.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import dimension_frame, line, log_frame, record
from rechargeflow.operators import reports, rollups
from rechargeflow.operators.facts import classify, notification_facts, rejected_log_lines, request_facts
from rechargeflow.operators.decode import decode_log
from rechargeflow.sources.dimension import parse_province_lines

NOTIFY = "reChargeNotifyReq"
REQUEST = "sendRechargeReq"
DAY = dt.datetime(2017, 4, 12, 3, 0, 0)

PROVINCES = [("100", "北京"), ("200", "广东"), ("250", "江苏"), ("270", "湖北"), ("280", "四川"),
             ("311", "河北"), ("571", "浙江")]


def t(minute: int, second: int, millis: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minute, seconds=second, milliseconds=millis)


# (stage, code, fee, start, end) of the sample day.
SAMPLE = [
    (NOTIFY, "280", "1000", t(0, 20, 10), t(0, 39, 893)),
    (NOTIFY, "200", "10500", t(0, 8, 471), t(0, 43, 760)),
    (NOTIFY, "250", "2000", t(0, 33, 401), t(0, 46, 608)),
    (NOTIFY, "270", "5000", t(0, 56, 110), t(1, 11, 313)),
    (NOTIFY, "250", "5000", t(0, 35, 730), t(1, 12, 50)),
    (REQUEST, "200", "1000", t(0, 7, 90), t(0, 30, 230)),
    (REQUEST, "280", "1000", t(0, 13, 393), t(0, 31, 698)),
    (REQUEST, "571", "20000", t(0, 17, 876), t(0, 32, 345)),
    (REQUEST, "280", "1000", t(0, 19, 969), t(0, 39, 137)),
    (REQUEST, "311", "1000", t(0, 16, 584), t(0, 42, 77)),
    (REQUEST, "250", "3000", t(0, 33, 803), t(0, 46, 495)),
    (REQUEST, "311", "2000", t(0, 52, 662), t(1, 1, 580)),
    (REQUEST, "280", "10000", t(0, 51, 490), t(1, 4, 221)),
    (REQUEST, "280", "10000", t(0, 51, 645), t(1, 5, 106)),
    (REQUEST, "100", "1000", t(1, 3, 976), t(1, 9, 928)),
]


def _sample(spark):
    values = [line(record(s, start, end, code, fee, serial=i)) for i, (s, code, fee, start, end) in enumerate(SAMPLE)]
    return log_frame(spark, values), dimension_frame(spark, PROVINCES)


def test_notification_totals(spark):
    log, dim = _sample(spark)
    facts = notification_facts(log, dim)
    day = rollups.daily_overview(facts).collect()
    assert [(r.day, r.orders, r.successes, r.amount, r.latency_ms) for r in day] == [
        ("20170412", 5, 5, Decimal("23500.00"), 119902)
    ]
    hour = rollups.hourly_overview(facts).collect()
    assert [(r.hour, r.orders, r.latency_ms) for r in hour] == [("2017041203", 5, 119902)]
    kpi = reports.daily_kpis(facts).first()
    assert kpi.success_rate == 1.0 and abs(kpi.avg_latency_ms - 23980.4) < 1e-9
    latencies = sorted(r.latency_ms for r in facts.collect())
    assert latencies == sorted([19883, 35289, 13207, 15203, 36320])


def test_notification_province_tables(spark):
    log, dim = _sample(spark)
    facts = notification_facts(log, dim)
    failures = {r.province: r.failures for r in rollups.hourly_failures_by_province(facts).collect()}
    assert failures == {"江苏": 0, "广东": 0, "湖北": 0, "四川": 0}
    orders = {r.province: r.orders for r in rollups.daily_orders_by_province(facts).collect()}
    assert orders == {"江苏": 2, "广东": 1, "湖北": 1, "四川": 1}
    amount = {r.province: (r.successes, r.amount) for r in rollups.hourly_amount_by_province(facts).collect()}
    assert amount == {"江苏": (2, Decimal("7000.00")), "广东": (1, Decimal("10500.00")),
                      "湖北": (1, Decimal("5000.00")), "四川": (1, Decimal("1000.00"))}


def test_request_tables(spark):
    log, dim = _sample(spark)
    facts = request_facts(log, dim)
    daily = {r.province: r.orders for r in rollups.daily_requests_by_province(facts).collect()}
    assert daily == {"四川": 4, "河北": 2, "广东": 1, "浙江": 1, "江苏": 1, "北京": 1}
    minute = {(r.minute, r.province): (r.orders, r.amount) for r in rollups.minute_requests_by_province(facts).collect()}
    assert minute == {
        ("201704120300", "四川"): (4, Decimal("22000.00")),
        ("201704120300", "河北"): (2, Decimal("3000.00")),
        ("201704120300", "广东"): (1, Decimal("1000.00")),
        ("201704120300", "浙江"): (1, Decimal("20000.00")),
        ("201704120300", "江苏"): (1, Decimal("3000.00")),
        ("201704120301", "北京"): (1, Decimal("1000.00")),
    }
    assert reports.top_failing_provinces(facts).count() == 0


def _facts_of(spark, records, stage=NOTIFY, dim_pairs=PROVINCES):
    log = log_frame(spark, [r if isinstance(r, str) else line(r) for r in records])
    build = notification_facts if stage == NOTIFY else request_facts
    return build(log, dimension_frame(spark, dim_pairs)), log


def test_bucket_is_the_start_time(spark):
    start = dt.datetime(2026, 6, 1, 23, 59, 59, 900000)
    facts, _ = _facts_of(spark, [record(NOTIFY, start, start + dt.timedelta(milliseconds=250))])
    r = facts.first()
    assert (r.day, r.hour, r.latency_ms) == ("20260601", "2026060123", 250)


def test_latency_uses_request_id_and_keeps_negatives(spark):
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    recs = [
        record(REQUEST, start, start + dt.timedelta(seconds=2), startReqTime="20260601100001000"),
        record(REQUEST, start, start - dt.timedelta(seconds=3), serial=2),
    ]
    facts, _ = _facts_of(spark, recs, REQUEST)
    assert sorted(r.latency_ms for r in facts.collect()) == [-3000, 2000]


def test_failures_count_as_orders_only(spark):
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    end = start + dt.timedelta(seconds=5)
    recs = [
        record(NOTIFY, start, end, status="9999", interFacRst="0000"),
        record(NOTIFY, start, end, status=None, serial=2),
        record(NOTIFY, start, end, status="9999", fee="abc", serial=3),
        record(NOTIFY, start, end, fee="2000", shouldfee="1990", serial=4),
    ]
    facts, log = _facts_of(spark, recs)
    rows = facts.orderBy("request_id").collect()
    assert [(r.is_success, r.amount, r.latency_ms) for r in rows] == [
        (0, Decimal("0.00"), 0), (0, Decimal("0.00"), 0), (0, Decimal("0.00"), 0), (1, Decimal("2000.00"), 5000),
    ]
    assert rejected_log_lines(log).count() == 0


def test_unknown_codes_form_one_group(spark):
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    end = start + dt.timedelta(seconds=1)
    recs = [record(NOTIFY, start, end, code="999"), record(NOTIFY, start, end, code=" 100", serial=2),
            record(NOTIFY, start, end, code=None, serial=3), record(NOTIFY, start, end, code="100", serial=4)]
    facts, _ = _facts_of(spark, recs)
    orders = {r.province: r.orders for r in rollups.daily_orders_by_province(facts).collect()}
    assert orders == {"": 3, "北京": 1}


def test_repeats_and_case(spark):
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    rec = record("RECHARGENOTIFYREQ", start, start + dt.timedelta(seconds=1))
    facts, _ = _facts_of(spark, [rec, rec, record("refundReq", start, None), '{"bussinessRst":"0000"}'])
    assert facts.count() == 2


def test_rejections(spark):
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    end = start + dt.timedelta(seconds=1)
    short = record(NOTIFY, start, end, status="9999")
    short["requestId"] = "2026060110000000"
    no_end = record(NOTIFY, start, None, status="9999")
    bad_month = record(NOTIFY, start, end)
    bad_month["requestId"] = "20261301100000000" + "1" * 15
    recs = [
        '{"serviceName":"reChargeNotifyReq"',
        "",
        record(NOTIFY, start, end, fee="abc"),
        record(NOTIFY, start, end, fee=""),
        record(NOTIFY, start, end, fee=None),
        short,
        no_end,
        bad_month,
        record(REQUEST, start, end, fee="abc", status="0001"),
        record("payNotifyReq", start, None, fee="abc"),
    ]
    log = log_frame(spark, [r if isinstance(r, str) else line(r) for r in recs])
    got = {r.msg_id: r.reason for r in rejected_log_lines(log).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "bad_fee", 4: "bad_fee", 5: "bad_fee",
                   6: "bad_request_id", 7: "bad_end_time", 8: "bad_request_id"}


def test_accepted_plus_rejected_is_every_measured_line(spark, sf_odd):
    from rechargeflow.plans.tables import TableFolder

    log = TableFolder(spark, sf_odd).log()
    classified = classify(decode_log(log))
    measured = classified.where(F.col("stage").isin(NOTIFY, REQUEST) | ~F.col("is_object"))
    accepted = measured.where(F.col("reject_reason").isNull()).count()
    rejected = measured.where(F.col("reject_reason").isNotNull()).count()
    assert accepted + rejected == measured.count()
    assert rejected == rejected_log_lines(log).count()


def test_money_sums_exactly(spark):
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    end = start + dt.timedelta(seconds=1)
    recs = [record(NOTIFY, start, end, fee="16777216"), record(NOTIFY, start, end, fee="1", serial=2)]
    facts, _ = _facts_of(spark, recs)
    assert rollups.daily_overview(facts).first().amount == Decimal("16777217.00")


def test_mean_latency_is_null_without_successes(spark):
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    facts, _ = _facts_of(spark, [record(NOTIFY, start, start, status="5102")])
    kpi = reports.daily_kpis(facts).first()
    assert kpi.success_rate == 0.0 and kpi.avg_latency_ms is None


def test_ties_go_to_the_lower_name(spark):
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    end = start + dt.timedelta(seconds=1)
    recs = [record(REQUEST, start, end, code=c, status="9999", serial=i) for i, c in enumerate(["100", "200", "250", "270"])]
    facts, _ = _facts_of(spark, recs, REQUEST)
    top = reports.top_failing_provinces(facts, 3).orderBy("rank").collect()
    assert [r.province for r in top] == sorted(["北京", "广东", "江苏", "湖北"])[:3]
    ranked = reports.province_ranking(facts, 2).orderBy("rank").collect()
    assert [(r.rank, r.province) for r in ranked] == [(1, sorted(["北京", "广东", "江苏", "湖北"])[0]),
                                                       (2, sorted(["北京", "广东", "江苏", "湖北"])[1])]


def test_dimension_parsing(spark):
    # Made-up dimension lines with the usual defects.
    lines = [(1, "100 Alpha"), (2, ""), (3, "   "), (4, "200\tBeta "), (5, "  300  Gamma  Ray"),
             (6, "400"), (7, "100 Alpha-New"), (8, "500 澜屿")]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = {r.province_code: r.province for r in parse_province_lines(df).collect()}
    assert got == {"100": "Alpha-New", "200": "Beta", "300": "Gamma", "500": "澜屿"}

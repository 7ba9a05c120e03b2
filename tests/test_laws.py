"""Laws between the roll-ups, quantile accuracy, and the shape of the physical plans."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import compare
from rechargeflow.operators import reports, rollups
from rechargeflow.plans.tables import TableFolder


def _resum(df, *keys):
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("orders", "successes", "amount")])


def test_grains_reconcile(spark, sf_odd):
    facts = TableFolder(spark, sf_odd).request_facts()
    multi = rollups.multi_grain_rollup(facts)
    minute = multi.where("grain = 'minute'").withColumn("up", F.substring("bucket", 1, 10))
    hour = multi.where("grain = 'hour'").withColumn("up", F.substring("bucket", 1, 8))
    day = multi.where("grain = 'day'")
    hour_from_minutes = _resum(minute, "up", "province").collect()
    assert compare.same_rows(hour_from_minutes, hour.select("bucket", "province", "orders", "successes", "amount").collect())
    day_from_hours = _resum(hour, "up", "province").collect()
    assert compare.same_rows(day_from_hours, day.select("bucket", "province", "orders", "successes", "amount").collect())


def test_hours_sum_to_days_and_provinces_to_hours(spark, sf_odd):
    facts = TableFolder(spark, sf_odd).notification_facts()
    hourly = rollups.hourly_overview(facts).withColumn("day", F.substring("hour", 1, 8))
    summed = rollups.resum_measures(hourly, "day").collect()
    assert compare.same_rows(summed, rollups.daily_overview(facts).collect())
    by_province = rollups.hourly_amount_by_province(facts).groupBy("hour").agg(
        F.sum("successes").alias("s"), F.sum("amount").alias("a")
    )
    assert compare.same_rows(by_province.collect(), reports.hourly_distribution(facts).collect())
    failures = rollups.hourly_failures_by_province(facts)
    assert failures.where("failures < 0 OR failures > orders").count() == 0


def test_quantiles_within_one_percent_of_rank(spark, sf_odd):
    facts = TableFolder(spark, sf_odd).notification_facts().where("is_success = 1")
    by_day: dict[str, list[int]] = {}
    for r in facts.select("day", "latency_ms").collect():
        by_day.setdefault(r.day, []).append(r.latency_ms)
    got = {r.day: r for r in reports.latency_quantiles_by_day(facts).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day].successes == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            exact_rank = math.ceil(q * n)
            value = getattr(got[day], col)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (day, q)


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_rollup_plan_is_lean(spark, sf_small, capsys):
    facts = TableFolder(spark, sf_small).notification_facts()
    plan = _plan(rollups.hourly_amount_by_province(facts), capsys)
    assert plan.count("from_json(") == 1
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    scan = [l for l in plan.splitlines() if "ReadSchema" in l and "value" in l][0]
    assert "publish_ts" not in scan and "topic" not in scan
    assert plan.count("HashAggregate") >= 2  # partial aggregation before the shuffle


def test_rankings_use_limits(spark, sf_small, capsys):
    facts = TableFolder(spark, sf_small).notification_facts()
    assert "TakeOrderedAndProject" in _plan(reports.province_ranking(facts), capsys)
    assert "WindowGroupLimit" in _plan(reports.province_ranking_per_day(facts), capsys)


def test_dimension_over_the_bound_is_not_broadcast(spark, capsys):
    from builders import dimension_frame
    from rechargeflow.operators.lookup import attach_province

    facts = spark.createDataFrame([("100",), ("200",), ("999",), (None,)], "province_code string")
    dim = dimension_frame(spark, [("100", "North"), ("200", "South")])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = attach_province(facts, dim, max_broadcast_rows=1)
        plan = _plan(joined, capsys)
        rows = sorted((r.province_code or "", r.province) for r in joined.collect())
        bounded = _plan(attach_province(facts, dim, max_broadcast_rows=10), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    assert rows == [("", ""), ("100", "North"), ("200", "South"), ("999", "")]
    assert "BroadcastHashJoin" in bounded

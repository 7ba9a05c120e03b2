"""Reports over roll-ups: ratios, rankings and latency quantiles.

Ranks order by the measure descending and break ties by province name in
code-point order (Spark compares strings by their UTF-8 bytes, which is the
same order), so every ranking is deterministic.

* An overall top-k uses ``orderBy(...).limit(k)``: each partition keeps its own
  top k and only those rows meet in one task.
* A top-k per group uses ``row_number`` over a window partitioned by the group;
  Spark applies a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.operators.rollups import sum_measures

# Relative rank error of approximate quantiles is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def success_rate() -> Column:
    """successes / orders as a double (orders is never 0 for a present bucket)."""
    return F.try_divide(F.col("successes").cast("double"), F.col("orders").cast("double"))


def avg_latency_ms() -> Column:
    """Mean latency of successes: latency_ms / successes, NULL without a success."""
    return F.try_divide(F.col("latency_ms").cast("double"), F.col("successes").cast("double"))


def with_kpis(rollup: DataFrame) -> DataFrame:
    """Adds ``success_rate`` and ``avg_latency_ms`` to a roll-up with the four measures."""
    return rollup.withColumn("success_rate", success_rate()).withColumn(
        "avg_latency_ms", avg_latency_ms()
    )


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Orders, successes, amount, latency, success rate and mean latency per day."""
    return with_kpis(sum_measures(facts, "day"))


def hourly_trend(facts: DataFrame) -> DataFrame:
    """Orders, successes and success rate per hour, ordered by hour."""
    rollup = sum_measures(facts, "hour")
    return rollup.select("hour", "orders", "successes", success_rate().alias("success_rate")).orderBy(
        "hour"
    )


def hourly_distribution(facts: DataFrame) -> DataFrame:
    """Successes and amount per hour, over all provinces."""
    return sum_measures(facts, "hour").select("hour", "successes", "amount")


def daily_province_success_rate(facts: DataFrame) -> DataFrame:
    """Orders, successes and success rate per (day, province)."""
    return sum_measures(facts, "day", "province").select(
        "day", "province", "orders", "successes", success_rate().alias("success_rate")
    )


def top_k(rows: DataFrame, k: int, measure: str, tie: str = "province") -> DataFrame:
    """The k rows with the largest ``measure`` (ties by ``tie`` ascending), with ``rank`` 1..k."""
    best = rows.orderBy(F.col(measure).desc(), F.col(tie).asc()).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(tie).asc()))
    )
    return ranked


def top_k_per_group(rows: DataFrame, k: int, group: str, measure: str, tie: str = "province") -> DataFrame:
    """Per ``group``, the k rows with the largest ``measure``, with ``rank`` 1..k."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(tie).asc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def province_ranking(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top k provinces by orders over all facts, with successes and success rate."""
    totals = sum_measures(facts, "province")
    return ranked_province_totals(totals, k)


def ranked_province_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """Ranks per-province totals (``province, orders, successes``) and keeps ranks 1..k."""
    ranked = top_k(totals, k, "orders")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "province",
        "orders",
        "successes",
        success_rate().alias("success_rate"),
    )


def province_ranking_per_day(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top k provinces by orders within each day."""
    totals = sum_measures(facts, "day", "province")
    ranked = top_k_per_group(totals, k, "day", "orders")
    return ranked.select(
        "day",
        F.col("rank").cast("int").alias("rank"),
        "province",
        "orders",
        "successes",
        success_rate().alias("success_rate"),
    )


def top_failing_provinces(facts: DataFrame, k: int = 3) -> DataFrame:
    """Per day, the k provinces with the most failures; provinces without failures are left out."""
    failures = (
        facts.groupBy("day", "province")
        .agg((F.count(F.lit(1)) - F.sum("is_success")).cast("bigint").alias("failures"))
        .where(F.col("failures") > 0)
    )
    ranked = top_k_per_group(failures, k, "day", "failures")
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "province", "failures")


def latency_quantiles_by_day(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 latency of successes per day.

    ``percentile_approx`` keeps a mergeable sketch per day, built partially on
    each partition, so a heavy day never gathers its raw latencies in one task.
    Every returned value is one of the day's latencies, within ``1/accuracy``
    of the exact rank.
    """
    successes = facts.where(F.col("is_success") == 1)
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return successes.groupBy("day").agg(
        F.count(F.lit(1)).alias("successes"), q.alias("_q")
    ).select(
        "day",
        "successes",
        F.col("_q").getItem(0).cast("bigint").alias("p50_ms"),
        F.col("_q").getItem(1).cast("bigint").alias("p90_ms"),
        F.col("_q").getItem(2).cast("bigint").alias("p99_ms"),
    )

"""Keyed measure sums over facts.

Every roll-up is one ``groupBy(keys).agg(...)`` of the same four measures:
``orders`` (facts), ``successes``, ``amount`` and ``latency_ms``. Spark runs it
as a partial aggregation before the shuffle and a final one after, so a hot
key (one province can carry a tenth of all messages) is combined map-side
and never moves row by row. Sums stay exact: counts are ``bigint`` and money
``decimal(38,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.functions.measures import is_success
from rechargeflow.schema import TOTAL_AMOUNT_TYPE


def measure_aggs() -> list[Column]:
    """The four measure aggregates over fact columns."""
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_success").cast("bigint").alias("successes"),
        F.sum("amount").cast(TOTAL_AMOUNT_TYPE).alias("amount"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
    ]


def resum_aggs() -> list[Column]:
    """The four measures re-summed from an earlier roll-up's rows."""
    return [
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("successes").cast("bigint").alias("successes"),
        F.sum("amount").cast(TOTAL_AMOUNT_TYPE).alias("amount"),
        F.sum("latency_ms").cast("bigint").alias("latency_ms"),
    ]


def sum_measures(facts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` plus ``orders, successes, amount, latency_ms``; empty buckets give no row."""
    return facts.groupBy(*keys).agg(*measure_aggs())


def resum_measures(rollup: DataFrame, *keys: str) -> DataFrame:
    """Re-sums a finer roll-up to coarser ``keys`` (e.g. minutes to days)."""
    return rollup.groupBy(*keys).agg(*resum_aggs())


def with_failures(rollup: DataFrame) -> DataFrame:
    """Adds ``failures`` = orders - successes (a count, not money)."""
    return rollup.withColumn("failures", F.col("orders") - F.col("successes"))


# The roll-ups of the notification stage.
def daily_overview(facts: DataFrame) -> DataFrame:
    """Network-wide totals per day."""
    return sum_measures(facts, "day")


def hourly_overview(facts: DataFrame) -> DataFrame:
    """Network-wide totals per hour (``yyyyMMddHH``)."""
    return sum_measures(facts, "hour")


def hourly_failures_by_province(facts: DataFrame) -> DataFrame:
    """Orders and failures per (hour, province); zero-failure rows are kept."""
    return with_failures(sum_measures(facts, "hour", "province")).select(
        "hour", "province", "orders", "failures"
    )


def daily_orders_by_province(facts: DataFrame) -> DataFrame:
    """Orders and successes per (day, province)."""
    return sum_measures(facts, "day", "province").select("day", "province", "orders", "successes")


def hourly_amount_by_province(facts: DataFrame) -> DataFrame:
    """Successes and amount per (hour, province)."""
    return sum_measures(facts, "hour", "province").select("hour", "province", "successes", "amount")


# The roll-ups of the request stage.
def minute_requests_by_province(facts: DataFrame) -> DataFrame:
    """Orders, successes and amount per (day, hour, minute, province)."""
    return sum_measures(facts, "day", "hour", "minute", "province").select(
        "day", "hour", "minute", "province", "orders", "successes", "amount"
    )


def daily_requests_by_province(facts: DataFrame) -> DataFrame:
    """Orders and successes per (day, province)."""
    return sum_measures(facts, "day", "province").select("day", "province", "orders", "successes")


def hourly_requests_by_province(facts: DataFrame) -> DataFrame:
    """Orders, successes and amount per (hour, province)."""
    return sum_measures(facts, "hour", "province").select(
        "hour", "province", "orders", "successes", "amount"
    )


GRAINS: tuple[str, ...] = ("minute", "hour", "day")


def multi_grain_rollup(facts: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Totals per province at several time grains in one output and one read.

    Facts are first summed at the finest grain (minute, with its hour and day
    prefixes); the coarser grains are grouping sets over that much smaller
    result, so the log is scanned and shuffled once.
    """
    finest = facts.groupBy("day", "hour", "minute", "province").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_success").cast("bigint").alias("successes"),
        F.sum("amount").cast(TOTAL_AMOUNT_TYPE).alias("amount"),
    )
    sets = [[F.col(g), F.col("province")] for g in grains]
    summed = finest.groupingSets(sets, *[F.col(g) for g in grains], F.col("province")).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("successes").cast("bigint").alias("successes"),
        F.sum("amount").cast(TOTAL_AMOUNT_TYPE).alias("amount"),
        *[F.grouping(g).alias(f"_g_{g}") for g in grains],
    )
    grain_expr = None
    bucket_expr = None
    for g in grains:
        cond = F.col(f"_g_{g}") == 0
        grain_expr = F.when(cond, F.lit(g)) if grain_expr is None else grain_expr.when(cond, F.lit(g))
        bucket_expr = F.when(cond, F.col(g)) if bucket_expr is None else bucket_expr.when(cond, F.col(g))
    return summed.select(
        grain_expr.alias("grain"),
        bucket_expr.alias("bucket"),
        "province",
        "orders",
        "successes",
        "amount",
    )


def stage_volume_by_day(decoded: DataFrame) -> DataFrame:
    """Messages and successes per (request day, stage), over every stage.

    The day is the first 8 characters of the request id, NULL when shorter;
    no other validation applies here.
    """
    rid = F.col("request_id")
    day = F.when(F.length(rid) >= 8, F.substring(rid, 1, 8))
    return (
        decoded.where(F.col("stage").isNotNull())
        .groupBy(day.alias("day"), F.col("stage"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(is_success(F.col("business_result")).cast("int")).cast("bigint").alias("successes"),
        )
    )

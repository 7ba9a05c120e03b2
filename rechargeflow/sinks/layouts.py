"""The legacy table layouts the KPI consumers read.

The tables keep their historical column names (``provience`` included). The
new roll-ups keep every grouping key; these projections give the old shapes,
where ``failureAmount`` is a count of failures, not money.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def failures_table(hourly_failures: DataFrame) -> DataFrame:
    """``table12``: provience, hour, failureAmount."""
    return hourly_failures.select(
        F.col("province").alias("provience"),
        "hour",
        F.col("failures").cast("bigint").alias("failureAmount"),
    )


def province_orders_table(daily_orders: DataFrame) -> DataFrame:
    """``table13``: day, provience, totalOrder, totalSuccessOrder; the old layout has no day."""
    return daily_orders.select(
        "day",
        F.col("province").alias("provience"),
        F.col("orders").alias("totalOrder"),
        F.col("successes").alias("totalSuccessOrder"),
    )


def hourly_amount_table(hourly_amount: DataFrame) -> DataFrame:
    """``table14``: hour, provience, totalSuccessOrder, money; the old layout has no province."""
    return hourly_amount.select(
        "hour",
        F.col("province").alias("provience"),
        F.col("successes").alias("totalSuccessOrder"),
        F.col("amount").alias("money"),
    )


def daily_province_table(daily_requests: DataFrame) -> DataFrame:
    """``table21``: day, provience, totalOrder, totalSuccessOrder."""
    return daily_requests.select(
        "day",
        F.col("province").alias("provience"),
        F.col("orders").alias("totalOrder"),
        F.col("successes").alias("totalSuccessOrder"),
    )


def minute_province_table(minute_requests: DataFrame) -> DataFrame:
    """``table22``: day, hour, minute, provience, totalOrder, totalSuccessOrder, money."""
    return minute_requests.select(
        "day",
        "hour",
        "minute",
        F.col("province").alias("provience"),
        F.col("orders").alias("totalOrder"),
        F.col("successes").alias("totalSuccessOrder"),
        F.col("amount").alias("money"),
    )

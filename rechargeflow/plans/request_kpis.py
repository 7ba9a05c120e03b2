"""KPIs of top-up requests (the stage the batch job measures).

Each function takes a session and a folder of input tables. The tables the
batch job writes use the legacy layouts of :mod:`rechargeflow.sinks.layouts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rechargeflow.operators import reports, rollups
from rechargeflow.plans.tables import TableFolder, open_tables
from rechargeflow.session import work_dir
from rechargeflow.sinks import files, layouts
from rechargeflow.schema import FACT_COLUMNS


def _facts(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    return open_tables(spark, tables).request_facts()


def write_fact_detail(spark: SparkSession, facts: DataFrame, path: str) -> DataFrame:
    """Writes facts as a detail table partitioned by day and returns it read back."""
    files.write_partitioned(facts, path, ["day"])
    schema = T.StructType([f for f in facts.schema.fields if f.name != "day"] + [T.StructField("day", T.StringType())])
    return files.read_partitioned(spark, path, schema).select(*facts.columns)


def request_facts(spark: SparkSession, tables: str | TableFolder, detail_path: str | None = None) -> DataFrame:
    """Request facts, exported as a detail table partitioned by day."""
    path = detail_path or work_dir(spark, "request-facts")
    return write_fact_detail(spark, _facts(spark, tables).select(*FACT_COLUMNS), path)


def daily_requests_by_province(spark: SparkSession, tables: str | TableFolder, table_path: str | None = None) -> DataFrame:
    """Requests and successes per day and province; writes the daily table layout."""
    daily = rollups.daily_requests_by_province(_facts(spark, tables))
    path = table_path or work_dir(spark, "daily-province-table")
    files.replace_partitions(layouts.daily_province_table(daily), path, ["day"])
    stored = files.read_partitioned(
        spark,
        path,
        T.StructType(
            [
                T.StructField("provience", T.StringType()),
                T.StructField("totalOrder", T.LongType()),
                T.StructField("totalSuccessOrder", T.LongType()),
                T.StructField("day", T.StringType()),
            ]
        ),
    )
    return stored.select(
        "day",
        stored["provience"].alias("province"),
        stored["totalOrder"].alias("orders"),
        stored["totalSuccessOrder"].alias("successes"),
    )


def minute_requests_by_province(spark: SparkSession, tables: str | TableFolder, table_path: str | None = None) -> DataFrame:
    """Requests, successes and amount per minute and province; writes the minute table layout."""
    minute = rollups.minute_requests_by_province(_facts(spark, tables))
    path = table_path or work_dir(spark, "minute-province-table")
    files.replace_partitions(layouts.minute_province_table(minute), path, ["day"])
    stored = files.read_partitioned(
        spark,
        path,
        T.StructType(
            [
                T.StructField("hour", T.StringType()),
                T.StructField("minute", T.StringType()),
                T.StructField("provience", T.StringType()),
                T.StructField("totalOrder", T.LongType()),
                T.StructField("totalSuccessOrder", T.LongType()),
                T.StructField("money", T.DecimalType(38, 2)),
                T.StructField("day", T.StringType()),
            ]
        ),
    )
    return stored.select(
        "day",
        "hour",
        "minute",
        stored["provience"].alias("province"),
        stored["totalOrder"].alias("orders"),
        stored["totalSuccessOrder"].alias("successes"),
        stored["money"].alias("amount"),
    )


def hourly_requests_by_province(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Requests, successes and amount per hour and province."""
    return rollups.hourly_requests_by_province(_facts(spark, tables))


def request_multi_grain_rollup(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Request totals per province at minute, hour and day grain, from one read."""
    return rollups.multi_grain_rollup(_facts(spark, tables))


def top_failing_provinces(spark: SparkSession, tables: str | TableFolder, k: int = 3) -> DataFrame:
    """Per day, the k provinces with the most failed requests."""
    return reports.top_failing_provinces(_facts(spark, tables), k)


def request_daily_kpis(spark: SparkSession, tables: str | TableFolder) -> DataFrame:
    """Daily request orders, amount, success rate and mean latency of successes."""
    return reports.daily_kpis(_facts(spark, tables))

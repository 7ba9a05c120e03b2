"""The five report tables of the KPI jobs, and their load into a relational database."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.operators import rollups
from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir
from rechargeflow.sinks import layouts

REPORT_SCHEMA = (
    "table_name string, day string, hour string, minute string, provience string, totalOrder bigint, "
    "totalSuccessOrder bigint, failureAmount bigint, money decimal(38,2)"
)


@dataclass(frozen=True)
class Database:
    """A JDBC connection: its URL, and properties such as user, password and driver."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


def report_tables(folder: TableFolder, work: str) -> dict[str, DataFrame]:
    """The report tables of a whole log by name.

    Notifications and requests are each summed once, to folders under ``work``;
    the tables are sums of these small results.
    """
    sums = {
        "notifications": rollups.sum_measures(folder.notification_facts(), "day", "hour", "province"),
        "requests": rollups.sum_measures(folder.request_facts(), "day", "hour", "minute", "province"),
    }
    for name, rows in sums.items():
        rows.write.parquet(f"{work}/{name}")
    notified, requested = (folder.spark.read.parquet(f"{work}/{name}") for name in sums)
    hourly = rollups.with_failures(rollups.resum_measures(notified, "hour", "province"))
    return {
        "table12": layouts.failures_table(hourly),
        "table13": layouts.province_orders_table(rollups.resum_measures(notified, "day", "province")),
        "table14": layouts.hourly_amount_table(hourly),
        "table21": layouts.daily_province_table(rollups.resum_measures(requested, "day", "province")),
        "table22": layouts.minute_province_table(requested),
    }


def load_table(rows: DataFrame, name: str, database: Database) -> None:
    """Replaces the rows of a database table; the table keeps its definition, and a missing one is created."""
    rows.write.mode("overwrite").option("truncate", "true").jdbc(database.url, name, properties=database.properties)


def report_tables_database_load(spark: SparkSession, tables: str, database: Database | None = None) -> DataFrame:
    """The rows of all report tables, after loading each table into ``database`` if one is given."""
    reports = report_tables(TableFolder(spark, tables), work_dir(spark, "report-tables"))
    if database is not None:
        for name, rows in reports.items():
            load_table(rows, name, database)
    named = [rows.withColumn("table_name", F.lit(name)) for name, rows in reports.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return every.to(spark.createDataFrame([], REPORT_SCHEMA).schema)

"""Counter repair, the resumed stream and the report tables: repeated runs and written tables."""

from __future__ import annotations

import compare
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from rechargeflow.plans import counter_jobs, notification_kpis, report_tables, request_kpis
from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir
from rechargeflow.sources.log import file_log_stream
from rechargeflow.streaming import notify_job, resume_job


def test_second_repair_changes_no_counter(spark, sf_odd):
    store, copy = work_dir(spark, "repair"), work_dir(spark, "repaired-tables")
    first = counter_jobs.counter_repair_job(spark, sf_odd, store).drop("excess_order").collect()
    folder = TableFolder(spark, sf_odd)
    folder.log().write.parquet(f"{copy}/topup_log.parquet")
    folder.province_lines().write.parquet(f"{copy}/province_lines.parquet")
    spark.read.parquet(f"{store}/hash").write.parquet(f"{copy}/counter_snapshot.parquet")
    again = counter_jobs.counter_repair_job(spark, copy)
    assert compare.same_rows(again.drop("excess_order").collect(), first)
    assert again.where("excess_order != 0").count() == 0


def test_resumed_stream_adds_unread_messages_once(spark, sf_odd):
    folder, root = TableFolder(spark, sf_odd), work_dir(spark, "resumed")
    archive = work_dir(spark, "archive")
    folder.log().repartition(3).write.parquet(archive)

    def run(offsets, snapshot, checkpoint):
        tables = notify_job.NotifyJobTables(f"{root}/sinks", f"{root}/{checkpoint}")
        got = resume_job.resume_notify_job(
            spark, file_log_stream(spark, archive), folder.dimension(), offsets, snapshot, tables).collect()
        state = f"{tables.checkpoint}-state"
        return got, spark.read.parquet(f"{state}/offset_hash"), spark.read.parquet(f"{state}/counter_hash"), tables

    first, offsets, snapshot, tables = run(folder.consumer_offsets(), folder.counter_snapshot(), "first")
    in_tables = spark.read.parquet(tables.province_orders_table).agg(F.sum("totalOrder")).first()[0]
    # The same checkpoint goes on from its own start, whatever it is given.
    again, offsets, snapshot, _ = run(offsets, snapshot, "first")
    assert compare.same_rows(again, first)
    # A new checkpoint starts from the new offsets and finds nothing to add.
    assert compare.same_rows(run(offsets, snapshot, "second")[0], first)
    assert spark.read.parquet(tables.province_orders_table).agg(F.sum("totalOrder")).first()[0] == in_tables


def test_report_tables_are_the_reports_and_replace_database_rows(spark, sf_odd, monkeypatch):
    loads = {}
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda writer, url, table, properties: loads.update(
        {table: (url, properties, writer._df.columns)}))
    database = report_tables.Database("jdbc:example:reports", {"user": "loader"})
    rows = report_tables.report_tables_database_load(spark, sf_odd, database).cache()
    assert {name: load[:2] for name, load in loads.items()} == dict.fromkeys(
        ("table12", "table13", "table14", "table21", "table22"), (database.url, database.properties))
    assert loads["table12"][2] == ["provience", "hour", "failureAmount"]
    reports = {
        "table12": (notification_kpis.hourly_failures_by_province, "hour", "provience", "failureAmount"),
        "table13": (notification_kpis.daily_orders_by_province, "day", "provience", "totalOrder", "totalSuccessOrder"),
        "table14": (notification_kpis.hourly_amount_by_province, "hour", "provience", "totalSuccessOrder", "money"),
        "table21": (request_kpis.daily_requests_by_province, "day", "provience", "totalOrder", "totalSuccessOrder"),
        "table22": (request_kpis.minute_requests_by_province, "day", "hour", "minute", "provience", "totalOrder",
                    "totalSuccessOrder", "money"),
    }
    for name, (report, *columns) in reports.items():
        assert compare.same_rows(rows.where(F.col("table_name") == name).select(*columns).collect(),
                                 report(spark, sf_odd).drop(*(["orders"] if name == "table12" else [])).collect()), name

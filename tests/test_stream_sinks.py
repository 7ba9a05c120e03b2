"""What readers and a database see of the notification job's batches, whatever happens in between."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F

import compare
from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir
from rechargeflow.sinks.database import ReportDatabase
from rechargeflow.sources.log import file_log_stream
from rechargeflow.streaming import notify_job, replays, resume_job

ONCE = {"availableNow": True}


class Tables:
    """A stand-in for a database, made up for the tests: rows count only once their transaction is committed."""

    def __init__(self):
        self.rows = collections.defaultdict(list)

    def connect(self):
        return Connection(self)


class Connection:
    def __init__(self, tables):
        self.tables, self.pending, self.found = tables, [], None

    def cursor(self):
        return self

    def execute(self, sql, values):
        if sql.startswith("SELECT"):
            self.found = next((r for r in self.tables.rows["loaded_batches"] if (r["run"], r["batch_id"]) == values), None)
        else:
            self.executemany(sql, [values])

    def executemany(self, sql, rows):
        table, columns = re.fullmatch(r"INSERT INTO (\w+) \((.*)\) VALUES \(%s(?:, %s)*\)", sql).groups()
        self.pending += [(table, dict(zip(columns.split(", "), row, strict=True))) for row in rows]

    def fetchone(self):
        return self.found

    def commit(self):
        for table, row in self.pending:
            self.tables.rows[table].append(row)

    def rollback(self):
        self.pending = []

    def close(self):
        self.pending = []


def _log(spark, tables, files):
    folder, root = TableFolder(spark, tables), work_dir(spark, "sink-log")
    folder.log().repartition(files).write.parquet(f"{root}/topup_log.parquet")
    folder.province_lines().write.parquet(f"{root}/province_lines.parquet")
    return root


def _sums(rows, table):
    """A database table's numbers by its text columns."""
    sums = collections.Counter()
    for row in rows:
        key = tuple(v for v in row.values() if isinstance(v, str))
        for name, value in row.items():
            if value is not None and not isinstance(value, str):
                sums[table, name, *sorted(key)] += value
    return {k: v for k, v in sums.items() if v}


def test_every_batch_reaches_the_database_once(spark, sf_small, monkeypatch):
    log, database = _log(spark, sf_small, 3), Tables()
    root = work_dir(spark, "database-job")
    tables, dimension = notify_job.NotifyJobTables(root), TableFolder(spark, sf_small).dimension()
    stops = {("before", 0), ("after", 1)}
    add_batch = ReportDatabase.add_batch

    def crash(self, run, batch_id, rows):
        # Once the database is lost in the middle of a transaction, once Spark after the commit.
        if ("before", batch_id) in stops:
            stops.remove(("before", batch_id))
            monkeypatch.setattr(Connection, "commit", lambda self: (_ for _ in ()).throw(RuntimeError("crash drill")))
            try:
                return add_batch(self, run, batch_id, rows)
            finally:
                monkeypatch.setattr(Connection, "commit", commit)
        added = add_batch(self, run, batch_id, rows)
        if ("after", batch_id) in stops:
            stops.remove(("after", batch_id))
            raise RuntimeError("crash drill")
        return added

    commit = Connection.commit
    monkeypatch.setattr(ReportDatabase, "add_batch", crash)
    for fails in (True, True, False):
        query = notify_job.start_notify_stream_job(
            spark, file_log_stream(spark, f"{log}/topup_log.parquet"), dimension, tables, ONCE, database=ReportDatabase(database.connect))
        if fails:
            with pytest.raises(Exception, match="crash drill"):
                query.awaitTermination()
        else:
            query.awaitTermination()
    assert sorted(r["batch_id"] for r in database.rows["loaded_batches"]) == [0, 1, 2]
    expected = replays.notify_stream_database_job(spark, sf_small).collect()
    for table in ("table12", "table13", "table14"):
        rows = [{k: v for k, v in r.asDict().items() if k != "table_name"} for r in expected if r.table_name == table]
        assert _sums(database.rows[table], table) == _sums(rows, table)


def test_readers_see_all_tables_of_a_batch_or_none(spark, sf_small):
    log, seen = _log(spark, sf_small, 2), []
    tables = notify_job.NotifyJobTables(work_dir(spark, "whole-batches"))

    def look(batch_id):
        # All of the batch's tables are written by now, but it isn't finished.
        orders = [notify_job.read_sink(spark, tables, path).agg(F.sum("totalOrder")).first()[0] for path in (tables.province_orders_table,)]
        seen.append((orders[0] or 0, notify_job.stored_totals(spark, tables).agg(F.sum("orders")).first()[0] or 0))

    notify_job.start_notify_stream_job(spark, file_log_stream(spark, f"{log}/topup_log.parquet"), TableFolder(spark, sf_small).dimension(),
                                       tables, ONCE, after_sinks=look).awaitTermination()
    look(None)
    by_batch = {r.batch_id: r.orders for r in notify_job.stored_deltas(spark, tables).groupBy("batch_id").agg(F.sum("orders").alias("orders")).collect()}
    assert seen == [(0, 0), (by_batch[0],) * 2, (by_batch[0] + by_batch[1],) * 2]


def test_both_topics_are_resumed_once(spark, sf_small):
    tables = notify_job.NotifyJobTables(f"{work_dir(spark, 'topics')}/sinks")
    first = resume_job.multi_topic_resume_job(spark, sf_small, out=tables).collect()
    assert {r.topic for r in first if r.messages} == {"topup-log", "topup-log-retry"}
    stored = notify_job.read_sink(spark, tables, tables.province_orders_table).agg(F.sum("totalOrder")).first()[0]
    assert stored == sum(r.orders for r in first)
    hashes = spark.read.parquet(f"{tables.checkpoint}-state/offset_hash")
    others = TableFolder(spark, sf_small).consumer_offsets().where("group_id != 'topup-kpi'")
    assert compare.same_rows(hashes.where("group_id != 'topup-kpi'").collect(), others.collect())
    again = notify_job.NotifyJobTables(tables.root, f"{tables.root}/second")
    second = resume_job.multi_topic_resume_job(spark, sf_small, out=again, offsets=hashes).collect()
    assert {r.messages for r in second} == {0}
    assert {(r.topic, r.msg_partition, r.next_offset) for r in second} == {(r.topic, r.msg_partition, r.next_offset) for r in first}


def test_reports_open_few_files_after_many_batches(spark, sf_small):
    out = replays.run_notify_job(spark, _log(spark, sf_small, 11), files_per_batch=1, compact_every=4)
    run = next(iter(notify_job.finished_batches(spark, out)))
    files = notify_job.stored_totals(spark, out).inputFiles()
    assert {f.split(f"run={run}/")[1].split("/")[0] for f in files} == {"upto_batch=7", "batch_id=8", "batch_id=9", "batch_id=10"}
    by_batch = notify_job.read_sink(spark, out, out.province_orders_table).groupBy("day", "provience").agg(
        F.sum("totalOrder"), F.sum("totalSuccessOrder"))
    assert compare.same_rows(notify_job.province_tables(spark, out)["table13"].collect(), by_batch.collect())


def test_no_batch_exceeds_the_intake_limit(spark, sf_small):
    out = replays.run_notify_job(spark, sf_small, intake_limit=30)
    batches = notify_job.read_sink(spark, out, out.offsets).select("batch_id", "offset_field", "messages").collect()
    assert max(r.messages for r in batches) <= 30
    assert sum(r.messages for r in batches) == TableFolder(spark, sf_small).log().count()
    assert compare.same_rows(notify_job.stored_totals(spark, out).collect(), replays.notify_stream_job(spark, sf_small).collect())

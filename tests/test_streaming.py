"""The streaming job and the restart-safe writers: stream equals batch, crashes, reruns."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import compare
from builders import dimension_frame, line, log_frame, record
from rechargeflow.operators import rollups
from rechargeflow.plans import batch_job, counter_jobs, request_kpis, topic_jobs
from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir
from rechargeflow.sinks import files
from rechargeflow.sources import offsets as offset_store
from rechargeflow.sources.landing import land_messages
from rechargeflow.sources.log import file_log_stream
from rechargeflow.streaming import notify_job, replays


def _batch_totals(spark, tables):
    facts = TableFolder(spark, tables).notification_facts()
    return rollups.with_failures(rollups.sum_measures(facts, "day", "hour", "province")).select(
        "day", "hour", "province", "orders", "successes", "failures", "amount", "latency_ms"
    ).collect()


def _archive(spark, tables, files):
    """The tables of a folder, with the log in so many files."""
    folder, copy = TableFolder(spark, tables), work_dir(spark, "archive")
    folder.log().repartition(files).write.parquet(f"{copy}/topup_log.parquet")
    folder.province_lines().write.parquet(f"{copy}/province_lines.parquet")
    return copy


def test_stream_equals_batch_for_any_cut(spark, sf_small):
    expected = _batch_totals(spark, sf_small)
    for tables in (sf_small, _archive(spark, sf_small, 5)):
        out = replays.run_notify_job(spark, tables, files_per_batch=1)
        got = notify_job.stored_totals(spark, out).collect()
        assert compare.same_rows(got, expected), compare.diff(got, expected)


def test_sinks_agree_with_the_deltas(spark, sf_small):
    out = replays.run_notify_job(spark, _archive(spark, sf_small, 3), files_per_batch=1)
    totals = notify_job.stored_totals(spark, out)
    day = rollups.resum_measures(totals, "day")
    counters = notify_job.stored_counter_totals(spark, out.day_counters)
    by_key = {(r.counter_key, r.field): r.field_value for r in counters.collect()}
    for r in day.collect():
        assert by_key[(r.day, "totalOrder")] == f"{r.orders}.00"
        assert by_key[(r.day, "totalMillisTime")] == f"{r.latency_ms}.00"
    t13 = spark.read.parquet(out.province_orders_table).agg(F.sum("totalOrder")).first()[0]
    assert t13 == totals.agg(F.sum("orders")).first()[0]
    t12 = spark.read.parquet(out.failures_table).agg(F.sum("failureAmount")).first()[0]
    assert t12 == totals.agg(F.sum("failures")).first()[0]
    stored = TableFolder(spark, sf_small).consumer_offsets()
    hashed = notify_job.committed_offset_hash(spark, out, stored).collect()
    expected = offset_store.commit_offsets(stored, TableFolder(spark, sf_small).log(), "topup-kpi").collect()
    assert compare.same_rows(hashed, expected)


def test_crash_at_any_batch_keeps_totals(spark, sf_small):
    expected = _batch_totals(spark, sf_small)
    archive = _archive(spark, sf_small, 3)
    for crash_at in (0, 2):
        out = replays.crash_drill(spark, archive, crash_after_batch=crash_at, files_per_batch=1)
        got = notify_job.stored_totals(spark, out).collect()
        assert compare.same_rows(got, expected), compare.diff(got, expected)
        batch_ids = {r.batch_id for r in notify_job.stored_deltas(spark, out).select("batch_id").distinct().collect()}
        assert batch_ids == {0, 1, 2}
    with pytest.raises(RuntimeError, match="ended before batch 3"):
        replays.crash_drill(spark, archive, crash_after_batch=3, files_per_batch=1)


def test_running_totals_and_leaderboard(spark, sf_small):
    facts = TableFolder(spark, sf_small).notification_facts()
    day = rollups.sum_measures(facts, "day").select(F.lit("day").alias("g"), "day", "orders", "successes", "amount", "latency_ms")
    hour = rollups.sum_measures(facts, "hour").select(F.lit("hour"), "hour", "orders", "successes", "amount", "latency_ms")
    expected = day.unionAll(hour).collect()
    archive = _archive(spark, sf_small, 3)
    got = replays.stream_running_totals(spark, archive, files_per_batch=1).collect()
    assert compare.same_rows(got, expected), compare.diff(got, expected)
    from rechargeflow.operators import reports

    ranking = replays.stream_top_provinces(spark, archive, files_per_batch=1).collect()
    assert compare.same_rows(ranking, reports.province_ranking(facts, 10).collect())


def test_batch_job_rerun_replaces_its_days(spark, sf_small):
    folder = TableFolder(spark, sf_small)
    lines = folder.log().select(F.col("msg_id").alias("line_id"), "value")
    out = work_dir(spark, "batch-rerun")
    first = batch_job.run_request_batch_job(spark, lines, folder.dimension(), out, run_key="log")
    minute1 = batch_job.read_minute_table(spark, first.minute_table).collect()
    daily1 = batch_job.read_daily_table(spark, first.daily_table).collect()
    again = batch_job.run_request_batch_job(spark, lines, folder.dimension(), out, run_key="log")
    assert compare.same_rows(batch_job.read_minute_table(spark, again.minute_table).collect(), minute1)
    assert compare.same_rows(batch_job.read_daily_table(spark, again.daily_table).collect(), daily1)
    assert spark.read.parquet(again.quarantine).count() == spark.read.parquet(first.quarantine).count()
    minute_sums = rollups.resum_measures(
        batch_job.read_minute_table(spark, again.minute_table).withColumn("latency_ms", F.lit(0)), "day", "province"
    ).select("day", "province", "orders", "successes").collect()
    assert compare.same_rows(daily1, minute_sums)


def test_daily_table_reload_is_idempotent(spark, sf_small):
    path = work_dir(spark, "reload")
    once = batch_job.daily_province_table_rerun(spark, sf_small, table_path=path).collect()
    fresh = batch_job.daily_rows_for_reload(
        rollups.daily_requests_by_province(TableFolder(spark, sf_small).request_facts())
    )
    twice = batch_job.reload_daily_province_table(spark, path, fresh).collect()
    assert compare.same_rows(once, twice)


def test_counters_applied_twice_add_once(spark, sf_small):
    path = work_dir(spark, "counters")
    first = counter_jobs.daily_counter_upsert(spark, sf_small, store_path=path).collect()
    store = counter_jobs.CounterStore(spark, path, 8)
    deltas = rollups.sum_measures(TableFolder(spark, sf_small).notification_facts(), "day")
    store.apply(deltas, "day", TableFolder(spark, sf_small).path("topup_log"))
    assert compare.same_rows(store.totals().collect(), first)


def test_replay_round_trip_keeps_odd_lines(spark):
    # Made-up lines: a carriage return, blanks, free text and a normal record.
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    values = ["  {\"a\":\"x\"}\r", "", "   ", "collector restarted", line(record("sendPayReq", start, None)), ""]
    log = log_frame(spark, values)
    landing = work_dir(spark, "landing")
    topic_jobs.publish_to_landing(log, landing)
    from rechargeflow.sources.log import read_log_text

    back = sorted(r.value for r in read_log_text(spark, landing).collect())
    assert back == sorted(values)


def test_resume_reads_stored_partitions_only(spark):
    # Made-up offsets: a hyphenated topic name, another group and another topic.
    log = log_frame(spark, ["x"] * 9)  # partitions 0,1,2 with offsets 100..108
    offsets = spark.createDataFrame(
        [("g", "topup-log-0", "103"), ("g", "topup-log-0", "103"), ("g", "topup-log-retry-1", "0"),
         ("other", "topup-log-1", "0")],
        "group_id string, offset_field string, offset_value string",
    )
    got = offset_store.resume_from_stored_offsets(log, offsets, "g", "topup-log").select("msg_partition", "msg_offset")
    assert sorted(tuple(r) for r in got.collect()) == [(0, 103), (0, 106)]
    everything = offset_store.resume_from_stored_offsets(log, offsets, "nobody", "topup-log")
    assert everything.count() == 9
    assert offset_store.starting_offsets_json(offset_store.parse_stored_offsets(offsets, "g", "topup-log")) == '{"topup-log": {"0": 103}}'


def test_compaction_keeps_totals(spark, sf_small):
    expected = _batch_totals(spark, sf_small)
    out = replays.run_notify_job(spark, _archive(spark, sf_small, 4), files_per_batch=1)
    notify_job.compact_deltas(spark, out, upto_batch=1)
    got = notify_job.stored_totals(spark, out).collect()
    assert compare.same_rows(got, expected), compare.diff(got, expected)
    notify_job.compact_deltas(spark, out, upto_batch=3)
    assert compare.same_rows(notify_job.stored_totals(spark, out).collect(), expected)
    rolling = replays.run_notify_job(spark, _archive(spark, sf_small, 5), files_per_batch=1, compact_every=2)
    assert compare.same_rows(notify_job.stored_totals(spark, rolling).collect(), expected)


def test_batches_without_notifications(spark):
    # Made-up messages: the first file holds only junk and other stages, the second two results.
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    end = start + dt.timedelta(seconds=2)
    first = log_frame(spark, ["junk", line(record("sendPayReq", start, None)), ""])
    second = log_frame(spark, [line(record("reChargeNotifyReq", start, end)),
                               line(record("reChargeNotifyReq", start, end, status="9999", serial=2))], start_id=10)
    root = work_dir(spark, "empty-batch")
    land_messages(first, f"{root}/landing", 1)
    land_messages(second, f"{root}/landing", 1)
    tables = notify_job.NotifyJobTables(f"{root}/sinks")
    query = notify_job.start_notify_stream_job(
        spark, file_log_stream(spark, f"{root}/landing"), dimension_frame(spark, [("100", "North")]), tables,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    totals = notify_job.stored_totals(spark, tables).collect()
    assert [(r.province, r.orders, r.successes, r.failures, r.latency_ms) for r in totals] == [("North", 2, 1, 1, 2000)]
    assert spark.read.parquet(tables.quarantine).count() == 2


def test_stream_of_published_text_lines(spark, sf_small):
    from rechargeflow.sources.log import text_log_stream

    folder = TableFolder(spark, sf_small)
    root = work_dir(spark, "text-stream")
    topic_jobs.publish_to_landing(folder.log(), f"{root}/landing")
    tables = notify_job.NotifyJobTables(f"{root}/sinks")
    query = notify_job.start_notify_stream_job(
        spark, text_log_stream(spark, f"{root}/landing", files_per_batch=2), folder.dimension(), tables,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    got = notify_job.stored_totals(spark, tables).collect()
    expected = _batch_totals(spark, sf_small)
    assert compare.same_rows(got, expected), compare.diff(got, expected)
    assert spark.read.parquet(tables.offsets).count() == 0


def test_archive_is_streamed_some_files_at_a_time(spark, sf_small):
    out = replays.run_notify_job(spark, _archive(spark, sf_small, 6), files_per_batch=2)
    assert compare.same_rows(notify_job.stored_totals(spark, out).collect(), _batch_totals(spark, sf_small))
    assert {r.batch_id for r in notify_job.stored_deltas(spark, out).select("batch_id").distinct().collect()} == {0, 1, 2}


def _results(spark, count, start_id):
    """Made-up messages: so many successful top-ups of one province."""
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    return log_frame(spark, [line(record("reChargeNotifyReq", start, start + dt.timedelta(seconds=1), serial=start_id + i))
                             for i in range(count)], start_id=start_id)


def _stream_results(spark, tables, landing):
    notify_job.start_notify_stream_job(
        spark, file_log_stream(spark, landing), dimension_frame(spark, [("100", "North")]), tables, trigger={"availableNow": True},
    ).awaitTermination()


def test_a_new_checkpoint_adds_to_the_stored_totals(spark):
    root = work_dir(spark, "new-checkpoint")
    for run, count in (("first", 5), ("second", 2)):
        land_messages(_results(spark, count, 10 * count), f"{root}/{run}", 1)
        tables = notify_job.NotifyJobTables(f"{root}/sinks", checkpoint_dir=f"{root}/checkpoint-{run}")
        _stream_results(spark, tables, f"{root}/{run}")
    assert [r.orders for r in notify_job.stored_totals(spark, tables).collect()] == [7]
    by_day = spark.read.parquet(tables.province_orders_table).groupBy("day", "provience").agg(F.sum("totalOrder")).collect()
    assert [tuple(r) for r in by_day] == [("20260601", "North", 7)]


def test_compaction_needs_no_batches_that_a_snapshot_covers(spark):
    root = work_dir(spark, "expired-batches")
    for count in (4, 3, 2):
        land_messages(_results(spark, count, 10 * count), f"{root}/landing", 1)
    tables = notify_job.NotifyJobTables(f"{root}/sinks")
    _stream_results(spark, tables, f"{root}/landing")
    notify_job.compact_deltas(spark, tables, upto_batch=1)
    run = notify_job.checkpoint_run(spark, tables.checkpoint)
    # Storage retention expires the old batches: this copy of the sinks is without them.
    kept = notify_job.NotifyJobTables(f"{root}/kept", checkpoint_dir=tables.checkpoint)
    spark.read.parquet(f"{tables.deltas}/run={run}/batch_id=2").write.parquet(f"{kept.deltas}/run={run}/batch_id=2")
    spark.read.parquet(f"{tables.compacted}/run={run}/upto_batch=1").write.parquet(f"{kept.compacted}/run={run}/upto_batch=1")
    for batch in range(3):
        files.write_batch(spark.range(1), kept.finished, batch, run)
    notify_job.compact_deltas(spark, kept, upto_batch=2)
    assert [r.orders for r in notify_job.stored_totals(spark, kept).collect()] == [9]


def test_values_with_line_feeds_stay_whole(spark):
    # Made-up messages; the second value is one JSON object over several lines.
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    request = json.dumps(record("sendRechargeReq", start, start + dt.timedelta(seconds=1)), indent=1)
    tables = work_dir(spark, "line-feeds")
    log_frame(spark, ["a\nb", request]).write.parquet(f"{tables}/topup_log.parquet")
    lines = spark.createDataFrame([(1, "100 North")], "line_no long, line string")
    lines.write.parquet(f"{tables}/province_lines.parquet")
    assert {r.value for r in topic_jobs.log_replay_publish(spark, tables).collect()} == {"a\nb", request}
    minutes = batch_job.request_batch_job(spark, tables).collect()
    assert [(r.province, r.orders) for r in minutes] == [("North", 1)]
    assert compare.same_rows(minutes, request_kpis.minute_requests_by_province(spark, tables).collect())


def test_work_folder_needs_shared_storage_on_a_cluster():
    # A stand-in for the session of a cluster without a checkpoint directory.
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=lambda: {}, master="spark://host:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(SimpleNamespace(sparkContext=context), "job")

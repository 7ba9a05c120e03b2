"""Counters that follow the stream: any order of messages, crashes, expiry in the store, and new checkpoints."""

from __future__ import annotations

import datetime as dt
import functools

import pytest
from pyspark.sql import functions as F

import compare
import key_value_store
from builders import line, log_frame, record
from key_value_store import FileBackedStore, replay
from rechargeflow.operators import counters
from rechargeflow.plans import counter_jobs
from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir
from rechargeflow.sources.log import file_log_stream
from rechargeflow.streaming import live_counters, views

ONCE = {"availableNow": True}


def expected_counters(spark, tables):
    """Hash entries of the batch job's live counters."""
    rows = counter_jobs.counter_expiry(spark, tables).collect()
    entries = []
    for r in rows:
        expires = r.last_write_ts + dt.timedelta(seconds=counters.COUNTER_TTL_SECONDS)
        for field, value in (("totalOrder", r.orders), ("totalMoney", r.amount), ("totalSuccessOrder", r.successes), ("totalMillisTime", r.latency_ms)):
            entries.append((r.bucket, field + ("_hour2" if r.grain == "hour" else ""), round(float(value), 2), expires))
    return entries


def _comparable(rows):
    return [(r.counter_key, r.field, round(float(r.field_value), 2), r.expires_at) for r in rows]


def test_streamed_counters_equal_the_batch_ones_in_any_order_and_after_a_crash(spark, sf_small, tmp_path, monkeypatch):
    root, store = work_dir(spark, "live"), str(tmp_path)
    # Six files, so six batches, with the newest messages first.
    TableFolder(spark, sf_small).log().repartitionByRange(6, F.col("publish_ts").desc()).write.parquet(f"{root}/log")

    def run():
        live_counters.start_live_counters(file_log_stream(spark, f"{root}/log"), f"{root}/snapshots", f"{root}/_checkpoint",
                                          lambda: FileBackedStore(store), ONCE).awaitTermination()

    write, calls = live_counters.write_counter_hashes, []

    def crash_in_third_batch(*args, **options):
        write(*args, **options)
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopping inside a batch")

    monkeypatch.setattr(live_counters, "write_counter_hashes", crash_in_third_batch)
    with pytest.raises(Exception, match="stopping inside a batch"):
        run()
    run()
    got = live_counters.counters_at_clock(live_counters.latest_slices(spark, f"{root}/snapshots")).collect()
    expected = expected_counters(spark, sf_small)
    assert compare.same_rows(_comparable(got), expected)
    hashes, expiry = replay(store)
    as_of = TableFolder(spark, sf_small).log().agg(F.unix_seconds(F.max("publish_ts"))).first()[0]
    kept = {(key, field, round(float(v), 2)) for key, fields in hashes.items() if expiry[key] > as_of for field, v in fields.items()}
    assert kept == {e[:3] for e in expected}


def test_an_expired_counter_starts_from_zero(spark, tmp_path):
    # Made-up results for one hour, published at once, exactly 48 hours later, and a second more than 48 hours after that.
    start = dt.datetime(2026, 6, 1, 10, 0, 0)
    day = dt.timedelta(days=1)
    value = line(record("reChargeNotifyReq", start, start + dt.timedelta(seconds=1)))
    root = work_dir(spark, "expiry")
    orders = []
    for i, published in enumerate((start, start + 2 * day, start + 4 * day + dt.timedelta(seconds=1))):
        log_frame(spark, [value], start_id=i, publish=[published]).coalesce(1).write.mode("append").parquet(f"{root}/log")
        live_counters.start_live_counters(file_log_stream(spark, f"{root}/log"), f"{root}/snapshots", f"{root}/_checkpoint",
                                          lambda: FileBackedStore(str(tmp_path)), ONCE).awaitTermination()
        orders.append(replay(str(tmp_path))[0]["20260601"]["totalOrder"])
    assert orders == ["1.00", "2.00", "1.00"]


def test_a_new_checkpoint_goes_on_from_earlier_totals(spark, sf_small):
    log, root = TableFolder(spark, sf_small).log(), work_dir(spark, "carried")
    counters_, totals = None, None
    for i in range(3):
        log.where(F.col("msg_id") % 3 == i).write.parquet(f"{root}/log-{i}")
        # The last run starts twice on its checkpoint; the second start finds nothing new.
        for _ in range(1 + (i == 2)):
            live_counters.start_live_counters(file_log_stream(spark, f"{root}/log-{i}"), f"{root}/counters-{i}", f"{root}/c-{i}",
                                              trigger=ONCE, earlier=counters_).awaitTermination()
            views.start_running_totals(file_log_stream(spark, f"{root}/log-{i}"), f"{root}/totals-{i}", f"{root}/t-{i}", ONCE,
                                       earlier=totals).awaitTermination()
        counters_ = live_counters.latest_slices(spark, f"{root}/counters-{i}")
        totals = views.latest_totals(spark, f"{root}/totals-{i}")
    assert compare.same_rows(_comparable(live_counters.counters_at_clock(counters_).collect()), expected_counters(spark, sf_small))
    once = views.running_totals(views.stream_facts(log))
    assert compare.same_rows(totals.collect(), once.collect())


def test_stream_job_takes_a_counter_client(spark, sf_small, tmp_path, monkeypatch):
    from rechargeflow.__main__ import main

    root = work_dir(spark, "cli-stream")
    TableFolder(spark, sf_small).log().write.parquet(f"{root}/log")
    (tmp_path / "city.txt").write_text("100 Alpha\n")
    (tmp_path / "store").mkdir()
    monkeypatch.setattr(key_value_store, "client", functools.partial(FileBackedStore, str(tmp_path / "store")), raising=False)
    main(["stream-job", "--landing", f"{root}/log", "--dimension", str(tmp_path / "city.txt"), "--out", f"{root}/out", "--once",
          "--counter-client", "key_value_store:client"])
    assert {len(key) for key in replay(str(tmp_path / "store"))[0]} == {8, 10}

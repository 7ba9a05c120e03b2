"""The counter hash writer sets absolute totals, so writing twice changes nothing."""

from __future__ import annotations

from key_value_store import FileBackedStore, replay as _replay
from rechargeflow.operators import counters, rollups
from rechargeflow.plans.tables import TableFolder
from rechargeflow.sinks.key_value import write_counter_hashes


def test_counter_hashes_are_absolute(spark, sf_small, tmp_path):
    facts = TableFolder(spark, sf_small).notification_facts()
    totals = rollups.daily_overview(facts)
    entries = counters.counter_hash_rows(totals, "day", counters.DAY_KEY_LENGTH)
    folder = str(tmp_path)
    write_counter_hashes(entries, lambda: FileBackedStore(folder))
    first, ttl = _replay(folder)
    write_counter_hashes(entries, lambda: FileBackedStore(folder))
    second, _ = _replay(folder)
    assert first == second
    expected = {r.day: str(r.orders) for r in totals.collect()}
    assert {k: v["totalOrder"] for k, v in first.items()} == expected
    assert set(first["%s" % next(iter(expected))]) == {"totalOrder", "totalMoney", "totalSuccessOrder", "totalMillisTime"}
    assert set(ttl.values()) == {counters.COUNTER_TTL_SECONDS}

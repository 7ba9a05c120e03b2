"""Writing counter hashes to a key-value store (Redis-like) from the executors.

Counters are written as **absolute totals**, never as increments: each key's
fields are set to the totals computed by Spark, and the key's time-to-live is
renewed, or set to the time given with the entry. Writing the same totals twice
leaves the store unchanged, so a replayed batch cannot double-count. Rows are hash
entries ``counter_key, field, field_value`` (see ``operators.counters.counter_hash_rows``),
one small row per field, so the per-row work is a dictionary update.

The client comes from a factory called once per partition on the executor;
it needs ``hset(key, mapping=...)``, ``expire(key, seconds)`` or
``expireat(key, unix_seconds)`` and, when it has one, ``pipeline()`` (whose
``execute()`` sends the batch).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.operators.counters import COUNTER_TTL_SECONDS


def _write_partition(rows: Iterable, client_factory: Callable[[], object], ttl_seconds: int | None,
                     batch_keys: int) -> None:
    client = client_factory()
    sink = client.pipeline() if hasattr(client, "pipeline") else client
    pending: dict[str, dict[str, str]] = {}
    expiry: dict[str, int] = {}

    def flush() -> None:
        for key, mapping in pending.items():
            sink.hset(key, mapping=mapping)
            if key in expiry:
                sink.expireat(key, expiry[key])
            elif ttl_seconds:
                sink.expire(key, ttl_seconds)
        if sink is not client:
            sink.execute()
        pending.clear()
        expiry.clear()

    for row in rows:
        # A key's fields come one after another, so they are sent together.
        if row["counter_key"] not in pending and len(pending) >= batch_keys:
            flush()
        pending.setdefault(row["counter_key"], {})[row["field"]] = row["field_value"]
        if row["expires_at"] is not None:
            expiry[row["counter_key"]] = row["expires_at"]
    flush()


def write_counter_hashes(entries: DataFrame, client_factory: Callable[[], object],
                         ttl_seconds: int | None = COUNTER_TTL_SECONDS, batch_keys: int = 500) -> None:
    """Sets every ``counter_key`` hash to the given field values, partition by partition.

    Entries are clustered by key first, so each key is written by one task. Entries may
    have ``expires_at``, the time at which the store drops the key; then ``ttl_seconds`` isn't used.
    """
    # A store drops a key as soon as its time has come; a write at that very moment still continues it.
    expires_at = F.unix_seconds("expires_at") + 1 if "expires_at" in entries.columns else F.lit(None)
    clustered = entries.select(
        "counter_key", "field", F.col("field_value").cast("string").alias("field_value"), expires_at.cast("long").alias("expires_at")
    ).repartition("counter_key").sortWithinPartitions("counter_key")
    clustered.foreachPartition(lambda rows: _write_partition(rows, client_factory, ttl_seconds, batch_keys))

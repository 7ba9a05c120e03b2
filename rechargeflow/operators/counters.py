"""Running KPI counters kept as key-value hashes, and their idle expiry.

A counter hash has one key per day (``yyyyMMdd``) or hour (``yyyyMMddHH``)
and four fields. Day keys use ``totalOrder``, ``totalMoney``,
``totalSuccessOrder`` and ``totalMillisTime``; hour keys add the suffix
``_hour2``. ``stored_counters`` pivots a hash dump to one row per key,
``upsert_counters`` adds a run's deltas to it, and ``live_counters`` applies
the 48-hour idle expiry of the store.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.operators.rollups import measure_aggs, resum_aggs
from rechargeflow.schema import TOTAL_AMOUNT_TYPE

# Hash fields of a counter key, as (output column, stored field name, measure).
COUNTER_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("total_order", "totalOrder", "orders"),
    ("total_money", "totalMoney", "amount"),
    ("total_success_order", "totalSuccessOrder", "successes"),
    ("total_millis_time", "totalMillisTime", "latency_ms"),
)
DAY_KEY_LENGTH = 8
HOUR_KEY_LENGTH = 10
HOUR_SUFFIX = "_hour2"

# A counter idle for longer than this restarts from zero at its next write.
COUNTER_TTL_SECONDS = 172_800

COUNTER_TYPE = TOTAL_AMOUNT_TYPE


def field_suffix(key_length: int) -> str:
    return HOUR_SUFFIX if key_length == HOUR_KEY_LENGTH else ""


def stored_counters(snapshot: DataFrame, key_length: int) -> DataFrame:
    """One row per stored key of the given length with the four fields (NULL when absent).

    The dump is pivoted with one conditional aggregate per field, so copies of
    an entry collapse and no second pass is needed.
    """
    suffix = field_suffix(key_length)
    rows = snapshot.where(F.length("counter_key") == key_length)
    aggs = [
        F.max(
            F.when(F.col("field") == F.lit(field + suffix), F.trim(F.col("field_value")).try_cast(COUNTER_TYPE))
        ).alias(column)
        for column, field, _ in COUNTER_FIELDS
    ]
    return rows.groupBy("counter_key").agg(*aggs)


def upsert_counters(stored: DataFrame, deltas: DataFrame, key_col: str) -> DataFrame:
    """Stored counters after adding ``deltas`` (one row per key with the four measures).

    A key with a delta gets stored value (0 if absent) plus delta; a key
    without keeps its stored values. Both sides have one row per key, so the
    full outer join is one-to-one.
    """
    d = deltas.select(
        F.col(key_col).alias("counter_key"),
        *[F.col(measure).cast(COUNTER_TYPE).alias(f"_d_{column}") for column, _, measure in COUNTER_FIELDS],
        F.lit(True).alias("_has_delta"),
    )
    joined = stored.join(d, "counter_key", "full_outer")
    has = F.coalesce(F.col("_has_delta"), F.lit(False))
    out = [F.col("counter_key")]
    for column, _, _ in COUNTER_FIELDS:
        total = (F.coalesce(F.col(column), F.lit(0).cast(COUNTER_TYPE)) + F.col(f"_d_{column}")).cast(COUNTER_TYPE)
        out.append(F.when(has, total).otherwise(F.col(column)).cast(COUNTER_TYPE).alias(column))
    return joined.select(*out)


def counter_hash_rows(totals: DataFrame, key_col: str, key_length: int, *keep: str) -> DataFrame:
    """A roll-up as hash entries: ``counter_key, field, field_value`` (the store's layout) and the columns to keep."""
    suffix = field_suffix(key_length)
    entries = F.array(
        *[
            F.struct(F.lit(field + suffix).alias("field"), F.col(measure).cast("string").alias("field_value"))
            for _, field, measure in COUNTER_FIELDS
        ]
    )
    return totals.select(F.col(key_col).alias("counter_key"), F.inline(entries), *keep)


def all_stored_counters(snapshot: DataFrame) -> DataFrame:
    """The stored day and hour counters together, one row per key."""
    return stored_counters(snapshot, DAY_KEY_LENGTH).unionByName(stored_counters(snapshot, HOUR_KEY_LENGTH))


def all_counter_hash_rows(totals: DataFrame) -> DataFrame:
    """Day and hour counters as hash entries; a field without a value has no entry."""
    measures = totals.select("counter_key", *[F.col(column).alias(measure) for column, _, measure in COUNTER_FIELDS])
    entries = [
        counter_hash_rows(measures.where(F.length("counter_key") == length), "counter_key", length)
        for length in (DAY_KEY_LENGTH, HOUR_KEY_LENGTH)
    ]
    return entries[0].unionByName(entries[1]).where(F.col("field_value").isNotNull())


def live_counters(writes: DataFrame, as_of: datetime, ttl_seconds: int = COUNTER_TTL_SECONDS) -> DataFrame:
    """Counters alive at ``as_of`` under idle expiry, one row per (grain, bucket).

    ``writes`` has ``grain, bucket, written_at`` and the fact columns. Keys whose
    last write is before ``as_of - ttl`` have expired and give no row.
    """
    totals = current_lives(counter_slices(writes, ttl_seconds), ttl_seconds)
    cutoff = as_of - timedelta(seconds=ttl_seconds)
    return totals.where(F.col("last_write_ts") >= F.lit(cutoff))


def counter_slices(writes: DataFrame, ttl_seconds: int = COUNTER_TTL_SECONDS) -> DataFrame:
    """First and last write and the sums of each key in each slice of ``ttl_seconds``.

    Two writes in one slice are less than the TTL apart, so a new life can only begin
    at a slice's first write. Summing per (key, slice) is a partial aggregation that a
    hot key cannot skew, and slices of different batches can be merged.
    """
    slice_ = F.floor(F.unix_micros("written_at") / F.lit(ttl_seconds * 1_000_000))
    return writes.groupBy("grain", "bucket", slice_.alias("slice")).agg(
        F.min("written_at").alias("first_write"), F.max("written_at").alias("last_write"), *measure_aggs())


def merged_slices(slices: DataFrame) -> DataFrame:
    """Slices from several sources, with one row per key and slice."""
    return slices.groupBy("grain", "bucket", "slice").agg(
        F.min("first_write").alias("first_write"), F.max("last_write").alias("last_write"), *resum_aggs())


def current_lives(slices: DataFrame, ttl_seconds: int = COUNTER_TTL_SECONDS) -> DataFrame:
    """The totals of each key since it last started from zero, with the time of its last write.

    A write more than ``ttl_seconds`` after the key's previous one starts a new
    life; a gap of exactly ``ttl_seconds`` continues the old one.
    """
    by_key = Window.partitionBy("grain", "bucket").orderBy("slice")
    prev_last = F.lag("last_write").over(by_key)
    gap = F.unix_micros("first_write") - F.unix_micros(prev_last)
    starts = slices.withColumn("_new_life", prev_last.isNull() | (gap > F.lit(ttl_seconds * 1_000_000)))
    life = starts.withColumn(
        "_life", F.sum(F.col("_new_life").cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    whole_key = Window.partitionBy("grain", "bucket")
    current = life.withColumn("_current_life", F.max("_life").over(whole_key)).where(
        F.col("_life") == F.col("_current_life")
    )
    return current.groupBy("grain", "bucket").agg(*resum_aggs(), F.max("last_write").alias("last_write_ts"))


def day_and_hour_writes(facts: DataFrame, written_at: str = "publish_ts") -> DataFrame:
    """Each fact written once to its day key and once to its hour key."""
    keys = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("day").alias("bucket")),
        F.struct(F.lit("hour").alias("grain"), F.col("hour").alias("bucket")),
    )
    return facts.select(
        F.inline(keys),
        F.col(written_at).alias("written_at"),
        "is_success",
        "amount",
        "latency_ms",
    )

"""Stored stream positions: reading them, resuming from them and committing them.

A consumer group keeps a hash of ``<topic>-<partition>`` -> next offset. Topic
names contain hyphens, so the partition is the integer after the *last*
hyphen. Resuming reads exactly the stored partitions from their stored
offsets; a group with no stored offset for the topic starts from the earliest
offset. A Spark checkpoint, when present, takes precedence over the hash.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.operators.lookup import bounded_broadcast

# Largest number of stored partitions broadcast when filtering an archived log.
MAX_BROADCAST_PARTITIONS = 1_000_000


def parse_stored_offsets(offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """``topic, msg_partition, next_offset`` stored by ``group`` for ``topic``.

    Entries of other groups and topics, and malformed fields, are ignored;
    copies of an entry collapse to one row.
    """
    field = F.col("offset_field")
    parsed = offsets.where(F.col("group_id") == F.lit(group)).select(
        F.regexp_extract(field, r"^(.*)-([0-9]+)$", 1).alias("topic"),
        F.regexp_extract(field, r"^(.*)-([0-9]+)$", 2).try_cast("int").alias("msg_partition"),
        F.trim(F.col("offset_value")).try_cast("bigint").alias("next_offset"),
    )
    return (
        parsed.where((F.col("topic") == F.lit(topic)) & F.col("msg_partition").isNotNull() & F.col("next_offset").isNotNull())
        .groupBy("topic", "msg_partition")
        .agg(F.max("next_offset").alias("next_offset"))
    )


def starting_offsets_json(stored: DataFrame) -> str | None:
    """Kafka ``startingOffsets`` JSON for the stored partitions, or None to start earliest.

    The stored table has one row per partition of one topic, so collecting it
    is bounded by the topic's partition count.
    """
    rows = stored.select("topic", "msg_partition", "next_offset").collect()
    if not rows:
        return None
    spec: dict[str, dict[str, int]] = {}
    for row in rows:
        spec.setdefault(row["topic"], {})[str(row["msg_partition"])] = int(row["next_offset"])
    return json.dumps(spec, sort_keys=True)


def kafka_assign_json(starting_offsets: str) -> str:
    """Kafka ``assign`` JSON naming exactly the partitions of a ``startingOffsets`` spec."""
    spec = json.loads(starting_offsets)
    return json.dumps({t: sorted(int(p) for p in parts) for t, parts in spec.items()}, sort_keys=True)


def resume_from_stored_offsets(log: DataFrame, offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Messages of an archived topic that a resumed consumer of ``group`` would read.

    With stored offsets: messages of stored partitions at or after the stored
    offset (a filtered join against the small per-partition table). Without:
    every message of the topic.
    """
    stored = parse_stored_offsets(offsets, group, topic)
    of_topic = log.where(F.col("topic") == F.lit(topic))
    has_stored = stored.limit(1).count() > 0
    if not has_stored:
        return of_topic
    positions = bounded_broadcast(
        stored.select(F.col("msg_partition").alias("_p"), F.col("next_offset").alias("_from")),
        MAX_BROADCAST_PARTITIONS,
    )
    joined = of_topic.join(
        positions,
        (of_topic["msg_partition"] == positions["_p"]) & (of_topic["msg_offset"] >= positions["_from"]),
        "left_semi",
    )
    return joined


def stored_positions(offsets: DataFrame, group: str) -> DataFrame:
    """``_field`` (topic, hyphen, partition) and ``_from``, the next offset to read, of all that ``group`` stores."""
    return offsets.where(F.col("group_id") == F.lit(group)).select(
        F.col("offset_field").alias("_field"), F.trim("offset_value").try_cast("bigint").alias("_from"))


def unread_messages(log: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Messages of all topics, as a table or a stream, that ``group`` has not read.

    Only partitions with a stored offset are read, from that offset on; a group
    that stores none reads everything.
    """
    stored = stored_positions(offsets, group)
    if stored.isEmpty():
        return log
    positions = bounded_broadcast(stored, MAX_BROADCAST_PARTITIONS)
    field = F.concat_ws("-", log["topic"], log["msg_partition"].cast("string"))
    return log.join(positions, (field == positions["_field"]) & (log["msg_offset"] >= positions["_from"]), "left_semi")


def committed_offsets(consumed: DataFrame, group: str, *sums: Column) -> DataFrame:
    """New hash entries after consuming ``consumed``: greatest offset + 1 per partition.

    ``sums`` are more aggregates to add for each partition. Messages without
    coordinates (e.g. read from text files) record nothing.
    """
    positioned = consumed.where(
        F.col("topic").isNotNull() & F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull()
    )
    read = positioned.groupBy("topic", "msg_partition").agg((F.max("msg_offset") + 1).alias("_next"), *sums)
    return read.select(
        F.lit(group).alias("group_id"),
        F.concat_ws("-", F.col("topic"), F.col("msg_partition").cast("string")).alias("offset_field"),
        F.col("_next").cast("string").alias("offset_value"),
        *read.columns[3:],
    )


def commit_offsets(offsets: DataFrame, consumed: DataFrame, group: str) -> DataFrame:
    """The whole offset hash after a commit: new entries replace stored ones, others stay."""
    fresh = committed_offsets(consumed, group)
    stored = offsets.select("group_id", "offset_field", "offset_value").dropDuplicates(
        ["group_id", "offset_field"]
    )
    kept = stored.join(
        fresh.select("group_id", "offset_field"), ["group_id", "offset_field"], "left_anti"
    )
    return kept.unionByName(fresh)

"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many points on a ring, and a document belongs to the next point
clockwise from the hash of its id. No shard takes more than its capacity: the
documents that overflow a full shard continue clockwise to points of shards with
room. Only those documents differ from plain consistent hashing, so a change of
the shard count moves few rows, while the loads stay balanced.

Documents are counted by ring segment. Where the overflow goes follows from
running sums over that table of counts, whose size depends on the shard count
alone; the documents are then ranked in their segments, which never exceed a
small share of the corpus. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargeflow.llm.corpus import free_name, read_table, stored

SHARDS = 24
POINTS_PER_SHARD = 64
_RING_BITS = 62
_CELL_BITS = 12


def _ring_position(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - _RING_BITS)


def ring_segments(spark: SparkSession, shards: int, points_per_shard: int) -> DataFrame:
    """(segment, shard, after, till): the stretch of the ring before each shard point, in clockwise order."""
    points = (
        spark.range(shards * points_per_shard)
        .select(F.floor(F.col("id") / points_per_shard).cast("int").alias("shard"), F.col("id").alias("point"))
        .select("shard", _ring_position(F.lit("shard point"), "point").alias("till"))
    )
    clockwise = Window.orderBy("till", "shard")
    return points.select(
        (F.row_number().over(clockwise) - 1).alias("segment"), "shard",
        F.coalesce(F.lag("till").over(clockwise), F.lit(-1)).alias("after"), "till",
    )


def _segments_by_cell(segments: DataFrame) -> DataFrame:
    """(cell, ends): for each of the ring's equal cells, the segments in it as (till, segment), in order.

    Positions after the last point belong to segment 0.
    """
    cell = _RING_BITS - _CELL_BITS
    end = F.lit((1 << _RING_BITS) - 1)
    wrapped = segments.agg(F.max("till").alias("after")).select(F.lit(0).alias("segment"), "after", end.alias("till"))
    return (
        segments.select("segment", "after", "till").unionByName(wrapped)
        .select("segment", "till", F.explode(F.sequence(
            F.shiftright(F.greatest("after", F.lit(0)), cell), F.shiftright("till", cell))).alias("cell"))
        .groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("till", "segment"))).alias("ends"))
    )


def _overflow(loads: DataFrame) -> DataFrame:
    """(segment, low, high, shard): where the ranks of each segment beyond its own shard's room go.

    ``loads`` has segment, spill (documents without room) and free (room at this point).
    Spilled documents queue clockwise and are served first come, first served, so
    the n-th spilled document takes the n-th place that is filled. Counting starts
    behind the segment where the queue is certain to be empty.
    """
    around = Window.orderBy("segment")
    start = (
        loads.select("segment", F.sum(F.col("spill") - F.col("free")).over(around).alias("balance"))
        .agg(F.min_by("segment", F.struct("balance", "segment")), F.count("*")).first()
    )
    turn = Window.orderBy("turn")
    before = turn.rowsBetween(Window.unboundedPreceding, -1)
    queue = (
        loads.withColumn("turn", F.pmod(F.col("segment") - start[0] - 1, F.lit(start[1])))
        .withColumn("balance", F.sum(F.col("spill") - F.col("free")).over(turn))
        .withColumn("queue", F.col("balance") - F.least(F.lit(0), F.min("balance").over(turn)))
        .withColumn("served", F.col("spill") + F.coalesce(F.lag("queue").over(turn), F.lit(0)) - F.col("queue"))
        .withColumn("spilled_before", F.coalesce(F.sum("spill").over(before), F.lit(0)))
        .withColumn("served_before", F.coalesce(F.sum("served").over(before), F.lit(0)))
    )
    starts = (
        queue.where("spill > 0").select(
            F.col("spilled_before").alias("at"), F.struct("segment", "own", "spilled_before").alias("source"),
            F.lit(None).cast("int").alias("shard"))
        .unionByName(queue.where("served > 0").select(F.col("served_before").alias("at"), "shard"), True)
        .unionByName(queue.agg(F.sum("spill").alias("at")), True)
        .groupBy("at").agg(F.max("source").alias("source"), F.max("shard").alias("shard"))
    )
    order = Window.orderBy("at")
    return (
        starts.select("at", F.lead("at").over(order).alias("next"), F.last("source", True).over(order).alias("source"),
                      F.last("shard", True).over(order).alias("shard"))
        .where("next is not null")
        .select("source.segment", (F.col("source.own") + F.col("at") - F.col("source.spilled_before")).alias("low"),
                (F.col("source.own") + F.col("next") - F.col("source.spilled_before")).alias("high"), "shard")
    )


def with_shard(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", slack: float = 0.0,
               points_per_shard: int = POINTS_PER_SHARD, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Adds the shard and the row's place in it, both counted from 0, by bounded consistent hashing.

    A shard takes at most ``1 + slack`` times the mean load; with no slack, loads
    differ by one row at most. More slack moves fewer rows when shards are added.
    Null keys share one ring position, and so do repeated ones; a table needs keys
    that are mostly distinct to spread over tasks. Columns named ``shard`` and
    ``slot`` are replaced, others stay. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    segments = stored(ring_segments(spark, shards, points_per_shard), "ring")
    cells = F.broadcast(stored(_segments_by_cell(segments), "ring-cells"))
    at, segment, ends, cell, rank = (free_name(docs, f"ring_{n}") for n in ("at", "segment", "ends", "cell", "rank"))

    def on_ring(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(at, _ring_position(F.col(key)))
            .withColumn(cell, F.shiftright(at, _RING_BITS - _CELL_BITS))
            .join(cells.select(F.col("cell").alias(cell), F.col("ends").alias(ends)), cell)
            .withColumn(segment, F.filter(ends, lambda e: e["till"] >= F.col(at))[0]["segment"])
            .drop(cell, ends)
        )

    counts = stored(on_ring(docs.select(key)).groupBy(F.col(segment).alias("segment")).agg(F.count("*").alias("rows")),
                    "ring-counts")
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    room = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    if slack:
        room = F.greatest(room, F.ceil(F.lit((1 + slack) * total / shards)))
    of_shard = Window.partitionBy("shard")
    in_turn = of_shard.orderBy("segment")
    loads = (
        segments.join(counts, "segment", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
        .withColumn("room", room)
        .withColumn("before", F.sum("rows").over(in_turn) - F.col("rows"))
        .withColumn("own", F.greatest(F.lit(0), F.least("rows", F.col("room") - F.col("before"))))
        .withColumn("spill", F.col("rows") - F.col("own"))
        .withColumn("left", F.col("room") - F.sum("own").over(of_shard))
        .withColumn("free", F.floor(F.col("left") / points_per_shard)
                    + (F.row_number().over(in_turn) <= F.col("left") % points_per_shard).cast("long"))
    )
    loads = stored(loads.select("segment", "shard", "own", "spill", "free"), "ring-loads")
    pieces = loads.where("own > 0").select("segment", F.lit(0).cast("long").alias("low"), F.col("own").alias("high"), "shard")
    pieces = pieces.unionByName(_overflow(loads)).withColumn(
        "first", F.sum(F.col("high") - F.col("low")).over(of_shard.orderBy("segment", "low")) - (F.col("high") - F.col("low")))
    placed = stored(
        pieces.groupBy("segment").agg(F.array_sort(F.collect_list(F.struct("high", "low", "shard", "first"))).alias("pieces")),
        "ring-pieces")
    others = [c for c in docs.columns if c not in (shard, slot)]
    piece = F.filter(ends, lambda p: p["high"] > F.col(rank))[0]
    return (
        on_ring(docs)
        .withColumn(rank, F.row_number().over(Window.partitionBy(segment).orderBy(at, *others)) - 1)
        .join(F.broadcast(placed.select(F.col("segment").alias(segment), F.col("pieces").alias(ends))), segment)
        .withColumn(ends, piece)
        .select(*others, F.col(ends)["shard"].alias(shard), (F.col(ends)["first"] + F.col(rank) - F.col(ends)["low"]).alias(slot))
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    sizes = read_table(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return with_shard(sizes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

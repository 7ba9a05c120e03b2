"""Feed-quality reports: how orders move through the stages and how late messages arrive.

* ``order_funnel`` counts, per request day, the distinct orders seen at each of
  the five stages and the share of the day's created orders that reached each
  stage; orders without a creation message don't count for the share. Messages
  are summed per order first, so a busy day or stage is spread over many tasks.
* ``notification_lateness`` measures, per request day, how long after a
  top-up result was produced its message was published: the reason the stream
  jobs keep their totals without a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.schema import MAKE_NEW_ORDER, STAGES

# Extra log field the funnel needs: the order id shared by an order's stages.
ORDER_ID_FIELD = (("order_id", "orderId"),)

LATE_AFTER_SECONDS = (300, 3600, 86400)


def order_funnel(decoded: DataFrame) -> DataFrame:
    """``day, stage, orders, messages, share_of_created`` over decoded lines with ``order_id``."""
    rid = F.col("request_id")
    day = F.when(F.length(rid) >= 8, F.substring(rid, 1, 8))
    per_order = (
        decoded.where(F.col("stage").isNotNull() & F.col("order_id").isNotNull())
        .groupBy(day.alias("day"), "order_id")
        .agg(*[F.count_if(F.col("stage") == F.lit(s)).alias(s) for s in STAGES])
    )
    seen = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("messages")) for s in STAGES])
    per_stage = (
        per_order.select("day", (F.col(MAKE_NEW_ORDER) > 0).alias("created"), F.inline(seen))
        .where(F.col("messages") > 0)
        .groupBy("day", "stage")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("messages").alias("messages"), F.count_if("created").alias("of_created"))
    )
    created = F.max(F.when(F.col("stage") == F.lit(MAKE_NEW_ORDER), F.col("orders"))).over(Window.partitionBy("day"))
    return per_stage.select(
        "day", "stage", "orders", "messages",
        F.try_divide(F.col("of_created").cast("double"), created.cast("double")).alias("share_of_created"),
    )


def notification_lateness(facts: DataFrame, thresholds: tuple[int, ...] = LATE_AFTER_SECONDS) -> DataFrame:
    """Per request day: facts, publish delay after the end time (max, approx p99) and late counts.

    ``facts`` are notification facts with their message's ``publish_ts``. The
    delay is ``publish_ts - end_ts`` in seconds; a fact is late after ``t`` when
    its delay exceeds ``t`` seconds.
    """
    delay = (F.unix_micros("publish_ts") - F.unix_micros("end_ts")) / F.lit(1_000_000)
    with_delay = facts.select("day", delay.alias("delay_s"))
    return with_delay.groupBy("day").agg(
        F.count(F.lit(1)).alias("facts"),
        F.max("delay_s").alias("max_delay_s"),
        F.percentile_approx("delay_s", 0.99, 10_000).alias("p99_delay_s"),
        *[F.sum((F.col("delay_s") > F.lit(t)).cast("int")).cast("bigint").alias(f"late_over_{t}s") for t in thresholds],
    )

"""Topic maintenance: replaying a log into the topic, resuming and committing positions.

* ``publish_log`` is the distributed backfill: every line of a log, unchanged
  and without a key, goes to the topic (Kafka) or to a landing folder of text
  files that a file stream can read.
* ``resume_from_stored_offsets`` shows which archived messages a consumer
  group resumes with.
* ``commit_consumer_offsets`` records the next offset of every partition
  after the log has been consumed, keeping all other hash entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir
from rechargeflow.sources import offsets as offset_store

KPI_GROUP = "topup-kpi"
LOG_TOPIC = "topup-log"


def publish_to_landing(lines: DataFrame, landing_dir: str) -> None:
    """Writes each ``value`` as one text line (LF-terminated) into a landing folder.

    For consumers that read text. A value with a line feed becomes several lines;
    :func:`publish_messages` keeps it whole.
    """
    lines.select("value").write.mode("append").option("lineSep", "\n").text(landing_dir)


def publish_messages(lines: DataFrame, landing_dir: str) -> None:
    """Writes each ``value`` as one keyless message of a Parquet landing folder, character for character."""
    lines.select("value", F.lit(None).cast("string").alias("key")).write.mode("append").parquet(landing_dir)


def publish_to_kafka(lines: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Sends each ``value`` to a Kafka topic with no message key (needs the Kafka connector)."""
    (
        lines.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def log_replay_publish(spark: SparkSession, tables: str, landing_dir: str | None = None) -> DataFrame:
    """Publishes the log's lines to a landing folder and returns the published messages."""
    landing = landing_dir or work_dir(spark, "landing")
    publish_messages(TableFolder(spark, tables).log(), landing)
    return spark.read.parquet(landing)


def resume_from_stored_offsets(spark: SparkSession, tables: str, group: str = KPI_GROUP,
                               topic: str = LOG_TOPIC) -> DataFrame:
    """Messages a consumer of ``group`` reads when it resumes from its stored offsets."""
    folder = TableFolder(spark, tables)
    read = offset_store.resume_from_stored_offsets(folder.log(), folder.consumer_offsets(), group, topic)
    return read.select("msg_id", "msg_partition", "msg_offset")


def commit_consumer_offsets(spark: SparkSession, tables: str, group: str = KPI_GROUP,
                            offsets_path: str | None = None) -> DataFrame:
    """Stores the offset hash after the whole log is consumed, and returns the stored table.

    Every partition of the log gets its next offset; other entries are kept. Call it
    once the tables fed from the log are written. ``offsets_path`` must not be the
    table that the offsets are read from.
    """
    folder, out = TableFolder(spark, tables), offsets_path or work_dir(spark, "consumer-offsets")
    consumed = folder.log().select("topic", "msg_partition", "msg_offset")
    offset_store.commit_offsets(folder.consumer_offsets(), consumed, group).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

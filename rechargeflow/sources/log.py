"""Readers of the top-up message log, as a table, a text file or a stream.

Every reader yields a ``value`` string column; table and stream readers also
give the message coordinates ``topic, msg_partition, msg_offset, publish_ts``
(and ``msg_id`` for archived tables), the columns a Kafka source provides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.schema import LOG_TABLE_SCHEMA

# Intake cap of the streaming job (records per second per topic partition) and its batch interval.
RECORDS_PER_SECOND_PER_PARTITION = 100
BATCH_INTERVAL_SECONDS = 5


def read_log_table(spark: SparkSession, path: str | list[str], min_partitions: int | None = None) -> DataFrame:
    """An archived log table (Parquet), or some of its files, with the message columns.

    Its file splits set the tasks. With ``min_partitions`` the messages are dealt
    over that many tasks first, for archives whose few files would keep cores idle.
    """
    log = spark.read.schema(LOG_TABLE_SCHEMA).parquet(*([path] if isinstance(path, str) else path))
    return log.repartition(min_partitions) if min_partitions else log


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """A log file, one message per line: ``line_id, value``.

    Lines are split on LF only, so a trailing carriage return stays part of the
    value. ``line_id`` is unique within the read and identifies quarantined lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "value")


def kafka_intake_cap(partitions: int, per_partition_rate: int = RECORDS_PER_SECOND_PER_PARTITION,
                     interval_seconds: int = BATCH_INTERVAL_SECONDS) -> int:
    """``maxOffsetsPerTrigger`` equal to a per-partition rate cap over one batch interval."""
    return per_partition_rate * interval_seconds * partitions


def kafka_source_options(bootstrap_servers: str, topic: str, partitions: int,
                         starting_offsets: str | None = None,
                         per_partition_rate: int = RECORDS_PER_SECOND_PER_PARTITION,
                         interval_seconds: int = BATCH_INTERVAL_SECONDS,
                         min_tasks: int | None = None, fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options of a Kafka stream of the log topic.

    With ``starting_offsets`` (JSON from stored offsets) the query is assigned
    exactly the stored partitions; otherwise it subscribes from the earliest
    offset. A checkpoint of the query takes precedence over both. ``min_tasks``
    splits each batch's offset ranges over at least that many tasks, so the
    JSON parse of a batch is not limited to one task per topic partition. The
    stream fails if records it has not read are gone from the topic, unless
    ``fail_on_data_loss`` is off.
    """
    from rechargeflow.sources.offsets import kafka_assign_json

    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "maxOffsetsPerTrigger": str(kafka_intake_cap(partitions, per_partition_rate, interval_seconds)),
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if min_tasks:
        opts["minPartitions"] = str(min_tasks)
    if starting_offsets:
        opts["assign"] = kafka_assign_json(starting_offsets)
        opts["startingOffsets"] = starting_offsets
    else:
        opts["subscribe"] = topic
        opts["startingOffsets"] = "earliest"
    return opts


def kafka_log_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The log topic as a stream with the message columns (needs the Kafka connector)."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("publish_ts"),
        F.col("value").cast("string").alias("value"),
    )


def file_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1,
                    min_partitions: int | None = None, only: list[str] | None = None) -> DataFrame:
    """The log as a stream of Parquet files, a few files per batch.

    ``landing_dir`` is a folder of message files or an archived table, be it a
    folder or one file. With ``min_partitions`` each batch is spread round robin
    over that many tasks before its lines are parsed. With ``only``, a list of files
    of that folder, no other file is opened.
    """
    reader = spark.readStream.schema(LOG_TABLE_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch))
    folder, _, name = landing_dir.rstrip("/").rpartition("/")
    files = spark.read.schema(LOG_TABLE_SCHEMA).parquet(landing_dir).inputFiles()
    if only is not None:
        names = ",".join(path.rsplit("/", 1)[-1] for path in only)
        whole = len(files) == 1 and files[0].endswith(f"/{name}")
        stream = reader.option("pathGlobFilter", f"{{{names}}}").parquet(folder if whole else landing_dir)
    elif len(files) == 1 and files[0].endswith(f"/{name}"):
        # A file stream reads folders: the file's own, with all other files filtered out.
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(landing_dir)
    return stream.repartition(min_partitions) if min_partitions else stream


def text_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1,
                    min_partitions: int | None = None) -> DataFrame:
    """The log as a stream of text files (one message per LF-terminated line) in a folder.

    This is what a replay publishes to a landing folder. Text lines carry no
    message coordinates, so ``msg_id``, ``topic``, ``msg_partition``,
    ``msg_offset`` and ``publish_ts`` are NULL; everything else in the
    streaming jobs works the same.
    """
    lines = (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", str(files_per_batch))
        .text(landing_dir)
    )
    stream = lines.select(
        F.lit(None).cast("bigint").alias("msg_id"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("timestamp").alias("publish_ts"),
        "value",
    )
    return stream.repartition(min_partitions) if min_partitions else stream

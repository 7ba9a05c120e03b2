"""An index of the message positions in a log's files, so that a resumed reader opens only files with unread messages.

The index has one row per file, topic and partition with the smallest and the greatest
offset. New files are added to it by reading their positions only, never their messages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.sources.log import read_log_table
from rechargeflow.sources.offsets import stored_positions

_SCHEMA = (
    "path string, length long, modificationTime timestamp, topic string, msg_partition int, first_offset long, last_offset long"
)


class OffsetIndex:
    """The index of one log, kept as a table under ``path``. One job at a time may add to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(_SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], _SCHEMA)

    def update(self, log_path: str) -> int:
        """Adds the log's new files; returns how many there were."""
        place = F.col("_metadata.file_path").alias("place")
        found = self.spark.read.format("binaryFile").load(log_path).select("path", "length", "modificationTime", place)
        new = found.join(self.entries(), ["path", "length", "modificationTime"], "left_anti").select(found.columns).collect()
        if new:
            positions = read_log_table(self.spark, [f["path"] for f in new]).groupBy(place, "topic", "msg_partition").agg(
                F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))
            # A file without messages still gets a row, so it isn't read again.
            listed = self.spark.createDataFrame(new, found.schema).join(positions, "place", "left")
            listed.select(*self.entries().columns).coalesce(1).write.mode("append").parquet(self.path)
        return len(new)

    def unread_files(self, offsets: DataFrame, group: str) -> list[str]:
        """The files that hold messages which ``group`` hasn't read; see ``unread_messages`` for what that means."""
        files = self.entries().where(F.col("last_offset").isNotNull())
        stored = stored_positions(offsets, group)
        if not stored.isEmpty():
            field = F.concat_ws("-", files["topic"], files["msg_partition"].cast("string"))
            files = files.join(stored, (field == stored["_field"]) & (files["last_offset"] >= stored["_from"]), "left_semi")
        return sorted(r["path"] for r in files.select("path").distinct().collect())

"""A folder of input tables, one Parquet dataset per table name.

The top-up service's raw inputs:

* ``topup_log`` – messages of the log topic (``msg_id, topic, msg_partition,
  msg_offset, publish_ts, value``);
* ``province_lines`` – the numbered lines of the province dimension file;
* ``consumer_offsets`` – the stored stream positions hash;
* ``counter_snapshot`` – the running counters hash before a run;
* ``daily_province_archive`` – rows already in the daily province table.

:class:`ArchivedTables` reads the log from an archive of decoded messages instead. Every
report takes such a folder in place of a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rechargeflow.operators.decode import decode_log
from rechargeflow.operators.facts import decoded_stage_facts, notification_facts, request_facts
from rechargeflow.schema import RECHARGE_NOTIFY_REQ, SEND_RECHARGE_REQ
from rechargeflow.sources.archive import MessageArchive, decoded_messages
from rechargeflow.sources.dimension import parse_province_lines
from rechargeflow.sources.log import read_log_table


class TableFolder:
    """Reads the named tables under one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def log(self) -> DataFrame:
        return read_log_table(self.spark, self.path("topup_log"))

    def province_lines(self) -> DataFrame:
        return self.table("province_lines")

    def dimension(self) -> DataFrame:
        return parse_province_lines(self.province_lines())

    def consumer_offsets(self) -> DataFrame:
        return self.table("consumer_offsets")

    def counter_snapshot(self) -> DataFrame:
        return self.table("counter_snapshot")

    def daily_province_archive(self) -> DataFrame:
        return self.table("daily_province_archive")

    def decoded(self, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
        return decode_log(self.log(), keep=keep)

    def notification_facts(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return notification_facts(self.log(), self.dimension(), keep)

    def request_facts(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return request_facts(self.log(), self.dimension(), keep)


class ArchivedTables(TableFolder):
    """A tables folder whose facts come from decoded messages; a query of one stage reads only that stage."""

    def __init__(self, spark: SparkSession, folder: str, archive: MessageArchive):
        super().__init__(spark, folder)
        self.archive = archive

    def notification_facts(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return self._facts(RECHARGE_NOTIFY_REQ, keep)

    def request_facts(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return self._facts(SEND_RECHARGE_REQ, keep)

    def _facts(self, stage: str, keep: tuple[str, ...]) -> DataFrame:
        return decoded_stage_facts(decoded_messages(self.archive, stage, ("msg_id", *keep)), self.dimension(), stage, keep)


def open_tables(spark: SparkSession, tables: str | TableFolder) -> TableFolder:
    """The tables of a folder path; a :class:`TableFolder` is returned as it is."""
    return tables if isinstance(tables, TableFolder) else TableFolder(spark, tables)

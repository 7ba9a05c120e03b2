"""A resumed stream opens only the files that hold unread messages."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import compare
from builders import log_frame
from rechargeflow.plans.tables import TableFolder
from rechargeflow.session import work_dir
from rechargeflow.sources.log import read_log_table
from rechargeflow.sources.offset_index import OffsetIndex
from rechargeflow.streaming import notify_job, resume_job

OFFSETS = "group_id string, offset_field string, offset_value string"


def test_index_takes_in_new_files_and_finds_unread_ones(spark):
    root = work_dir(spark, "indexed")
    index = OffsetIndex(spark, f"{root}/index")
    # Made-up messages on partitions 0 to 2, with offsets from 100; each file holds nine more.
    for i in range(3):
        messages = log_frame(spark, ["x"] * 9).withColumn("msg_offset", F.col("msg_offset") + 9 * i)
        messages.coalesce(1).write.mode("append").parquet(f"{root}/log")
        assert index.update(f"{root}/log") == 1 and index.update(f"{root}/log") == 0
    last = {r.path: r.last for r in index.entries().groupBy("path").agg(F.max("last_offset").alias("last")).collect()}

    def unread(*stored):
        rows = spark.createDataFrame([("g", *s) for s in stored] + [("other", "topup-log-0", "0")], OFFSETS)
        return sorted(last[f] for f in index.unread_files(rows, "g"))

    assert unread() == [108, 117, 126]
    assert unread(("topup-log-1", "114"), ("topup-log-2", "999")) == [117, 126]
    assert unread(("topup-log-1", "126")) == unread(("absent-0", "0")) == []


@pytest.mark.parametrize("share", [0.0, 0.9, 2.0])
def test_resumed_job_opens_only_files_with_unread_messages(spark, sf_small, share, capfd):
    folder, root = TableFolder(spark, sf_small), work_dir(spark, "resumed-files")
    # Eight files in the order of the offsets; the group has read a share of every partition.
    folder.log().repartitionByRange(8, "msg_offset").write.parquet(f"{root}/topup_log.parquet")
    for name in ("province_lines", "counter_snapshot"):
        folder.table(name).write.parquet(f"{root}/{name}.parquet")
    ends = folder.log().groupBy("topic", "msg_partition").agg((F.max("msg_offset") * share).cast("long").cast("string").alias("offset_value"))
    ends.select(F.lit("topup-kpi").alias("group_id"), F.concat_ws("-", "topic", "msg_partition").alias("offset_field"), "offset_value").write.parquet(
        f"{root}/consumer_offsets.parquet")
    out = notify_job.NotifyJobTables(f"{root}/sinks")
    got = resume_job.notify_stream_resume_job(spark, root, out=out, index_path=f"{root}/index").collect()
    assert compare.same_rows(got, resume_job.notify_stream_resume_job(spark, root).collect())
    # The checkpoint names the files that the stream took.
    entries = spark.read.text(f"{out.checkpoint}/sources/0/*").collect() if share < 2 else []
    taken = {m[1] for r in entries if (m := re.search(r'"path":"[^"]*/([^/"]+)"', r.value))}
    limits = {r.msg_partition: int(r.offset_value) for r in ends.collect()}
    files = read_log_table(spark, f"{root}/topup_log.parquet").select("msg_partition", "msg_offset", F.input_file_name().alias("file")).collect()
    assert taken == {r.file.rsplit("/", 1)[1] for r in files if r.msg_offset >= limits[r.msg_partition]}
    assert len(taken) == {0.0: 8, 2.0: 0}.get(share, len(taken)) and (share != 0.9 or 0 < len(taken) < 8)

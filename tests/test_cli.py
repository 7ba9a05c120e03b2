"""The command line runs a named report and the batch job."""

from __future__ import annotations

import os

from rechargeflow.__main__ import main, report_functions
from rechargeflow.session import work_dir


def test_report_names_cover_the_reports():
    names = set(report_functions())
    assert {"daily_kpis", "top_provinces", "minute_requests_by_province", "order_funnel_by_day"} <= names


def test_report_and_batch_job(spark, sf_small, tmp_path):
    out = work_dir(spark, "cli-report")
    main(["report", "daily_kpis", "--tables", sf_small, "--out", out])
    assert spark.read.parquet(out).count() > 0
    # A made-up log file and dimension file for the batch job.
    log = tmp_path / "log.txt"
    log.write_text(
        '{"serviceName":"sendRechargeReq","bussinessRst":"0000","chargefee":"1000",'
        '"requestId":"20260601100000000000000000000001","endReqTime":"20260601100001000","provinceCode":"100"}\n'
        "not json\n",
        encoding="utf-8",
    )
    city = tmp_path / "city.txt"
    city.write_text("100 Alpha\n", encoding="utf-8")
    job_out = work_dir(spark, "cli-batch")
    main(["batch-job", "--log", str(log), "--dimension", str(city), "--out", job_out, "--run-key", "d1"])
    minute = spark.read.parquet(os.path.join(job_out, "minute_province_table")).collect()
    assert [(r.provience, r.totalOrder, str(r.money)) for r in minute] == [("Alpha", 1, "1000.00")]
    assert spark.read.parquet(os.path.join(job_out, "quarantine")).count() == 1


def test_replay_log_publishes_every_line(spark, tmp_path):
    (tmp_path / "log.txt").write_text("one\n\n two\r\none\n", newline="")
    main(["replay-log", "--log", str(tmp_path / "log.txt"), "--landing", str(tmp_path / "landing")])
    published = spark.read.option("lineSep", "\n").text(str(tmp_path / "landing")).collect()
    assert sorted(r.value for r in published) == ["", " two\r", "one", "one"]

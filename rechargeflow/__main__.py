"""Command line: run the batch job, the streaming job, or write any named report.

    python -m rechargeflow batch-job --log LOG_DIR --dimension CITY_FILE --out OUT --run-key 2026-06-01
    python -m rechargeflow stream-job --landing DIR --dimension CITY_FILE --out OUT
    python -m rechargeflow stream-job --kafka broker:9092 --topic topup-log --partitions 12 ...
    python -m rechargeflow replay-log --log LOG_DIR --kafka broker:9092 --topic topup-log
    python -m rechargeflow report daily_kpis --tables TABLES_DIR --out OUT

On a cluster, submit ``rechargeflow/__main__.py`` with the package zipped in
``--py-files`` and the same arguments. The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings given at submit
time apply; the job's own settings (UTC, adaptive execution) are added.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rechargeflow.session import configure


def report_functions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Named reports over a tables folder, by name."""
    from rechargeflow.plans import log_quality, notification_kpis, request_kpis

    names = {}
    for module in (log_quality, notification_kpis, request_kpis):
        for name in dir(module):
            fn = getattr(module, name)
            if (
                inspect.isfunction(fn)
                and fn.__module__ == module.__name__
                and not name.startswith("_")
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]
            ):
                names[name] = fn
    return names


def _batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    from rechargeflow.plans.batch_job import run_request_batch_job
    from rechargeflow.sources import load_province_dimension, read_log_text

    outputs = run_request_batch_job(
        spark, read_log_text(spark, args.log), load_province_dimension(spark, args.dimension), args.out, args.run_key
    )
    print(outputs)


def _log_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    from rechargeflow.sources import (
        file_log_stream,
        kafka_log_stream,
        kafka_source_options,
        parse_stored_offsets,
        starting_offsets_json,
        text_log_stream,
    )

    if args.kafka:
        starts = None
        if args.offsets:
            stored = parse_stored_offsets(spark.read.parquet(args.offsets), args.group, args.topic)
            starts = starting_offsets_json(stored)
        opts = kafka_source_options(args.kafka, args.topic, args.partitions, starts, min_tasks=args.min_tasks)
        return kafka_log_stream(spark, opts)
    if args.landing_format == "text":
        return text_log_stream(spark, args.landing, args.files_per_batch, min_partitions=args.min_tasks)
    return file_log_stream(spark, args.landing, args.files_per_batch, min_partitions=args.min_tasks)


def _named(name: str) -> Callable:
    """The function that ``module:function`` names."""
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)


def _stream_job(spark: SparkSession, args: argparse.Namespace) -> None:
    from rechargeflow.sinks.database import ReportDatabase
    from rechargeflow.sources import load_province_dimension
    from rechargeflow.streaming.live_counters import start_live_counters
    from rechargeflow.streaming.notify_job import NotifyJobTables, start_notify_stream_job

    trigger = {"availableNow": True} if args.once else None
    queries = [start_notify_stream_job(
        spark, _log_stream(spark, args), load_province_dimension(spark, args.dimension), NotifyJobTables(args.out), trigger=trigger,
        database=ReportDatabase(_named(args.database)) if args.database else None,
    )]
    if args.counter_client:
        folder = f"{args.out.rstrip('/')}/live_counters"
        queries.append(start_live_counters(
            _log_stream(spark, args), f"{folder}/snapshots", f"{folder}/_checkpoint", _named(args.counter_client), trigger))
    if not args.once:
        # If either query stops, so does the job.
        spark.streams.awaitAnyTermination()
    for query in queries:
        if args.once:
            query.awaitTermination()
        else:
            query.stop()


def _replay_log(spark: SparkSession, args: argparse.Namespace) -> None:
    from rechargeflow.plans.topic_jobs import publish_to_kafka, publish_to_landing
    from rechargeflow.sources import read_log_text

    lines = read_log_text(spark, args.log)
    if args.kafka:
        publish_to_kafka(lines, args.kafka, args.topic)
    else:
        publish_to_landing(lines, args.landing)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    from rechargeflow.plans.tables import ArchivedTables, TableFolder
    from rechargeflow.sources.archive import MessageArchive

    tables = args.tables
    if args.archive:
        archive = MessageArchive(spark, args.archive)
        archive.load(TableFolder(spark, tables).path("topup_log"))
        tables = ArchivedTables(spark, tables, archive)
    report_functions()[args.name](spark, tables).write.mode("overwrite").parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rechargeflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("batch-job", help="top-up request batch job over a log file")
    batch.add_argument("--log", required=True)
    batch.add_argument("--dimension", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--run-key", required=True)

    stream = sub.add_parser("stream-job", help="top-up notification streaming job")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--landing", help="landing folder of message files")
    stream.add_argument("--landing-format", choices=["parquet", "text"], default="parquet",
                        help="Parquet message files, or text files of log lines as a replay publishes them")
    stream.add_argument("--topic", default="topup-log")
    stream.add_argument("--partitions", type=int, default=12)
    stream.add_argument("--offsets", help="table of stored offsets to start from, unless the job has a checkpoint")
    stream.add_argument("--group", default="topup-kpi", help="consumer group whose offsets are used")
    stream.add_argument("--files-per-batch", type=int, default=1)
    stream.add_argument("--min-tasks", type=int, default=None)
    stream.add_argument("--dimension", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--counter-client", help="module:function that gives the client of a key-value store; "
                        "the day and hour counters are then kept there")
    stream.add_argument("--database", help="module:function that opens a connection; every batch is then added to the province tables there")
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")

    replay = sub.add_parser("replay-log", help="publish every line of a log file to the topic or a landing folder")
    replay.add_argument("--log", required=True)
    target = replay.add_mutually_exclusive_group(required=True)
    target.add_argument("--kafka", help="bootstrap servers")
    target.add_argument("--landing", help="landing folder of text files")
    replay.add_argument("--topic", default="topup-log")

    report = sub.add_parser("report", help="write a named report over a tables folder as Parquet")
    report.add_argument("name", choices=sorted(report_functions()))
    report.add_argument("--tables", required=True)
    report.add_argument("--archive", help="archive of decoded messages: new messages are added to it, and facts are read from it")
    report.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"rechargeflow-{args.command}").getOrCreate())
    commands = {"batch-job": _batch_job, "stream-job": _stream_job, "replay-log": _replay_log, "report": _report}
    commands[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])

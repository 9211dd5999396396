"""The command line: one subcommand per job. Run `python -m logweir --help`."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.events import Repairs
from logweir.jobs import dashboard, exports, maintenance, metrics, replay
from logweir.jobs.gateway import Gateway
from logweir.jobs.ingest import ingest
from logweir.operators import panels, payloads
from logweir.operators.filters import DEFAULT_RANGE, PATTERN_COLUMNS, LogFilter
from logweir.operators.frames import scratch
from logweir.plans.catalog import all_queries
from logweir.schema import DEFAULT_TOPIC, RETENTION_DAYS
from logweir.session import build_session
from logweir.sources.brokers import FolderBroker, open_broker
from logweir.sources.datasets import OFFSET_COMMITS
from logweir.sources.feeds import CHANNELS
from logweir.sources.log_table import LogTable, read_logs
from logweir.sources.tables import open_table
from logweir.streaming import live, writer
from logweir.streaming.gateway import start_gateway

_PANELS = {
    panel.__name__: panel
    for panel in (
        panels.overview_kpis,
        panels.volume_by_level,
        panels.errors_over_time,
        panels.top_services,
        panels.http_status_counts,
        panels.latency_percentiles,
        panels.slowest_paths,
        panels.recent_errors,
        panels.log_viewer,
    )
}
_LIVE_VIEWS = {view.__name__: view for view in live.LiveView.__subclasses__()}
_BROKER_HELP = "a topic folder, or kafka://host:port"
_INTERVAL_HELP = "seconds between batches; without it, drain the input and stop"


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=120)


def _source_paths(args: argparse.Namespace) -> dict[str, str]:
    return {channel: path for channel in CHANNELS if (path := getattr(args, channel))}


def _extra_fields(args: argparse.Namespace) -> dict[str, str] | None:
    return writer.DIGEST_FIELDS if args.drop_copies else None


def _gateway(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream requests to a topic."""
    start_gateway(
        spark,
        _source_paths(args),
        args.broker,
        quarantine=f"{args.state}/quarantine",
        counters=f"{args.state}/counters",
        progress=f"{args.state}/progress",
        topic=args.topic,
        interval=args.interval,
    ).awaitTermination()


def _redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resend a gateway's quarantined requests, with repairs or after an outage."""
    repairs = Repairs(
        dict(pair.upper().split("=") for pair in args.levels), args.service
    )
    gateway = Gateway(spark, args.broker, f"{args.state}/quarantine", topic=args.topic)
    _write_or_show(gateway.redrive(repairs), args)


def _writer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream topics to a log table."""
    broker = open_broker(spark, args.broker)
    writer.start_writer(
        spark,
        broker.create() if args.wait and isinstance(broker, FolderBroker) else broker,
        LogTable(spark, args.table, _extra_fields(args)),
        quarantine=None if args.strict else f"{args.state}/quarantine",
        progress=f"{args.state}/progress",
        flush_log=f"{args.state}/flushes",
        topics=args.topics,
        batch_size=args.batch_size,
        flush_interval=args.flush_interval,
        retry=writer.Retry(args.attempts, args.retry_pause),
        drop_copies=args.drop_copies,
    ).awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take captured requests through gateway and writer in one run."""
    print(
        ingest(spark, _source_paths(args), LogTable(spark, args.table), args.state),
        "events stored",
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the records after a consumer group's offsets, then commit."""
    inherited = OFFSET_COMMITS.read(spark, args.commits) if args.commits else None
    group = replay.ConsumerGroup(spark, args.group, f"{args.state}/commits", inherited)
    deliveries = open_broker(spark, args.broker).read(args.topics)
    table = LogTable(spark, args.table)
    if args.strict:
        _write_or_show(
            replay.resume_strictly(deliveries, group, table, args.stretch), args
        )
    else:
        replay.resume(
            deliveries, group, table, f"{args.state}/quarantine", args.stretch
        )


def _metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the gateway's and the writer's counters for Prometheus."""
    if args.gateway_state:
        print(metrics.gateway_metrics(spark, f"{args.gateway_state}/counters"), end="")
    if args.writer_state:
        print(metrics.writer_metrics(spark, f"{args.writer_state}/flushes"), end="")


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a log table whose logs expire by themselves."""
    LogTable(spark, args.table, _extra_fields(args), args.days).create()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bulk-load existing logs into a log table."""
    maintenance.load(read_logs(spark, args.logs), LogTable(spark, args.table))


def _sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove expired logs from a log table."""
    _write_or_show(
        maintenance.sweep(LogTable(spark, args.table), args.now, args.days), args
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove some clients, and all that their requests logged, from a log table."""
    table = LogTable(spark, args.table)
    _write_or_show(maintenance.erase_clients(table, args.clients), args)
    if leftovers := table.replaced_folders():
        print("To complete the erasure, delete these folders:", *leftovers, sep="\n")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a log table."""
    _write_or_show(maintenance.compact(LogTable(spark, args.table)), args)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a table of any kind no longer reads."""
    for folder in open_table(spark, args.table).unused_folders(
        timedelta(hours=args.min_age)
    ):
        print(folder)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a log table's events as REST bodies, which `--rest raw:FOLDER` takes in again."""
    exports.export_rest_bodies(read_logs(spark, args.table), args.folder)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a log table's events as payload lines."""
    exports.archive(read_logs(spark, args.table), args.folder, args.quarantine)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append an archive to a log table."""
    exports.restore(args.folder, LogTable(spark, args.table), args.quarantine)


def _panel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute one dashboard panel, by default for the last hour."""
    filters = {name: getattr(args, name) for name in (*PATTERN_COLUMNS, "search")}
    where = LogFilter(args.since or args.until - DEFAULT_RANGE, args.until, **filters)
    _write_or_show(_PANELS[args.name](read_logs(spark, args.table, where)), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement, in which the log table is called `logs`."""
    read_logs(spark, args.table).createOrReplaceTempView("logs")
    _write_or_show(spark.sql(args.statement), args)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh all panels for all saved views."""
    dashboard.refresh(spark, args.table, args.views, args.folder)


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live view current from the events of topics."""
    decoded = payloads.decode(open_broker(spark, args.broker).stream(args.topics))
    view = _LIVE_VIEWS[args.name](spark, args.folder)
    view.start(decoded.where("reason IS NULL"), args.interval).awaitTermination()
    _write_or_show(view.read(), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "logweir", description="Log ingestion and analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new folder instead"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    now = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "default: now",
    }

    def command(run, *locations: str, feeds: bool = False, topics: bool = False):
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in locations:
            sub.add_argument(f"--{name}", required=True, metavar="PATH")
        for channel, dataset in CHANNELS.items() if feeds else ():
            sub.add_argument(
                f"--{channel.replace('_', '-')}", metavar="PATH", help=dataset.name
            )
        if topics:
            sub.add_argument("--broker", required=True, help=_BROKER_HELP)
            sub.add_argument("--topics", nargs="+", default=[DEFAULT_TOPIC])
        return sub

    sub = command(_gateway, "state", feeds=True)
    sub.add_argument("--broker", required=True, help=_BROKER_HELP)
    sub.add_argument("--topic", default=DEFAULT_TOPIC)
    sub.add_argument("--interval", type=float, help=_INTERVAL_HELP)

    sub = command(_redrive, "state")
    sub.add_argument("--broker", required=True, help=_BROKER_HELP)
    sub.add_argument("--topic", default=DEFAULT_TOPIC)
    sub.add_argument("--levels", nargs="+", default=[], metavar="OLD=NEW")
    sub.add_argument("--service", metavar="NAME", help="for events that have none")

    sub = command(_writer, "table", "state", topics=True)
    sub.add_argument("--batch-size", type=int, default=writer.BATCH_SIZE)
    sub.add_argument("--flush-interval", type=float, help=_INTERVAL_HELP)
    sub.add_argument(
        "--attempts", type=int, default=writer.Retry.attempts, help="tries per write"
    )
    sub.add_argument("--retry-pause", type=float, default=writer.Retry.pause_seconds)
    sub.add_argument(
        "--wait", action="store_true", help="start before the topic folder exists"
    )
    sub.add_argument("--strict", action="store_true", help="stop at an invalid record")
    sub.add_argument(
        "--drop-copies", action="store_true", help="store equal payloads once"
    )

    command(_ingest, "table", "state", feeds=True)

    sub = command(_resume, "table", "state", topics=True)
    sub.add_argument("--group", required=True)
    sub.add_argument("--commits", metavar="PATH", help="the commits to take over from")
    sub.add_argument(
        "--strict", action="store_true", help="stop partitions at invalid records"
    )
    sub.add_argument(
        "--stretch",
        type=int,
        default=replay.RECORDS_PER_CHUNK,
        help="commit after about so many records",
    )

    sub = command(_metrics)
    sub.add_argument("--gateway-state", metavar="PATH")
    sub.add_argument("--writer-state", metavar="PATH")

    sub = command(_create, "table")
    sub.add_argument("--days", type=int, default=RETENTION_DAYS)
    sub.add_argument(
        "--drop-copies", action="store_true", help="for a writer with that option"
    )
    command(_load, "logs", "table")
    sub = command(_sweep, "table")
    sub.add_argument("--now", **now)
    sub.add_argument("--days", type=int, default=RETENTION_DAYS)
    command(_erase, "table").add_argument("clients", nargs="+", metavar="address")
    command(_compact, "table")
    sub = command(_unused, "table")
    sub.add_argument("--min-age", type=float, default=24, metavar="HOURS")
    command(_export, "table", "folder")
    command(_archive, "table", "folder", "quarantine")
    command(_restore, "folder", "table", "quarantine")

    sub = command(_panel, "table")
    sub.add_argument("name", choices=_PANELS)
    sub.add_argument(
        "--since", type=datetime.fromisoformat, help="default: an hour before --until"
    )
    sub.add_argument("--until", **now)
    for name in PATTERN_COLUMNS:
        sub.add_argument(f"--{name.replace('_', '-')}", metavar="PATTERN")
    sub.add_argument("--search", metavar="TEXT")

    command(_sql, "table").add_argument("statement")
    command(_dashboard, "table", "views", "folder")

    sub = command(_live, "folder", topics=True)
    sub.add_argument("name", choices=_LIVE_VIEWS)
    sub.add_argument("--interval", type=float, help=_INTERVAL_HELP)

    sub = command(_query, "data")
    sub.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, delete its working tables, and return its exit status."""
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    with scratch(spark):
        try:
            args.run(spark, args)
        except replay.PartitionsBlocked as failure:
            _write_or_show(failure.report, args)
            print(failure, file=sys.stderr)
            return 1
    return 0

"""Export logs in a wire format and import them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.events import LOG_DATE, rejection_reason
from logweir.operators import payloads, rest
from logweir.operators.frames import derive, spooled
from logweir.schema import LOG_FIELDS
from logweir.session import configure
from logweir.sources.journal import Journal
from logweir.sources.log_table import LogTable


def export_rest_bodies(logs: DataFrame, path: str) -> None:
    """Write logs as JSON Lines, one request body for the gateway's REST endpoint per log."""
    rest.encode(logs).write.text(path)


def read_rest_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read each exported line as a raw `body` string and a parsed `request` struct."""
    lines = configure(spark).read.schema("body string").text(path)
    return lines.withColumn("request", F.from_json("body", rest.BODY_SCHEMA))


def archive(logs: DataFrame, path: str, quarantine: str) -> None:
    """Write valid logs as one payload per line, partitioned by date; quarantine invalid logs."""
    validated = derive(logs, reason=rejection_reason(), log_date=LOG_DATE)
    (
        validated.where("reason IS NULL")
        .hint("rebalance", "log_date")
        .selectExpr("log_date", f"{payloads.encode_event()} AS payload")
        .write.partitionBy("log_date")
        .text(path)
    )
    quarantine_journal = Journal(
        logs.sparkSession, quarantine, {**LOG_FIELDS, "reason": "string"}
    )
    quarantine_journal.append(validated.where("reason IS NOT NULL"))


def restore(path: str, table: LogTable, quarantine: str) -> None:
    """Append archived events to a log table using the writer's rules; quarantine corrupt lines."""
    lines = table.spark.read.schema("payload string").text(path).select("payload")
    quarantine_journal = Journal(
        table.spark, quarantine, {"reason": "string", "payload": "string"}
    )
    with spooled(payloads.decode(lines)) as decoded:
        table.create().append_events(decoded.where("reason IS NULL"))
        quarantine_journal.append(decoded.where("reason IS NOT NULL"))

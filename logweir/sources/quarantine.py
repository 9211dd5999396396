"""Quarantine journals that store rejected input unmodified so it can be fixed and replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.schema import RECORD_KEY_FIELDS, REQUEST_FIELDS
from logweir.sources.journal import Batch, Journal

REJECTED_REQUEST_FIELDS = {
    "protocol": "string",
    "channel": "string",
    **REQUEST_FIELDS,
    "stage": "string",
    "reason": "string",
    "bad_record_no": "int",
    "bad_level": "string",
    "details": "string",
    "content_type": "string",
    "body": "binary",
}
REJECTED_RECORD_FIELDS = {
    **RECORD_KEY_FIELDS,
    "appended_at": "timestamp",
    "reason": "string",
    "deliveries": "bigint",
    "payload": "string",
}


class RejectedRequests:
    """Quarantine for requests rejected by the gateway.

    Entries are immutable. Replaying a request appends an entry that supersedes the previous one,
    with the new rejection reason if it failed again, or a null `stage` if it succeeded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        fields = {
            "entry_id": "string",
            "supersedes": "string",
            **REJECTED_REQUEST_FIELDS,
        }
        self._journal = Journal(spark, path, fields)

    def append(self, requests: DataFrame, batch: Batch | None = None) -> None:
        """Append requests. Those returned by `read` supersede their previous entries."""
        previous_id = (
            F.col("entry_id") if "entry_id" in requests.columns else F.lit(None)
        )
        entries = requests.withColumns(
            {"supersedes": previous_id, "entry_id": F.expr("uuid()")}
        )
        self._journal.append(entries, batch)

    def read(self) -> DataFrame:
        """Return unresolved requests with their `entry_id` and latest rejection reason."""
        entries = self._journal.read()
        superseded_ids = entries.selectExpr("supersedes AS entry_id").where(
            "entry_id IS NOT NULL"
        )
        failed_entries = entries.where("stage IS NOT NULL").drop("supersedes")
        return failed_entries.join(superseded_ids, "entry_id", "left_anti")


def rejected_records(spark: SparkSession, path: str) -> Journal:
    """Return the quarantine journal for records rejected by the writer."""
    return Journal(spark, path, REJECTED_RECORD_FIELDS)

"""Folder-backed and Kafka message brokers that connect the gateway to the writer."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Protocol, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.session import configure
from logweir.sources.journal import Batch, Journal

KAFKA_SCHEME = "kafka://"

# Each file is decoded by a single task, so this bounds the runtime of a batch's slowest task.
RECORDS_PER_FILE = 100_000

DELIVERY_FIELDS = {
    "partition_no": "bigint",
    "offset_no": "bigint",
    "appended_at": "timestamp",
    "payload": "string",
    "headers": "map<string,string>",
    "topic": "string",
}


class PublishError(OSError):
    """Raised when a broker is unreachable or rejects the messages."""


class Broker(Protocol):
    """Broker interface used by the jobs. Consumed records have the `DELIVERY_FIELDS` schema."""

    def publish(
        self, topic: str, messages: DataFrame, batch_id: Batch | None = None
    ) -> None:
        """Send each row's `payload` and `headers` to a topic, or raise `PublishError`."""

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Batch-read the records currently in the given topics (default: all)."""

    def stream(
        self, topics: Sequence[str] | None = None, batch_size: int | None = None
    ) -> DataFrame:
        """Stream existing and new records from the topics, starting at the earliest offset."""


def open_broker(spark: SparkSession, location: str | Broker) -> Broker:
    """Open the broker at `kafka://host:port[,host:port]` or in a folder. Return a `Broker` as is."""
    if not isinstance(location, str):
        return location
    if location.startswith(KAFKA_SCHEME):
        return KafkaBroker(spark, location.removeprefix(KAFKA_SCHEME))
    return FolderBroker(spark, location)


def _distinct_topics(topics: Sequence[str]) -> list[str]:
    if isinstance(topics, str) or not topics:
        raise ValueError("a list of at least one topic is required")
    return sorted(set(topics))


class FolderBroker:
    """A broker that stores topics as Parquet files in a folder, created on first publish.

    Records mirrored from another broker keep their partition and offset. When publishing, each
    task writes its own partition with offsets starting at 0. This gives every record a stable
    unique key without any coordination between publishers.
    """

    def __init__(
        self, spark: SparkSession, path: str, records_per_file: int = RECORDS_PER_FILE
    ) -> None:
        self._journal = Journal(
            spark, path, DELIVERY_FIELDS, ["topic"], records_per_file
        )

    def create(self) -> Self:
        """Create the folder so that consumers can start before anything is published."""
        self._journal.folder.create()
        return self

    def publish(
        self, topic: str, messages: DataFrame, batch_id: Batch | None = None
    ) -> None:
        if not topic:
            raise ValueError("a topic is required")
        try:
            self.create()
        except (OSError, Py4JJavaError) as exc:
            raise PublishError(f"{self._journal.folder.path} is out of reach") from exc
        task_hash = f"xxhash64('{uuid.uuid4()}', spark_partition_id())"
        records = messages.selectExpr(
            f"shiftrightunsigned({task_hash}, 1) AS partition_no",
            # The lower 33 bits hold the row index within the task's partition.
            f"monotonically_increasing_id() & {2**33 - 1} AS offset_no",
            "current_timestamp() AS appended_at",
            "payload",
            "headers",
        )
        self._journal.append(records.withColumn("topic", F.lit(topic)), batch_id)

    def mirror(self, records: DataFrame) -> None:
        """Append records captured from another broker without modifying them."""
        if "headers" not in records.columns:
            records = records.withColumn("headers", F.lit(None))
        self._journal.append(records)

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        if not self._journal.folder.exists():
            raise FileNotFoundError(
                f"there are no topics at {self._journal.folder.path}"
            )
        records = self._journal.read()
        if topics is None:
            return records
        return records.where(F.col("topic").isin(_distinct_topics(topics)))

    def stream(
        self, topics: Sequence[str] | None = None, batch_size: int | None = None
    ) -> DataFrame:
        """Stream each given topic as a separate source, in micro-batches of its whole files."""
        files_per_batch = batch_size and max(
            1, batch_size // self._journal.rows_per_file
        )
        if topics is None:
            return self._journal.stream(files_per_batch)
        streams = [
            self._journal.stream(files_per_batch).where(F.col("topic") == topic)
            for topic in _distinct_topics(topics)
        ]
        return reduce(DataFrame.unionByName, streams)


class KafkaBroker:
    """A Kafka-backed broker. Requires Spark's `spark-sql-kafka-0-10` connector on the classpath.

    Kafka cannot deduplicate a retried batch, so publishing has at-least-once semantics.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str) -> None:
        self._spark = configure(spark)
        self._servers = bootstrap_servers

    def publish(
        self, topic: str, messages: DataFrame, batch_id: Batch | None = None
    ) -> None:
        options = {
            "kafka.bootstrap.servers": self._servers,
            "kafka.acks": "1",
            "topic": topic,
        }
        try:
            to_kafka_rows(messages).write.format("kafka").options(**options).save()
        except Py4JJavaError as exc:
            if "org.apache.kafka.common" not in str(exc):
                raise
            raise PublishError(
                f"Kafka at {self._servers} did not take them all"
            ) from exc

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self._spark.read.format("kafka").options(**self.source_options(topics))
        return from_kafka_rows(reader.load())

    def stream(
        self, topics: Sequence[str] | None = None, batch_size: int | None = None
    ) -> DataFrame:
        options = self.source_options(topics, batch_size)
        return from_kafka_rows(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    def source_options(
        self, topics: Sequence[str] | None, batch_size: int | None = None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self._servers,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Split large Kafka partitions across multiple tasks.
            "minPartitions": str(self._spark.sparkContext.defaultParallelism),
        }
        if topics is None:
            options["subscribePattern"] = ".*"
        else:
            options["subscribe"] = ",".join(_distinct_topics(topics))
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return options


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages.selectExpr(
        "payload AS value",
        "transform(map_entries(headers), h -> struct(h.key, binary(h.value) AS value)) AS headers",
    )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the `DELIVERY_FIELDS` schema."""
    return df.selectExpr(
        "bigint(`partition`) AS partition_no",
        "`offset` AS offset_no",
        "timestamp AS appended_at",
        "make_valid_utf8(string(value)) AS payload",
        "map_from_entries(transform(headers, h -> struct(h.key, string(h.value)))) AS headers",
        "topic",
    )

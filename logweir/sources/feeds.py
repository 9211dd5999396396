"""The gateway's three request feeds, read from Parquet captures or raw request body files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from logweir.operators.frames import derive, union_all
from logweir.session import configure
from logweir.sources.datasets import (
    OTLP_EXPORTS,
    OTLP_REQUESTS,
    REST_REQUESTS,
    file_stream_reader,
    spread,
)

# Input dataset for each channel.
CHANNELS = {
    "rest": REST_REQUESTS,
    "otlp_http": OTLP_REQUESTS,
    "otlp_grpc": OTLP_EXPORTS,
}

# Prefix for locations containing raw request bodies: one per line for REST, one per file for OTLP.
RAW_PREFIX = "raw:"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Feeds:
    """One DataFrame of requests per channel. Unused channels are None."""

    rest: DataFrame | None = None
    otlp_http: DataFrame | None = None
    otlp_grpc: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.rest is None and self.otlp_http is None and self.otlp_grpc is None:
            raise ValueError("the gateway needs at least one request feed")

    @classmethod
    def read(cls, spark: SparkSession, sources: Mapping[str, str]) -> Feeds:
        """Batch-read requests from each channel's source location."""

        def read_feed(channel: str, location: str) -> DataFrame:
            if location.startswith(RAW_PREFIX):
                return _read_raw_requests(configure(spark).read, channel, location)
            return spread(CHANNELS[channel].read(spark, location), location)

        return cls(
            **{
                channel: read_feed(channel, location)
                for channel, location in sources.items()
            }
        )

    @classmethod
    def stream(
        cls,
        spark: SparkSession,
        sources: Mapping[str, str],
        files_per_batch: int | None = None,
    ) -> Feeds:
        """Stream requests from each channel's source location."""

        def stream_feed(channel: str, location: str) -> DataFrame:
            if location.startswith(RAW_PREFIX):
                return _read_raw_requests(
                    file_stream_reader(spark, files_per_batch), channel, location
                )
            return spread(
                CHANNELS[channel].stream(spark, location, files_per_batch), location
            )

        return cls(
            **{
                channel: stream_feed(channel, location)
                for channel, location in sources.items()
            }
        )

    @classmethod
    def unstacked(
        cls, requests: DataFrame, channels: Iterable[str], *extra_columns: str
    ) -> Feeds:
        """Split requests by channel, retaining `extra_columns`. The inverse of `stacked`."""

        def select_feed(channel: str) -> DataFrame:
            fields = CHANNELS[channel].fields
            columns = [
                f"cast({name} AS {dtype}) AS {name}" for name, dtype in fields.items()
            ]
            return requests.where(f"channel = '{channel}'").selectExpr(
                *columns, *extra_columns
            )

        return cls(**{channel: select_feed(channel) for channel in channels})

    @classmethod
    def of_rejects(cls, rejects: DataFrame) -> Feeds:
        """Reconstruct the original requests from quarantine entries, retaining `entry_id`."""
        parsed_logs = (
            f"from_json(string(body), '{OTLP_EXPORTS.fields['resource_logs']}')"
        )
        return cls.unstacked(
            derive(rejects, resource_logs=parsed_logs), CHANNELS, "entry_id"
        )

    def stacked(self) -> DataFrame:
        """Union all feeds into one DataFrame with a `channel` column."""

        def tag_with_channel(channel: str, df: DataFrame) -> DataFrame:
            body_expr = "binary(body)" if "body" in df.columns else "binary(NULL)"
            return derive(df, channel=f"'{channel}'", body=body_expr)

        return union_all([tag_with_channel(*feed) for feed in self._in_use().items()])

    def where(self, condition: Column) -> Feeds:
        """Filter every feed by a condition on columns common to all channels."""
        return Feeds(
            **{channel: df.where(condition) for channel, df in self._in_use().items()}
        )

    def _in_use(self) -> dict[str, DataFrame]:
        return {channel: df for channel, df in vars(self).items() if df is not None}


def _read_raw_requests(
    reader: DataFrameReader | DataStreamReader, channel: str, location: str
) -> DataFrame:
    """Read raw bodies as requests, using the file path as `sender` and its mtime as `received_at`.

    `request_no` is a hash of the file path and body. For OTLP, `content_type` is the file extension.
    """
    path = location.removeprefix(RAW_PREFIX)
    if channel == "rest":
        df = reader.text(path)
        body_column = "value"
        extra_columns = []
    elif channel == "otlp_http":
        df = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
        body_column = "content"
        extra_columns = [
            "substring_index(_metadata.file_name, '.', -1) AS content_type"
        ]
    else:
        raise ValueError(f"the requests of channel {channel} have no raw form")
    return df.selectExpr(
        f"xxhash64(_metadata.file_path, {body_column}) AS request_no",
        "_metadata.file_modification_time AS received_at",
        "_metadata.file_path AS sender",
        *extra_columns,
        f"{body_column} AS body",
    )

"""Partitioned Parquet tables with idempotent appends and crash-safe rewrites.

Overwriting partitions in place loses rows if the job fails midway, and appending a replayed batch
creates duplicates. Instead, each write adds its own `write=` directory to each partition, and an
empty commit marker makes them visible once all are in place. Write names are unique, so appends
never conflict. A rewrite's directory also holds a manifest of the sibling directories it replaces.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from logweir.schema import to_ddl
from logweir.session import configure, overridden
from logweir.sources.datasets import empty_dataframe
from logweir.sources.files import Folder
from logweir.sources.journal import Batch

DEFINITION_FILE = "_table.json"

_COMMIT_MARKERS_DIR = "_commits"
_REWRITE_MANIFEST_FILE = "_replaces.json"
_PARALLEL_RENAMES = 8
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class SchemaMismatch(ValueError):
    """A table or an input does not have the expected columns and types."""


class ConcurrentRewrite(RuntimeError):
    """Another job is rewriting the same partitions. Nothing was committed; it is safe to retry."""


class Write(NamedTuple):
    """A data directory. `generation` is 0 for appends and increases with each rewrite."""

    partition: str
    generation: int
    batch: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> Write:
        partition, write_id = name.split("/write=")
        generation, batch, attempt = write_id.split("-")
        return cls(partition, int(generation), batch, attempt)

    @property
    def name(self) -> str:
        return f"{self.partition}/write={self.generation}-{self.batch}-{self.attempt}"


class StagedWrite(NamedTuple):
    """Uncommitted rows in a hidden staging directory. Empty by default."""

    folder: str = ""
    partitions: Collection[str] = ()


def validate_schema(
    actual: Mapping[str, str], expected: Mapping[str, str], context: str
) -> None:
    """Raise `SchemaMismatch` if an expected column is missing or has the wrong type."""
    mismatches = [
        f"{name} is {actual.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{context}: {'; '.join(mismatches)}")


def _idempotency_key(batch: Batch) -> str:
    return hashlib.sha256(f"{batch.producer}/{batch.number}".encode()).hexdigest()[:32]


class Table:
    """A Parquet table, optionally partitioned by one date or integer column.

    An existing table must contain the given fields. It retains any additional columns and its
    persisted `settings`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str],
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        settings: Mapping | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self._definition = dict(
            settings or {}, fields=dict(fields), partition_by=partition_by
        )
        if self.folder.exists(DEFINITION_FILE):
            self._definition = json.loads(self.folder.read_text(DEFINITION_FILE))
        self.fields = self._definition["fields"]
        validate_schema(self.fields, fields, f"table {self.folder.path}")
        self.partition_by = self._definition["partition_by"]
        self.sort_by = tuple(sort_by)
        self._column = self.partition_by or "part"
        self._winners: dict[str, str] = {}

    def create(self) -> Self:
        """Create the table if it does not exist. Existing data is preserved."""
        if not self.folder.exists(DEFINITION_FILE):
            self.folder.create_text(DEFINITION_FILE, json.dumps(self._definition))
        elif (
            json.loads(self.folder.read_text(DEFINITION_FILE))["fields"] != self.fields
        ):
            raise SchemaMismatch(
                f"table {self.folder.path} was created with other columns"
            )
        return self

    def has(self, batch: Batch | None) -> bool:
        """Return whether the batch has been committed."""
        return batch is not None and self._winner(_idempotency_key(batch)) is not None

    def partitions(self) -> list[str]:
        """Return the partition values as strings, without listing partition contents."""
        return [
            name.partition("=")[2] for name in self.folder.names(f"{self._column}=*")
        ]

    def is_empty(self) -> bool:
        return not any(self.writes([value]) for value in reversed(self.partitions()))

    def writes(self, partitions: Iterable | None = None) -> list[Write]:
        """Return the active writes in the given partitions (default: all)."""
        return self._current(self._listed(partitions))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later writes are not visible."""
        return self.scan(self.writes(partitions))

    def scan(self, writes: Sequence[Write]) -> DataFrame:
        """Read the rows in the given write directories."""
        if not writes:
            return empty_dataframe(self.spark, self.fields)
        stored_fields = {self._column: "int", **self.fields, "write": "string"}
        reader = self.spark.read.format("parquet").schema(to_ddl(stored_fields))
        return self._load(reader, writes).selectExpr(*self.fields)

    def append(
        self,
        data: DataFrame | StagedWrite,
        batch: Batch | None = None,
        balance: bool = True,
    ) -> None:
        """Append the rows unless the batch is already committed.

        Rows are rebalanced so that few tasks write each partition, and Spark splits oversized
        partitions. With `balance=False`, the input's partitioning determines the file layout.
        """
        if self.has(batch):
            return
        if isinstance(data, StagedWrite):
            self._commit(data, batch)
        else:
            self._write(data, batch, balance)

    @contextmanager
    def drafted(self, df: DataFrame, by: str) -> Iterator[Callable[[int], StagedWrite]]:
        """Stage multiple appends in a single Spark job, one per value of the integer column `by`.

        Yields a function that returns the `StagedWrite` for a value. Appending a staged write runs
        no Spark job and consumes it, even on failure. Unused staged writes are deleted on exit.
        """
        staging_dir = self.folder.new_name("_draft-")
        partitions_by_group = defaultdict(list)
        try:
            self._write_files(df, staging_dir, balance=True, by=[by])
            for name in self.folder.names(f"{staging_dir}/{by}=*/*=*"):
                _, group, partition = name.split("/")
                partitions_by_group[group].append(partition)
            yield lambda value: StagedWrite(
                f"{staging_dir}/{by}={value}", partitions_by_group[f"{by}={value}"]
            )
        finally:
            self.folder.discard(staging_dir)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.rewrite(lambda existing_df: df)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection | None = None,
        batch: Batch | None = None,
        balance: bool = True,
        only: Collection[Write] | None = None,
    ) -> None:
        """Rewrite the given partitions (default: all) by applying `transform` to their rows.

        The output rows must belong to those partitions. Concurrent appends are preserved. If `only`
        is given, all other writes are preserved too.
        """
        if self.has(batch):
            return
        initial_writes = self._listed(partitions)
        committed = self._committed(initial_writes)
        active = self._current(committed)
        to_rewrite = [write for write in active if only is None or write in only]
        uncommitted = set(initial_writes) - set(committed)

        def validate_commit(pending_writes: Collection[Write]) -> None:
            latest_writes = set(self._listed(partitions))
            if not latest_writes.issuperset(pending_writes):
                raise ValueError("a rewrite put rows outside of its partitions")
            for write in latest_writes.difference(committed, pending_writes):
                if write.generation and (
                    write not in uncommitted or self._committed([write])
                ):
                    raise ConcurrentRewrite(self.folder.path)

        generation = 1 + max((write.generation for write in committed), default=0)
        replaced = set(committed).difference(active).union(to_rewrite)
        self._write(
            transform(self.scan(to_rewrite)),
            batch,
            balance,
            generation,
            replaced,
            validate_commit,
        )

    def touched(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df` as strings, one per output directory."""
        values_df = df.selectExpr(f"string({self.partition_by})").distinct()
        return [value for (value,) in values_df.collect()]

    def release(self, grace_seconds: float = 0) -> None:
        """Delete directories written by this run and replaced at least `grace_seconds` ago.

        The grace period lets in-flight reads finish. Directories from other runs are never deleted;
        `unused_folders` lists them.
        """
        for write in self._replaced(timedelta(seconds=grace_seconds)):
            if self.folder.made(write.name):
                self.folder.discard(write.name)

    def replaced_folders(self, min_age: timedelta = timedelta(0)) -> list[str]:
        """List directories that were replaced at least `min_age` ago and still exist."""
        return sorted(
            self.folder.location(write.name) for write in self._replaced(min_age)
        )

    def unused_folders(self, min_age: timedelta = timedelta(days=1)) -> list[str]:
        """List replaced and orphaned directories. A low `min_age` may include in-flight writes."""
        old_writes = self._listed(None, min_age)
        orphaned = [
            write.name
            for write in set(old_writes).difference(self._committed(old_writes))
        ]
        orphaned += self.folder.names("_draft-*", min_age)
        return self.replaced_folders(min_age) + sorted(
            map(self.folder.location, orphaned)
        )

    def _write(
        self,
        df: DataFrame,
        batch: Batch | None,
        balance: bool,
        generation: int = 0,
        replaced: Collection[Write] = (),
        before_commit: Callable[
            [Collection[Write]], None
        ] = lambda pending_writes: None,
    ) -> None:
        staging_dir = self.folder.new_name("_draft-")
        try:
            self._write_files(df, staging_dir, balance)
            partitions = [
                name.split("/")[1] for name in self.folder.names(f"{staging_dir}/*=*")
            ]
            self._commit(
                StagedWrite(staging_dir, partitions),
                batch,
                generation,
                replaced,
                before_commit,
            )
        finally:
            self.folder.discard(staging_dir)

    def _write_files(
        self, df: DataFrame, staging_dir: str, balance: bool, by: Sequence[str] = ()
    ) -> None:
        validate_schema(
            dict(df.dtypes), self.create().fields, f"rows for {self.folder.path}"
        )
        partition_keys = [*by, self.partition_by] if self.partition_by else by
        default_partition = [] if self.partition_by else [f"0 AS {self._column}"]
        df = df.selectExpr(*by, *self.fields, *default_partition)
        df = df.hint("rebalance", *partition_keys) if balance else df
        df = (
            df.sortWithinPartitions(*partition_keys, *self.sort_by)
            if self.sort_by
            else df
        )
        df.write.partitionBy(*by, self._column).parquet(
            self.folder.location(staging_dir)
        )

    def _commit(
        self,
        staged: StagedWrite,
        batch: Batch | None,
        generation: int = 0,
        replaced: Collection[Write] = (),
        before_commit: Callable[
            [Collection[Write]], None
        ] = lambda pending_writes: None,
    ) -> None:
        attempt = self.folder.new_name()
        key = _idempotency_key(batch or Batch(attempt))
        partitions = {*staged.partitions, *(write.partition for write in replaced)}
        pending_writes = [
            Write(partition, generation, key, attempt) for partition in partitions
        ]

        def publish_write(write: Write) -> None:
            source = f"{staged.folder}/{write.partition}"
            if generation:
                names = [
                    old.name for old in replaced if old.partition == write.partition
                ]
                manifest = {"replaces": names, "empty": not self.folder.exists(source)}
                self.folder.create_text(
                    f"{source}/{_REWRITE_MANIFEST_FILE}", json.dumps(manifest)
                )
            self.folder.publish(source, write.name)

        try:
            with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
                list(pool.map(publish_write, pending_writes))
            before_commit(pending_writes)
            if self.has(batch):
                return
            # Do not roll back past this point: the marker may be created even if the call fails.
            pending_writes = []
            self.folder.create(f"{_COMMIT_MARKERS_DIR}/{key}/{attempt}")
        finally:
            for write in pending_writes:
                self.folder.discard(write.name)

    def _load(self, reader: DataFrameReader, writes: Sequence[Write]) -> DataFrame:
        paths = [self.folder.location(write.name) for write in writes]
        # Cap listing parallelism, as Spark would otherwise launch one task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with overridden(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
            return reader.option("basePath", self.folder.path).load(paths)

    def _listed(
        self, partitions: Iterable | None, min_age: timedelta | None = None
    ) -> list[Write]:
        return [
            Write.named(name)
            for value in (["*"] if partitions is None else partitions)
            for name in self.folder.names(f"{self._column}={value}/write=*", min_age)
        ]

    def _winner(self, batch: str) -> str | None:
        """Return the batch's committed attempt, choosing the lowest ID if several have markers."""
        if batch not in self._winners and (
            markers := self.folder.names(f"{_COMMIT_MARKERS_DIR}/{batch}/*")
        ):
            self._winners[batch] = min(markers).rpartition("/")[2]
        return self._winners.get(batch)

    def _committed(self, writes: Iterable[Write]) -> list[Write]:
        return [write for write in writes if self._winner(write.batch) == write.attempt]

    def _notes(self, writes: Iterable[Write]) -> dict[Write, dict]:
        """Load each partition's latest rewrite manifest, which also covers earlier rewrites."""
        latest = {
            write.partition: write for write in sorted(writes) if write.generation
        }
        return {
            w: json.loads(self.folder.read_text(f"{w.name}/{_REWRITE_MANIFEST_FILE}"))
            for w in latest.values()
        }

    def _current(self, writes: Iterable[Write]) -> list[Write]:
        active = set(self._committed(writes))
        for rewrite, manifest in self._notes(active).items():
            active.difference_update(
                map(Write.named, manifest["replaces"]), [rewrite] * manifest["empty"]
            )
        # If two rewrites of the same partition and generation both commit, keep only one.
        return list(
            {(w[:2] if w.generation else w): w for w in sorted(active)}.values()
        )

    def _replaced(self, min_age: timedelta) -> set[Write]:
        manifest_paths = self.folder.names(
            f"{self._column}=*/write=*/{_REWRITE_MANIFEST_FILE}", min_age
        )
        rewrites = self._committed(
            Write.named(name.removesuffix(f"/{_REWRITE_MANIFEST_FILE}"))
            for name in manifest_paths
        )
        names = [
            name
            for manifest in self._notes(rewrites).values()
            for name in manifest["replaces"]
        ]
        return {Write.named(name) for name in names if self.folder.exists(name)}


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table using its stored schema."""
    table = Table(spark, path, {})
    if not table.fields:
        raise FileNotFoundError(f"there is no table at {path}")
    return table

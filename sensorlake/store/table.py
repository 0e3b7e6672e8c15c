"""Plain partitioned Parquet tables with crash-safe, idempotent writes.

Overwriting a partition in place loses data if the job fails midway. Instead, Spark writes to a staging directory, and
`commit` then moves the new files into the table and archives the old ones under `replaced/`. Nothing is ever deleted.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, struct
from pyspark.sql.types import DateType, StructField, StructType

from sensorlake.functions.times import (
    MICROSECOND,
    date_column_name,
    period_start_date,
    period_start_date_of,
)
from sensorlake.operators.selection import filter_by_time_range
from sensorlake.session import checkpointed, run_concurrently
from sensorlake.store.folder import Folder
from sensorlake.store.moves import replay_pending_moves, commit_moves

STAGED, REPLACED = "commits/staged", "replaced"
_CLAIMED_COMMITS_PATH = "commits/taken"
# File name prefixes distinguish appends from rewrites, so that streams can read only the appends.
_ADDED, _REWRITTEN = "added", "rewritten"
# Spark's partition value for nulls. It sorts after every date.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """Identifies a batch from a source, such as a streaming micro-batch. A table commits each batch only once."""

    source: str
    number: int


_SEED_BATCH = Batch("seed", 0)


class DerivedTable(NamedTuple):
    """A downstream `table` populated by applying `derive` to another table's new rows, in the same commit."""

    table: Table
    derive: Transform


class StagedChange(NamedTuple):
    """An uncommitted write to `table`. `places` maps staged files to target paths; `other_moves` commit with them."""

    table: Table
    places: dict[str, str]
    other_moves: dict[str, str]


def commit(*changes: StagedChange) -> None:
    """Atomically commit staged changes to tables in the same store."""
    moves = [
        *(change.places for change in changes),
        *(change.other_moves for change in changes),
    ]
    commit_moves(
        changes[0].table.root,
        {source: target for mapping in moves for source, target in mapping.items()},
    )
    for change in changes:
        change.table.tell_catalog(change.places.values())


@dataclass(frozen=True)
class Table:
    """A table in the store directory `name`, optionally partitioned by `part_column` and the `period` of `time_column`.

    A date column is also stored for `time_column` and each column in `dated`, because Spark's data skipping works on
    dates but not on TIMESTAMP_NTZ. In a dry run, `seed` supplies the initial rows, which are not materialized until the
    first update. If `arranged` is set, writers pass rows already partitioned by time, so they aren't shuffled again.
    """

    root: Folder
    name: str
    schema: StructType
    time_column: str | None = None
    sort_by: Sequence[str] = ("channel_id",)
    period: str = "day"
    part_column: str | None = None
    dated: Sequence[str] = ()
    derived: Sequence[DerivedTable] = ()
    seed: DataFrame | None = None
    catalog_name: str | None = None
    arranged: bool = False

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the table."""
        return self.root.spark

    @property
    def path(self) -> str:
        """The table directory, readable by any Parquet reader."""
        return f"{self.root.path}/{self.name}"

    def exists(self) -> bool:
        """Return whether the table has been created or has had rows written to it."""
        replay_pending_moves(self.root)
        return self.root.has(self.name)

    def create(self) -> None:
        """Register the table and its existing partitions in the session catalog, if not already registered."""
        if not self.exists():
            self.root.publish(f"{self.name}/_CREATED", "")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._partition_columns)})"
            if self._partition_columns
            else ""
        )
        columns = self._stored_schema.toDDL()
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({columns}) USING parquet {partition_clause} LOCATION '{location}'"
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(self.catalog_name)

    def tell_catalog(self, new_files: Iterable[str]) -> None:
        """Add new partitions to the catalog and refresh the table after a write, if it is registered."""
        if not self.catalog_name or not self.spark.catalog.tableExists(
            self.catalog_name
        ):
            return
        folders = {tuple(file.split("/")[1:-1]) for file in new_files} - {()}
        specs = (
            ", ".join("{}='{}'".format(*segment.split("=")) for segment in folder)
            for folder in folders
        )
        if partitions := " ".join(f"PARTITION ({spec})" for spec in specs):
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} ADD IF NOT EXISTS {partitions}"
            )
        self.spark.catalog.refreshTable(self.catalog_name)

    def scan(self) -> DataFrame:
        """Read all rows, including the date columns that `filter_by_time_range` uses for pruning."""
        return self._with_seed(self._load([self.name] if self.exists() else []))

    def read(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        parts: Collection | None = None,
    ) -> DataFrame:
        """Read the declared columns for [`since`, `until`), optionally filtering `part_column` to `parts`."""
        if since is None and until is None and parts is None:
            return self.scan().select(*self.schema.names)
        df = self._with_seed(self._load(self.partitions(since, until, parts)))
        df = df if parts is None else df.filter(col(self.part_column).isin(*parts))
        return filter_by_time_range(df, self.time_column, since, until).select(
            *self.schema.names
        )

    def rows_in(self, paths: Iterable[str]) -> DataFrame:
        """Read the declared columns from the given partitions or files."""
        return self._load(paths).select(*self.schema.names)

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream each appended row exactly once, even if its file is rewritten before or after being read."""
        limit_options = (
            {}
            if max_files_per_batch is None
            else {"maxFilesPerTrigger": max_files_per_batch}
        )
        reader = self.spark.readStream.schema(self.schema).options(
            fileNameOnly=True, **limit_options
        )
        path_glob = f"{self.root.path}/{{{self.name},{REPLACED}/{self.name}}}"
        return reader.parquet(
            path_glob, pathGlobFilter=f"{_ADDED}-*", recursiveFileLookup=True
        )

    def partitions(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        parts: Collection | None = None,
    ) -> list[str]:
        """List the partitions matching the optional time range and `parts`. An unpartitioned table counts as one."""
        folders = [self.name] if self.exists() else []
        if self.part_column:
            names = self.root.names(self.name)
            folders = [
                f"{self.name}/{name}"
                for name in names
                if parts is None or name.split("=")[1] in parts
            ]
        if self.time_column:
            first = period_start_date_of(since or datetime.min, self.period).isoformat()
            last = (
                period_start_date_of(until - MICROSECOND, self.period).isoformat()
                if until
                else _NULL_PARTITION_VALUE
            )
            subfolders = (
                (folder, name) for folder in folders for name in self.root.names(folder)
            )
            folders = [
                f"{folder}/{name}"
                for folder, name in subfolders
                if first <= name.split("=")[1] <= last
            ]
        return folders

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the existing partitions that the rows of `df` map to."""
        existing = self.partitions()
        if not existing or not self._partition_columns:
            return existing
        values = (self._dates.get(name, col(name)) for name in self._partition_columns)
        strings = (
            coalesce(value.cast("string"), lit(_NULL_PARTITION_VALUE))
            for value in values
        )
        segments = (
            concat(lit(f"{name}="), value)
            for name, value in zip(self._partition_columns, strings)
        )
        folders = df.select(
            concat_ws("/", lit(self.name), *segments).alias("folder")
        ).distinct()
        return [
            row.folder
            for row in folders.filter(
                f"folder IN ({', '.join(map(repr, existing))})"
            ).collect()
        ]

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been committed."""
        replay_pending_moves(self.root)
        return batch is not None and self.root.has(self._receipt(batch))

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        extra_derived: Sequence[DerivedTable] = (),
    ) -> DataFrame:
        """Append `df`, populate derived tables and return the rows as stored. Missing columns are filled with nulls."""
        if self.has_taken(batch):
            return self.rows_in([])
        change = self.stage_append(df, batch)
        staged_df = _read_parquet(
            self.root,
            change.places if self.derived or extra_derived else [],
            self.schema,
        )
        commit(
            change,
            *(self.stage_derived(staged_df, extra_derived) if change.places else []),
        )
        return self.rows_in(change.places.values())

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows with new keys. Only the partitions of `df` are read, so equal keys must have equal timestamps."""
        partitions = self.partitions_of(df)
        return (
            df.join(self.rows_in(partitions), list(keys), "left_anti")
            if partitions
            else df
        )

    def insert_unseen(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows whose key is not already in the table. See `unseen`."""
        self.append(self.unseen(df, keys))

    def update(
        self,
        transform: Transform,
        partitions: Sequence[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the given partitions (all by default) by applying `transform` to their rows."""
        if not self.has_taken(batch):
            commit(self.stage_update(transform, partitions, batch))

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions affected by `df` with `combine(existing_df, df)`. `df` is evaluated only once."""
        df = checkpointed(df) if self._partition_columns and self.exists() else df
        self.update(
            lambda existing_df: combine(existing_df, df), self.partitions_of(df), batch
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. Rows with equal keys must have equal timestamps."""

        def merge_by_key(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            existing_df = existing_df.select(*keys, struct("*").alias("stored"))
            new_df = new_df.to(self.schema).select(*keys, struct("*").alias("new"))
            return (
                existing_df.join(new_df, list(keys), "full")
                .select(coalesce("new", "stored").alias("row"))
                .select("row.*")
            )

        self.merge(df, merge_by_key)

    def stage_append(self, df: DataFrame, batch: Batch | None = None) -> StagedChange:
        """Stage an append to commit later or together with other changes. Derived tables are not included."""
        return self._stage(self._balanced(df), _ADDED, [], [batch])

    def stage_update(
        self,
        transform: Transform,
        partitions: Sequence[str] | None = None,
        batch: Batch | None = None,
    ) -> StagedChange:
        """Stage an `update` to commit together with other changes."""
        partitions = self.partitions() if partitions is None else partitions
        files = [
            file for partition in partitions for file in self.root.files(partition)
        ]
        df = transform(
            self._with_seed(self._load(partitions)).select(*self.schema.names)
        )
        return self._stage(
            self._balanced(df),
            _REWRITTEN,
            files,
            [batch, _SEED_BATCH if self._has_seed() else None],
        )

    def stage_derived(
        self, df: DataFrame, extra_derived: Sequence[DerivedTable] = ()
    ) -> list[StagedChange]:
        """Stage an append to each derived table, computed from the already written rows in `df`."""

        def make_staging_task(
            table: Table, derive: Transform
        ) -> Callable[[], StagedChange]:
            return lambda: table.stage_append(derive(df))

        return run_concurrently(
            self.spark,
            *(
                make_staging_task(*derived)
                for derived in (*self.derived, *extra_derived)
            ),
        )

    def rewrite_as_one(self, groups: Sequence[Sequence[str]]) -> None:
        """Compact each group of files into a single file. The files in a group must share a partition."""
        assignments = [
            (posixpath.basename(file), group_id)
            for group_id, group in enumerate(groups)
            for file in group
        ]
        files = [file for group in groups for file in group]
        df = self._load(files).withColumn("_file", col("_metadata.file_name"))
        grouped_df = df.join(
            self.spark.createDataFrame(assignments, "_file string, _group int"), "_file"
        )
        repartitioned_df = grouped_df.repartitionById(len(groups), "_group").drop(
            "_file", "_group"
        )
        commit(self._stage(repartitioned_df, _REWRITTEN, files, []))

    @property
    def _partition_columns(self) -> list[str]:
        period_column = self.time_column and date_column_name(
            self.time_column, self.period
        )
        return [name for name in (self.part_column, period_column) if name]

    @property
    def _date_sources(self) -> dict[str, tuple[str, str]]:
        primary = (
            [(self.time_column, self.period), (self.time_column, "day")]
            if self.time_column
            else []
        )
        return {
            date_column_name(*source): source
            for source in (*primary, *((column, "day") for column in self.dated))
        }

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [
                *self.schema,
                *(StructField(name, DateType()) for name in self._date_sources),
            ]
        )

    @cached_property
    def _dates(self) -> dict[str, Column]:
        return {
            name: period_start_date(*source)
            for name, source in self._date_sources.items()
        }

    def _receipt(self, batch: Batch) -> str:
        return f"{_CLAIMED_COMMITS_PATH}/{self.name}/{batch.source}/{batch.number}"

    def _has_seed(self) -> bool:
        return self.seed is not None and not self.has_taken(_SEED_BATCH)

    def _with_seed(self, df: DataFrame) -> DataFrame:
        return (
            df.unionByName(self.seed.to(self.schema).withColumns(self._dates))
            if self._has_seed()
            else df
        )

    def _load(self, paths: Iterable[str]) -> DataFrame:
        return _read_parquet(self.root, paths, self._stored_schema, basePath=self.path)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance for even file sizes by splitting large partitions across tasks and coalescing small ones."""
        df = df.to(self.schema).withColumns(self._dates)
        return df if self.arranged else df.hint("rebalance", *self._partition_columns)

    def _stage(
        self,
        df: DataFrame,
        prefix: str,
        replaced_files: Iterable[str],
        batches: Iterable[Batch | None],
    ) -> StagedChange:
        write_id = uuid.uuid4().hex
        day_columns = (
            [date_column_name(self.time_column, "day")] if self.time_column else []
        )
        df = df.sortWithinPartitions(
            *dict.fromkeys([*self._partition_columns, *day_columns, *self.sort_by])
        )
        df.write.partitionBy(*self._partition_columns).parquet(
            f"{self.root.path}/{STAGED}/{write_id}"
        )
        target_paths = {
            file: f"{self.name}{posixpath.dirname(file).partition(write_id)[2]}/{prefix}-{write_id}-{index}.parquet"
            for index, file in enumerate(self.root.files(f"{STAGED}/{write_id}"))
        }
        other_moves = {file: f"{REPLACED}/{file}" for file in replaced_files}
        for batch in filter(None, batches):
            self.root.publish(f"{STAGED}/{write_id}/_{batch.source}", "")
            other_moves[f"{STAGED}/{write_id}/_{batch.source}"] = self._receipt(batch)
        return StagedChange(self, target_paths, other_moves)


def _read_parquet(
    root: Folder, relative_paths: Iterable[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet paths with an explicit schema. With no paths, return an empty relation that the optimizer prunes."""
    if paths := [f"{root.path}/{path}" for path in relative_paths]:
        return root.spark.read.schema(schema).options(**options).parquet(*paths)
    return root.spark.range(0).select().to(schema.toNullable()).limit(0)

"""A deployment's tables, stored under a single root directory."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.functions.times import PERIODS
from sensorlake.operators.keys import key_set
from sensorlake.operators.rollups import touched_buckets
from sensorlake.store.folder import Folder
from sensorlake.store.table import REPLACED, STAGED, DerivedTable, Table

CATALOG_TABLES = ("channels", "readings", "rollups", "quality")
_SETTINGS_FILE = "store.json"


class Store:
    """The tables under `root`, which must be accessible to all executors. Each table supports one writer at a time.

    `period` and `database` are fixed when the store is first opened. Tables with a time column are partitioned by
    `period`: "day", or "month" for small fleets where daily partitions would produce tiny files. `database` is the
    store's name in the Spark catalog, derived from `root` by default. `seeds` maps table names to their initial rows
    for a dry run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str = "day",
        database: str | None = None,
        seeds: Mapping[str, DataFrame] | None = None,
    ):
        if period not in PERIODS:
            raise ValueError(f"period must be day or month, not {period!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = Folder(spark, self.root)
        if not self.folder.has(_SETTINGS_FILE):
            database = (
                database
                or f"sensorlake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
            )
            self.folder.publish(
                _SETTINGS_FILE, json.dumps({"period": period, "database": database})
            )
        settings = json.loads(self.folder.read(_SETTINGS_FILE))
        self.period = settings["period"]
        self.database = settings["database"]
        self.seeds = dict(seeds or {})
        if "readings" in self.seeds:
            self.seeds["recent_keys"] = key_set(self.seeds["readings"])

        self.recent_keys = self.table("recent_keys", schemas.KEY_BITMAPS)
        self.shelved_keys = self.table(
            "shelved_keys", schemas.SHARDED_KEY_BITMAPS, part_column="shelf"
        )
        self.pending_rollups = self.table(
            "pending_rollups", schemas.PENDING_ROLLUPS, "period_start", period="month"
        )
        self.poll_inserts = self.table("poll_inserts", schemas.POLL_INSERTS, "run_at")
        derived_tables = [
            DerivedTable(self.recent_keys, key_set),
            DerivedTable(self.pending_rollups, touched_buckets),
        ]
        readings_options = {
            "time_column": "created_at",
            "sort_by": ["channel_id", "created_at"],
            "dated": ["imported_at"],
        }

        self.channels = self.table("channels", schemas.CHANNELS)
        self.readings = self.table(
            "readings", schemas.READINGS, derived=derived_tables, **readings_options
        )
        self.archive = self.table("archive", schemas.READINGS, **readings_options)
        self.rollups = self.rollup_table("rollups")
        self.quality = self.table(
            "quality", schemas.QUALITY, "check_date", ["channel_id", "checked_at"]
        )
        self.run_log = self.table("run_log", schemas.RUN_LOG, "run_at")
        self.quarantine = self.table("quarantine", schemas.QUARANTINE, "polled_at")
        self.unreadable = self.table(
            "unreadable", schemas.UNREADABLE_FEEDS, "polled_at"
        )
        self.refused_calls = self.table("refused_calls", schemas.REJECTED_CALLS)
        self.failed_calls = self.table("failed_calls", schemas.FAILED_CALLS, "run_at")

    @staticmethod
    def is_at(spark: SparkSession, root: str) -> bool:
        """Return whether a store exists at `root`."""
        return Folder(spark, root).has(_SETTINGS_FILE)

    def table(
        self,
        name: str,
        schema: StructType,
        time_column: str | None = None,
        sort_by: Sequence[str] = (),
        **options,
    ) -> Table:
        """Return a table in this store, sorted by its first column by default. It is created on the first write."""
        catalog_name = f"{self.database}.{name}" if name in CATALOG_TABLES else None
        options = {
            "period": self.period,
            "seed": self.seeds.get(name),
            "catalog_name": catalog_name,
        } | options
        return Table(
            self.folder,
            name,
            schema,
            time_column,
            sort_by or schema.names[:1],
            **options,
        )

    def rollup_table(self, name: str, **options) -> Table:
        """Return a rollup table partitioned by aggregation type and then by time."""
        sort_columns = ["channel_id", "period_start"]
        return self.table(
            name,
            schemas.ROLLUPS,
            "period_start",
            sort_columns,
            part_column="aggregation_type",
            **options,
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/progress/{stream_name}"

    def all_readings(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return the union of live and archived readings."""
        return self.readings.read(since, until).union(self.archive.read(since, until))

    def unused_folders(self) -> list[str]:
        """List the directories holding replaced files and failed writes. They may be emptied while no job uses the store.

        A live table that is lagging or has not been started yet still needs the replaced readings.
        """
        return [
            f"{self.root}/{name}"
            for name in (REPLACED, STAGED)
            if self.folder.has(name)
        ]

"""Defaults and working stores shared by the named queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs.rollups import get_complete_rollups, recompute_rollups
from sensorlake.operators.rollups import BucketSpec
from sensorlake.operators.selection import ChannelIds, filter_by_channels
from sensorlake.session import make_work_path
from sensorlake.sources.tables import read_table
from sensorlake.store import Store

# Default as-of time and start of history. Both are fixed so that queries over an export are reproducible.
SNAPSHOT_TIME = datetime(2025, 3, 12, 18)
HISTORY_START = datetime(2024, 1, 1)


def create_working_store(
    spark: SparkSession, data_dir: str, *tables: str, channel_ids: ChannelIds = None
) -> Store:
    """Create a store in the shared work directory, seeded with `tables` from `data_dir` without copying them.

    The store is partitioned by month because it loads the full history at once and is not refreshed repeatedly.
    """
    seeds = {
        name: filter_by_channels(read_table(spark, data_dir, name), channel_ids)
        for name in tables
    }
    return Store(spark, make_work_path(spark, "store"), "month", seeds=seeds)


def load_rollups(
    spark: SparkSession,
    data_dir: str,
    *specs: BucketSpec,
    channel_ids: ChannelIds = None,
) -> DataFrame:
    """Load the rollups for `specs`, computing any that a store is behind on. For an export, materialize them first."""
    if Store.is_at(spark, data_dir):
        return get_complete_rollups(Store(spark, data_dir), specs, channel_ids)
    store = create_working_store(spark, data_dir, "readings", channel_ids=channel_ids)
    recompute_rollups(store, specs, SNAPSHOT_TIME)
    return store.rollups.scan()


def is_stored_source(source: str, derived_source: str) -> bool:
    """Return True if `source` is "stored" and False if it equals `derived_source`. Raise ValueError otherwise."""
    if source not in ("stored", derived_source):
        raise ValueError(f"source must be stored or {derived_source}, not {source!r}")
    return source == "stored"

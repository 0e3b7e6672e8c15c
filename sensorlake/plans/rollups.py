"""Named queries that build or read rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.statistics import statistic_column_names
from sensorlake.functions.times import DAY, HOUR, WEEK, add_months, floor_datetime
from sensorlake.jobs import rollups as rollup_jobs
from sensorlake.operators import rollup_reports as reports
from sensorlake.operators import rollups
from sensorlake.operators.rollups import BucketSpec
from sensorlake.operators.selection import ChannelIds, filter_by_channels
from sensorlake.plans.common import (
    HISTORY_START,
    SNAPSHOT_TIME,
    is_stored_source,
    load_rollups,
    create_working_store,
)
from sensorlake.schemas import ROLLUP_KEY
from sensorlake.sources.tables import read_table, read_tables
from sensorlake.store import Store


def rollup_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    types: Sequence[str] = tuple(rollups.BUCKET_WIDTHS),
    start: datetime = HISTORY_START,
    end: datetime | None = None,
) -> DataFrame:
    """Build per-channel rollups in consecutive time buckets from `start` to `end`, which defaults to `as_of`."""
    store = create_working_store(spark, data_dir, "readings")
    channels = (
        None
        if channel_ids is None
        else filter_by_channels(read_table(spark, data_dir, "channels"), channel_ids)
    )
    rollup_jobs.recompute_rollups(
        store,
        [BucketSpec(name, start, end or as_of) for name in types],
        as_of,
        channels,
    )
    return store.rollups.read().select(*rollups.REPORTED_COLUMNS)


def backfill_rollups(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill and return the rollups requested in `rollup_calls`."""
    store = create_working_store(spark, data_dir, "channels", "readings")
    rollup_jobs.backfill_rollups(
        store, read_table(spark, data_dir, "rollup_calls"), as_of
    )
    return store.rollups.read().select(*rollups.REPORTED_COLUMNS)


def rollup_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily and weekly field 1 statistics using only stored hourly rollups."""
    period_rollups = rollups.cascade_rollups(
        load_rollups(spark, data_dir, BucketSpec("HOURLY"))
    )
    return period_rollups.select(
        *ROLLUP_KEY,
        "hours_with_data",
        "reading_count",
        *statistic_column_names(["field1"]),
    )


def late_rollup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the channel-days that need a backfill because readings arrived more than seven days late."""
    return rollups.audit_late_readings(read_table(spark, data_dir, "readings"))


def rollup_lookup(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    field: int = 1,
    aggregation_type: str = "DAILY",
    channel_ids: ChannelIds = None,
) -> DataFrame:
    """Look up a field's per-period statistics in stored rollups. For a store, read only the given type and range."""
    specs = [
        BucketSpec(
            aggregation_type,
            floor_datetime(since, rollups.get_bucket_width(aggregation_type)),
        )
    ]
    if not Store.is_at(spark, data_dir):
        specs = map(
            BucketSpec, dict.fromkeys([*rollups.SCHEDULED_TYPES, aggregation_type])
        )
    stored_rollups = load_rollups(spark, data_dir, *specs, channel_ids=channel_ids)
    return reports.rollup_lookup(
        stored_rollups, since, aggregation_type, field, channel_ids
    )


def serve_rollup_lookups(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Materialize all rollups and serve each `rollup_calls` request as a lookup by channel, type and time range."""
    store = create_working_store(spark, data_dir, "readings")
    rollup_jobs.recompute_rollups(
        store, [BucketSpec(name) for name in rollups.BUCKET_WIDTHS], as_of
    )
    return rollup_jobs.serve_lookups(store, read_table(spark, data_dir, "rollup_calls"))


def rollup_status(
    spark: SparkSession, data_dir: str, source: str = "loads"
) -> DataFrame:
    """Report rollup freshness per channel from simulated continuous loads ("loads") or the rollups table ("stored")."""
    if is_stored_source(source, "loads"):
        return reports.get_rollup_status(read_table(spark, data_dir, "rollups"))
    table = create_working_store(spark, data_dir).rollups
    table.append(
        rollups.compute_rollups_on_arrival(read_table(spark, data_dir, "readings"))
    )
    return reports.get_rollup_status(table.read())


def daily_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rollups for active channels, with channel names."""
    daily_rollups = load_rollups(spark, data_dir, BucketSpec("DAILY"))
    return reports.build_daily_rollup_report(
        daily_rollups, read_table(spark, data_dir, "channels")
    )


def weekly_rollup_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, months: int = 1
) -> DataFrame:
    """Return weekly rollups for the last `months` months, with channel names."""
    weekly_rollups = load_rollups(
        spark,
        data_dir,
        BucketSpec("WEEKLY", floor_datetime(add_months(as_of, -months), WEEK)),
    )
    return reports.build_weekly_rollup_report(
        weekly_rollups, read_table(spark, data_dir, "channels"), as_of, months
    )


def cross_channel_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, days: int = 7
) -> DataFrame:
    """Compare daily field 1 averages across each panel's five channels."""
    since = as_of - days * DAY
    daily_rollups = load_rollups(
        spark, data_dir, BucketSpec("DAILY", floor_datetime(since, DAY))
    )
    return reports.compare_channels_daily(
        daily_rollups, *read_tables(spark, data_dir, "channels", "panels"), since
    )


def hourly_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, days: int = 1
) -> DataFrame:
    """Compare hourly field 1 averages across each panel's first three channels."""
    hourly_rollups = load_rollups(
        spark, data_dir, BucketSpec("HOURLY", floor_datetime(as_of - days * DAY, HOUR))
    )
    return reports.compare_channels_hourly(
        hourly_rollups, read_table(spark, data_dir, "panels"), as_of, days
    )

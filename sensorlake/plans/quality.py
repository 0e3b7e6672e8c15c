"""Named queries for data quality and the channel health status derived from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.times import DAY
from sensorlake.jobs import quality as quality_jobs
from sensorlake.operators import fleet, quality
from sensorlake.operators.selection import (
    ChannelIds,
    filter_accepted,
    filter_by_channels,
)
from sensorlake.plans.common import (
    SNAPSHOT_TIME,
    is_stored_source,
    create_working_store,
)
from sensorlake.sources.tables import read_table, read_tables


def _run_requested_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    calls, channels, readings = read_tables(
        spark, data_dir, "quality_calls", "channels", "readings"
    )
    return quality.score_calls(
        filter_accepted(quality.judge_quality_calls(calls, channels)), readings
    )


def data_quality(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    days: int = 7,
) -> DataFrame:
    """Compute each channel's daily quality score for the last `days` days, including days with no readings."""
    channels, readings = read_tables(spark, data_dir, "channels", "readings")
    return quality.data_quality(
        filter_by_channels(channels, channel_ids),
        filter_by_channels(readings, channel_ids),
        as_of,
        days,
    )


def log_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks requested in `quality_calls` and return the resulting quality log."""
    store = create_working_store(spark, data_dir, "channels", "readings")
    quality_jobs.log_quality_checks(store, read_table(spark, data_dir, "quality_calls"))
    return store.quality.read().drop("checked_at")


def quality_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    days: int = 7,
    source: str = "loads",
) -> DataFrame:
    """Return recent quality history from derived post-load checks ("loads") or the quality table ("stored")."""
    if is_stored_source(source, "loads"):
        checks = read_table(spark, data_dir, "quality")
    else:
        checks = quality.checks_after_loads(
            read_table(spark, data_dir, "readings"), as_of - days * DAY
        )
    return quality.quality_history(checks, as_of, days)


def quality_degradation_alerts(
    spark: SparkSession, data_dir: str, min_score: int = 70, min_streak: int = 3
) -> DataFrame:
    """Return the requested checks where a channel has scored below `min_score` at least `min_streak` times in a row."""
    return quality.degradation_alerts(
        _run_requested_checks(spark, data_dir), min_score, min_streak
    )


def quality_with_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Compute daily quality scores for the last 30 days with anomaly penalties applied."""
    return quality.quality_with_anomalies(
        read_table(spark, data_dir, "readings"), as_of, **options
    )


def field_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, days: int = 7
) -> DataFrame:
    """Compute the completeness of the first two fields for each active channel."""
    return quality.field_completeness(
        *read_tables(spark, data_dir, "channels", "readings"), as_of, days
    )


def channel_health(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    source: str = "calls",
) -> DataFrame:
    """Classify each active channel's health using the requested checks ("calls") or the quality table ("stored")."""
    use_stored = is_stored_source(source, "calls")
    checks = (
        read_table(spark, data_dir, "quality")
        if use_stored
        else _run_requested_checks(spark, data_dir)
    )
    return fleet.classify_channel_health(
        *read_tables(spark, data_dir, "channels", "readings"), checks, as_of
    )


def health_ranking(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    source: str = "calls",
) -> DataFrame:
    """Rank active channels from healthy to stale."""
    return fleet.rank_channels_by_health(channel_health(spark, data_dir, as_of, source))

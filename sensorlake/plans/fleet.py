"""Named queries for channel inventory, activity and availability. `options` are forwarded to the operator."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import continuity, discovery, fleet, sites, sketches
from sensorlake.plans.common import SNAPSHOT_TIME
from sensorlake.sources.tables import read_table, read_tables


def latest_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each active channel with its latest reading and that reading's age."""
    channels, readings = read_tables(spark, data_dir, "channels", "readings")
    return fleet.latest_readings(channels, readings, as_of)


def latest_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest values and their age for the channels in each panel."""
    return fleet.build_latest_dashboard(
        read_table(spark, data_dir, "panels"), latest_readings(spark, data_dir, as_of)
    )


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's reading volume and time coverage."""
    channels, readings = read_tables(spark, data_dir, "channels", "readings")
    return fleet.summarize_channels(channels, readings)


def busiest_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by reading count."""
    return fleet.rank_channels_by_volume(channel_summary(spark, data_dir))


def reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored readings per channel."""
    return fleet.count_readings_per_channel(read_table(spark, data_dir, "readings"))


def inactive_channels(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Find channels that have not reported for more than a day."""
    return fleet.find_inactive_channels(
        read_table(spark, data_dir, "readings"), as_of, **options
    )


def approx_reporting_channels(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the number of distinct reporting channels per day and over trailing 7- and 30-day windows."""
    return sketches.estimate_reporting_channels(
        read_table(spark, data_dir, "readings"), **options
    )


def channel_sites(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster channels into sites by linking neighbours at most 500 metres apart."""
    return sites.cluster_channels_into_sites(
        read_table(spark, data_dir, "channels"), **options
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between consecutive readings, along with each channel's mean interval."""
    return continuity.reading_gaps(read_table(spark, data_dir, "readings"))


def lost_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each channel's entry ID sequence."""
    return continuity.lost_entries(read_table(spark, data_dir, "readings"))


def channel_availability(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Compute each active channel's availability and longest reporting gap over the last week."""
    channels, readings = read_tables(spark, data_dir, "channels", "readings")
    return continuity.channel_availability(channels, readings, as_of, **options)


def stuck_sensors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reported the same value."""
    return continuity.stuck_sensors(read_table(spark, data_dir, "readings"), **options)


def channel_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Classify each probed candidate channel as active, inactive or not accessible."""
    return discovery.channel_activity(
        read_table(spark, data_dir, "probes"), as_of, **options
    )


def activity_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count probed candidate channels by activity status."""
    return discovery.summarize_activity(channel_activity(spark, data_dir, as_of))


def top_active_channels(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Return the ten most recently updated active candidate channels."""
    return discovery.get_top_active_channels(
        channel_activity(spark, data_dir, as_of), **options
    )

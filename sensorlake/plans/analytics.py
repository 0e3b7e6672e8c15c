"""Named queries that analyse sensor measurements. `options` are forwarded to the operator."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.times import DAY, HOUR
from sensorlake.models import clusters, forecast, silence
from sensorlake.operators import (
    anomalies,
    geography,
    meters,
    pairs,
    profiles,
    sketches,
    trends,
)
from sensorlake.operators.selection import ChannelIds, filter_by_channels
from sensorlake.plans.common import HISTORY_START, SNAPSHOT_TIME, create_working_store
from sensorlake.sources.tables import read_table, read_tables

EXTRACT_START = datetime(2024, 11, 1)


def _load_readings(
    spark: SparkSession, data_dir: str, channel_ids: ChannelIds
) -> DataFrame:
    return filter_by_channels(read_table(spark, data_dir, "readings"), channel_ids)


def trend_analysis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Compute daily statistics, change, moving average and trend per channel and field over 30 days."""
    return trends.trend_analysis(
        _load_readings(spark, data_dir, channel_ids), as_of, **options
    )


def smoothed_trend(
    spark: SparkSession, data_dir: str, channel_ids: ChannelIds = None, **options
) -> DataFrame:
    """Smooth each channel's daily averages and forecast the next day."""
    return trends.compute_smoothed_trend(
        _load_readings(spark, data_dir, channel_ids), **options
    )


def sensor_drift(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Fit a linear trend to each field over the last 30 days to detect sensor drift and battery drain."""
    return trends.estimate_sensor_drift(
        _load_readings(spark, data_dir, channel_ids), as_of, **options
    )


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Find values more than three standard deviations from the 30-day mean of their channel and field."""
    return anomalies.detect_anomalies(
        _load_readings(spark, data_dir, channel_ids), as_of, **options
    )


def anomaly_episodes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Group consecutive anomalous readings into episodes."""
    return anomalies.anomaly_episodes(
        _load_readings(spark, data_dir, channel_ids), as_of, **options
    )


def clipped_baseline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Compute each channel's mean and standard deviation after up to ten iterations of outlier removal."""
    return anomalies.clipped_baseline(
        _load_readings(spark, data_dir, channel_ids), as_of, **options
    )


def multivariate_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Find readings that are multivariate outliers for their channel, based on the first two fields."""
    return anomalies.multivariate_anomalies(
        _load_readings(spark, data_dir, channel_ids), as_of, **options
    )


def readings_between(
    spark: SparkSession,
    data_dir: str,
    since: datetime = EXTRACT_START,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Return raw readings from `since` onwards, newest first."""
    return profiles.get_readings_between(
        _load_readings(spark, data_dir, channel_ids), since, **options
    )


def field_feed(
    spark: SparkSession, data_dir: str, channel_ids: ChannelIds = None, **options
) -> DataFrame:
    """Return one field from each channel's latest 100 readings."""
    return profiles.field_feed(_load_readings(spark, data_dir, channel_ids), **options)


def field_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Compute field 1 summary statistics per channel over the last week, with channel names."""
    channels = read_table(spark, data_dir, "channels")
    readings = _load_readings(spark, data_dir, channel_ids)
    return profiles.compute_field_stats(channels, readings, as_of, **options)


def daily_stats(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Compute field 1 statistics per calendar day from raw readings."""
    return profiles.daily_stats(
        _load_readings(spark, data_dir, channel_ids), since, **options
    )


def daily_activity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Count updates and distinct field 1 values per channel and day over 30 days."""
    return profiles.compute_daily_activity(
        _load_readings(spark, data_dir, channel_ids), as_of, **options
    )


def hour_of_day_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Compute each channel's activity and mean value by hour of day over the last week."""
    return profiles.compute_hour_of_day_profile(
        _load_readings(spark, data_dir, channel_ids), as_of, **options
    )


def weekday_hour_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
    **options,
) -> DataFrame:
    """Compute each channel's mean and peak values by weekday and hour over 30 days."""
    return profiles.compute_weekday_hour_profile(
        _load_readings(spark, data_dir, channel_ids), as_of, **options
    )


def measures_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per field label across channels, regardless of field number."""
    channels, readings = read_tables(spark, data_dir, "channels", "readings")
    return profiles.aggregate_measures_by_label(channels, readings)


def meter_consumption(
    spark: SparkSession, data_dir: str, channel_ids: ChannelIds = None, **options
) -> DataFrame:
    """Compute consumption between consecutive reporting days from each smart meter's cumulative readings."""
    channels = read_table(spark, data_dir, "channels")
    readings = _load_readings(spark, data_dir, channel_ids)
    return meters.compute_meter_consumption(channels, readings, **options)


def regional_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature by day and one-degree grid cell."""
    channels, readings = read_tables(spark, data_dir, "channels", "readings")
    return geography.compare_regions(channels, readings)


def time_band_join(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Range-join each pair's weather readings from the last week to all its traffic readings within five minutes."""
    channel_pairs, readings = read_tables(spark, data_dir, "channel_pairs", "readings")
    return pairs.time_band_join(channel_pairs, readings, as_of, **options)


def weather_traffic_impact(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate each pair's traffic density by weather condition over the full history."""
    channel_pairs, readings = read_tables(spark, data_dir, "channel_pairs", "readings")
    return pairs.compute_weather_traffic_impact(channel_pairs, readings, **options)


def weather_traffic_correlation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Correlate each pair's hourly temperature with its traffic zero to three hours later."""
    channel_pairs, readings = read_tables(spark, data_dir, "channel_pairs", "readings")
    return pairs.compute_weather_traffic_correlation(channel_pairs, readings, **options)


def traffic_weather_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit a linear regression of hourly traffic on temperature and humidity for each pair."""
    channel_pairs, readings = read_tables(spark, data_dir, "channel_pairs", "readings")
    return pairs.fit_traffic_weather_model(channel_pairs, readings, **options)


def rush_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Find each traffic channel's three busiest hours on weekdays and on weekends."""
    channel_pairs, readings = read_tables(spark, data_dir, "channel_pairs", "readings")
    return pairs.find_rush_hours(channel_pairs, readings, as_of, **options)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's distinct value count from stored daily sketches."""
    daily_sketches = sketches.build_daily_value_sketches(
        read_table(spark, data_dir, "readings")
    )
    table = create_working_store(spark, data_dir).table(
        "value_sketches", daily_sketches.schema, "reading_date"
    )
    return sketches.distinct_values(table.append(daily_sketches))


def approx_field_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate each field's percentiles to get operating ranges that are robust to outliers."""
    return sketches.estimate_field_percentiles(
        read_table(spark, data_dir, "readings"), **options
    )


def hourly_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    hindsight_hours: int = 48,
    **options,
) -> DataFrame:
    """Backtest the 48-hour forecast from `hindsight_hours` ago against actuals. Pass 0 to forecast from `as_of`."""
    return forecast.hourly_forecast(
        read_table(spark, data_dir, "readings"),
        as_of - hindsight_hours * HOUR,
        **options,
    )


def silence_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    days: int = 9,
    hindsight_days: int = 3,
) -> DataFrame:
    """Backtest next-day inactivity risk against actuals over the `days` ending `hindsight_days` before `as_of`.

    Training ends two days before this window to avoid leakage, since each example's label comes from the next day.
    """
    last_day = as_of.date() - hindsight_days * DAY
    first_day = last_day - (days - 1) * DAY
    return silence.silence_risk(
        read_table(spark, data_dir, "readings"),
        first_day - 2 * DAY,
        first_day,
        last_day,
    )


def daily_profile_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Group channels into four clusters by daily profile."""
    return clusters.daily_profile_clusters(
        read_table(spark, data_dir, "readings"), as_of, **options
    )

"""Continuity checks on each channel's readings: time gaps, missing entries, availability and stuck values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_add,
    try_divide,
    try_subtract,
)

from sensorlake.functions.times import (
    DAY,
    HOUR,
    to_time_column,
    elapsed,
    intervals_between,
)
from sensorlake.operators.selection import (
    get_active_channels,
    filter_by_time_range,
    unpivot_field_values,
)
from sensorlake.operators.series import SlicedSeries
from sensorlake.operators.skew import join_lookup
from sensorlake.schemas import FIELD_NUMBERS, FIELDS


def with_gaps(readings: DataFrame) -> DataFrame:
    """Return each reading's key and timestamp, with its channel's `previous_created_at` and `gap_seconds` since then."""
    timestamps = readings.select("channel_id", "entry_id", "created_at")
    lagged = (
        SlicedSeries.of(timestamps, ["channel_id"], ["created_at", "entry_id"])
        .with_previous()
        .rows
    )
    return lagged.drop("previous_entry_id").withColumn(
        "gap_seconds", elapsed("previous_created_at", "created_at")
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Return the seconds between each reading and its channel's previous one, along with the channel's mean gap."""
    mean_gap = try_divide(
        elapsed(F.min("created_at"), F.max("created_at")), count("*") - 1
    )
    channel_means = readings.groupBy("channel_id").agg(
        mean_gap.alias("mean_gap_seconds")
    )
    return join_lookup(with_gaps(readings).drop("previous_created_at"), channel_means)


def lost_entries(readings: DataFrame) -> DataFrame:
    """Find each channel's missing entry ID ranges, with the surrounding timestamps so they can be backfilled."""
    entries = readings.select("channel_id", "entry_id", "created_at")
    first_missing = try_add("previous_entry_id", lit(1))
    last_missing = try_subtract("entry_id", lit(1))
    return (
        SlicedSeries.of(entries, ["channel_id"], ["entry_id", "created_at"])
        .with_previous()
        .rows.filter(first_missing <= last_missing)
        .select(
            "channel_id",
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            try_subtract(last_missing, "previous_entry_id").alias("missing_count"),
            col("previous_created_at").alias("before_time"),
            col("created_at").alias("after_time"),
        )
    )


def channel_availability(
    channels: DataFrame, readings: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compute each active channel's fraction of hours with a field value, and its longest gap, over the last `days`."""
    lookback = days * DAY
    start = as_of - lookback
    non_empty_readings = filter_by_time_range(
        readings, "created_at", start, as_of
    ).filter(coalesce(*FIELDS).isNotNull())
    hour = intervals_between(start, "created_at", HOUR)
    previous_hour = intervals_between(start, "previous_created_at", HOUR)
    gap_seconds = elapsed(
        coalesce("previous_created_at", to_time_column(start)), "created_at"
    )
    coverage = (
        with_gaps(non_empty_readings)
        .groupBy("channel_id")
        .agg(
            count_if(~hour.eqNullSafe(previous_hour)).alias("hours_with_data"),
            greatest(F.max(gap_seconds), elapsed(F.max("created_at"), as_of)).alias(
                "longest_silence_seconds"
            ),
        )
    )
    return (
        get_active_channels(channels)
        .join(coverage, "channel_id", "left")
        .fillna(
            {"hours_with_data": 0, "longest_silence_seconds": lookback.total_seconds()}
        )
        .withColumn("availability", col("hours_with_data") / (lookback / HOUR))
        .select(
            "channel_id", "hours_with_data", "availability", "longest_silence_seconds"
        )
    )


def stuck_sensors(
    readings: DataFrame, fields: Iterable[int] = FIELD_NUMBERS, min_repeats: int = 12
) -> DataFrame:
    """Find runs of at least `min_repeats` consecutive identical values in a field. Nulls are skipped."""
    series = SlicedSeries.of(
        unpivot_field_values(readings, fields),
        ["channel_id", "field_number"],
        ["created_at", "entry_id"],
    )
    return series.runs("value", min_repeats).select(
        "channel_id",
        "field_number",
        "first_entry_id",
        col("first_created_at").alias("started_at"),
        col("last_created_at").alias("ended_at"),
        col("value").alias("stuck_value"),
        col("length").alias("reading_count"),
    )

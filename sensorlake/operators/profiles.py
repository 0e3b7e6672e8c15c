"""Extracts and descriptive statistics computed directly from raw readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    hour,
    lit,
    lower,
    nullif,
    pmod,
    row_number,
    trim,
    xxhash64,
)

from sensorlake.functions.fields import field_name
from sensorlake.functions.statistics import (
    combine_summaries,
    sample_stddev,
    mean,
    statistic_column_names,
    summarize,
)
from sensorlake.functions.times import to_utc_date
from sensorlake.operators.selection import (
    ChannelIds,
    filter_by_time_range,
    unpivot_field_labels,
    select_field_series,
    unpivot_field_values,
    filter_by_channels,
    recent,
)
from sensorlake.schemas import READING_COLUMNS

UNLABELLED = "(unlabelled)"
# Spark's default window group limit threshold: top-N filters up to this size are applied before the shuffle.
_GROUP_LIMIT = 1000
_NUM_SALTS = 1024


def get_readings_between(
    readings: DataFrame,
    since: datetime,
    until: datetime | None = None,
    channel_ids: ChannelIds = None,
    newest_first: bool = True,
) -> DataFrame:
    """Return the readings created in [`since`, `until`), by default sorted newest first within each channel.

    Sorting requires a sampling pass and a shuffle; an unsorted bulk export needs only a single scan.
    """
    extract = filter_by_time_range(
        filter_by_channels(readings, channel_ids), "created_at", since, until
    ).select(*READING_COLUMNS)
    return (
        extract.orderBy("channel_id", desc("created_at"), "entry_id")
        if newest_first
        else extract
    )


def field_feed(readings: DataFrame, field: int = 1, results: int = 100) -> DataFrame:
    """Return one field from each channel's latest `results` readings. Null values count toward the limit."""

    def keep_latest(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("created_at"), desc("entry_id")
        )
        return df.withColumn("recency", row_number().over(window)).filter(
            col("recency") <= results
        )

    entries = readings.withColumn("field_value", col(field_name(field)))
    if results > _GROUP_LIMIT:
        entries = keep_latest(
            entries.withColumn("salt", pmod(xxhash64("entry_id"), _NUM_SALTS)),
            "channel_id",
            "salt",
        )
    return keep_latest(entries, "channel_id").select(
        "channel_id", "entry_id", "recency", "created_at", "field_value"
    )


def compute_field_stats(
    channels: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    field: int = 1,
    days: int = 7,
) -> DataFrame:
    """Compute a field's summary statistics over the last `days` for each channel in `channels` that has values."""
    statistics = (
        select_field_series(recent(readings, days, as_of), field)
        .groupBy("channel_id")
        .agg(
            mean("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            sample_stddev("value").alias("std_deviation"),
            count("value").alias("reading_count"),
        )
    )
    return channels.select("channel_id", "channel_name").join(statistics, "channel_id")


def daily_stats(readings: DataFrame, since: datetime, field: int = 1) -> DataFrame:
    """Compute a field's statistics per channel and calendar day from `since`, newest first within each channel."""
    fields = [field_name(field)]
    return (
        filter_by_time_range(readings, "created_at", since)
        .groupBy("channel_id", to_utc_date("created_at").alias("reading_date"))
        .agg(*summarize(*fields))
        .select("channel_id", "reading_date", *statistic_column_names(fields))
        .orderBy("channel_id", desc("reading_date"))
    )


def compute_daily_activity(
    readings: DataFrame, as_of: datetime, field: int = 1, days: int = 30
) -> DataFrame:
    """Count readings and exact distinct field values per channel and day, newest first within each channel."""
    return (
        recent(readings, days, as_of)
        .groupBy("channel_id", to_utc_date("created_at").alias("reading_date"))
        .agg(
            count("*").alias("reading_count"),
            count_distinct(field_name(field)).alias("distinct_values"),
        )
        .orderBy("channel_id", desc("reading_date"))
    )


def compute_hour_of_day_profile(
    readings: DataFrame, as_of: datetime, field: int = 1, days: int = 7
) -> DataFrame:
    """Compute the reading count and mean field value per channel and UTC hour of day."""
    return (
        recent(readings, days, as_of)
        .groupBy("channel_id", hour("created_at").alias("hour_of_day"))
        .agg(
            count("*").alias("activity_count"),
            mean(field_name(field)).alias("avg_value"),
        )
        .orderBy("channel_id", "hour_of_day")
    )


def compute_weekday_hour_profile(
    readings: DataFrame, as_of: datetime, field: int = 1, days: int = 30
) -> DataFrame:
    """Compute a field's mean and maximum per channel, day of week (Sunday is 1) and UTC hour."""
    weekday = dayofweek(to_utc_date("created_at")).alias("day_of_week")
    return (
        select_field_series(recent(readings, days, as_of), field)
        .groupBy("channel_id", weekday, hour("created_at").alias("hour_of_day"))
        .agg(
            mean("value").alias("avg_value"),
            F.max("value").alias("peak_value"),
            count("*").alias("observations"),
        )
        .orderBy("channel_id", "day_of_week", "hour_of_day")
    )


def aggregate_measures_by_label(channels: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute daily statistics per field label across all channels, regardless of field number.

    Labels are trimmed and lowercased before grouping.
    """
    labels = unpivot_field_labels(channels).withColumn(
        "label", nullif(lower(trim("label")), lit(""))
    )
    return (
        unpivot_field_values(readings)
        .groupBy("channel_id", "field_number", "reading_date")
        .agg(*summarize("value"))
        .join(
            labels.filter(col("label").isNotNull()),
            ["channel_id", "field_number"],
            "left",
        )
        .groupBy(coalesce("label", lit(UNLABELLED)).alias("label"), "reading_date")
        .agg(
            count_distinct("channel_id").alias("channel_count"),
            *combine_summaries("value"),
        )
        .withColumnsRenamed(
            {
                "value_avg": "avg_value",
                "value_min": "min_value",
                "value_max": "max_value",
            }
        )
        .select(
            "label",
            "reading_date",
            "channel_count",
            "value_count",
            "avg_value",
            "min_value",
            "max_value",
        )
    )

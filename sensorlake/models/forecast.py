"""Hourly forecasts of each channel's main measure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    median,
    row_number,
    sequence,
    struct,
    weekday,
    when,
)

from sensorlake.functions.statistics import mean
from sensorlake.functions.times import (
    DAY,
    HOUR,
    to_time_column,
    to_utc_date,
    floor_datetime,
    floor_time,
)
from sensorlake.operators.selection import select_field_series, is_during

# Number of recent training hours used to estimate the current level, and the prior weight (in days) of the
# overall profile when shrinking the weekday and weekend profiles toward it.
LEVEL_HOURS = 48
PRIOR_DAYS = 2


def hourly_forecast(
    readings: DataFrame,
    start: datetime,
    field: int = 1,
    horizon_hours: int = 48,
    training_days: int = 30,
    min_training_hours: int = 72,
) -> DataFrame:
    """Forecast `horizon_hours` hours from the hour of `start`, alongside the `actual` means where available.

    The forecast is the seasonal baseline for the hour and day type (weekday or weekend), plus the median residual of
    the most recent training hours. Medians are used throughout for robustness to error codes. Readings from `start`
    onward do not affect the forecast. Windows run over a channel's hourly rows, so `training_days` bounds their size.
    """
    start = floor_datetime(start, HOUR)
    hour = col("hour_start")
    train_value = col("trained")
    in_range = is_during(
        readings,
        "created_at",
        start - training_days * DAY,
        start + horizon_hours * HOUR,
    )
    horizon = sequence(
        to_time_column(start),
        to_time_column(start + (horizon_hours - 1) * HOUR),
        lit(HOUR),
    )
    # Combine the observed hours with every hour of the horizon, filling gaps with nulls.
    placeholders = map_from_arrays(horizon, array_repeat(lit(None), horizon_hours))
    all_hours = map_zip_with(
        "known", placeholders, lambda _hour, actual, _placeholder: actual
    )
    timeline = (
        select_field_series(readings.filter(in_range), field)
        .groupBy("channel_id", floor_time("created_at", HOUR).alias("hour_start"))
        .agg(mean("value").alias("actual"))
        .groupBy("channel_id")
        .agg(
            map_from_entries(collect_list(struct(hour, "actual"))).alias("known"),
            count_if(hour < to_time_column(start)).alias("training_hours"),
        )
        .filter(col("training_hours") >= min_training_hours)
        .select(
            "channel_id",
            "training_hours",
            explode(all_hours).alias("hour_start", "actual"),
        )
        .withColumn("trained", when(hour < to_time_column(start), col("actual")))
    )
    by_channel = Window.partitionBy("channel_id")
    is_recent = (
        row_number().over(by_channel.orderBy(hour))
        > col("training_hours") - LEVEL_HOURS
    )
    return (
        timeline.withColumn("usual", _seasonal_baseline(hour, train_value))
        .withColumn("offset", when(is_recent, train_value - col("usual")))
        .withColumn("predicted", col("usual") + median("offset").over(by_channel))
        .filter(hour >= to_time_column(start))
        .select("channel_id", "hour_start", "actual", "predicted")
    )


def _seasonal_baseline(hour: Column, value: Column) -> Column:
    """Return the median for the hour and day type, shrunk toward the hour's overall median when samples are few."""
    by_channel = Window.partitionBy("channel_id")
    by_hour = Window.partitionBy("channel_id", F.hour(hour))
    by_day_type = Window.partitionBy(
        "channel_id", F.hour(hour), weekday(to_utc_date(hour)) >= 5
    )
    prior = coalesce(median(value).over(by_hour), median(value).over(by_channel))
    days = count(value).over(by_day_type)
    return prior + coalesce(
        (median(value).over(by_day_type) - prior) * days / (days + PRIOR_DAYS), lit(0.0)
    )

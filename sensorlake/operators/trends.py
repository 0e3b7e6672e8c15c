"""Sensor trend analysis. Windows run over daily aggregates, so their size is bounded by the number of days."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    expr,
    inline,
    lag,
    lit,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    struct,
    when,
)

from sensorlake.functions.statistics import exact_mean, rounded_mean, has_variation
from sensorlake.functions.times import DAY, to_utc_date, elapsed
from sensorlake.operators.selection import (
    select_field_series,
    unpivot_field_values,
    recent,
)
from sensorlake.schemas import FIELD_NUMBERS

MOVING_AVERAGE_ROWS = 7


def trend_analysis(
    readings: DataFrame,
    as_of: datetime,
    fields: Iterable[int] = FIELD_NUMBERS,
    lookback_days: int = 30,
) -> DataFrame:
    """Compute daily statistics per channel and field, with day-over-day change, a moving average and a trend label.

    Missing days are skipped, not filled, so the change and moving average cover only days with values. Each series
    is sorted by date descending; the window and the sort share one shuffle.
    """
    keys = ("channel_id", "field_number")
    date_window = Window.partitionBy(*keys).orderBy("reading_date")
    rolling_window = date_window.rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)
    daily_avg = col("daily_avg")
    change = col("day_over_day_change")
    return (
        unpivot_field_values(recent(readings, lookback_days, as_of), fields)
        .groupBy(*keys, "reading_date")
        .agg(
            rounded_mean("value").alias("daily_avg"),
            F.min("value").alias("daily_min"),
            F.max("value").alias("daily_max"),
            count("value").alias("reading_count"),
        )
        .repartitionByRange(*keys)
        .select(
            "*",
            (daily_avg - lag(daily_avg).over(date_window)).alias("day_over_day_change"),
            (
                F.sum(daily_avg).over(rolling_window).cast("double")
                / count("*").over(rolling_window)
            ).alias("seven_day_ma"),
        )
        .withColumn(
            "trend",
            when(change > 0, "Increasing")
            .when(change < 0, "Decreasing")
            .otherwise("Stable"),
        )
        .sortWithinPartitions(*keys, desc("reading_date"))
    )


def compute_smoothed_trend(
    readings: DataFrame,
    field: int = 1,
    level_weight: float = 0.5,
    slope_weight: float = 0.3,
) -> DataFrame:
    """Apply Holt's linear smoothing to each channel's daily averages and forecast its next reporting day."""

    def make_state(level: Column, slope: Column) -> Column:
        return struct(level.alias("level"), slope.alias("slope"))

    def append_next_state(states: Column, day: Column) -> Column:
        previous = element_at(states, -1)
        level = level_weight * day["daily_avg"] + (1 - level_weight) * (
            previous["level"] + previous["slope"]
        )
        slope = (
            slope_weight * (level - previous["level"])
            + (1 - slope_weight) * previous["slope"]
        )
        return concat(states, array(make_state(level, slope)))

    days = col("days")
    initial_states = array(make_state(days[0]["daily_avg"], lit(0.0))).cast(
        "array<struct<level:double,slope:double>>"
    )
    return (
        select_field_series(readings, field)
        .groupBy("channel_id", to_utc_date("created_at").alias("reading_date"))
        .agg(exact_mean("value").alias("daily_avg"))
        .groupBy("channel_id")
        .agg(
            sort_array(collect_list(struct("reading_date", "daily_avg"))).alias("days")
        )
        .withColumn(
            "states",
            aggregate(F.slice(days, 2, size(days)), initial_states, append_next_state),
        )
        .select("channel_id", inline(arrays_zip("days", "states")))
        .select(
            "channel_id",
            "days.*",
            "states.level",
            expr("states.level + states.slope").alias("next_forecast"),
        )
    )


def estimate_sensor_drift(
    readings: DataFrame,
    as_of: datetime,
    fields: Iterable[int] = FIELD_NUMBERS,
    lookback_days: int = 30,
    min_samples: int = 30,
) -> DataFrame:
    """Fit a least-squares line to each series spanning at least a day, and return its slope and value at `as_of`."""
    values_df = unpivot_field_values(recent(readings, lookback_days, as_of), fields)
    return (
        values_df.withColumn("days", elapsed(as_of, "created_at", DAY))
        .groupBy("channel_id", "field_number")
        .agg(
            count("*").alias("value_count"),
            when(has_variation("value"), regr_slope("value", "days"))
            .otherwise(0.0)
            .alias("slope_per_day"),
            when(has_variation("value"), regr_intercept("value", "days"))
            .otherwise(F.min("value"))
            .alias("fitted_now"),
            (F.max("created_at") - F.min("created_at")).alias("span"),
        )
        .filter((col("value_count") >= min_samples) & (col("span") >= lit(DAY)))
        .drop("span")
    )

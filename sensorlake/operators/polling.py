"""Polling schedules, interval recommendations and capacity estimates for the channel roster."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    median,
    sequence,
    when,
)

from sensorlake.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    to_time_column,
    period_number,
)
from sensorlake.operators.continuity import with_gaps
from sensorlake.operators.selection import (
    filter_by_time_range,
    get_enabled_channels,
    recent,
)
from sensorlake.operators.skew import join_lookup

# Each tier is (maximum median gap between updates in seconds, recommended polling interval in minutes).
POLLING_TIERS = ((60, 5), (900, 15), (3600, 60))
MINUTES_PER_DAY = 1440
CALLS_PER_POLL = 2
RUN_INTERVAL = 5 * MINUTE
DAILY_HOUR = 2


def get_due_channels(
    roster: DataFrame,
    first_run: datetime,
    until: datetime | None = None,
    every: timedelta = RUN_INTERVAL,
    daily_hour: int = DAILY_HOUR,
) -> DataFrame:
    """Return `run_at`, `channel_id` and `poll_minutes` for the polls due at `first_run`, or in all runs before `until`.

    A channel is due when the minutes since the last `daily_hour` are a multiple of its polling interval, which is the
    minimum across its enabled roster rows. Intervals under one minute are treated as null.
    """
    if until is not None and until <= first_run:
        raise ValueError("the runs must end after the first one")
    run_times = sequence(
        to_time_column(first_run),
        to_time_column(until - MICROSECOND if until else first_run),
        lit(every),
    )
    elapsed_minutes = (
        period_number(col("run_at") - lit(daily_hour * HOUR), MINUTE) % MINUTES_PER_DAY
    )
    return (
        get_enabled_channels(
            roster.withColumn(
                "poll_minutes", when(col("poll_minutes") >= 1, col("poll_minutes"))
            )
        )
        .select(explode(run_times).alias("run_at"), "channel_id", "poll_minutes")
        .filter(elapsed_minutes % col("poll_minutes") == 0)
    )


def recommend_polling_tiers(
    roster: DataFrame, readings: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Recommend a polling interval for each enabled channel based on the exact median gap between its updates.

    The median stores one counter per distinct gap. Because a channel's gaps sum to its time span, there are at most
    sqrt(2 * span) distinct gaps, regardless of the number of readings.
    """
    median_gaps = (
        with_gaps(recent(readings, days, as_of))
        .filter(col("gap_seconds") > 0)
        .groupBy("channel_id")
        .agg(median("gap_seconds").alias("median_gap_seconds"))
    )
    tier_exprs = (
        when(col("median_gap_seconds") <= seconds, minutes)
        for seconds, minutes in POLLING_TIERS
    )
    return (
        get_enabled_channels(roster)
        .withColumnRenamed("poll_minutes", "current_minutes")
        .join(median_gaps, "channel_id", "left")
        .withColumn("advised_minutes", coalesce(*tier_exprs, lit(MINUTES_PER_DAY)))
        .withColumn(
            "calls_per_day",
            (CALLS_PER_POLL * MINUTES_PER_DAY / col("advised_minutes")).cast("int"),
        )
    )


def compute_polling_capacity(
    roster: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    days: int = 7,
    requests_per_second: float = 1.0,
    results: int = 100,
) -> DataFrame:
    """Compute each polling interval's share of the request budget and its reading volume over the last `days`.

    A channel overflows if its readings in any one interval exceed the feed limit `results`, so polling misses some.
    """
    polled_channels = get_enabled_channels(roster).filter(col("poll_minutes") > 0)
    reading_counts = (
        join_lookup(
            filter_by_time_range(readings, "created_at", as_of - days * DAY, as_of),
            polled_channels,
        )
        .groupBy(
            "channel_id",
            period_number("created_at", make_dt_interval(mins="poll_minutes")),
        )
        .count()
        .groupBy("channel_id")
        .agg(F.sum("count").alias("total"), F.max("count").alias("peak"))
    )
    calls_per_day = count("*") * CALLS_PER_POLL * MINUTES_PER_DAY / col("poll_minutes")
    return (
        polled_channels.join(reading_counts, "channel_id", "left")
        .fillna(0)
        .groupBy("poll_minutes")
        .agg(
            count("*").alias("channel_count"),
            calls_per_day.alias("calls_per_day"),
            (calls_per_day / (requests_per_second * DAY.total_seconds())).alias(
                "budget_share"
            ),
            (F.sum("total") / days).alias("readings_per_day"),
            F.max("peak").alias("peak_readings_per_poll"),
            count_if(col("peak") > results).alias("overflowing_channels"),
        )
    )

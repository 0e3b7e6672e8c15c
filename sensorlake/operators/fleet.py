"""Fleet-wide monitoring: latest readings, data volume and health of every channel."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from sensorlake.functions.statistics import exact_mean
from sensorlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_time_column,
    boundaries_crossed,
    to_utc_date,
    in_last_days,
)
from sensorlake.operators.selection import get_active_channels, filter_by_time_range
from sensorlake.operators.series import with_row_number
from sensorlake.operators.skew import join_lookup, salted_join
from sensorlake.schemas import MAIN_FIELDS, PANEL_SLOTS

# Health states from best to worst, and their thresholds.
HEALTH_STATES = ("HEALTHY", "FAIR", "LOW_VOLUME", "POOR_QUALITY", "STALE")
STALE_HOURS = 24
MIN_DAILY_READINGS = 10
POOR_SCORE = 50
HEALTHY_SCORE = 80
SCORE_LOOKBACK_DAYS = 7


def latest_readings(
    channels: DataFrame, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every active channel with its latest reading and that reading's age in minutes.

    All readings tied for the latest timestamp are returned. A channel without readings appears once, with nulls.
    """
    details = readings.select(
        "channel_id", "entry_id", "created_at", *MAIN_FIELDS, "latitude", "longitude"
    )
    # Use a join to avoid skew: a window would send all tied readings from a stuck device clock to a single task.
    latest_times = get_last_update_times(readings).withColumnRenamed(
        "last_update", "created_at"
    )
    latest = join_lookup(
        details, latest_times, ["channel_id", "created_at"], "left_semi"
    ).select(*details.columns)
    return (
        get_active_channels(channels, "channel_name", "description")
        .join(latest, "channel_id", "left")
        .withColumn(
            "minutes_since_update", boundaries_crossed("created_at", as_of, MINUTE)
        )
    )


def build_latest_dashboard(panels: DataFrame, latest_readings: DataFrame) -> DataFrame:
    """Return the current values and age of each panel's channels, using the output of `latest_readings`."""
    panel_channels = panels.select(
        "panel_id", explode(array_distinct(array(*PANEL_SLOTS))).alias("channel_id")
    )
    return salted_join(
        panel_channels, latest_readings, ["channel_id"], "inner", spread_by="panel_id"
    ).select(
        "panel_id",
        "channel_id",
        "channel_name",
        "entry_id",
        col("field1").alias("primary_metric"),
        col("field2").alias("secondary_metric"),
        "created_at",
        col("minutes_since_update").alias("minutes_ago"),
    )


def summarize_channels(channels: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize volume and time coverage per channel, including inactive channels and those without readings."""
    coverage = readings.groupBy("channel_id").agg(
        count("*").alias("total_readings"),
        F.min("created_at").alias("first_reading"),
        F.max("created_at").alias("last_reading"),
        boundaries_crossed(F.min("created_at"), F.max("created_at"), HOUR).alias(
            "data_span_hours"
        ),
        count_distinct(to_utc_date("created_at")).alias("days_with_data"),
    )
    return (
        channels.select("channel_id", "channel_name", "description", "is_active")
        .join(coverage, "channel_id", "left")
        .fillna(0, ["total_readings", "days_with_data"])
    )


def rank_channels_by_volume(summary: DataFrame) -> DataFrame:
    """Rank the output of `summarize_channels` by reading count, descending."""
    details = summary.drop("description", "is_active")
    ranked = with_row_number(details, -col("total_readings"), col("channel_id"))
    return ranked.select(
        "channel_id", "place", *details.drop("channel_id").columns
    ).orderBy("place")


def classify_channel_health(
    channels: DataFrame, readings: DataFrame, checks: DataFrame, as_of: datetime
) -> DataFrame:
    """Assign each active channel one of five health states based on freshness, volume and logged quality `checks`.

    The first matching rule applies. A channel with neither readings nor checks matches no rule and defaults to FAIR.
    """
    reading_stats = readings.groupBy("channel_id").agg(
        F.max("created_at").alias("last_reading"),
        boundaries_crossed(F.max("created_at"), as_of, MINUTE).alias(
            "minutes_since_update"
        ),
        count_if(in_last_days("created_at", 1, as_of)).alias("readings_last_24_hours"),
    )
    scores = (
        filter_by_time_range(checks, "check_date", as_of - SCORE_LOOKBACK_DAYS * DAY)
        .groupBy("channel_id")
        .agg(exact_mean("quality_score").alias("quality_score"))
    )
    status = (
        when(boundaries_crossed("last_reading", as_of, HOUR) > STALE_HOURS, "STALE")
        .when(col("readings_last_24_hours") < MIN_DAILY_READINGS, "LOW_VOLUME")
        .when(col("quality_score") < POOR_SCORE, "POOR_QUALITY")
        .when(col("quality_score") >= HEALTHY_SCORE, "HEALTHY")
        .otherwise("FAIR")
    )
    return (
        get_active_channels(channels, "channel_name")
        .join(reading_stats, "channel_id", "left")
        .join(scores, "channel_id", "left")
        .withColumn("health_status", status)
    )


def rank_channels_by_health(health: DataFrame) -> DataFrame:
    """Rank the output of `classify_channel_health` from healthy to stale."""
    rank = array_position(lit(list(HEALTH_STATES)), col("health_status")).cast("int")
    states = health.select(
        "channel_id", "channel_name", "health_status", rank.alias("status_rank")
    )
    ranked = with_row_number(states, col("status_rank"), col("channel_id"))
    return ranked.select(
        "channel_id", "place", "channel_name", "health_status", "status_rank"
    ).orderBy("place")


def get_last_update_times(readings: DataFrame) -> DataFrame:
    """Return the latest reading timestamp, as `last_update`, for each channel that has readings."""
    return readings.groupBy("channel_id").agg(F.max("created_at").alias("last_update"))


def find_inactive_channels(
    readings: DataFrame, as_of: datetime, max_age: timedelta = DAY
) -> DataFrame:
    """Find channels that have reported before but not within `max_age`, so polling can skip them."""
    return get_last_update_times(readings).filter(
        col("last_update") < to_time_column(as_of - max_age)
    )


def count_readings_per_channel(readings: DataFrame) -> DataFrame:
    """Count the stored readings per channel."""
    return readings.groupBy("channel_id").agg(count("*").alias("records"))


def compute_import_volume(
    readings: DataFrame, as_of: datetime, days: int = 1
) -> DataFrame:
    """Count the readings imported in the last `days` per import date, most recent first."""
    return (
        filter_by_time_range(readings, "imported_at", as_of - days * DAY)
        .groupBy(to_utc_date("imported_at").alias("import_date"))
        .agg(count("*").alias("record_count"))
        .orderBy(desc("import_date"))
    )


def check_import_freshness(
    readings: DataFrame, as_of: datetime, max_age: timedelta = 2 * HOUR
) -> DataFrame:
    """Check whether any reading was imported within `max_age`. Returns one row, even for an empty table."""
    last_import = F.max("imported_at")
    return readings.agg(
        last_import.alias("last_import"),
        boundaries_crossed(last_import, as_of, MINUTE).alias("minutes_ago"),
        coalesce(last_import >= to_time_column(as_of - max_age), lit(False)).alias(
            "is_fresh"
        ),
    )

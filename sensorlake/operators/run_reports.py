"""Polling health and efficiency metrics derived from the run log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from sensorlake.functions.times import HOUR, MINUTE, to_time_column, elapsed
from sensorlake.operators.fleet import get_last_update_times
from sensorlake.operators.selection import get_enabled_channels

COUNTERS = ("api_calls", "api_errors", "fetched", "inserted", "rejected")

# Per-run targets: under 80% of the 15-minute schedule, under 1% failed calls, over 95% successful channels.
MAX_RUN_SECONDS = 720
MAX_API_ERROR_RATE = 0.01
MIN_SUCCESS_RATE = 0.95

# Efficiency targets per polling interval.
MAX_DUPLICATE_RATE = 0.2
MIN_USEFUL_CALL_RATE = 0.8
MIN_ACTIVITY_RATE = 0.9

# Per-channel alert thresholds.
MAX_TIME_WITHOUT_SUCCESS = 2 * HOUR
ALERT_API_ERROR_RATE = 0.1
MAX_EMPTY_RUNS = 6


def deduplicate_run_log(run_log: DataFrame) -> DataFrame:
    """Deduplicate the run log by `log_id` and fill counters left null by a crash with 0."""
    return run_log.dropDuplicates(["log_id"]).fillna(0, list(COUNTERS))


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Count processed and failed channels, inserted readings and errors for each run."""
    success = col("success")
    return (
        deduplicate_run_log(
            run_log.withColumn("has_error", col("error_text").isNotNull())
        )
        .groupBy("run_at")
        .agg(
            count("*").alias("total_channels"),
            count_if(success).alias("channels_processed"),
            count_if(~success).alias("channels_failed"),
            F.sum(when(success, col("inserted")).otherwise(0)).alias("total_records"),
            count_if("has_error").alias("error_count"),
            every(success).alias("all_succeeded"),
        )
    )


def compute_run_totals(run_log: DataFrame) -> DataFrame:
    """Compute channel, success and failure counts and API call and entry totals for each run."""
    return (
        deduplicate_run_log(run_log)
        .groupBy("run_at")
        .agg(
            count("*").alias("total_channels"),
            count_if("success").alias("channels_processed"),
            count_if(~col("success")).alias("channels_failed"),
            *(
                F.sum(counter).alias(counter)
                for counter in ("api_calls", "fetched", "rejected", "inserted")
            ),
        )
    )


def get_run_errors(run_log: DataFrame) -> DataFrame:
    """Return the channel, message and timestamp of each error counted by `summarize_runs`, ordered by run."""
    return (
        deduplicate_run_log(run_log.filter(col("error_text").isNotNull()))
        .select(
            "run_at",
            "log_id",
            "channel_id",
            "error_text",
            coalesce("finished_at", "run_at").alias("error_at"),
        )
        .orderBy("run_at", "log_id")
    )


def check_run_targets(run_log: DataFrame) -> DataFrame:
    """Check each run's duration, API error rate and channel success rate against their targets."""
    duration = elapsed("run_at", F.max("finished_at"))
    error_rate = try_divide(F.sum("api_errors"), F.sum("api_calls"))
    success_rate = count_if("success") / count("*")
    return (
        deduplicate_run_log(run_log)
        .groupBy("run_at")
        .agg(
            duration.alias("duration_seconds"),
            (duration < MAX_RUN_SECONDS).alias("duration_ok"),
            error_rate.alias("api_error_rate"),
            (error_rate < MAX_API_ERROR_RATE).alias("errors_ok"),
            success_rate.alias("success_rate"),
            (success_rate > MIN_SUCCESS_RATE).alias("success_ok"),
        )
    )


def compute_polling_efficiency(
    roster: DataFrame, run_log: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute data freshness and the duplicate, useful call and activity rates for each polling interval.

    A channel is fresh if its latest reading is less than two intervals older than the last logged run.
    """
    channel_totals = (
        deduplicate_run_log(run_log)
        .groupBy("channel_id")
        .agg(
            *(F.sum(counter).alias(counter) for counter in COUNTERS),
            count_if(col("inserted") > 0).alias("useful"),
        )
    )
    last_run_at = run_log.agg(F.max("run_at")).scalar()
    return (
        get_enabled_channels(roster)
        .join(channel_totals, "channel_id", "left")
        .join(get_last_update_times(readings), "channel_id", "left")
        .withColumn(
            "fresh",
            col("last_update") > last_run_at - lit(2 * MINUTE) * col("poll_minutes"),
        )
        .groupBy("poll_minutes")
        .agg(
            count("*").alias("channel_count"),
            (count_if("fresh") / count("*")).alias("fresh_share"),
            try_divide(F.sum("fetched") - F.sum("inserted"), F.sum("fetched")).alias(
                "duplicate_rate"
            ),
            try_divide(F.sum("useful"), F.sum("api_calls")).alias("useful_call_rate"),
            (count_if(col("useful") > 0) / count("*")).alias("activity_rate"),
        )
        .select(
            "*",
            (col("duplicate_rate") < MAX_DUPLICATE_RATE).alias("duplicates_ok"),
            (col("useful_call_rate") > MIN_USEFUL_CALL_RATE).alias("calls_ok"),
            (col("activity_rate") > MIN_ACTIVITY_RATE).alias("activity_ok"),
        )
    )


def alert_rules(run_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per channel and triggered alert: no recent success, high API error rate or no new data."""
    deduplicated_log = deduplicate_run_log(run_log)
    channel_totals = deduplicated_log.groupBy("channel_id").agg(
        F.max(when(col("success"), col("run_at"))).alias("last_success_at"),
        F.sum("api_errors").alias("api_errors"),
        F.sum("api_calls").alias("api_calls"),
    )
    recency_window = Window.partitionBy("channel_id").orderBy(
        desc("run_at"), desc("log_id")
    )
    empty_run_counts = (
        deduplicated_log.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= MAX_EMPTY_RUNS)
        .groupBy("channel_id")
        .agg(count_if(col("inserted") == 0).alias("empty_runs"))
    )
    has_recent_success = coalesce(
        col("last_success_at") >= to_time_column(as_of - MAX_TIME_WITHOUT_SUCCESS),
        lit(False),
    )
    error_threshold = col("api_calls") * lit(ALERT_API_ERROR_RATE).cast("decimal(5,4)")
    rules = (
        ("no_recent_success", "critical", ~has_recent_success),
        ("high_api_error_rate", "warning", col("api_errors") > error_threshold),
        ("no_new_data", "info", col("empty_runs") == MAX_EMPTY_RUNS),
    )
    alert_exprs = (
        when(
            condition, struct(lit(rule).alias("rule"), lit(severity).alias("severity"))
        )
        for rule, severity, condition in rules
    )
    alerts = inline(array_compact(array(*alert_exprs)))
    return channel_totals.join(empty_run_counts, "channel_id").select(
        "channel_id", alerts, "last_success_at"
    )

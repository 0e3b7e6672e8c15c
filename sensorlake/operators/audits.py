"""Audits for data issues that ingestion intentionally allows and that quality scores do not detect."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    some,
    struct,
    when,
)

from sensorlake.functions.times import MINUTE, to_time_column
from sensorlake.operators.selection import DEFAULT_POLL_MINUTES, filter_accepted
from sensorlake.schemas import ENTRY_NUMERIC_TYPES, READING_KEY
from sensorlake.session import estimate_num_partitions

_SAMPLE_COLUMNS = ("created_at", *ENTRY_NUMERIC_TYPES, "status")


def conflicting_entries(entries: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the values, as strings, that differ between a valid polled entry and the stored reading with the same key.

    Ingestion is first-write-wins, so these polled values are discarded. They come from upstream corrections or from
    devices whose entry counter was reset.
    """
    stored = readings.select(*READING_KEY, struct(*_SAMPLE_COLUMNS).alias("stored"))
    comparisons = (
        struct(
            lit(name).alias("attribute"),
            col("stored")[name].cast("string").alias("stored_value"),
            col("polled")[name].cast("string").alias("polled_value"),
        )
        for name in _SAMPLE_COLUMNS
    )
    return (
        filter_accepted(entries)
        .select(*READING_KEY, "polled_at", struct(*_SAMPLE_COLUMNS).alias("polled"))
        .join(stored, list(READING_KEY))
        .filter(col("stored") != col("polled"))
        .select(*READING_KEY, "polled_at", inline(array(*comparisons)))
        .filter(~col("stored_value").eqNullSafe(col("polled_value")))
        .groupBy(*READING_KEY, "attribute", "stored_value", "polled_value")
        .agg(F.min("polled_at").alias("first_polled_at"), count("*").alias("copies"))
    )


def resent_samples(readings: DataFrame) -> DataFrame:
    """Find samples that a device resent under a new entry ID. These pass deduplication and are double-counted.

    The grouping key is almost unique, so the readings are repartitioned before aggregation to bound per-task memory.
    """
    return (
        readings.repartition(
            estimate_num_partitions(readings), "channel_id", *_SAMPLE_COLUMNS
        )
        .groupBy("channel_id", *_SAMPLE_COLUMNS)
        .agg(
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select("channel_id", "first_entry_id", "last_entry_id", "created_at", "copies")
    )


def clock_faults(
    readings: DataFrame,
    earliest: datetime = datetime(2010, 1, 1),
    tolerance: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Summarize readings with implausible timestamps per channel and fault type.

    The fault is `reset` for timestamps before `earliest` and `ahead` for those more than `tolerance` after ingestion.
    A future-dated reading remains the channel's latest, which masks that the channel has stopped reporting.
    """
    created_at = col("created_at")
    is_ahead = created_at - col("imported_at") > lit(tolerance)
    return (
        readings.withColumn(
            "fault",
            when(created_at < to_time_column(earliest), "reset").when(
                is_ahead, "ahead"
            ),
        )
        .filter(col("fault").isNotNull())
        .groupBy("channel_id", "fault")
        .agg(
            count("*").alias("reading_count"),
            F.min(created_at).alias("first_reading"),
            F.max(created_at).alias("last_reading"),
            F.max("imported_at").alias("last_import"),
        )
    )


def roster_audit(roster: DataFrame, channels: DataFrame) -> DataFrame:
    """Check the manually maintained roster for conflicting rows and mismatches with the channel table.

    Returns one row per channel and finding.
    """
    settings = struct("enabled", coalesce("poll_minutes", lit(DEFAULT_POLL_MINUTES)))
    roster_channels = roster.groupBy("channel_id").agg(
        some("enabled").alias("enabled"),
        (F.min(settings) != F.max(settings)).alias("conflicting"),
    )
    is_enabled = col("enabled")
    is_active = col("is_active")
    checks = {
        "conflicting_rows": col("conflicting"),
        "never_stored": is_enabled & col("stored").isNull(),
        "enabled_but_inactive": is_enabled & ~is_active,
        "active_but_not_polled": is_active & ~coalesce(is_enabled, lit(False)),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    stored = channels.select("channel_id", "is_active", lit(True).alias("stored"))
    return roster_channels.join(stored, "channel_id", "full").select(
        "channel_id", explode(findings).alias("finding")
    )

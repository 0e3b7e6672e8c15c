"""Channel discovery: use probes of each channel's metadata and last entry to decide which channels to poll."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from sensorlake.functions.documents import parse_entry, parse_info
from sensorlake.functions.evaluation import evaluate_once
from sensorlake.functions.parsing import parse_timestamp
from sensorlake.functions.times import HOUR, to_time_column, elapsed
from sensorlake.operators.selection import get_first_per_key
from sensorlake.schemas import FIELDS

ACTIVITY_STATES = ("active", "inactive", "not_accessible")
DESCRIPTION_PREVIEW_LENGTH = 50


def _get_latest_probes(probes: DataFrame) -> DataFrame:
    return get_first_per_key(
        probes, ["channel_id"], desc("probed_at"), desc("probe_id")
    )


def _with_last_entry(probes: DataFrame) -> DataFrame:
    entry = evaluate_once(parse_entry("last_status", "last_body"))
    return probes.withColumn("entry", entry).drop("last_body")


def channel_activity(
    probes: DataFrame, as_of: datetime, active_hours: int = 168
) -> DataFrame:
    """Classify each candidate channel by its latest probe: `active` if its last entry is under `active_hours` old.

    A candidate without parseable metadata or a valid last entry timestamp is `not_accessible`.
    """
    info = col("info")
    last_update = col("last_update")
    labels = array(*(info[field] for field in FIELDS))
    detail_columns = {
        "channel_name": coalesce(info["name"], lit("Unknown")),
        "description": substring(
            coalesce(info["description"], lit("")), 1, DESCRIPTION_PREVIEW_LENGTH
        ),
        "field_count": size(F.filter(labels, lambda label: label != "")),
        "last_entry_id": col("entry.entry_id"),
    }
    state = (
        when(last_update.isNull(), "not_accessible")
        .when(last_update > to_time_column(as_of - active_hours * HOUR), "active")
        .otherwise("inactive")
    )
    return (
        _with_last_entry(_get_latest_probes(probes))
        .withColumn("info", evaluate_once(parse_info("info_status", "info_body")))
        .withColumn(
            "last_update",
            evaluate_once(
                when(info.isNotNull(), parse_timestamp(col("entry.created_at")))
            ),
        )
        .select(
            "channel_id",
            state.alias("state"),
            *(
                when(last_update.isNotNull(), value).alias(name)
                for name, value in detail_columns.items()
            ),
            last_update,
            elapsed(last_update, as_of, HOUR).alias("age_hours"),
        )
    )


def summarize_activity(activity: DataFrame) -> DataFrame:
    """Return a single row of candidate counts per state from the output of `channel_activity`."""
    counts = (count_if(col("state") == state).alias(state) for state in ACTIVITY_STATES)
    return activity.agg(count("*").alias("candidates"), *counts)


def get_top_active_channels(activity: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` most recently updated active candidates as suggestions for the roster."""
    top_channels = (
        activity.filter(col("state") == "active")
        .orderBy(desc("last_update"), "channel_id")
        .limit(limit)
    )
    ranked = sort_array(
        collect_list(struct("age_hours", "channel_id", "channel_name", "last_update"))
    )
    return (
        top_channels.agg(ranked.alias("ranked"))
        .select(posexplode("ranked"))
        .select((col("pos") + 1).alias("place"), "col.*")
        .select("place", "channel_id", "channel_name", "last_update", "age_hours")
    )


def find_changed_channels(probes: DataFrame, readings: DataFrame) -> DataFrame:
    """Find channels whose latest probed entry ID differs from their highest stored ID. Only these need a full fetch."""
    probed_ids = _with_last_entry(probes).select(
        "channel_id",
        "probed_at",
        "probe_id",
        col("entry.entry_id").alias("probed_entry_id"),
    )
    stored_ids = readings.groupBy("channel_id").agg(
        F.max("entry_id").alias("stored_entry_id")
    )
    return (
        _get_latest_probes(probed_ids.filter(col("probed_entry_id").isNotNull()))
        .join(stored_ids, "channel_id", "left")
        .filter(~col("probed_entry_id").eqNullSafe(col("stored_entry_id")))
        .select("channel_id", "probed_entry_id", "stored_entry_id")
    )

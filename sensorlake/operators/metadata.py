"""Channel metadata: parse and validate polled documents, upsert them into the channel table and audit changes."""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, inline, length, lit, struct, when

from sensorlake.functions.documents import classify_request_error, parse_info
from sensorlake.functions.evaluation import evaluate_once, bind_value
from sensorlake.functions.fields import any_of
from sensorlake.functions.parsing import parse_number
from sensorlake.functions.times import to_time_column
from sensorlake.operators.entries import deduplicate_polls
from sensorlake.operators.selection import filter_accepted, get_first_per_key
from sensorlake.operators.series import SlicedSeries
from sensorlake.schemas import (
    CHANNEL_ATTRIBUTES,
    FIELDS,
    LABELS,
    LATITUDE,
    LONGITUDE,
    MAX_LABEL_LENGTH,
    MAX_NAME_LENGTH,
)
from sensorlake.session import checkpointed

AUDITED_ATTRIBUTES = ("channel_name", "description", *LABELS)


def parse_channel_info(polls: DataFrame) -> DataFrame:
    """Replace `info_body` with its parsed channel attributes, or with a `reject_reason` if they fail validation.

    `info_error` gives the reason the request itself failed, and is null for a valid response.
    """
    parsed = polls.withColumn(
        "_info", evaluate_once(parse_info("info_status", "info_body"))
    )
    return (
        parsed.withColumn("_judged", _validate_info())
        .select("*", "_judged.reject_reason", "_judged.attributes.*")
        .withColumn(
            "info_error",
            classify_request_error("info_status", col("_info").isNotNull()),
        )
        .drop("info_body", "_info", "_judged")
    )


@cache
def _validate_info() -> Column:
    """Validate `_info` and return a struct with the first matching `reject_reason` or, if valid, typed `attributes`."""
    info = col("_info")
    coordinates = {
        "latitude": parse_number(info["latitude"], LATITUDE),
        "longitude": parse_number(info["longitude"], LONGITUDE),
    }
    too_long = [
        length(info["name"]) > MAX_NAME_LENGTH,
        *(length(info[field]) > MAX_LABEL_LENGTH for field in FIELDS),
    ]
    reason = (
        when(info.isNull(), "bad_response")
        .when(info["name"].isNull(), "missing_name")
        .when(any_of(too_long), "text_too_long")
        .when(
            any_of(
                info[name].isNotNull() & value.isNull()
                for name, value in coordinates.items()
            ),
            "bad_coordinate",
        )
    )
    attributes = struct(
        info["name"].alias("channel_name"),
        info["description"].alias("description"),
        *(value.alias(name) for name, value in coordinates.items()),
        *(info[field].alias(label) for field, label in zip(FIELDS, LABELS)),
    )

    def build_result(reject_reason: Column) -> Column:
        return struct(
            reject_reason.alias("reject_reason"),
            when(reject_reason.isNull(), attributes).alias("attributes"),
        )

    return evaluate_once(bind_value(reason, build_result))


def parse_polled_info(polls: DataFrame) -> DataFrame:
    """Deduplicate polls, then parse and validate their channel metadata."""
    info = parse_channel_info(deduplicate_polls(polls))
    return info.select(
        "poll_id", "channel_id", "polled_at", "reject_reason", *CHANNEL_ATTRIBUTES
    )


def upsert_channels(channels: DataFrame, info: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert each channel's latest valid metadata into the channel table. Nulls also overwrite stored attributes.

    Existing channels keep their creation time and active flag; new channels are active. No channel is deleted.
    """
    latest = get_first_per_key(
        filter_accepted(info), ["channel_id"], desc("polled_at"), desc("poll_id")
    )
    updates = latest.select("channel_id", struct(*CHANNEL_ATTRIBUTES).alias("_update"))
    update = col("_update")
    is_stored = col("_stored")
    return (
        channels.withColumn("_stored", lit(True))
        .join(updates, "channel_id", "full")
        .select(
            "channel_id",
            *(
                when(update.isNull(), col(name)).otherwise(update[name]).alias(name)
                for name in CHANNEL_ATTRIBUTES
            ),
            when(is_stored, col("created_at"))
            .otherwise(to_time_column(as_of))
            .alias("created_at"),
            when(update.isNull(), col("updated_at"))
            .otherwise(to_time_column(as_of))
            .alias("updated_at"),
            when(is_stored, col("is_active")).otherwise(True).alias("is_active"),
        )
    )


def detect_metadata_changes(channels: DataFrame, info: DataFrame) -> DataFrame:
    """Return one row per poll and audited attribute that differs from the channel's previous version.

    The stored row is the baseline version. Field label changes matter most, as they change what the readings mean.
    """
    attributes = struct(*AUDITED_ATTRIBUTES)
    polled = checkpointed(
        filter_accepted(info).select(
            "channel_id", "polled_at", "poll_id", attributes.alias("new")
        )
    )
    previous_versions = polled.select(
        "channel_id", col("poll_id").alias("previous_poll_id"), col("new").alias("old")
    ).unionByName(
        channels.select("channel_id", attributes.alias("old")), allowMissingColumns=True
    )
    # A struct join key is null-safe, so a channel's first poll (no previous poll) matches the stored row (no poll ID).
    version_key = struct("channel_id", "previous_poll_id").alias("version")
    lagged = (
        SlicedSeries.of(polled, ["channel_id"], ["polled_at", "poll_id"])
        .with_previous()
        .rows
    )
    comparisons = array(
        *(
            struct(
                lit(name).alias("attribute"),
                col("old")[name].alias("old_value"),
                col("new")[name].alias("new_value"),
            )
            for name in AUDITED_ATTRIBUTES
        )
    )
    return (
        lagged.select("*", version_key)
        .join(previous_versions.select(version_key, "old"), "version")
        .filter(col("old") != col("new"))
        .select("poll_id", "channel_id", "polled_at", inline(comparisons))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "poll_id", "attribute", "channel_id", "polled_at", "old_value", "new_value"
        )
    )

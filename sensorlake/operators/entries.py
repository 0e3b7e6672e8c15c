"""Parse polled feed bodies into typed, validated and deduplicated entries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, length, lit, posexplode, when

from sensorlake.functions.documents import classify_request_error, parse_feed
from sensorlake.functions.evaluation import evaluate_once, with_columns_evaluated_once
from sensorlake.functions.fields import any_of
from sensorlake.functions.parsing import (
    is_overflow_or_non_finite,
    parse_number,
    parse_timestamp,
)
from sensorlake.operators.keys import anti_join_keys
from sensorlake.operators.selection import (
    filter_accepted,
    get_first_per_key,
    mark_known_channels,
)
from sensorlake.schemas import (
    ENTRY_COLUMNS,
    ENTRY_NUMERIC_TYPES,
    FIELDS,
    MAX_STATUS_LENGTH,
    READING_KEY,
)

# Sort order for deduplication: the first occurrence of an entry to arrive is the one that is stored.
ARRIVAL_ORDER = ("polled_at", "poll_id", "position")


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls by `poll_id`. Rows that share an ID are redeliveries of the same poll."""
    return polls.dropDuplicates(["poll_id"])


def with_feed(polls: DataFrame) -> DataFrame:
    """Replace `feed_body` with its array of raw `entries` and a `feed_error`, which is null for a valid response."""
    error = classify_request_error("feed_status", col("_feed").isNotNull())
    return (
        polls.withColumn("_feed", evaluate_once(parse_feed("feed_status", "feed_body")))
        .withColumns({"entries": col("_feed.feeds"), "feed_error": error})
        .drop("feed_body", "_feed")
    )


def explode_entries(feeds: DataFrame) -> DataFrame:
    """Explode the output of `with_feed` into one row per entry, with its zero-based `position` and raw values."""
    entries = feeds.select(
        "poll_id", "channel_id", posexplode("entries").alias("position", "raw")
    )
    return entries.select("poll_id", "position", "channel_id", "raw.*")


def parse_entries(
    feeds: DataFrame, channels: DataFrame | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Parse the output of `with_feed` into one typed row per entry, with a `reject_reason` if it fails validation.

    Non-numeric text becomes null without rejecting the entry. If `channels` is given, entries from unknown channels
    are also rejected. Only rejected entries keep their `raw` values. Columns listed in `carried` are passed through.
    """
    feeds = (
        feeds.withColumn("is_known", lit(True))
        if channels is None
        else mark_known_channels(feeds, channels, "poll_id")
    )
    reason = coalesce("reject_reason", when(~col("is_known"), "unknown_channel"))
    exploded_entry = posexplode("entries").alias("position", "raw")
    raw_entries = feeds.select(
        "poll_id", "channel_id", "polled_at", *carried, "is_known", exploded_entry
    )
    return (
        with_columns_evaluated_once(
            raw_entries.select("*", "raw.entry_id"), _build_typed_columns()
        )
        .withColumn("reject_reason", _reject_reason())
        .select("*", "raw.status")
        .withColumns(
            {"reject_reason": reason, "raw": when(reason.isNotNull(), col("raw"))}
        )
        .drop("is_known")
    )


@cache
def _build_typed_columns() -> dict[str, Column]:
    """Build the expressions that parse the fields, timestamp and location from the `raw` entry struct."""
    raw = col("raw")
    numeric_cols = {
        name: parse_number(raw[name], data_type)
        for name, data_type in ENTRY_NUMERIC_TYPES.items()
    }
    return (
        {name: numeric_cols[name] for name in FIELDS}
        | {"created_at": parse_timestamp(raw["created_at"])}
        | numeric_cols
    )


@cache
def _reject_reason() -> Column:
    """Return the first matching reject reason for the `raw` entry. Requires the columns from `_build_typed_columns`."""
    raw = col("raw")
    return evaluate_once(
        when(raw["entry_id"].isNull(), "missing_id")
        .when(raw["created_at"].isNull(), "missing_time")
        .when(col("created_at").isNull(), "bad_time")
        .when(
            any_of(
                is_overflow_or_non_finite(raw[name], col(name))
                for name in ENTRY_NUMERIC_TYPES
            ),
            "bad_number",
        )
        .when(length(raw["status"]) > MAX_STATUS_LENGTH, "status_too_long")
    )


def parse_polled_entries(
    polls: DataFrame, channels: DataFrame | None = None
) -> DataFrame:
    """Deduplicate polls and parse their feed bodies with `parse_entries`."""
    return parse_entries(with_feed(deduplicate_polls(polls)), channels)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each channel's latest valid entry by timestamp, then entry ID. Among duplicates, keep the first to arrive."""
    latest = get_first_per_key(
        filter_accepted(entries),
        ["channel_id"],
        desc("created_at"),
        desc("entry_id"),
        *ARRIVAL_ORDER,
    )
    return latest.select(*ENTRY_COLUMNS)


def filter_new_entries(
    entries: DataFrame, stored_keys: DataFrame, include_rejected: bool = False
) -> DataFrame:
    """Return the first valid occurrence of each entry whose key is not in `stored_keys`.

    With `include_rejected`, all rejected entries are returned too, so a single pass yields every row to be written.
    """
    if not include_rejected:
        return get_first_per_key(
            anti_join_keys(filter_accepted(entries), stored_keys),
            READING_KEY,
            *ARRIVAL_ORDER,
        )
    is_rejected = col("reject_reason").isNotNull()
    rejected_row_key = [
        when(is_rejected, col(name)) for name in ("poll_id", "position")
    ]
    return get_first_per_key(
        anti_join_keys(entries, stored_keys, is_rejected),
        [*READING_KEY, *rejected_row_key],
        *ARRIVAL_ORDER,
    )

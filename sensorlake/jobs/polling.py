"""Jobs that poll the service and ingest its responses in a single run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, some

from sensorlake.functions.documents import classify_request_error, parse_entry
from sensorlake.functions.evaluation import evaluate_once
from sensorlake.functions.fields import field_by_number
from sensorlake.functions.times import DAY, MICROSECOND, to_time_column
from sensorlake.jobs import ingest
from sensorlake.jobs.rollups import refresh_rollups
from sensorlake.operators.entries import parse_entries, with_feed
from sensorlake.operators.keys import get_max_entry_ids
from sensorlake.operators.outcomes import build_unfetched_outcomes
from sensorlake.operators.run_reports import compute_run_totals
from sensorlake.operators.selection import get_enabled_channels, unpivot_field_labels
from sensorlake.schemas import FIELD_NUMBERS, POLLS
from sensorlake.session import checkpointed
from sensorlake.sources import service
from sensorlake.sources.service import ServiceOptions
from sensorlake.sources.transport import Transport
from sensorlake.store import Store


def fetch_and_load(
    store: Store,
    roster: DataFrame,
    transport: Transport,
    as_of: datetime,
    options: ServiceOptions = ServiceOptions(),
    due_polls: DataFrame | None = None,
) -> DataFrame:
    """Execute a scheduled run: fetch, load, refresh rollups and log. Returns each run's totals from the run log.

    `due_polls` lists the `run_at` and `channel_id` of each poll and defaults to the whole roster at `as_of`. Channels
    with no enabled roster row succeed without an API call. Polls already in the run log are skipped.
    """
    enabled_flags = roster.groupBy("channel_id").agg(some("enabled").alias("enabled"))
    due_polls = (
        (
            roster.withColumn("run_at", to_time_column(as_of))
            if due_polls is None
            else due_polls
        )
        .select("run_at", "channel_id")
        .distinct()
    )
    requests = checkpointed(
        service.with_poll_id(due_polls.join(enabled_flags, "channel_id"))
    )
    pending_requests = checkpointed(ingest.unfinished(store, requests))
    polls = service.poll_channels(
        pending_requests.filter("enabled"), transport, options
    )
    polls = polls.union(pending_requests.filter("NOT enabled").to(POLLS))
    # Apply runs in the same batch in `run_at` order, regardless of which response arrived first.
    ingest.run_roster(
        store, roster, polls.withColumn("polled_at", col("run_at")), as_of
    )
    run_log = store.run_log.rows_in(store.run_log.partitions_of(requests))
    return compute_run_totals(run_log).join(
        requests.select("run_at").distinct(), "run_at", "left_semi"
    )


def poll_adaptively(
    store: Store,
    roster: DataFrame,
    transport: Transport,
    as_of: datetime,
    options: ServiceOptions = ServiceOptions(),
    inactivity_threshold: timedelta | None = DAY,
) -> DataFrame:
    """Fetch only changed channels to save API calls. Returns `outcome`, call and entry counts per enabled channel.

    A channel whose stored readings are all older than `inactivity_threshold` is skipped as `silent`; pass None to check
    it too, so it can become active again. Other channels are fetched only if their last entry id differs from the last
    stored one.
    """
    last_stored = service.with_poll_id(
        get_max_entry_ids(store.recent_keys.read()).withColumn(
            "run_at", to_time_column(as_of)
        )
    )
    # Rows written by an interrupted attempt at this run must not make its channels look unchanged.
    interrupted_polls = ingest.unfinished(
        store, store.poll_inserts.read(as_of, as_of + MICROSECOND)
    )
    last_stored = last_stored.join(interrupted_polls, "poll_id", "left_anti").select(
        "channel_id", "stored_entry_id"
    )
    channels = get_enabled_channels(roster).join(last_stored, "channel_id", "left")
    channels = service.with_poll_id(
        channels.withColumns({"run_at": to_time_column(as_of), "silent": lit(False)})
    )
    if inactivity_threshold is not None:
        recent_counts = (
            store.readings.read(as_of - inactivity_threshold)
            .groupBy("channel_id")
            .agg(count("*").alias("heard"))
        )
        channels = channels.join(recent_counts, "channel_id", "left")
        channels = channels.withColumn(
            "silent", col("stored_entry_id").isNotNull() & col("heard").isNull()
        )
    channels = checkpointed(channels)

    requests = channels.filter("NOT silent").withColumn("endpoint", lit("last"))
    responses = service.call_service(requests, transport, options)
    responses = responses.withColumn(
        "last", evaluate_once(parse_entry("status", "body"))
    )
    last_id = col("last.entry_id")
    error = classify_request_error("status", col("last").isNotNull())
    changed_channels = responses.filter(
        last_id.isNotNull() & ~last_id.eqNullSafe(col("stored_entry_id"))
    )
    load_outcomes = ingest.load_polls(
        store, service.poll_channels(changed_channels, transport, options), as_of
    )
    refresh_rollups(store, as_of, load_outcomes.filter(col("outcome") == "loaded"))

    error_message = concat_ws(
        " ", lit("last call failed:"), coalesce(error, lit("missing_id")), "status"
    )
    outcomes = checkpointed(
        load_outcomes.withColumn("api_calls", col("api_calls") + 1)
        .replace("empty", "loaded", "outcome")
        .unionByName(build_unfetched_outcomes(channels.filter("silent"), "silent"))
        .unionByName(
            build_unfetched_outcomes(
                responses.filter(last_id == col("stored_entry_id")), "unchanged", 1
            )
        )
        .unionByName(
            build_unfetched_outcomes(
                responses.filter(last_id.isNull()), "check_failed", 1, error_message
            )
        )
    )
    ingest.log_outcomes(store, outcomes, as_of)
    return outcomes.select(
        "channel_id", "outcome", "api_calls", "fetched", "rejected", "inserted"
    )


def fetch_fields(
    store: Store,
    channels: DataFrame,
    transport: Transport,
    as_of: datetime,
    options: ServiceOptions = ServiceOptions(),
    fields: Sequence[int] = FIELD_NUMBERS,
) -> DataFrame:
    """Call the single-field endpoint for each channel's labelled `fields` and return the typed entries.

    Invalid entries are quarantined and failed requests are logged to `failed_calls`. No readings are stored, because a
    partial reading would occupy the complete reading's deduplication key.
    """
    requests = (
        unpivot_field_labels(channels, fields).filter(col("label") != "").drop("label")
    )
    responses = service.call_service(
        requests.withColumn("endpoint", lit("field")), transport, options
    )
    responses = responses.withColumnsRenamed(
        {"status": "feed_status", "body": "feed_body"}
    )
    responses = service.with_poll_id(
        responses.withColumns(
            {"run_at": to_time_column(as_of), "polled_at": to_time_column(as_of)}
        ),
        "field_number",
    )
    feeds = checkpointed(with_feed(responses))
    failed_calls = feeds.withColumnsRenamed(
        {"feed_status": "status", "feed_error": "error"}
    ).filter("error IS NOT NULL")
    store.failed_calls.insert_unseen(failed_calls, ["poll_id"])
    entries = ingest.quarantine_entries(
        store, checkpointed(parse_entries(feeds, carried=["field_number"]))
    )
    value = field_by_number(col("field_number"), fields).alias("field_value")
    return entries.select(
        "channel_id", "field_number", "position", "entry_id", "created_at", value
    )

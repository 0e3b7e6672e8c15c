"""Named queries that fetch, parse and load API responses."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs import ingest
from sensorlake.operators import entries, metadata
from sensorlake.operators.selection import (
    ChannelIds,
    filter_accepted,
    get_enabled_channels,
)
from sensorlake.operators.skew import join_lookup
from sensorlake.plans.common import SNAPSHOT_TIME, create_working_store
from sensorlake.schemas import ENTRY_COLUMNS, READING_COLUMNS
from sensorlake.session import checkpointed, make_work_path
from sensorlake.sources import landing, service
from sensorlake.sources.tables import read_table, read_tables
from sensorlake.sources.transport import (
    HttpTransport,
    RecordedTransport,
    Transport,
    extract_recorded_calls,
)

_log = logging.getLogger(__name__)


def poll_live_feeds(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | str,
    options: service.ServiceOptions = service.ServiceOptions(),
    field: int = 1,
) -> DataFrame:
    """Call all four endpoints for each enabled roster channel and return one row per call with its body or error.

    `transport` may be the service's base URL. The default rate limit is one request per second.
    """
    transport = HttpTransport(transport) if isinstance(transport, str) else transport
    calls = service.build_calls(
        get_enabled_channels(read_table(spark, data_dir, "roster")), field=field
    )
    return service.with_errors(service.call_service(calls, transport, options)).drop(
        "called_at"
    )


def replay_feed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded calls for enabled channels through the source and return each response body or error."""
    roster, polls, probes = read_tables(spark, data_dir, "roster", "polls", "probes")
    recordings = extract_recorded_calls(polls, probes)
    call_columns = ("origin", "request_id", "endpoint", "channel_id")
    calls = join_lookup(
        recordings,
        get_enabled_channels(roster),
        how="left_semi",
        spread_by="request_id",
    )
    unthrottled_options = service.ServiceOptions(
        spark.sparkContext.defaultParallelism, requests_per_second=None
    )
    responses = service.call_service(
        calls.select(*call_columns), RecordedTransport(recordings), unthrottled_options
    )
    return service.with_errors(responses).select(*call_columns, "body", "error")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed bodies as text files, read them back, and flatten them to one untyped row per entry."""
    landing_dir = make_work_path(spark, "landing")
    landing.land_polls(
        read_table(spark, data_dir, "polls").drop("info_status", "info_body"),
        landing_dir,
    )
    polls = ingest.receive_polls(
        create_working_store(spark, data_dir), landing.read_landed(spark, landing_dir)
    )
    return entries.explode_entries(entries.with_feed(entries.deduplicate_polls(polls)))


def read_channel_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each poll's channel metadata into typed columns, with a rejection reason if it cannot be stored."""
    return metadata.parse_polled_info(read_table(spark, data_dir, "polls")).drop(
        "polled_at"
    )


def metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names, descriptions and field labels that loading the polls would overwrite."""
    channels, polls = read_tables(spark, data_dir, "channels", "polls")
    return metadata.detect_metadata_changes(channels, metadata.parse_polled_info(polls))


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid polled entries with typed values, including duplicates."""
    parsed_entries = entries.parse_polled_entries(read_table(spark, data_dir, "polls"))
    return filter_accepted(parsed_entries).select("poll_id", "position", *ENTRY_COLUMNS)


def validate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write polled entries to the accepted or quarantine table and return quarantined rows with rejection reasons."""
    store = create_working_store(spark, data_dir)
    parsed_entries = checkpointed(
        entries.parse_polled_entries(*read_tables(spark, data_dir, "polls", "channels"))
    )
    valid_entries = ingest.quarantine_entries(store, parsed_entries).select(
        "poll_id", "position", *ENTRY_COLUMNS
    )
    store.table("accepted_entries", valid_entries.schema).append(valid_entries)
    return store.quarantine.read().drop("polled_at", "raw")


def last_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single latest polled entry for each channel."""
    return entries.get_latest_entries(
        entries.parse_polled_entries(read_table(spark, data_dir, "polls"))
    )


def upsert_channels(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert the polled metadata and return the updated channels table."""
    store = create_working_store(spark, data_dir, "channels")
    ingest.upsert_channels(
        store, metadata.parse_polled_info(read_table(spark, data_dir, "polls")), as_of
    )
    return store.channels.read()


def append_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Append polled entries with new keys and return the updated readings table."""
    store = create_working_store(spark, data_dir, "channels", "readings")
    inserted_count = ingest.append_readings(
        store, read_table(spark, data_dir, "polls"), as_of
    )
    _log.info("inserted %d readings", inserted_count)
    return store.readings.read().select(*READING_COLUMNS)


def ingest_and_score_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    channel_ids: ChannelIds = None,
) -> DataFrame:
    """Ingest all polls, then roll up and score channels with new readings. Return one row per polled channel."""
    store = create_working_store(spark, data_dir, "channels", "readings")
    return ingest.run_and_score(
        store, read_table(spark, data_dir, "polls"), as_of, channel_ids
    )


def ingest_roster_run(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the scheduled ingestion for roster channels. Return one row per poll with its outcome and counts."""
    store = create_working_store(spark, data_dir, "channels", "readings")
    return ingest.run_roster(
        store, *read_tables(spark, data_dir, "roster", "polls"), as_of
    )

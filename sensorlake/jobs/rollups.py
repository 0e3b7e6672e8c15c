"""Scheduled and on-demand jobs that maintain the rollup table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from sensorlake.functions.fields import any_of
from sensorlake.functions.times import WEEK, to_time_column
from sensorlake.jobs.requests import record_refusals
from sensorlake.operators import rollup_reports, rollups
from sensorlake.operators.rollups import SCHEDULED_TYPES, BUCKET_WIDTHS, BucketSpec
from sensorlake.operators.selection import (
    ChannelIds,
    filter_accepted,
    filter_by_channels,
)
from sensorlake.operators.skew import Lookup, semi_join_channels
from sensorlake.schemas import ROLLUP_KEY
from sensorlake.session import checkpointed, run_concurrently
from sensorlake.store import Store, commit


class RollupsNotBuilt(RuntimeError):
    """Raised when requested rollups are missing from the store or do not reflect all of its readings."""


def recompute_rollups(
    store: Store,
    buckets: Sequence[BucketSpec],
    as_of: datetime,
    channels: DataFrame | None = None,
) -> None:
    """Recompute `buckets` from the live readings and upsert them into the rollup table with timestamp `as_of`.

    If `channels` is given, only those channels are updated. Only partitions matching the buckets' aggregation types
    and time range are rewritten.
    """
    since, until = rollups.get_bucket_span(buckets)
    readings = store.readings.read(since, until)
    is_requested = any_of(spec.cover_rollup() for spec in buckets)
    channel_lookup = None
    if channels is not None:
        channel_lookup = Lookup(
            checkpointed(
                channels.select("channel_id", lit(True).alias("chosen")).distinct()
            )
        )
        if channel_lookup.size == 0:
            return
        readings = channel_lookup.join(readings, "left_semi")
        is_requested &= col("chosen").isNotNull()

    def mark_requested(df: DataFrame) -> DataFrame:
        joined = (
            channel_lookup.join(df, "left", spread_by="period_start")
            if channel_lookup
            else df
        )
        return joined.withColumn("requested", is_requested)

    types = [spec.aggregation_type for spec in buckets]
    _merge_rollups(
        store,
        rollups.compute_rollups(readings, buckets),
        mark_requested,
        as_of,
        since,
        until,
        types,
    )


def get_complete_rollups(
    store: Store,
    buckets: Sequence[BucketSpec],
    channel_ids: ChannelIds = None,
    build: bool = True,
) -> DataFrame:
    """Return complete rollups for the calendar-aligned `buckets` without modifying the store.

    The store tracks pending buckets, which have received readings since they were last computed. These are recomputed
    from their readings on the fly. If `build` is false, any pending bucket raises `RollupsNotBuilt` instead.
    """
    (since, until), types = rollups.get_bucket_span(buckets), [
        spec.aggregation_type for spec in buckets
    ]
    is_requested = any_of(spec.cover_rollup() for spec in buckets)
    stored = filter_by_channels(
        store.rollups.read(since, until, types), channel_ids
    ).filter(is_requested)
    pending = filter_by_channels(
        store.pending_rollups.read(since, until), channel_ids
    ).filter(is_requested)
    end_expr = least(F.max("period_start") + lit(WEEK), to_time_column(datetime.max))
    start, end = pending.agg(F.min("period_start"), end_expr).first()
    if start is None:
        return stored
    if not build:
        raise RollupsNotBuilt(
            f"the {' and '.join(types)} rollups from {start} on have not all been computed"
        )
    recomputed = rollups.compute_rollups(
        semi_join_channels(
            store.all_readings(start, end), pending.select("channel_id")
        ),
        buckets,
    )
    up_to_date = stored.join(pending, list(ROLLUP_KEY), "left_anti")
    updates = recomputed.join(pending, list(ROLLUP_KEY), "left_semi")
    return checkpointed(up_to_date.unionByName(updates, allowMissingColumns=True))


def serve_lookups(store: Store, requests: DataFrame, build: bool = True) -> DataFrame:
    """Serve lookups by channel, aggregation type and time range from `get_complete_rollups`.

    Rejected requests are recorded in `refused_calls`.
    """
    validated = rollups.validate_lookups(requests)
    record_refusals(store, "lookups", validated)
    complete_rollups = get_complete_rollups(
        store, [BucketSpec(name) for name in BUCKET_WIDTHS], build=build
    )
    return rollup_reports.serve_lookups(complete_rollups, filter_accepted(validated))


def refresh_rollups(
    store: Store, as_of: datetime, channels: DataFrame | None = None
) -> None:
    """Recompute the last seven days of hourly and daily rollups. Older rows are left unchanged, even if stale."""
    recompute_rollups(
        store,
        [BucketSpec.recent(name, as_of) for name in SCHEDULED_TYPES],
        as_of,
        channels,
    )


def backfill_rollups(store: Store, requests: DataFrame, as_of: datetime) -> DataFrame:
    """Backfill rollups for each request's channel, bucket width and time range, and return the rejected requests.

    Buckets are aligned to the request's start time, which need not be on the hour.
    """
    validated = rollups.validate_rollup_calls(requests, store.channels.read())
    _recompute_ranges(
        store,
        checkpointed(rollups.get_requested_ranges(filter_accepted(validated))),
        as_of,
    )
    return record_refusals(store, "rollups", validated)


def _recompute_ranges(store: Store, ranges: DataFrame, as_of: datetime) -> None:
    since, until = ranges.agg(
        F.min("start"), least(F.max("stop"), to_time_column(datetime.max))
    ).first()
    if since is None:
        return
    updates = rollups.compute_rollups_for_ranges(
        store.readings.read(since, until), ranges
    )
    _merge_rollups(
        store,
        updates,
        lambda df: rollups.mark_requested(df, ranges),
        as_of,
        since,
        until,
        list(BUCKET_WIDTHS),
    )


def _merge_rollups(
    store: Store,
    updates: DataFrame,
    mark_requested: Callable[[DataFrame], DataFrame],
    as_of: datetime,
    since: datetime | None,
    until: datetime | None,
    types: Sequence[str],
) -> None:
    """Replace the buckets that `mark_requested` flags as `requested` with `updates` and clear their pending entries."""

    def upsert(stored: DataFrame) -> DataFrame:
        return rollups.upsert_rollups(
            mark_requested(stored), col("requested"), updates, as_of
        )

    def drop_requested(pending: DataFrame) -> DataFrame:
        return (
            mark_requested(pending)
            .filter("NOT requested")
            .select(*ROLLUP_KEY)
            .distinct()
        )

    steps = [
        lambda: store.rollups.stage_update(
            upsert, store.rollups.partitions(since, until, types)
        )
    ]
    if pending_partitions := store.pending_rollups.partitions(since, until):
        steps.append(
            lambda: store.pending_rollups.stage_update(
                drop_requested, pending_partitions
            )
        )
    commit(*run_concurrently(store.spark, *steps))

"""Hourly, daily and weekly rollups of readings, and the logic for merging them into stored rollups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    upper,
    when,
    xxhash64,
)

from sensorlake.functions.statistics import (
    combine_summaries,
    mean,
    statistic_column_names,
    summarize,
)
from sensorlake.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    ORIGIN,
    SECOND,
    WEEK,
    to_time_column,
    to_utc_date,
    elapsed,
    floor_datetime,
    floor_time,
    period_number,
    to_naive_utc,
    in_time_range,
)
from sensorlake.operators.selection import mark_known_channels
from sensorlake.operators.series import merge_intervals
from sensorlake.operators.skew import join_lookup
from sensorlake.schemas import MAIN_FIELDS, ROLLUP_KEY
from sensorlake.session import (
    get_broadcast_row_limit,
    checkpointed,
    estimate_num_partitions,
)

BUCKET_WIDTHS = {"HOURLY": HOUR, "DAILY": DAY, "WEEKLY": WEEK}
# Rollup types refreshed by scheduled runs, and their lookback window. Readings that arrive later need a backfill.
SCHEDULED_TYPES = ("HOURLY", "DAILY")
REFRESH_HORIZON = timedelta(days=7)

BUCKET_COLUMNS = (*ROLLUP_KEY, "period_end")
REPORTED_COLUMNS = (
    *BUCKET_COLUMNS,
    *statistic_column_names(MAIN_FIELDS),
    "reading_count",
)

_CELL_WIDTHS = (HOUR, 15 * MINUTE, MINUTE, SECOND, MICROSECOND)


def get_bucket_width(aggregation_type: str) -> timedelta:
    """Return the bucket width for a rollup type, raising ValueError if the type is unknown."""
    if aggregation_type not in BUCKET_WIDTHS:
        raise ValueError(
            f"rollup type must be one of {', '.join(BUCKET_WIDTHS)}, not {aggregation_type!r}"
        )
    return BUCKET_WIDTHS[aggregation_type]


@dataclass(frozen=True)
class BucketSpec:
    """Consecutive time buckets of one rollup type, from `start` through the last bucket that begins before `end`.

    The last bucket is not truncated at `end`. Buckets are calendar-aligned if `start` is None, and the range is
    open-ended if `end` is None.
    """

    aggregation_type: str
    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        get_bucket_width(self.aggregation_type)

    @classmethod
    def recent(cls, aggregation_type: str, as_of: datetime) -> BucketSpec:
        """Return the calendar-aligned buckets refreshed by a run at `as_of`."""
        return cls(
            aggregation_type,
            floor_datetime(as_of - REFRESH_HORIZON, get_bucket_width(aggregation_type)),
            as_of,
        )

    @property
    def width(self) -> timedelta:
        """The duration of one bucket."""
        return BUCKET_WIDTHS[self.aggregation_type]

    @property
    def stop(self) -> datetime | None:
        """The end of the last bucket."""
        return (
            self.end
            and to_naive_utc(self.end)
            + (to_naive_utc(self.start or ORIGIN) - to_naive_utc(self.end)) % self.width
        )

    def hold(self, time_col: str) -> Column:
        """Return whether `time_col` falls within one of the buckets."""
        return in_time_range(time_col, self.start, self.stop)

    def start_of(self, time_col: str) -> Column:
        """Return the start of the bucket containing `time_col`, or null if it is out of range."""
        return when(
            self.hold(time_col), floor_time(time_col, self.width, self.start or ORIGIN)
        )

    def cover_rollup(self) -> Column:
        """Return whether a rollup row matches one of these buckets."""
        is_aligned = self.start_of("period_start").eqNullSafe(col("period_start"))
        return (col("aggregation_type") == self.aggregation_type) & is_aligned


def get_bucket_span(
    specs: Sequence[BucketSpec],
) -> tuple[datetime | None, datetime | None]:
    """Return the earliest start and latest stop across `specs`, with None for an unbounded side."""
    starts = [spec.start for spec in specs]
    stops = [spec.stop for spec in specs]
    return None if None in starts else min(starts), (
        None if None in stops else max(stops)
    )


@cache
def _bucket_width() -> Column:
    return coalesce(
        *(
            when(col("aggregation_type") == name, lit(width))
            for name, width in BUCKET_WIDTHS.items()
        )
    )


def _aggregate_buckets(
    df: DataFrame,
    time_col: str,
    specs: Sequence[BucketSpec],
    *aggregates: Column,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `df` into buckets of several rollup types with one scan and one shuffle.

    No shuffle is needed if `df` is already partitioned by channel and the `dealt_by` columns, which must be constant
    within each bucket.
    """
    types = [spec.aggregation_type for spec in specs]
    if not types or len(set(types)) < len(types):
        raise ValueError("give at least one rollup type, and each type once")
    stack_exprs = [
        expr
        for spec in specs
        for expr in (lit(spec.aggregation_type), spec.start_of(time_col))
    ]
    summaries = (
        df.filter(reduce(or_, (spec.hold(time_col) for spec in specs)))
        .select(
            "*",
            stack(lit(len(specs)), *stack_exprs).alias(
                "aggregation_type", "period_start"
            ),
        )
        .filter(col("period_start").isNotNull())
        .groupBy(*ROLLUP_KEY, *dealt_by)
        .agg(*aggregates)
        .drop(*dealt_by)
    )
    period_end = (col("period_start") + _bucket_width()).alias("period_end")
    return summaries.select(
        *ROLLUP_KEY, period_end, *summaries.columns[len(ROLLUP_KEY) :]
    )


def _aggregate_by_day(
    readings: DataFrame, specs: Sequence[BucketSpec], *aggregates: Column
) -> DataFrame:
    """Aggregate readings into calendar-aligned hours or days, range-partitioning by day and channel to bound task size.

    This shuffles raw readings rather than partial aggregates, which are much wider and often cover only one reading.
    """
    with_day = readings.withColumn("_day", to_utc_date("created_at"))
    partitioned = with_day.repartitionByRange(
        estimate_num_partitions(readings), "_day", "channel_id"
    )
    return _aggregate_buckets(
        partitioned, "created_at", specs, *aggregates, dealt_by=["_day"]
    )


def compute_rollups(readings: DataFrame, specs: Sequence[BucketSpec]) -> DataFrame:
    """Compute summary statistics for fields 1-4 per channel and non-empty bucket."""
    return _aggregate_buckets(readings, "created_at", specs, *summarize(*MAIN_FIELDS))


def touched_buckets(readings: DataFrame) -> DataFrame:
    """Return the rollup keys of the calendar hours, days and weeks that contain these readings."""
    hours = readings.select(
        "channel_id", floor_time("created_at", HOUR).alias("hour")
    ).distinct()
    calendar_specs = [BucketSpec(name) for name in BUCKET_WIDTHS]
    return _aggregate_buckets(
        hours, "hour", calendar_specs, count("*").alias("hours")
    ).select(*ROLLUP_KEY)


def is_late() -> Column:
    """Return whether a reading was imported more than `REFRESH_HORIZON` after it was created."""
    return coalesce(
        col("imported_at") - col("created_at") > lit(REFRESH_HORIZON), lit(False)
    )


def compute_rollups_on_arrival(readings: DataFrame) -> DataFrame:
    """Compute rollups as continuous ingestion would: skip late readings and set `refreshed_at` to the last import."""
    specs = [BucketSpec(name) for name in SCHEDULED_TYPES]
    refreshed_at = F.max("imported_at").alias("refreshed_at")
    return _aggregate_by_day(
        readings.filter(~is_late()), specs, *summarize(*MAIN_FIELDS), refreshed_at
    )


def combine_rollups(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge rollups of disjoint sets of readings by bucket, without rescanning the readings.

    Both inputs must be stored or checkpointed and have one row per bucket. Only buckets that may appear in both are
    shuffled, range-partitioned by time; the rest pass through without a shuffle.
    """
    # Hash channels into a bounded number of slots so their time spans can be broadcast for any number of channels.
    hash_slot = pmod(
        xxhash64("channel_id", "aggregation_type"),
        lit(max(get_broadcast_row_limit(stored.sparkSession), 1)),
    )
    stored, incoming = (df.withColumn("_slot", hash_slot) for df in (stored, incoming))
    combined = stored.unionByName(incoming).join(
        broadcast(checkpointed(_find_overlapping_spans(stored, incoming))),
        "_slot",
        "left",
    )
    in_overlap = coalesce(
        col("period_start").between(col("_first"), col("_last")), lit(False)
    )
    overlapping, disjoint = (
        combined.filter(cond).drop("_slot", "_first", "_last")
        for cond in (in_overlap, ~in_overlap)
    )
    return (
        overlapping.repartitionByRange(
            estimate_num_partitions(overlapping),
            "aggregation_type",
            "period_start",
            "channel_id",
        )
        .groupBy(*BUCKET_COLUMNS)
        .agg(
            *combine_summaries(*MAIN_FIELDS),
            F.max("refreshed_at").alias("refreshed_at"),
        )
        .unionByName(disjoint)
    )


def _find_overlapping_spans(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the intersection [`_first`, `_last`] of the inputs' time spans for each `_slot` where they overlap."""
    start = col("period_start")
    return (
        stored.select("_slot", start.alias("old"))
        .unionByName(
            incoming.select("_slot", start.alias("new")), allowMissingColumns=True
        )
        .groupBy("_slot")
        .agg(
            greatest(F.min("old"), F.min("new")).alias("_first"),
            least(F.max("old"), F.max("new")).alias("_last"),
            ((F.min("old") <= F.max("new")) & (F.min("new") <= F.max("old"))).alias(
                "overlap"
            ),
        )
        .filter("overlap")
        .drop("overlap")
    )


def cascade_rollups(
    rollups: DataFrame, types: Sequence[str] = ("DAILY", "WEEKLY")
) -> DataFrame:
    """Derive daily and weekly rollups from calendar-aligned hourly rollups, adding an `hours_with_data` count."""
    hourly_rollups = (
        rollups.filter(
            (col("aggregation_type") == "HOURLY") & (col("reading_count") > 0)
        )
        .filter(BucketSpec("HOURLY").cover_rollup())
        .withColumnRenamed("period_start", "hour_start")
        .drop("aggregation_type")
    )
    aggregates = (count("*").alias("hours_with_data"), *combine_summaries(*MAIN_FIELDS))
    return _aggregate_buckets(
        hourly_rollups, "hour_start", [BucketSpec(name) for name in types], *aggregates
    )


def upsert_rollups(
    stored: DataFrame, is_recomputed: Column, updates: DataFrame, refreshed_at: datetime
) -> DataFrame:
    """Upsert `updates` into the `stored` rollups, replacing the rows that match `is_recomputed`.

    A stored bucket that no longer has readings is kept with zero counts and null statistics. Empty buckets are never
    inserted. The join key matches the grouping key of `compute_rollups`, which avoids reshuffling its wide rows.
    """
    count_cols = [*statistic_column_names(MAIN_FIELDS, ["count"]), "reading_count"]
    refreshed = (
        updates.join(
            stored.filter(is_recomputed).select(*ROLLUP_KEY), list(ROLLUP_KEY), "full"
        )
        .fillna(0, count_cols)
        .withColumns(
            {
                "period_end": col("period_start") + _bucket_width(),
                "refreshed_at": to_time_column(refreshed_at),
            }
        )
    )
    return stored.filter(~is_recomputed).select(*refreshed.columns).union(refreshed)


def validate_rollup_calls(calls: DataFrame, channels: DataFrame) -> DataFrame:
    """Apply defaults to rollup requests and set `reject_reason` for unknown types or channels."""
    default_start = floor_time(col("called_at") - lit(REFRESH_HORIZON), _bucket_width())
    reject_reason = when(_bucket_width().isNull(), "unknown_type").when(
        ~col("is_known"), "unknown_channel"
    )
    return (
        mark_known_channels(calls, channels, "call_id")
        .withColumn("aggregation_type", upper("aggregation_type"))
        .select(
            "call_id",
            "channel_id",
            "aggregation_type",
            coalesce("start_date", default_start).alias("start_date"),
            coalesce("end_date", "called_at").alias("end_date"),
            reject_reason.alias("reject_reason"),
        )
    )


def validate_lookups(calls: DataFrame) -> DataFrame:
    """Normalize rollup lookup requests to [`start`, `stop`) ranges and set `reject_reason` for unknown types."""
    return calls.withColumn("aggregation_type", upper("aggregation_type")).select(
        "call_id",
        "channel_id",
        "aggregation_type",
        coalesce("start_date", to_time_column(datetime.min)).alias("start"),
        coalesce("end_date", to_time_column(datetime.max)).alias("stop"),
        when(_bucket_width().isNull(), "unknown_type").alias("reject_reason"),
    )


def _bucket_offset(time_col: str) -> Column:
    """Return a bucket's offset from the calendar boundary. Requests with the same type and offset share buckets."""
    return (col(time_col) - floor_time(time_col, _bucket_width())).alias("phase")


def get_requested_ranges(calls: DataFrame) -> DataFrame:
    """Merge accepted requests into [`start`, `stop`) ranges that cover each requested bucket exactly once."""
    group_keys = ("channel_id", "aggregation_type", "phase")
    last_bucket_start = floor_time(
        col("end_date") - lit(MICROSECOND), _bucket_width(), "start_date"
    )
    ranges = (
        calls.filter(col("start_date") < col("end_date"))
        .groupBy(
            "channel_id",
            "aggregation_type",
            _bucket_offset("start_date"),
            col("start_date").alias("start"),
        )
        .agg(F.max(last_bucket_start + _bucket_width()).alias("stop"))
    )
    return merge_intervals(ranges, group_keys, "start", "stop")


def compute_rollups_for_ranges(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute a rollup for each non-empty bucket in the ranges from `get_requested_ranges`.

    Each channel's readings are pre-aggregated once, at the coarsest granularity that aligns with all its bucket
    boundaries. Buckets are built from these partial aggregates, so a high-volume channel's readings aren't duplicated
    for each request.
    """
    aligned_widths = (
        when(floor_time("start", width) == col("start"), lit(width))
        for width in _CELL_WIDTHS
    )
    channel_ranges = ranges.groupBy("channel_id").agg(
        F.min(coalesce(*aligned_widths)).alias("cell_width"),
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
    )
    partial_aggregates = (
        join_lookup(readings, channel_ranges)
        .filter(_in_range("created_at"))
        .groupBy(
            "channel_id",
            floor_time("created_at", col("cell_width")).alias("cell_start"),
        )
        .agg(*summarize(*MAIN_FIELDS))
    )
    return (
        join_ranges(
            checkpointed(partial_aggregates), "cell_start", ranges, ["channel_id"]
        )
        .withColumn("period_start", floor_time("cell_start", _bucket_width(), "start"))
        .withColumn("period_end", col("period_start") + _bucket_width())
        .groupBy(*BUCKET_COLUMNS)
        .agg(*combine_summaries(*MAIN_FIELDS))
    )


def mark_requested(rollups: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a `requested` flag that is true for rollups matching a bucket from `get_requested_ranges`."""
    join_keys = ["channel_id", "aggregation_type", "phase"]
    joined = join_ranges(
        rollups.select("*", _bucket_offset("period_start")),
        "period_start",
        ranges,
        join_keys,
        "left",
    )
    return joined.select(*rollups.columns, col("start").isNotNull().alias("requested"))


def join_ranges(
    df: DataFrame,
    time_col: str,
    ranges: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Range-join a materialized `df` to `ranges` on `keys`, where `time_col` falls in [`start`, `stop`).

    The week is part of the join key, so rows are compared only with nearby ranges and a skewed channel is spread across
    tasks. Each range is exploded only into the weeks between the first and last row for its key.
    """
    week = period_number(time_col, WEEK)
    week_bounds = df.groupBy(*keys).agg(
        F.min(week).alias("_first"), F.max(week).alias("_last")
    )
    first_week = greatest(period_number("start", WEEK), "_first")
    last_week = least(period_number("stop", WEEK), "_last")
    ranges_by_week = (
        join_lookup(ranges, week_bounds, keys, spread_by="start")
        .filter(first_week <= last_week)
        .select(
            "*",
            struct(*keys).alias("_of"),
            explode(sequence(first_week, last_week)).alias("_week"),
        )
        .drop(*keys, "_first", "_last")
    )
    join_condition = (
        (struct(*keys) == col("_of")) & (week == col("_week")) & _in_range(time_col)
    )
    return df.join(ranges_by_week, join_condition, how).drop("_of", "_week")


def _in_range(time_col: str) -> Column:
    return (col(time_col) >= col("start")) & (col(time_col) < col("stop"))


def audit_late_readings(readings: DataFrame) -> DataFrame:
    """Report each channel and day whose rollups omit late readings, with the field 1 mean with and without them."""
    return (
        readings.withColumn("late", is_late())
        .withColumn("rolled_up", when(~col("late"), col("field1")))
        .groupBy("channel_id", to_utc_date("created_at").alias("reading_date"))
        .agg(
            count("*").alias("total_readings"),
            count_if("late").alias("late_readings"),
            F.max(elapsed("created_at", "imported_at", HOUR)).alias("max_delay_hours"),
            mean("rolled_up").alias("rolled_avg"),
            mean("field1").alias("true_avg"),
        )
        .filter(col("late_readings") > 0)
    )

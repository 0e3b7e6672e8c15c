"""Reports built from stored rollups without scanning raw readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    posexplode,
    when,
)

from sensorlake.functions.fields import any_of, field_name
from sensorlake.functions.statistics import statistic_column_names
from sensorlake.functions.times import DAY, add_months
from sensorlake.operators.rollups import BUCKET_WIDTHS, BucketSpec, join_ranges
from sensorlake.operators.selection import (
    ChannelIds,
    get_active_channels,
    filter_by_time_range,
    filter_by_channels,
)
from sensorlake.operators.skew import semi_join_channels, salted_join
from sensorlake.schemas import MAIN_FIELDS, PANEL_SLOTS, ROLLUP_KEY
from sensorlake.session import checkpointed

_REPORT_STATISTICS = ("avg", "min", "max")


def _filter_calendar_rollups(
    rollups: DataFrame, aggregation_type: str, since: datetime | None = None
) -> DataFrame:
    """Keep only calendar-aligned rollups of the given type, as backfills may also have stored unaligned ones."""
    return filter_by_time_range(rollups, "period_start", since).filter(
        BucketSpec(aggregation_type).cover_rollup()
    )


def _get_statistic_columns(field: int) -> list[str]:
    if field_name(field) not in MAIN_FIELDS:
        raise ValueError(f"rollups hold fields 1 to 4, not {field}")
    return statistic_column_names([field_name(field)])


def rollup_lookup(
    rollups: DataFrame,
    since: datetime,
    aggregation_type: str = "DAILY",
    field: int = 1,
    channel_ids: ChannelIds = None,
) -> DataFrame:
    """Return a field's stored statistics per period from `since`, newest first within each channel."""
    periods = _filter_calendar_rollups(
        filter_by_channels(rollups, channel_ids), aggregation_type, since
    )
    periods = periods.select(
        "channel_id", "period_start", *_get_statistic_columns(field)
    )
    sort_order = desc("period_start")
    # One channel has a bounded number of calendar periods, so sort in a single partition to skip the sampling pass.
    is_single_channel = channel_ids is not None and len(channel_ids) == 1
    return (
        periods.repartition(1).sortWithinPartitions(sort_order)
        if is_single_channel
        else periods.orderBy("channel_id", sort_order)
    )


def serve_lookups(rollups: DataFrame, lookups: DataFrame, field: int = 1) -> DataFrame:
    """Return the stored periods that start in the range of each lookup accepted by `validate_lookups`, newest first."""
    columns = (*ROLLUP_KEY, "reading_count", *_get_statistic_columns(field))
    periods = rollups.filter(
        any_of(BucketSpec(name).cover_rollup() for name in BUCKET_WIDTHS)
    ).select(*columns)
    matches = join_ranges(
        periods, "period_start", lookups, ["channel_id", "aggregation_type"]
    )
    return checkpointed(matches.select("call_id", *columns)).orderBy(
        "call_id", desc("period_start")
    )


def get_rollup_status(rollups: DataFrame) -> DataFrame:
    """Report rollup freshness per channel and type: period count, latest period and last refresh time."""
    return rollups.groupBy("channel_id", "aggregation_type").agg(
        count("*").alias("periods"),
        F.max("period_start").alias("latest_period"),
        F.max("refreshed_at").alias("last_aggregated"),
    )


def build_daily_rollup_report(rollups: DataFrame, channels: DataFrame) -> DataFrame:
    """Report the daily mean, minimum and maximum of fields 1 and 2 for active channels, with channel names."""
    stat_cols = statistic_column_names(MAIN_FIELDS[:2], _REPORT_STATISTICS)
    return (
        _filter_calendar_rollups(rollups, "DAILY")
        .join(get_active_channels(channels, "channel_name"), "channel_id")
        .select(
            "channel_id",
            "channel_name",
            "period_start",
            "period_end",
            *stat_cols,
            "reading_count",
        )
    )


def build_weekly_rollup_report(
    rollups: DataFrame, channels: DataFrame, as_of: datetime, months: int = 1
) -> DataFrame:
    """Report weekly field 1 statistics for the last calendar `months`, newest week first and then by channel name."""
    stat_cols = statistic_column_names(MAIN_FIELDS[:1], _REPORT_STATISTICS)
    return (
        _filter_calendar_rollups(rollups, "WEEKLY", add_months(as_of, -months))
        .join(channels.select("channel_id", "channel_name"), "channel_id")
        .select(
            "channel_id",
            "channel_name",
            "period_start",
            "aggregation_type",
            *stat_cols,
            "reading_count",
        )
        .orderBy(desc("period_start"), "channel_name", "channel_id")
    )


def compare_channels_daily(
    rollups: DataFrame,
    channels: DataFrame,
    panels: DataFrame,
    since: datetime | None = None,
) -> DataFrame:
    """Return the names and daily field 1 averages of each panel's five channels. Only active channels are included."""
    daily_averages = (
        _filter_calendar_rollups(rollups, "DAILY", since)
        .join(get_active_channels(channels, "channel_name"), "channel_id")
        .select(
            "channel_id",
            "period_start",
            col("channel_name").alias("name"),
            col("field1_avg").alias("field1"),
        )
    )
    return _pivot_by_panel_slot(daily_averages, panels, len(PANEL_SLOTS))


def compare_channels_hourly(
    rollups: DataFrame,
    panels: DataFrame,
    as_of: datetime,
    days: int = 1,
    num_slots: int = 3,
) -> DataFrame:
    """Return hourly field 1 averages over the last `days` for the channels in each panel's first `num_slots` slots."""
    hourly_rollups = _filter_calendar_rollups(rollups, "HOURLY", as_of - days * DAY)
    hourly_averages = hourly_rollups.select(
        "channel_id", "period_start", col("field1_avg").alias("field1")
    )
    return _pivot_by_panel_slot(hourly_averages, panels, num_slots)


def _pivot_by_panel_slot(
    channel_values: DataFrame, panels: DataFrame, num_slots: int
) -> DataFrame:
    """Pivot `channel_values` into one set of columns per panel slot, newest period first within each panel.

    All panels share one time spine: every period in which any channel has a row. Its size is bounded by the number of
    calendar periods.
    """
    value_cols = [
        name
        for name in channel_values.columns
        if name not in ("channel_id", "period_start")
    ]
    periods = (
        channel_values.select("period_start")
        .distinct()
        .agg(collect_list("period_start"))
        .scalar()
    )
    time_spine = panels.select("panel_id", explode(periods).alias("period_start"))
    panel_channels = panels.select(
        "panel_id",
        posexplode(array(*PANEL_SLOTS[:num_slots])).alias("slot", "channel_id"),
    )
    matched_values = semi_join_channels(
        channel_values, panel_channels.select("channel_id"), spread_by="period_start"
    )
    slot_values = salted_join(
        panel_channels.dropna(),
        matched_values,
        ["channel_id"],
        "inner",
        spread_by="panel_id",
    )
    pivot_exprs = (
        F.max(when(col("slot") == slot, col(name))).alias(f"channel{slot + 1}_{name}")
        for slot in range(num_slots)
        for name in value_cols
    )
    return (
        time_spine.unionByName(slot_values, allowMissingColumns=True)
        .groupBy("panel_id", "period_start")
        .agg(*pivot_exprs)
        .orderBy("panel_id", desc("period_start"))
    )

"""Common filters and projections shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sensorlake.functions.fields import field_name, stack_fields
from sensorlake.functions.times import (
    DAY,
    MICROSECOND,
    PERIODS,
    date_column_name,
    to_utc_date,
    period_start_date,
    in_time_range,
)
from sensorlake.operators.skew import Lookup
from sensorlake.schemas import FIELD_NUMBERS

DEFAULT_POLL_MINUTES = 15

# Channel IDs to select, or None for all channels.
ChannelIds = Sequence[int] | None


def filter_by_channels(df: DataFrame, channel_ids: ChannelIds) -> DataFrame:
    """Filter to the given channels, or return all rows if `channel_ids` is None."""
    return (
        df
        if channel_ids is None
        else df.filter(col("channel_id").isin(list(channel_ids)))
    )


def filter_by_time_range(
    df: DataFrame,
    time_col: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter to rows with `time_col` in [`since`, `until`). None leaves that side unbounded."""
    return df.filter(is_during(df, time_col, since, until))


def is_during(
    df: DataFrame,
    time_col: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> Column:
    """Extend the `in_time_range` predicate to the table's date columns, which Spark needs for data skipping."""
    predicate = in_time_range(col(time_col).cast("timestamp_ntz"), since, until)
    for period in PERIODS:
        if (date_col := date_column_name(time_col, period)) in df.columns:
            min_time = since or datetime.min
            max_time = (until or datetime.max) - MICROSECOND
            predicate &= col(date_col).between(
                period_start_date(min_time, period), period_start_date(max_time, period)
            )
    return predicate


def recent(readings: DataFrame, days: float, as_of: datetime) -> DataFrame:
    """Return readings created since `days` before `as_of`, with no upper bound as device clocks may run ahead."""
    return filter_by_time_range(readings, "created_at", as_of - days * DAY)


def select_field_series(readings: DataFrame, field: int) -> DataFrame:
    """Select `field` as `value`, dropping readings where it is null."""
    values_df = readings.select(
        "channel_id", "entry_id", "created_at", col(field_name(field)).alias("value")
    )
    return values_df.filter(col("value").isNotNull())


def unpivot_field_values(
    readings: DataFrame, fields: Iterable[int] = FIELD_NUMBERS
) -> DataFrame:
    """Unpivot to one row per reading and non-null field, with `reading_date`, `field_number` and `value`."""
    dated_df = readings.withColumn("reading_date", to_utc_date("created_at"))
    values_df = dated_df.select(
        "channel_id", "entry_id", "created_at", "reading_date", stack_fields(fields)
    )
    return values_df.filter(col("value").isNotNull())


def unpivot_field_labels(
    channels: DataFrame, fields: Iterable[int] = FIELD_NUMBERS
) -> DataFrame:
    """Unpivot to one row per channel and `field_number`, with the field's nullable `label`."""
    label_cols = (
        col(f"{field_name(number)}_name").alias(field_name(number))
        for number in FIELD_NUMBERS
    )
    unpivoted_df = channels.select("channel_id", *label_cols).select(
        "channel_id", stack_fields(fields)
    )
    return unpivoted_df.withColumnRenamed("value", "label")


def get_active_channels(channels: DataFrame, *columns: str) -> DataFrame:
    """Return `channel_id` and the given columns for active channels."""
    return channels.filter("is_active").select("channel_id", *columns)


def mark_known_channels(
    df: DataFrame, channels: DataFrame, spread_by: str
) -> DataFrame:
    """Add `is_known`, true if the row's channel exists in `channels`. `spread_by` is the row ID column to salt by."""
    channel_lookup = Lookup(channels.select("channel_id", lit(True).alias("is_known")))
    return channel_lookup.join(df, "left", spread_by).fillna(False, ["is_known"])


def get_enabled_channels(roster: DataFrame) -> DataFrame:
    """Return one row per enabled channel, with the minimum `poll_minutes` across its enabled roster rows."""
    poll_minutes = coalesce("poll_minutes", lit(DEFAULT_POLL_MINUTES))
    return (
        roster.filter("enabled")
        .groupBy("channel_id")
        .agg(F.min(poll_minutes).alias("poll_minutes"))
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a `reject_reason`."""
    return df.filter(col("reject_reason").isNull())


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a `reject_reason`."""
    return df.filter(col("reject_reason").isNotNull())


def get_first_per_key(
    df: DataFrame, keys: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Each task keeps one row per key before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")

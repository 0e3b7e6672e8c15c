"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the number of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    sequence,
    when,
)

from sensorlake.functions.statistics import MEASURE_SCALE_FACTOR
from sensorlake.functions.times import to_utc_date
from sensorlake.operators.selection import unpivot_field_values
from sensorlake.schemas import MEASURE

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error within 0.07% at 99% confidence.
KLL_SIZE = 4096


def _to_unscaled_long(value_col: str) -> Column:
    """Convert a decimal measure to its unscaled long value. A double would lose precision on 18-digit values."""
    return (col(value_col) * MEASURE_SCALE_FACTOR).cast("long")


def build_daily_value_sketches(readings: DataFrame) -> DataFrame:
    """Compute the value count and an HLL sketch of distinct values per channel, field and day."""
    return (
        unpivot_field_values(readings)
        .groupBy("channel_id", "field_number", "reading_date")
        .agg(
            count("*").alias("value_count"),
            hll_sketch_agg(_to_unscaled_long("value"), HLL_PRECISION).alias("sketch"),
        )
    )


def distinct_values(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct count per channel and field over any set of days from `build_daily_value_sketches`."""
    return sketches.groupBy("channel_id", "field_number").agg(
        F.sum("value_count").alias("value_count"),
        count("*").alias("days_with_values"),
        least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("value_count")).alias(
            "distinct_values"
        ),
    )


def estimate_field_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles per channel and field. Each result is an observed value, never interpolated."""
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    percentile_cols = (
        (col("quantiles")[index].cast("decimal(18,0)") / MEASURE_SCALE_FACTOR)
        .cast(MEASURE)
        .alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    )
    return (
        unpivot_field_values(readings)
        .groupBy("channel_id", "field_number")
        .agg(
            count("*").alias("value_count"),
            kll_sketch_agg_bigint(_to_unscaled_long("value"), KLL_SIZE).alias("sketch"),
        )
        .withColumn("quantiles", quantiles)
        .select("channel_id", "field_number", "value_count", *percentile_cols)
    )


def estimate_reporting_channels(
    readings: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the number of distinct reporting channels in each trailing window, for every day with readings."""
    age = col("age")
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"channels_{days}d"
        )
        for days in window_days
    )
    return (
        readings.groupBy(to_utc_date("created_at").alias("day"), "channel_id")
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("count"),
            hll_sketch_agg("channel_id", HLL_PRECISION).alias("sketch"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", age).alias("reading_date"))
        .agg(F.sum(when(age == 0, col("count"))).alias("reading_count"), *estimates)
        .filter(col("reading_count").isNotNull())
    )

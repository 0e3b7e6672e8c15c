"""Anomaly detection for readings that deviate from their channel's baseline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_samp,
    desc,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    max_by,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from sensorlake.functions.fields import field_by_number
from sensorlake.functions.statistics import (
    sample_stddev,
    exact_mean,
    rounded_stddev,
    rounded_mean,
    has_variation,
)
from sensorlake.operators.selection import (
    select_field_series,
    unpivot_field_values,
    recent,
)
from sensorlake.operators.series import SlicedSeries
from sensorlake.operators.skew import Lookup, join_lookup
from sensorlake.schemas import FIELD_NUMBERS, MEASURE
from sensorlake.session import cached, checkpointed

# Above this correlation two fields are nearly collinear, and their covariance matrix can't be inverted reliably.
MAX_CORRELATION = 0.999

_BASELINE_COLUMNS = ("field_average", "field_stddev", "normal")
_MAX_MEASURE = Decimal(10**MEASURE.precision - 1).scaleb(-MEASURE.scale)


def normal_range(mean_col: str, stddev_col: str, threshold: float) -> Column:
    """Return a struct of the `low` and `high` bounds within `threshold` standard deviations of the mean.

    Both bounds are exact and of type `MEASURE`, so checking a value takes two comparisons. If the standard deviation
    is null, the range covers every `MEASURE` value.
    """
    if not threshold >= 0:
        raise ValueError(f"threshold must not be negative, not {threshold!r}")
    margin = floor(lit(Decimal(str(threshold))) * col(stddev_col), MEASURE.scale)
    return struct(
        greatest(col(mean_col) - margin, lit(-_MAX_MEASURE)).cast(MEASURE).alias("low"),
        least(col(mean_col) + margin, lit(_MAX_MEASURE)).cast(MEASURE).alias("high"),
    )


def is_outlier(value_col: str = "value", range_col: str = "normal") -> Column:
    """Return whether a value lies outside a `normal_range`."""
    return ~col(value_col).between(col(f"{range_col}.low"), col(f"{range_col}.high"))


def z_score() -> Column:
    """Return the absolute z-score of `value` against its baseline, or null if the standard deviation is 0."""
    distance = F.abs(col("value") - col("field_average"))
    return try_divide(distance.cast("double"), col("field_stddev").cast("double"))


def compute_baselines(
    values: DataFrame,
    threshold: float,
    keys: Sequence[str] = ("channel_id",),
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the mean and standard deviation of `value` (six decimals), its `normal` range and `extra_aggs` per key.

    `has_outliers` indicates whether any value in the group is outside the range.
    """
    stats = values.groupBy(*keys).agg(
        rounded_mean("value").alias("field_average"),
        rounded_stddev("value").alias("field_stddev"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        *extra_aggs,
    )
    baselines = stats.withColumn(
        "normal", normal_range("field_average", "field_stddev", threshold)
    )
    return baselines.withColumn(
        "has_outliers", is_outlier("lowest") | is_outlier("highest")
    )


def report_outliers(
    scored: DataFrame, keys: Sequence[str] = ("channel_id",)
) -> DataFrame:
    """Return the outliers among values that are already joined to their baselines."""
    return scored.filter(is_outlier()).select(
        *keys,
        "entry_id",
        "created_at",
        col("value").alias("field_value"),
        col("field_average").cast("double"),
        col("field_stddev").cast("double"),
        z_score().alias("z_score"),
    )


def detect_anomalies(
    readings: DataFrame,
    as_of: datetime,
    fields: Sequence[int] = FIELD_NUMBERS,
    threshold: float = 3.0,
    lookback_days: int = 30,
) -> DataFrame:
    """Return values more than `threshold` standard deviations from the mean of their channel and field, newest first.

    The baseline uses every value in the lookback window, including outliers. Each reading is joined once, and only to
    the baselines of its channel's fields that have outliers.
    """
    keys = ("channel_id", "field_number")
    recent_readings = recent(readings, lookback_days, as_of)
    baselines = (
        compute_baselines(
            unpivot_field_values(recent_readings, fields), threshold, keys
        )
        .filter("has_outliers")
        .groupBy("channel_id")
        .agg(
            collect_list(struct("field_number", *_BASELINE_COLUMNS)).alias(
                "suspect_fields"
            )
        )
    )
    scored = (
        join_lookup(recent_readings, baselines)
        .select("*", inline("suspect_fields"))
        .withColumn("value", field_by_number(col("field_number"), fields))
    )
    # Checkpoint first: a global sort samples its input, which would otherwise repeat the scan and join.
    return checkpointed(report_outliers(scored, keys)).orderBy(
        *keys, desc("created_at"), "entry_id"
    )


def anomaly_episodes(
    readings: DataFrame,
    as_of: datetime,
    field: int = 1,
    threshold: float = 2.5,
    lookback_days: int = 14,
) -> DataFrame:
    """Return maximal runs of consecutive anomalous values, with their length and peak z-score."""
    values = select_field_series(recent(readings, lookback_days, as_of), field)
    baselines = (
        compute_baselines(values, threshold)
        .filter("has_outliers AND field_stddev > 0")
        .select("channel_id", *_BASELINE_COLUMNS)
    )
    flagged = join_lookup(values, baselines).select(
        "channel_id",
        "created_at",
        "entry_id",
        when(is_outlier(), True).alias("anomalous"),
        when(is_outlier(), z_score()).alias("z_score"),
    )
    series = SlicedSeries.of(flagged, ["channel_id"], ["created_at", "entry_id"])
    return series.runs("anomalous", peak_z_score=col("z_score")).select(
        "channel_id",
        "first_entry_id",
        col("first_created_at").alias("started_at"),
        col("last_created_at").alias("ended_at"),
        col("length").alias("reading_count"),
        "peak_z_score",
    )


def clipped_baseline(
    readings: DataFrame,
    as_of: datetime,
    field: int = 1,
    threshold: float = 3.0,
    lookback_days: int = 30,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute each channel's mean and standard deviation after iteratively removing outliers (sigma clipping).

    Clipping prevents one extreme error code from inflating the standard deviation and masking smaller anomalies.
    A channel's remaining values are always defined by a range, so only two bounds per channel are carried between
    iterations. A channel is excluded from further iterations once it has no outliers left.
    """
    if threshold < 1:
        raise ValueError("a threshold under 1 could remove all of a channel's values")
    exact_aggs = (
        count("*").alias("kept"),
        exact_mean("value").alias("mean"),
        sample_stddev("value").alias("stddev"),
    )
    bounds = (
        greatest("lowest", "normal.low").alias("low"),
        least("highest", "normal.high").alias("high"),
    )
    iteration_results = []
    with cached(
        select_field_series(recent(readings, lookback_days, as_of), field).drop(
            "created_at"
        )
    ) as values:
        remaining = values
        for iteration in range(max_iterations + 1):
            baselines = checkpointed(
                compute_baselines(remaining, threshold, ["channel_id"], *exact_aggs)
            )
            iteration_results.append(baselines.withColumn("done", lit(iteration)))
            ranges = Lookup(
                baselines.filter("has_outliers AND field_stddev > 0").select(
                    "channel_id", *bounds
                )
            )
            if ranges.size == 0:
                break
            remaining = ranges.join(values).filter("value BETWEEN low AND high")
    return (
        reduce(DataFrame.union, iteration_results)
        .groupBy("channel_id")
        .agg(
            F.max("kept").alias("value_count"),
            F.max("done").alias("rounds"),
            (F.max("kept") - F.min("kept")).alias("removed_count"),
            max_by("mean", "done").alias("clipped_mean"),
            max_by("stddev", "done").alias("clipped_stddev"),
        )
    )


def multivariate_anomalies(
    readings: DataFrame,
    as_of: datetime,
    threshold: float = 3.0,
    lookback_days: int = 30,
    min_readings: int = 30,
) -> DataFrame:
    """Return readings whose fields 1 and 2 are jointly anomalous for their channel, by Mahalanobis distance."""
    columns = ("channel_id", "entry_id", "created_at", "field1", "field2")
    points = (
        recent(readings, lookback_days, as_of)
        .filter("field1 IS NOT NULL AND field2 IS NOT NULL")
        .select(*columns)
    )
    stddev_product = stddev_samp("field1") * stddev_samp("field2")
    channel_stats = (
        points.groupBy("channel_id")
        .agg(
            (
                (count("*") >= min_readings)
                & has_variation("field1")
                & has_variation("field2")
            ).alias("usable"),
            exact_mean("field1").alias("mean1"),
            exact_mean("field2").alias("mean2"),
            stddev_samp("field1").alias("stddev1"),
            stddev_samp("field2").alias("stddev2"),
            try_divide(covar_samp("field1", "field2"), stddev_product).alias(
                "correlation"
            ),
        )
        .filter(col("usable") & (F.abs("correlation") <= MAX_CORRELATION))
    )
    z1 = (col("field1") - col("mean1")) / col("stddev1")
    z2 = (col("field2") - col("mean2")) / col("stddev2")
    residual = (z2 - col("correlation") * z1) / sqrt(1 - col("correlation") ** 2)
    scored = join_lookup(points, channel_stats).select(
        *columns, hypot(z1, residual).alias("distance")
    )
    return scored.filter(col("distance") > threshold)

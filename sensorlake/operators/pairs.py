"""Joint analyses of paired weather and traffic channels.

Weather channels store temperature (Fahrenheit) and humidity in fields 1 and 2; traffic channels use field 1 for density.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    hour,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    try_divide,
    weekday,
    when,
)

from sensorlake.functions.statistics import exact_mean, rounded_mean, has_variation
from sensorlake.functions.times import DAY, HOUR, MINUTE, to_utc_date, period_number
from sensorlake.operators.anomalies import MAX_CORRELATION
from sensorlake.operators.selection import (
    filter_by_time_range,
    select_field_series,
    recent,
)
from sensorlake.operators.skew import Lookup, join_lookup, semi_join_channels
from sensorlake.session import checkpointed

TOLERANCE = 5 * MINUTE
# Temperature thresholds, in degrees Fahrenheit, for the Freezing and Cold conditions.
FREEZING_BELOW = 32
COLD_BELOW = 50

_PAIR_CHANNEL_COLUMNS = ["weather_channel_id", "traffic_channel_id"]


def weather_condition(temperature: Column) -> Column:
    """Classify a temperature as Freezing, Cold or Normal. Null temperatures are classified as Normal."""
    return (
        when(temperature < FREEZING_BELOW, "Freezing")
        .when(temperature < COLD_BELOW, "Cold")
        .otherwise("Normal")
    )


def time_bin(timestamp: Column, tolerance: timedelta) -> Column:
    """Return a timestamp's bin index. Bins are `2 * tolerance` wide, so a tolerance band spans two adjacent bins."""
    if tolerance <= timedelta(0):
        raise ValueError("the tolerance must be positive")
    return period_number(timestamp, 2 * tolerance)


def band_bins(timestamp: Column, tolerance: timedelta) -> Column:
    """Return the two bins that overlap the tolerance band around a timestamp, in ascending order."""
    upper_bin = time_bin(timestamp + lit(tolerance), tolerance)
    return array(upper_bin - 1, upper_bin)


def time_band_join(
    pairs: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    days: int = 7,
    tolerance: timedelta = TOLERANCE,
) -> DataFrame:
    """Join each pair's weather readings from the last `days` to its traffic readings within `tolerance`, newest first.

    Using channel and time bin as the join key keeps this an equi-join and spreads a skewed channel across tasks.
    """
    since = as_of - days * DAY
    weather = filter_by_time_range(readings, "created_at", since).select(
        col("channel_id").alias("weather_channel_id"),
        col("entry_id").alias("weather_entry_id"),
        col("created_at").alias("weather_time"),
        col("field1").alias("temperature"),
        col("field2").alias("humidity"),
    )
    traffic = _select_traffic_readings(
        pairs, filter_by_time_range(readings, "created_at", since - tolerance)
    )
    matches = (
        Lookup(pairs, ["weather_channel_id"])
        .join(weather, spread_by="weather_entry_id")
        .withColumn("bin", explode(band_bins(col("weather_time"), tolerance)))
        .join(
            traffic.withColumn("bin", time_bin(col("time"), tolerance)),
            ["traffic_channel_id", "bin"],
        )
        .filter(F.abs(col("time") - col("weather_time")) <= lit(tolerance))
        .select(
            "pair_id",
            "weather_entry_id",
            "traffic_entry_id",
            "weather_time",
            "temperature",
            "humidity",
            "traffic_density",
            weather_condition(col("temperature")).alias("weather_condition"),
        )
    )
    # Checkpoint before sorting: orderBy samples its input, which would otherwise run the join twice.
    return checkpointed(matches).orderBy(
        "pair_id", desc("weather_time"), "weather_entry_id", "traffic_entry_id"
    )


def _select_traffic_readings(pairs: DataFrame, readings: DataFrame) -> DataFrame:
    return semi_join_channels(readings, pairs.select("traffic_channel_id")).select(
        col("channel_id").alias("traffic_channel_id"),
        col("entry_id").alias("traffic_entry_id"),
        col("created_at").alias("time"),
        col("field1").alias("traffic_density"),
    )


def compute_weather_traffic_impact(
    pairs: DataFrame, readings: DataFrame, tolerance: timedelta = TOLERANCE
) -> DataFrame:
    """Aggregate traffic density per pair and weather condition over all matches within `tolerance`.

    The matches are never materialized. Each band covers a suffix of one time bin and a prefix of the next, so with
    forward and backward running aggregates per bin, each weather reading needs only two lookups.
    """
    traffic = (
        _select_traffic_readings(pairs, readings.filter(col("field1").isNotNull()))
        .groupBy("traffic_channel_id", "time")
        .agg(
            count("*").alias("count"),
            F.sum("traffic_density").alias("sum"),
            F.max("traffic_density").alias("peak"),
        )
        .withColumn("bin", time_bin(col("time"), tolerance))
    )
    bin_window = Window.partitionBy("traffic_channel_id", "bin")

    def over_band(agg_expr: Column) -> Column:
        prefix = agg_expr.over(bin_window.orderBy("time"))
        suffix = agg_expr.over(bin_window.orderBy(desc("time")))
        return when(col("is_end"), prefix).otherwise(suffix)

    condition_stats = (
        traffic.unionByName(
            _compute_band_edges(pairs, readings, tolerance), allowMissingColumns=True
        )
        .withColumns(
            {
                "count": over_band(F.sum("count")),
                "sum": over_band(F.sum("sum")),
                "peak": over_band(F.max("peak")),
            }
        )
        .filter(col("weight").isNotNull() & col("count").isNotNull())
        .groupBy(*_PAIR_CHANNEL_COLUMNS, "weather_condition")
        .agg(
            F.sum(col("count") * col("weight")).alias("match_count"),
            F.sum(col("sum") * col("weight")).alias("density_sum"),
            F.max("peak").alias("peak_density"),
        )
    )
    pair_window = Window.partitionBy(*_PAIR_CHANNEL_COLUMNS)
    overall_avg = F.sum("density_sum").over(pair_window).cast("double") / F.sum(
        "match_count"
    ).over(pair_window)
    return (
        condition_stats.withColumn(
            "avg_density", col("density_sum").cast("double") / col("match_count")
        )
        .withColumn("relative_density", try_divide(col("avg_density"), overall_avg))
        .join(pairs, _PAIR_CHANNEL_COLUMNS)
        .select(
            "pair_id",
            "weather_condition",
            "match_count",
            "avg_density",
            "peak_density",
            "relative_density",
        )
    )


def _compute_band_edges(
    pairs: DataFrame, readings: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return the start and end of each weather reading's band per traffic channel; `weight` counts duplicates."""
    weather = readings.select(
        col("channel_id").alias("weather_channel_id"),
        "entry_id",
        "created_at",
        weather_condition(col("field1")).alias("weather_condition"),
    )
    created_at = col("created_at")
    offset = lit(tolerance)
    is_end = col("edge") == 1
    return (
        join_lookup(
            weather,
            pairs.select(*_PAIR_CHANNEL_COLUMNS).distinct(),
            ["weather_channel_id"],
        )
        .groupBy(*_PAIR_CHANNEL_COLUMNS, "created_at", "weather_condition")
        .agg(count("*").alias("weight"))
        .select("*", posexplode(band_bins(created_at, tolerance)).alias("edge", "bin"))
        .withColumns(
            {
                "is_end": is_end,
                "time": when(is_end, created_at + offset).otherwise(
                    created_at - offset
                ),
            }
        )
        .drop("edge", "created_at")
    )


def _join_hourly_averages(
    pairs: DataFrame, readings: DataFrame, lags: Sequence[int], **weather_fields: str
) -> DataFrame:
    """Join hourly means of `weather_fields` to the mean `density` `lag_hours` later, per channel pair and lag."""

    def compute_hourly_means(channel_col: str, fields: dict[str, str]) -> DataFrame:
        return (
            semi_join_channels(readings, pairs.select(channel_col))
            .groupBy(
                col("channel_id").alias(channel_col),
                period_number("created_at", HOUR).alias("hour"),
            )
            .agg(
                *(exact_mean(field).alias(name) for name, field in fields.items()),
                array_min(array(*map(count, fields.values()))).alias("fewest_values"),
            )
            .filter(col("fewest_values") > 0)
            .drop("fewest_values")
        )

    return (
        compute_hourly_means("weather_channel_id", weather_fields)
        .join(pairs.select(*_PAIR_CHANNEL_COLUMNS).distinct(), "weather_channel_id")
        .withColumn("lag_hours", explode(lit(list(lags))))
        .withColumn("hour", col("hour") + col("lag_hours"))
        .join(
            compute_hourly_means("traffic_channel_id", {"density": "field1"}),
            ["traffic_channel_id", "hour"],
        )
    )


def compute_weather_traffic_correlation(
    pairs: DataFrame,
    readings: DataFrame,
    lags: Sequence[int] = (0, 1, 2, 3),
    min_hours: int = 3,
) -> DataFrame:
    """Compute the Pearson correlation of hourly temperature and traffic density `lag_hours` later, per pair and lag."""
    stddev_product = stddev_pop("temperature") * stddev_pop("density")
    is_defined = (
        (count("*") >= min_hours)
        & has_variation("temperature")
        & has_variation("density")
    )
    correlations = (
        _join_hourly_averages(pairs, readings, lags, temperature="field1")
        .groupBy(*_PAIR_CHANNEL_COLUMNS, "lag_hours")
        .agg(
            count("*").alias("paired_hours"),
            when(
                is_defined,
                try_divide(covar_pop("temperature", "density"), stddev_product),
            ).alias("correlation"),
        )
    )
    return (
        pairs.withColumn("lag_hours", explode(lit(list(lags))))
        .join(correlations, [*_PAIR_CHANNEL_COLUMNS, "lag_hours"], "left")
        .fillna(0, ["paired_hours"])
        .select("pair_id", "lag_hours", "paired_hours", "correlation")
    )


def fit_traffic_weather_model(
    pairs: DataFrame, readings: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Fit a least-squares regression of hourly traffic density on temperature and humidity for each pair.

    All pairs are solved at once from their covariances. The fit is null if a pair has fewer than `min_hours` hours
    of data, if either predictor is constant, or if the predictors are collinear.
    """
    pair_window = Window.partitionBy(*_PAIR_CHANNEL_COLUMNS)
    temperature = col("temperature")
    humidity = col("humidity")
    density = col("density")

    def covariance(x: Column, y: Column) -> Column:
        return covar_pop(x, y).over(pair_window)

    feature_cov = covariance(temperature, humidity)
    var_product = covariance(temperature, temperature) * covariance(humidity, humidity)

    def coefficient(feature: Column, other: Column) -> Column:
        numerator = (
            covariance(feature, density) * covariance(other, other)
            - covariance(other, density) * feature_cov
        )
        return when(
            feature_cov**2 <= MAX_CORRELATION**2 * var_product,
            try_divide(numerator, var_product - feature_cov**2),
        )

    uncentered_residual = (
        density
        - col("temperature_coef") * temperature
        - col("humidity_coef") * humidity
    )
    is_defined = (
        (count("*") >= min_hours)
        & has_variation("temperature")
        & has_variation("humidity")
    )
    fit_exprs = {
        "intercept": avg(uncentered_residual),
        "temperature_coef": F.max("temperature_coef"),
        "humidity_coef": F.max("humidity_coef"),
        "rmse": stddev_pop(uncentered_residual),
    }
    models = (
        _join_hourly_averages(
            pairs, readings, [0], temperature="field1", humidity="field2"
        )
        .select(
            "*",
            coefficient(temperature, humidity).alias("temperature_coef"),
            coefficient(humidity, temperature).alias("humidity_coef"),
        )
        .groupBy(*_PAIR_CHANNEL_COLUMNS)
        .agg(
            count("*").alias("training_hours"),
            *(when(is_defined, expr).alias(name) for name, expr in fit_exprs.items()),
        )
    )
    return (
        pairs.join(models, _PAIR_CHANNEL_COLUMNS, "left")
        .fillna(0, ["training_hours"])
        .select("pair_id", "training_hours", *fit_exprs)
    )


def find_rush_hours(
    pairs: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    days: int = 30,
    top_n: int = 3,
) -> DataFrame:
    """Return each traffic channel's `top_n` hours of the day by mean density, separately for weekdays and weekends."""
    day_type = when(weekday(to_utc_date("created_at")) >= 5, "weekend").otherwise(
        "weekday"
    )
    rank_window = Window.partitionBy("channel_id", "day_type").orderBy(
        desc("avg_density"), "hour_of_day"
    )
    return (
        semi_join_channels(
            select_field_series(recent(readings, days, as_of), 1),
            pairs.select("traffic_channel_id"),
        )
        .groupBy(
            "channel_id",
            day_type.alias("day_type"),
            hour("created_at").alias("hour_of_day"),
        )
        .agg(
            rounded_mean("value").alias("avg_density"),
            count("value").alias("observations"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "channel_id",
            "day_type",
            "place",
            "hour_of_day",
            "avg_density",
            "observations",
        )
    )

"""Predictive maintenance: estimate the probability that a channel active today sends no readings tomorrow."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    log1p,
    unix_date,
)

from sensorlake.functions.times import DAY, to_utc_date, elapsed
from sensorlake.operators.quality import daily_counts
from sensorlake.operators.selection import filter_by_time_range
from sensorlake.session import checkpointed

HISTORY_DAYS = 7
_REG_PARAM = 0.001
# Floating-point sums across partitions vary slightly between runs. Rounding the weights keeps risk scores reproducible.
_WEIGHT_DECIMALS = 6


def _build_features() -> dict[str, Column]:
    """Build the feature expressions for a channel and day, using only that day and earlier days."""
    by_day = Window.partitionBy("channel_id").orderBy(unix_date("reading_date"))
    last_week = by_day.rangeBetween(-HISTORY_DAYS, -1)
    count = col("total_readings")
    idle_days = col("quiet_days")
    return {
        "quiet_evening": idle_days,
        "overdue": log1p(idle_days * coalesce(avg(count).over(last_week), count)),
        "volume": log(count),
        "volume_change": log(count / coalesce(avg(count).over(last_week), count)),
        "regularity": F.count("*").over(last_week) / HISTORY_DAYS,
        "reported_yesterday": F.count("*")
        .over(by_day.rangeBetween(-1, -1))
        .cast("double"),
        "missing_share": col("missing_readings") / count,
        "negative_share": col("out_of_range_readings") / count,
        "status_share": col("status_readings") / count,
    }


def build_silence_examples(readings: DataFrame) -> DataFrame:
    """Return features per channel and day with readings, labeled `went_silent` if the next day has none."""
    next_midnight = (to_utc_date(F.max("created_at")) + 1).cast("timestamp_ntz")
    daily_stats = daily_counts(
        readings,
        elapsed(F.max("created_at"), next_midnight, DAY).alias("quiet_days"),
        count_if(col("status") != "").alias("status_readings"),
    ).withColumnRenamed("check_date", "reading_date")
    next_day = (
        Window.partitionBy("channel_id")
        .orderBy(unix_date("reading_date"))
        .rangeBetween(1, 1)
    )
    features = (feature.alias(name) for name, feature in _build_features().items())
    return daily_stats.select(
        "channel_id",
        "reading_date",
        (F.count("*").over(next_day) == 0).alias("went_silent"),
        *features,
    )


def fit_risk_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as an expression over the features.

    Falls back to the smoothed base rate if the examples do not contain both classes.
    """
    total_count, silent_count = examples.agg(
        F.count("*"), count_if("went_silent")
    ).first()
    if silent_count in (0, total_count):
        return lit((silent_count + 1) / (total_count + 2))
    names = list(_build_features())
    labeled = examples.withColumn("label", col("went_silent").cast("double"))
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, tol=1e-4
    ).fit(VectorAssembler(inputCols=names, outputCol="features").transform(labeled))
    terms = (
        round(float(weight), _WEIGHT_DECIMALS) * col(name)
        for weight, name in zip(model.coefficients, names)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, _WEIGHT_DECIMALS)))))


def silence_risk(
    readings: DataFrame, train_until: date, first_day: date, last_day: date
) -> DataFrame:
    """Train on the days through `train_until`, then score each channel's daily risk from `first_day` to `last_day`."""
    if train_until >= first_day:
        raise ValueError("training must end before the first scored day")
    day = col("reading_date")
    history = filter_by_time_range(
        readings, "created_at", until=datetime.combine(last_day, time()) + 2 * DAY
    )
    examples = checkpointed(build_silence_examples(history))
    risk = fit_risk_model(examples.filter(day <= train_until))
    return examples.filter(day.between(first_day, last_day)).select(
        "channel_id", day, "went_silent", risk.alias("risk")
    )

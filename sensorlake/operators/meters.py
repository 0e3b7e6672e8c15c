"""Consumption for utility meters, which report cumulative totals rather than instantaneous values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, lower, struct, trim, when

from sensorlake.functions.fields import field_by_number
from sensorlake.functions.times import to_utc_date
from sensorlake.operators.selection import unpivot_field_labels
from sensorlake.operators.skew import join_lookup

METER_LABEL = "meter total"


def compute_meter_consumption(
    channels: DataFrame, readings: DataFrame, label: str = METER_LABEL
) -> DataFrame:
    """Compute each meter's daily closing value and its consumption over the `days_covered` since the previous one.

    A meter is a field whose trimmed label matches `label`, ignoring case. Consumption is null for a meter's first row
    and when the total decreases, e.g. after a reset. The window runs over daily aggregates, so its partition size is
    bounded by the number of days.
    """
    meters = (
        unpivot_field_labels(channels)
        .filter(lower(trim("label")) == label.lower())
        .drop("label")
    )
    meter_window = Window.partitionBy("channel_id", "field_number").orderBy(
        "reading_date"
    )
    delta = col("closing_value") - lag("closing_value").over(meter_window)
    return (
        join_lookup(readings, meters)
        .withColumn("value", field_by_number(col("field_number")))
        .filter(col("value").isNotNull())
        .groupBy(
            "channel_id",
            "field_number",
            to_utc_date("created_at").alias("reading_date"),
        )
        .agg(
            F.max(struct("created_at", "entry_id", "value"))["value"].alias(
                "closing_value"
            )
        )
        .withColumn(
            "days_covered",
            datediff("reading_date", lag("reading_date").over(meter_window)),
        )
        .withColumn("consumption", when(delta >= 0, delta))
    )

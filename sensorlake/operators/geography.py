"""Aggregate sensor readings by geographic region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    floor,
    lower,
    trim,
)

from sensorlake.functions.fields import field_by_number
from sensorlake.functions.statistics import mean
from sensorlake.functions.times import to_utc_date
from sensorlake.operators.skew import join_lookup
from sensorlake.schemas import LABELS


def has_coordinates() -> Column:
    """Check that a channel has both coordinates. Excludes (0, 0), which devices with no configured location report."""
    return F.abs("latitude") + F.abs("longitude") > 0


def compare_regions(channels: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute daily temperature statistics per one-degree grid cell, weighting each active channel equally."""
    field_number = array_position(
        array(*(lower(trim(label)) for label in LABELS)), "temperature"
    )
    temperature_channels = (
        channels.filter(col("is_active") & has_coordinates())
        .select(
            "channel_id",
            field_number.cast("int").alias("slot"),
            floor("latitude").cast("int").alias("cell_lat"),
            floor("longitude").cast("int").alias("cell_lon"),
        )
        .filter(col("slot") > 0)
    )
    return (
        join_lookup(readings, temperature_channels)
        .withColumn("temperature", field_by_number(col("slot")))
        .groupBy(
            "cell_lat",
            "cell_lon",
            to_utc_date("created_at").alias("reading_date"),
            "channel_id",
        )
        .agg(mean("temperature").alias("temperature"))
        .filter(col("temperature").isNotNull())
        .groupBy("cell_lat", "cell_lon", "reading_date")
        .agg(
            count("*").alias("channel_count"),
            avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
        )
    )

"""Stream-stream band join of each channel pair's weather and traffic readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import HOUR, SECOND, to_zoned_timestamp
from sensorlake.operators.pairs import TOLERANCE, band_bins, time_bin
from sensorlake.operators.skew import Lookup
from sensorlake.schemas import LONG, MEASURE, TIMESTAMP_NTZ, build_struct
from sensorlake.store import Store
from sensorlake.streaming.batches import scheduled_writer

_MATCHES_SCHEMA = build_struct(
    pair_id=LONG,
    weather_entry_id=LONG,
    traffic_entry_id=LONG,
    weather_time=TIMESTAMP_NTZ,
    traffic_time=TIMESTAMP_NTZ,
    temperature=MEASURE,
    traffic_density=MEASURE,
)


def read_matches(store: Store) -> DataFrame:
    """Read the matches committed by `join_pairs`."""
    return store.spark.read.schema(_MATCHES_SCHEMA).parquet(
        f"{store.root}/live_matches"
    )


def join_pairs(
    readings: DataFrame,
    store: Store,
    pairs: DataFrame,
    every: timedelta | None = None,
    tolerance: timedelta = TOLERANCE,
    max_delay: timedelta = 2 * HOUR,
) -> StreamingQuery:
    """Join each pair's weather and traffic readings within `tolerance`, in any arrival order, and append the matches.

    Only readings ingested within `max_delay` after creation are joined. In a stream ordered by ingestion time they are
    at most that far out of order, so a watermark can bound the join state without dropping matches.
    State is keyed by traffic channel and time bin, so a hot channel is spread across tasks and its readings are held
    once regardless of how many pairs it is in. Hot channels are detected from the readings already in the store.
    """
    ingestion_delay = col("imported_at") - col("created_at")
    on_time_readings = (
        readings.filter(ingestion_delay.between(lit(timedelta(0)), lit(max_delay)))
        .withColumn("event_time", to_zoned_timestamp("created_at"))
        .withWatermark("event_time", f"{(max_delay + SECOND).total_seconds()} seconds")
    )

    def build_join_side(
        side: str, value_column: str, channels: DataFrame, how: str
    ) -> DataFrame:
        lookup = Lookup(channels.withColumnRenamed(f"{side}_channel_id", "channel_id"))
        return lookup.join(on_time_readings, how, like=store.readings.read()).select(
            *lookup.rows.drop("channel_id").columns,
            col("channel_id").alias(f"{side}_channel"),
            col("entry_id").alias(f"{side}_entry_id"),
            col("created_at").alias(f"{side}_time"),
            col("event_time").alias(f"{side}_event"),
            col("field1").alias(value_column),
        )

    weather = build_join_side("weather", "temperature", pairs, "inner")
    weather = weather.withColumn(
        "bin", explode(band_bins(col("weather_time"), tolerance))
    )
    traffic = build_join_side(
        "traffic", "traffic_density", pairs.select("traffic_channel_id"), "left_semi"
    )
    traffic = traffic.withColumn(
        "traffic_bin", time_bin(col("traffic_time"), tolerance)
    )
    tolerance_interval = expr(f"INTERVAL {tolerance.total_seconds()} SECONDS")
    join_condition = (
        (col("traffic_channel_id") == col("traffic_channel"))
        & (col("bin") == col("traffic_bin"))
        & (col("traffic_event") >= col("weather_event") - tolerance_interval)
        & (col("traffic_event") <= col("weather_event") + tolerance_interval)
    )
    matches = weather.join(traffic, join_condition).select(*_MATCHES_SCHEMA.names)
    writer = scheduled_writer(matches, store.progress_folder("live_matches"), every)
    return writer.format("parquet").start(f"{store.root}/live_matches")

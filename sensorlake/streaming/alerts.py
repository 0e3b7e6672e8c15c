"""Streaming anomaly alerts based on precomputed baselines."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import DAY, to_time_column
from sensorlake.operators.anomalies import compute_baselines, report_outliers
from sensorlake.operators.selection import filter_by_time_range, select_field_series
from sensorlake.operators.skew import Lookup
from sensorlake.schemas import (
    DEVIATION,
    DOUBLE,
    LONG,
    MEASURE,
    TIMESTAMP_NTZ,
    build_struct,
)
from sensorlake.store import Batch, Store, Table
from sensorlake.streaming.batches import for_each_batch

_BASELINES_SCHEMA = build_struct(
    channel_id=LONG,
    field_average=MEASURE,
    field_stddev=DEVIATION,
    normal=build_struct(low=MEASURE, high=MEASURE),
    valid_from=TIMESTAMP_NTZ,
)
_ALERTS_SCHEMA = build_struct(
    channel_id=LONG,
    entry_id=LONG,
    created_at=TIMESTAMP_NTZ,
    field_value=MEASURE,
    field_average=DOUBLE,
    field_stddev=DOUBLE,
    z_score=DOUBLE,
)


def get_baselines_table(store: Store, field: int = 1) -> Table:
    """Return the table written by `store_baselines`."""
    return store.table(f"field{field}_baselines", _BASELINES_SCHEMA)


def get_alerts_table(store: Store, field: int = 1) -> Table:
    """Return the table written by `raise_alerts`."""
    return store.table(f"field{field}_alerts", _ALERTS_SCHEMA, "created_at")


def store_baselines(
    readings: DataFrame,
    store: Store,
    until: datetime,
    field: int = 1,
    lookback_days: int = 30,
    threshold: float = 3.0,
) -> None:
    """Store each channel's baseline (mean +/- `threshold` standard deviations) for the `lookback_days` before `until`.

    Channels with zero variance get no baseline, and therefore no alerts.
    """
    series = select_field_series(
        filter_by_time_range(
            readings, "created_at", until - lookback_days * DAY, until
        ),
        field,
    )
    baselines = (
        compute_baselines(series, threshold)
        .filter(col("field_stddev") > 0)
        .withColumn("valid_from", to_time_column(until))
    )
    get_baselines_table(store, field).update(lambda _existing_df: baselines)


def raise_alerts(
    readings: DataFrame, store: Store, every: timedelta | None = None, field: int = 1
) -> StreamingQuery:
    """Append an alert for each reading outside its channel's baseline range and created at or after `valid_from`."""

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        baselines = Lookup(get_baselines_table(store, field).read())
        joined_df = baselines.join(batch_df).filter(
            col("created_at") >= col("valid_from")
        )
        get_alerts_table(store, field).append(report_outliers(joined_df), batch)

    return for_each_batch(
        select_field_series(readings, field),
        score_batch,
        store.progress_folder(f"field{field}_alerts"),
        every,
    )

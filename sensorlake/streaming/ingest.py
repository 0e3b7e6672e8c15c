"""Streaming ingestion of polls from the landing zone."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import now
from sensorlake.jobs import ingest
from sensorlake.jobs.rollups import refresh_rollups
from sensorlake.session import checkpointed
from sensorlake.store import Batch, Store
from sensorlake.streaming.batches import for_each_batch

TRIGGER_INTERVAL = timedelta(minutes=15)


def ingest_polls(
    lines: DataFrame,
    store: Store,
    read_roster: Callable[[], DataFrame],
    every: timedelta | None = TRIGGER_INTERVAL,
    clock: Callable[[], datetime] = now,
) -> StreamingQuery:
    """Run the scheduled roster load on each micro-batch of raw lines, using the poll time as `imported_at`.

    The stored keys serve as deduplication state. They never expire, so replaying a batch adds no readings. The roster
    is reloaded for each batch, so edits take effect without a restart.
    """

    def load_batch(batch_lines: DataFrame, _batch: Batch) -> None:
        as_of = clock()
        polls = ingest.unfinished(
            store, ingest.receive_polls(store, checkpointed(batch_lines))
        )
        outcomes = ingest.load_roster(
            store, read_roster(), polls, as_of, imported_at=col("polled_at")
        )
        refresh_rollups(store, as_of, outcomes.filter(col("outcome") == "loaded"))
        ingest.log_outcomes(store, outcomes, clock())

    return for_each_batch(lines, load_batch, store.progress_folder("ingest"), every)

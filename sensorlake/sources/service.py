"""A distributed source for the web service. Calls are spread across executors under a shared rate limit."""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when, xxhash64
from pyspark.sql.types import StructType

from sensorlake.functions.documents import classify_request_error, is_good
from sensorlake.functions.fields import field_name
from sensorlake.functions.times import to_time_column
from sensorlake.operators.metadata import parse_channel_info
from sensorlake.operators.selection import filter_accepted
from sensorlake.schemas import INT, POLLS, PROBES, STRING, TIMESTAMP_NTZ, build_struct
from sensorlake.session import get_broadcast_row_limit, checkpointed
from sensorlake.sources.transport import ENDPOINT_PATHS, Transport

_REQUEST_KEY = ["run_at", "channel_id"]
_RESPONSE_SCHEMA = build_struct(called_at=TIMESTAMP_NTZ, status=INT, body=STRING)
# A feed can be a megabyte, so responses are yielded in small batches.
_RESPONSES_PER_BATCH = 128


@dataclass(frozen=True)
class ServiceOptions:
    """Service client options. `requests_per_second` is the rate limit across all `workers`; None disables it."""

    workers: int = 8
    requests_per_second: float | None = 1.0
    api_keys: Mapping[int, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.workers < 1 or (
            self.requests_per_second is not None and self.requests_per_second <= 0
        ):
            raise ValueError("workers and requests_per_second must be positive")


def call_service(
    calls: DataFrame, transport: Transport, options: ServiceOptions = ServiceOptions()
) -> DataFrame:
    """Execute the calls and add `called_at`, `status` and `body` columns. A failed call affects only its own row.

    Responses are checkpointed, so reusing them or losing an executor later doesn't call the service again.
    """
    spark = calls.sparkSession
    if len(options.api_keys) > get_broadcast_row_limit(spark):
        raise ValueError(
            "there are too many access keys to send to every worker; split the roster among pollers"
        )
    send = transport.sender()
    workers = options.workers
    api_keys = dict(options.api_keys)
    interval_seconds = (
        1 / options.requests_per_second if options.requests_per_second else 0.0
    )
    batch_size = _RESPONSES_PER_BATCH

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Stagger workers to share the rate limit: each starts at its own offset, then sends every `workers` intervals.
        next_request_at = (
            time.monotonic() + interval_seconds * TaskContext.get().partitionId()
        )
        for batch in batches:
            for offset in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(offset, batch_size)
                responses = []
                for channel_id, request in zip(
                    chunk["channel_id"].to_pylist(), chunk["request"].to_pylist()
                ):
                    time.sleep(max(next_request_at - time.monotonic(), 0))
                    next_request_at = time.monotonic() + interval_seconds * workers
                    responses.append(
                        (
                            time.time_ns() // 1000,
                            *send(request, api_keys.get(channel_id)),
                        )
                    )
                timestamps, statuses, bodies = zip(*responses)
                yield (
                    chunk.drop_columns("request")
                    .append_column(
                        "called_at", pa.array(timestamps, pa.timestamp("us"))
                    )
                    .append_column("status", pa.array(statuses, pa.int32()))
                    .append_column("body", pa.array(bodies, pa.string()))
                )

    partitioned_calls = (
        transport.prepare(calls).select(*calls.columns, "request").repartition(workers)
    )
    return checkpointed(
        partitioned_calls.mapInArrow(
            send_requests, StructType([*calls.schema, *_RESPONSE_SCHEMA])
        )
    )


def with_errors(responses: DataFrame) -> DataFrame:
    """Add an `error` column with the failure reason, and set `body` to null for failed calls."""
    classified = responses.withColumn(
        "error", classify_request_error("status", is_good("status", "body"))
    )
    return classified.withColumn("body", when(col("error").isNull(), col("body")))


def build_calls(
    channels: DataFrame,
    endpoints: Sequence[str] = tuple(ENDPOINT_PATHS),
    field: int = 1,
) -> DataFrame:
    """Build one call per row of `channels` and endpoint. `field` applies only to the single-field endpoint."""
    field_name(field)
    if not endpoints or not set(endpoints) <= set(ENDPOINT_PATHS):
        raise ValueError(f"endpoints must be among {', '.join(ENDPOINT_PATHS)}")
    calls = channels.select(
        "channel_id", explode(lit(list(endpoints))).alias("endpoint")
    )
    return calls.withColumn("field_number", when(col("endpoint") == "field", field))


def with_poll_id(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a `poll_id` that is a 64-bit hash of `run_at`, `channel_id` and any `extra_columns`.

    The id is independent of other rows, so pollers that share a clock and split the roster need not coordinate ids.
    """
    return requests.withColumn(
        "poll_id", xxhash64("run_at", col("channel_id").cast("long"), *extra_columns)
    )


def poll_channels(
    due_channels: DataFrame,
    transport: Transport,
    options: ServiceOptions = ServiceOptions(),
) -> DataFrame:
    """For each distinct `run_at` and `channel_id`, fetch the metadata and, only if that is valid, the feed."""
    info = _fetch_endpoint(
        due_channels.select(*_REQUEST_KEY).distinct(), "info", transport, options
    )
    feeds = _fetch_endpoint(
        filter_accepted(parse_channel_info(info)).select(*_REQUEST_KEY),
        "feed",
        transport,
        options,
    ).drop("called_at")
    return (
        with_poll_id(info.join(feeds, _REQUEST_KEY, "left"))
        .withColumnRenamed("called_at", "polled_at")
        .to(POLLS)
    )


def probe_channels(
    candidates: DataFrame,
    transport: Transport,
    run_at: datetime,
    options: ServiceOptions = ServiceOptions(),
) -> DataFrame:
    """Fetch the metadata and the last entry of each candidate, as rows of `probes`."""
    requests = candidates.select(
        to_time_column(run_at).alias("run_at"), "channel_id"
    ).distinct()
    info, last_entries = (
        _fetch_endpoint(requests, endpoint, transport, options)
        for endpoint in ("info", "last")
    )
    responses = with_poll_id(info.drop("called_at").join(last_entries, _REQUEST_KEY))
    return responses.withColumnsRenamed(
        {"poll_id": "probe_id", "called_at": "probed_at"}
    ).to(PROBES)


def _fetch_endpoint(
    requests: DataFrame, endpoint: str, transport: Transport, options: ServiceOptions
) -> DataFrame:
    responses = call_service(
        requests.withColumn("endpoint", lit(endpoint)), transport, options
    ).drop("endpoint")
    return responses.withColumnsRenamed(
        {column: f"{endpoint}_{column}" for column in ("status", "body")}
    )

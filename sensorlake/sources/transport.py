"""Transports that call the live service over HTTP or replay recorded responses."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    stack,
    struct,
    when,
)

MAX_RESULTS = 8000
# Endpoint paths, relative to the service's base URL.
ENDPOINT_PATHS = {
    "info": "/channels/%d.json",
    "feed": "/channels/%d/feeds.json?results={results}",
    "last": "/channels/%d/feeds/last.json",
    "field": "/channels/%d/fields/%d.json?results={results}",
}

# Takes a call's `request` and its channel's API key. Returns the HTTP status (None if there was no response) and the body.
Sender = Callable[[Any, str | None], tuple[int | None, str | None]]


class Transport(Protocol):
    """Executes calls: rows with a `channel_id`, an `endpoint` and, for the single-field endpoint, a `field_number`."""

    def prepare(self, calls: DataFrame) -> DataFrame:
        """Add a `request` column with the sender's input for each call."""

    def sender(self) -> Sender:
        """Return the function that executors run for each call. It is serialized, so it must not capture a DataFrame."""


@dataclass(frozen=True)
class HttpTransport:
    """Calls the service at `base_url`. Feeds contain the latest `results` entries."""

    base_url: str
    results: int = 100
    timeout_seconds: float = 10.0
    open_url: Callable = urllib.request.urlopen

    def __post_init__(self) -> None:
        if not 1 <= self.results <= MAX_RESULTS:
            raise ValueError(
                f"results must be from 1 to {MAX_RESULTS}, not {self.results!r}"
            )

    def prepare(self, calls: DataFrame) -> DataFrame:
        """Add each call's URL. API keys are appended at send time, so they never appear in rows or query plans."""
        path_columns = [
            name for name in ("channel_id", "field_number") if name in calls.columns
        ]
        templates = {
            name: path.format(results=self.results)
            for name, path in ENDPOINT_PATHS.items()
        }
        paths = (
            when(col("endpoint") == name, format_string(templates[name], *path_columns))
            for name in ENDPOINT_PATHS
        )
        return calls.withColumn(
            "request", concat(lit(self.base_url.rstrip("/")), coalesce(*paths))
        )

    def sender(self) -> Sender:
        """Return a sender that never retries. The next poll overlaps this one, so a retry would only waste request quota."""
        open_url = self.open_url
        timeout = self.timeout_seconds

        def send(url: str, api_key: str | None) -> tuple[int | None, str | None]:
            if api_key:
                url += ("&" if "?" in url else "?") + urllib.parse.urlencode(
                    {"api_key": api_key}
                )
            try:
                with open_url(url, timeout=timeout) as response:
                    return response.status, response.read().decode(errors="replace")
            except urllib.error.HTTPError as http_error:
                # Discard the body: an error page may echo the URL and leak the API key.
                return http_error.code, None
            except (OSError, http.client.HTTPException):
                return None, None

        return send


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the `status` and `body` of the recording that matches each call on the join `keys`, if there is one."""

    recordings: DataFrame
    keys: Sequence[str] = ("origin", "request_id", "endpoint")

    def prepare(self, calls: DataFrame) -> DataFrame:
        """Join each call to its recording, so that executors only need the recordings for their own calls."""
        responses = self.recordings.select(
            *self.keys, struct("status", "body").alias("request")
        )
        return calls.join(responses, list(self.keys), "left")

    def sender(self) -> Sender:
        """Return a sender that replays the joined recording."""
        return lambda recording, _api_key: (
            (recording["status"], recording["body"]) if recording else (None, None)
        )


def extract_recorded_calls(polls: DataFrame, probes: DataFrame) -> DataFrame:
    """Deduplicate polls and probes, then unpivot each into two rows, one per call with its recorded response."""

    def unpivot_calls(
        df: DataFrame, origin: str, time_column: str, endpoints: Sequence[str]
    ) -> DataFrame:
        stack_columns = [
            column
            for name in endpoints
            for column in (lit(name), col(f"{name}_status"), col(f"{name}_body"))
        ]
        return df.dropDuplicates([f"{origin}_id"]).select(
            lit(origin).alias("origin"),
            col(f"{origin}_id").alias("request_id"),
            "channel_id",
            col(time_column).alias("called_at"),
            stack(lit(len(endpoints)), *stack_columns).alias(
                "endpoint", "status", "body"
            ),
        )

    poll_calls = unpivot_calls(polls, "poll", "polled_at", ["info", "feed"])
    return poll_calls.union(
        unpivot_calls(probes, "probe", "probed_at", ["info", "last"])
    )

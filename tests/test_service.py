"""Tests for the web service source, using a stubbed network. All URLs and API keys are fake."""

import io
import json
import urllib.error

import pytest

from sensorlake.operators.polling import get_due_channels
from sensorlake.sources import service
from sensorlake.sources.service import ServiceOptions
from sensorlake.sources.transport import HttpTransport
from tests.builders import NOW, sorted_values, time, values

BASE_URL = "https://sensors.invalid"
UNTHROTTLED_OPTIONS = ServiceOptions(workers=2, requests_per_second=None)


@pytest.fixture
def network():
    """Return a stub opener that echoes the URL and timeout. Channel 4 raises a 404, 5 times out and 6 returns HTML."""

    def open_url(url, timeout):
        if "/channels/4" in url:
            raise urllib.error.HTTPError(
                url, 404, "not found", {}, io.BytesIO(url.encode())
            )
        if "/channels/5" in url:
            raise TimeoutError
        url_without_key, _, api_key = url.partition("api_key=")
        payload = {
            "url": url_without_key,
            "allowed": api_key == "made+up%26key",
            "timeout": timeout,
        }
        response = io.BytesIO(
            b"<html>\xff" if "/channels/6" in url else json.dumps(payload).encode()
        )
        response.status = 200
        return response

    return open_url


def test_builds_expected_url_for_each_endpoint(make, network):
    transport = HttpTransport(f"{BASE_URL}/", results=20, open_url=network)
    responses = service.call_service(
        service.build_calls(make.channels(1), field=3), transport, UNTHROTTLED_OPTIONS
    )
    bodies = dict(values(responses, "endpoint", "body"))
    assert {endpoint: json.loads(body)["url"] for endpoint, body in bodies.items()} == {
        "info": f"{BASE_URL}/channels/1.json",
        "feed": f"{BASE_URL}/channels/1/feeds.json?results=20",
        "last": f"{BASE_URL}/channels/1/feeds/last.json",
        "field": f"{BASE_URL}/channels/1/fields/3.json?results=20",
    }
    assert json.loads(bodies["info"])["timeout"] == 10


def test_api_keys_and_failures_are_isolated_per_channel(make, network):
    options = ServiceOptions(
        2, None, api_keys={1: "made up&key", 2: "", 4: "made up&key"}
    )
    calls = service.build_calls(make.channels(1, 2, 3, 4, 5, 6), ["feed"])
    responses = service.call_service(
        calls, HttpTransport(BASE_URL, open_url=network), options
    )
    result = sorted_values(
        service.with_errors(responses), "channel_id", "error", "body"
    )
    assert [
        (error, body and json.loads(body)["allowed"]) for _, error, body in result
    ] == [
        (None, True),
        (None, False),
        (None, False),
        ("http_error", None),
        ("no_response", None),
        ("bad_body", None),
    ]
    assert "made" not in f"{responses.collect()} {options}"


def test_workers_share_rate_limit_and_send_each_request_once(make, network):
    calls = service.build_calls(make.channels(*range(10, 16)))
    options = ServiceOptions(3, requests_per_second=12)
    responses = service.call_service(
        calls, HttpTransport(BASE_URL, open_url=network), options
    )
    call_times = sorted_values(responses, "called_at")
    assert (
        len(call_times) == 24
        and (call_times[-1] - call_times[0]).total_seconds() >= (24 - 3) / 12
    )
    assert sorted_values(responses, "called_at") == call_times


@pytest.mark.parametrize(
    "build",
    [
        lambda: HttpTransport(BASE_URL, results=8001),
        lambda: service.build_calls(None, field=9),
        lambda: ServiceOptions(requests_per_second=0),
        lambda: service.build_calls(None, ["status"]),
    ],
)
def test_rejects_invalid_request_parameters(build):
    with pytest.raises(ValueError):
        build()


def test_simultaneous_probes_of_different_channels_get_distinct_ids(make, network):
    transport = HttpTransport(BASE_URL, open_url=network)
    first, second = (
        service.probe_channels(
            make.channels(channel_id, channel_id), transport, NOW, UNTHROTTLED_OPTIONS
        )
        for channel_id in (1, 4)
    )
    probes = first.union(second).dropDuplicates(["probe_id"])
    assert sorted_values(probes, "channel_id", "info_status", "last_status") == [
        (1, 200, 200),
        (4, 404, 404),
    ]


@pytest.mark.parametrize(
    ("run_at", "due"), [("10:05", 1), ("10:15", 3), ("00:00", 4), ("02:00", 5)]
)
def test_channels_are_due_once_per_interval(make, run_at, due):
    intervals = enumerate([5, None, 0, 60, 1440])
    roster = make.roster(
        *(
            {"channel_id": channel_id, "poll_minutes": minutes}
            for channel_id, minutes in intervals
        )
    )
    assert sorted_values(
        get_due_channels(roster, time(f"2025-03-12 {run_at}")), "channel_id"
    ) == list(range(due))

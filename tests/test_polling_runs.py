"""Tests for fetch-and-load polling jobs, using a fake service with synthetic responses."""

import pytest

from sensorlake.jobs import polling
from sensorlake.sources.service import ServiceOptions
from tests.builders import NOW, make_entry, make_fake_transport, sorted_values, values

UNTHROTTLED_OPTIONS = ServiceOptions(workers=2, requests_per_second=None)


@pytest.fixture
def call_log(tmp_path):
    return tmp_path / "calls.txt"


def calls(call_log):
    return len(call_log.read_text().splitlines())


def test_pollers_with_same_run_time_load_all_channels_and_log_api_calls(
    store, make, call_log
):
    transport = make_fake_transport(
        {1: [make_entry(1), make_entry(None)], 2: [make_entry(1)], 3: []}, call_log
    )
    rosters = make.roster(1, 4, {"channel_id": 5, "enabled": False}), make.roster(
        2, 3, 3
    )
    for roster in (*rosters, rosters[0]):
        report = polling.fetch_and_load(
            store, roster, transport, NOW, UNTHROTTLED_OPTIONS
        )
    assert values(report) == [(NOW, 5, 4, 1, 7, 3, 1, 2)] and calls(call_log) == 7
    assert sorted_values(store.readings.read(), "channel_id") == [1, 2]
    assert (store.quarantine.read().count(), store.rollups.read().count()) == (1, 4)


def test_interrupted_adaptive_run_completes_on_retry(store, make, outage):
    run_args = (
        store,
        make.roster(1),
        make_fake_transport({1: [make_entry(1)]}),
        NOW,
        UNTHROTTLED_OPTIONS,
    )
    with outage(store.readings, after_write=True):
        polling.poll_adaptively(*run_args)
    assert values(polling.poll_adaptively(*run_args), "outcome", "inserted") == [
        ("loaded", 1)
    ]
    assert store.rollups.read().count() == 2


def test_fetch_fields_casts_values_and_records_failures(store, make):
    labels = {"field1_name": "Level", "field2_name": "", "field3_name": " "}
    channels = make.channels(labels, {"field8_name": "Flow"})
    transport = make_fake_transport(
        {
            1: [
                make_entry(1, field1="2.5", field2="inf", field3="inf"),
                make_entry(2, field1="n/a"),
            ]
        }
    )
    result = polling.fetch_fields(store, channels, transport, NOW, UNTHROTTLED_OPTIONS)
    assert sorted_values(result, "field_number", "position", "field_value") == [
        (1, 0, 2.5),
        (1, 1, None),
        (3, 1, None),
    ]
    assert values(store.quarantine.read(), "reject_reason") == ["bad_number"]
    assert values(store.failed_calls.read(), "channel_id", "field_number", "error") == [
        (2, 8, "http_error")
    ]
    with pytest.raises(ValueError, match="from 1 to 8"):
        polling.fetch_fields(
            store, channels, transport, NOW, UNTHROTTLED_OPTIONS, fields=[9]
        )

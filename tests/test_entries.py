"""Tests for entry parsing, channel metadata and probes. All response bodies are synthetic; some are deliberately malformed."""

import json
from decimal import Decimal

from sensorlake.operators import discovery, entries, keys, metadata
from sensorlake.operators.selection import filter_accepted, filter_rejected
from tests.builders import (
    NOW,
    ago,
    make_entry,
    sorted_values,
    make_poll,
    make_reading,
    time,
    values,
)


def test_invalid_entries_get_first_reject_reason_without_affecting_valid_entries(make):
    feed = [
        make_entry(None, "never"),
        make_entry(2, None, field1="nan"),
        make_entry(3, "never", field1="nan"),
        make_entry(4, field8="1e12", status="x" * 51),
        make_entry(5, latitude="100"),
        make_entry(6, status="x" * 51),
        make_entry(
            7, field1="61F", latitude="99.999999994", elevation="1.005", status="🌡" * 50
        ),
    ]
    parsed_df = entries.parse_polled_entries(
        make.polls(make_poll(*feed), make_poll(make_entry(8), channel_id=2)),
        make.channels(1),
    )
    assert sorted_values(parsed_df, "poll_id", "position", "reject_reason") == [
        (1, 0, "missing_id"),
        (1, 1, "missing_time"),
        (1, 2, "bad_time"),
        (1, 3, "bad_number"),
        (1, 4, "bad_number"),
        (1, 5, "status_too_long"),
        (1, 6, None),
        (2, 0, "unknown_channel"),
    ]
    accepted_rows = values(
        filter_accepted(parsed_df), "field1", "latitude", "elevation", "raw"
    )
    assert accepted_rows == [(None, Decimal("99.99999999"), Decimal("1.01"), None)]
    assert (
        filter_rejected(parsed_df).filter("entry_id = 4").first().raw.field8 == "1e12"
    )


def test_skips_invalid_and_empty_feeds_and_deduplicates_polls(make):
    valid_poll = make_poll(make_entry(1), make_entry(1), poll_id=9)
    polls = make.polls(
        valid_poll,
        valid_poll,
        make_poll(),
        make_poll(make_entry(2), feed_status=500),
        make_poll(feed_body=valid_poll["feed_body"][:-5]),
    )
    assert sorted_values(
        entries.parse_polled_entries(polls), "poll_id", "position"
    ) == [(9, 0), (9, 1)]


def test_json_embedded_in_a_string_is_not_decoded_twice(make):
    entry_json = json.dumps(make_entry(1))
    polls = make.polls(
        make_poll(feed_body=json.dumps({"feeds": f"[{entry_json}]"})),
        make_poll(entry_json, make_entry(2, status="{x}"), {}),
    )
    assert sorted_values(
        entries.parse_polled_entries(polls),
        "poll_id",
        "position",
        "reject_reason",
        "status",
    ) == [
        (2, 0, "missing_id", None),
        (2, 1, None, "{x}"),
        (2, 2, "missing_id", None),
    ]


def test_latest_entry_is_chosen_by_utc_time_then_highest_id_then_first_occurrence(make):
    noon = "2025-03-12T12:00:00Z"
    late_poll = make_poll(make_entry(5, noon, field1="2"), polled_at=ago(minutes=1))
    early_poll = make_poll(
        make_entry(9, "2025-03-12T13:00:00+02:00"),
        make_entry(4, noon),
        make_entry(5, noon),
    )
    latest_df = entries.get_latest_entries(
        entries.parse_polled_entries(make.polls(late_poll, early_poll))
    )
    assert values(latest_df, "entry_id", "field1") == [(5, None)]


def test_deduplication_keeps_first_valid_occurrence_of_each_new_key(make, any_limits):
    existing_df = make.readings(
        make_reading("2000-01-01", entry_id=2),
        make_reading(entry_id=3, channel_id=2),
        make_reading(entry_id=99),
    )
    feed = [
        make_entry(1, field1="inf"),
        make_entry(1, field1="10"),
        make_entry(1, field1="11"),
        make_entry(2, field1="20"),
        make_entry(3),
    ]
    new_df = entries.filter_new_entries(
        entries.parse_polled_entries(make.polls(make_poll(*feed))),
        keys.key_set(existing_df),
    )
    assert sorted_values(new_df, "entry_id", "field1") == [(1, 10), (3, None)]


def test_key_set_is_exact_at_block_boundaries_and_int64_limits(make, any_limits):
    ids = [*range(-130, 130), *range(2**63 - 66, 2**63), *range(-(2**63), 66 - 2**63)]
    readings = make.readings(
        *(
            make_reading(entry_id=entry_id, channel_id=channel_id)
            for entry_id in ids
            for channel_id in (1, 2)
        )
    )
    existing_keys = keys.key_set(
        make.readings(*(make_reading(entry_id=entry_id) for entry_id in ids[::3]))
    )
    new_df = keys.anti_join_keys(
        readings, keys.merge_key_sets(existing_keys.union(existing_keys))
    )
    expected = [
        (channel_id, entry_id)
        for entry_id in ids
        for channel_id in (1, 2)
        if channel_id == 2 or entry_id not in ids[::3]
    ]
    assert sorted_values(new_df, "channel_id", "entry_id") == sorted(expected)
    assert existing_keys.count() <= 10


def test_invalid_metadata_has_reject_reason_and_null_values(make):
    documents = [
        {},
        {"description": "nameless"},
        {"name": "n" * 256, "latitude": "north"},
        {"name": "n", "field8": "x" * 101},
        {"name": "n", "longitude": ""},
        {"name": "", "field8": "🌡" * 100, "latitude": -0.000000015},
    ]
    info = metadata.parse_polled_info(
        make.polls(*(make_poll(info=document) for document in documents))
    )
    assert sorted_values(
        info, "poll_id", "reject_reason", "channel_name", "latitude"
    ) == [
        (1, "bad_response", None, None),
        (2, "missing_name", None, None),
        (3, "text_too_long", None, None),
        (4, "text_too_long", None, None),
        (5, "bad_coordinate", None, None),
        (6, None, "", Decimal("-0.00000002")),
    ]


def test_upsert_overwrites_with_nulls_but_preserves_created_at_and_is_active(make):
    created_at = time("2024-01-01")
    existing = {
        "description": "old",
        "created_at": created_at,
        "updated_at": created_at,
    }
    channels = make.channels(
        {**existing, "is_active": False}, {"is_active": None}, existing
    )
    polls = make.polls(
        make_poll(info={"name": "last"}, polled_at=ago(minutes=2)),
        make_poll(
            info={"name": "earlier", "description": "new"}, polled_at=ago(minutes=3)
        ),
        make_poll(info={}, polled_at=ago(minutes=1)),
        make_poll(channel_id=2),
        make_poll(channel_id=4),
    )
    merged_df = metadata.upsert_channels(
        channels, metadata.parse_polled_info(polls), NOW
    )
    assert sorted_values(
        merged_df,
        "channel_id",
        "channel_name",
        "description",
        "created_at",
        "updated_at",
        "is_active",
    ) == [
        (1, "last", None, created_at, NOW, False),
        (2, "Greenhouse", None, None, NOW, None),
        (3, "Greenhouse", "old", created_at, created_at, True),
        (4, "Greenhouse", None, NOW, NOW, True),
    ]


def test_metadata_changes_are_detected_against_previous_version(make, any_limits):
    labels = ["Temp", "temp", "temp", None, "Temp"]
    polls = [
        make_poll(info={"name": "Greenhouse", "field1": label}) for label in labels
    ]
    polls += [
        make_poll(channel_id=2),
        make_poll(channel_id=2, info={}),
        make_poll(channel_id=2, info={"name": "Shed"}),
    ]
    changes = metadata.detect_metadata_changes(
        make.channels({"field1_name": ""}),
        metadata.parse_polled_info(make.polls(*polls)),
    )
    assert sorted_values(changes, "poll_id", "attribute", "old_value", "new_value") == [
        (1, "field1_name", "", "Temp"),
        (2, "field1_name", "Temp", "temp"),
        (4, "field1_name", "temp", None),
        (5, "field1_name", None, "Temp"),
        (8, "channel_name", "Greenhouse", "Shed"),
    ]


def make_probe(channel_id, last_entry, info=None, **overrides):
    bodies = {
        "info_body": json.dumps({"id": channel_id} if info is None else info),
        "last_body": json.dumps(last_entry),
    }
    statuses = {"info_status": 200, "last_status": 200}
    return {
        "channel_id": channel_id,
        "probed_at": ago(minutes=5),
        **statuses,
        **bodies,
        **overrides,
    }


def test_channel_activity_is_classified_from_latest_probe(make):
    channel_info = {
        "name": "Roof",
        "description": "é" * 60,
        "field1": " ",
        "field2": "",
        "field3": "Wind",
    }
    probes = make.table(
        "probes",
        make_probe(1, make_entry("7", ago(hours=167.5).isoformat()), channel_info),
        make_probe(2, make_entry(7, ago(hours=168).isoformat())),
        make_probe(3, make_entry(7, ago(hours=-2).isoformat())),
        make_probe(4, make_entry(7, "not set")),
        make_probe(5, make_entry(7), {}),
        make_probe(6, make_entry(7), last_status=503),
        make_probe(6, make_entry(7), probed_at=ago(minutes=6)),
    )
    activity = discovery.channel_activity(probes, NOW)
    assert sorted_values(activity.drop("last_update")) == [
        (1, "active", "Roof", "é" * 50, 2, None, 167.5),
        (2, "inactive", "Unknown", "", 0, 7, 168.0),
        (3, "active", "Unknown", "", 0, 7, -2.0),
        *(
            (channel_id, "not_accessible", None, None, None, None, None)
            for channel_id in (4, 5, 6)
        ),
    ]
    assert values(discovery.summarize_activity(activity)) == [(6, 2, 1, 3)]
    assert values(discovery.summarize_activity(activity.limit(0))) == [(0, 0, 0, 0)]


def test_top_active_channels_break_ties_by_lowest_id(make):
    probes = (
        make_probe(channel_id, make_entry(1, ago(hours=channel_id % 2).isoformat()))
        for channel_id in range(9, 0, -1)
    )
    top_channels = discovery.get_top_active_channels(
        discovery.channel_activity(make.table("probes", *probes), NOW), limit=5
    )
    assert values(top_channels, "place", "channel_id") == [
        (1, 2),
        (2, 4),
        (3, 6),
        (4, 8),
        (5, 1),
    ]


def test_channel_is_changed_when_probed_and_stored_entry_ids_differ(make):
    probes = [
        make_probe(1, make_entry(5)),
        make_probe(1, make_entry("6")),
        make_probe(2, make_entry(4)),
        make_probe(3, make_entry(1)),
        make_probe(4, -1),
    ]
    existing_df = make.readings(
        make_reading(entry_id=5), make_reading(entry_id=5, channel_id=2)
    )
    assert sorted_values(
        discovery.find_changed_channels(make.table("probes", *probes), existing_df)
    ) == [(2, 4, 5), (3, 1, None)]

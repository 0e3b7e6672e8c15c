"""Tests for the entry, sample, clock and roster audits. All polls are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from sensorlake.operators import audits
from sensorlake.operators.entries import parse_polled_entries
from sensorlake.session import TASK_ROWS_KEY, changed_settings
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


def test_conflicts_are_reported_only_when_parsed_values_differ(make, any_limits):
    stored = make.readings(
        make_reading(ago(hours=1), "1.5"), make_reading(ago(hours=1), 2, status="ok")
    )
    feed = [
        make_entry(1, "2025-03-12T19:00:00+02:00", field1="1.50"),
        make_entry(2, field1="3"),
        make_entry(2, field1="3"),
        make_entry(3),
    ]
    conflicts = audits.conflicting_entries(
        parse_polled_entries(make.polls(make_poll(*feed))), stored
    )
    assert sorted_values(
        conflicts, "entry_id", "attribute", "stored_value", "polled_value", "copies"
    ) == [
        (2, "field1", "2.000000", "3.000000", 2),
        (2, "status", "ok", None, 2),
    ]


def test_resent_samples_match_on_timestamp_and_values(make):
    readings = make.readings(
        make_reading(),
        make_reading(field1=1),
        make_reading(),
        make_reading(ago(seconds=1)),
        make_reading(channel_id=2),
    )
    assert values(audits.resent_samples(readings)) == [(1, 1, 3, NOW, 2)]


@pytest.mark.parametrize("samples", [200, 1000])
def test_partition_size_stays_bounded_as_sample_count_grows(spark, make, samples):
    readings = make.readings(
        *(make_reading(field1=i % samples) for i in range(2 * samples))
    )
    with changed_settings(spark, {TASK_ROWS_KEY: "100"}):
        actual = (
            audits.resent_samples(readings)
            .withColumn("task", spark_partition_id())
            .checkpoint()
        )
    assert sorted_values(actual, "first_entry_id", "copies") == [
        (i + 1, 2) for i in range(samples)
    ]
    assert max(values(actual.groupBy("task").sum("copies"), "sum(copies)")) <= 200


def test_clock_audit_tolerates_small_forward_skew(make):
    import_times = [ago(minutes=5), ago(minutes=6), None]
    readings = make.readings(
        *(make_reading(imported_at=imported_at) for imported_at in import_times),
        make_reading("2000-01-01")
    )
    assert sorted_values(
        audits.clock_faults(readings),
        "fault",
        "reading_count",
        "last_reading",
        "last_import",
    ) == [
        ("ahead", 1, NOW, ago(minutes=6)),
        ("reset", 1, time("2000-01-01"), None),
    ]


def test_roster_audit_reports_conflicting_rows_and_store_mismatches(make):
    roster = make.roster(
        1,
        {"channel_id": 1, "poll_minutes": 15},
        2,
        {"channel_id": 2, "enabled": False},
        5,
    )
    channels = make.channels(1, {"is_active": False}, 3, {"is_active": None})
    assert sorted_values(audits.roster_audit(roster, channels)) == [
        (2, "conflicting_rows"),
        (2, "enabled_but_inactive"),
        (3, "active_but_not_polled"),
        (5, "never_stored"),
    ]

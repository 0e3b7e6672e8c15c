"""Tests for latest readings, channel summaries, health checks and gap detection."""

from datetime import timedelta

import pytest

from sensorlake.operators import continuity, fleet, polling
from tests.builders import (
    NOW,
    ago,
    sorted_values,
    make_reading,
    make_reading_series,
    values,
)


def test_latest_readings_keep_ties_and_one_row_per_channel_without_data(make):
    channels = make.channels(1, 2, {"is_active": None})
    tied_reading = make_reading(ago(seconds=1), 5)
    readings = make.readings(
        tied_reading,
        tied_reading,
        make_reading(ago(days=1)),
        make_reading(channel_id=3),
    )
    latest_df = fleet.latest_readings(channels, readings, NOW)
    assert sorted_values(
        latest_df, "channel_id", "entry_id", "minutes_since_update"
    ) == [(1, 1, 1), (1, 2, 1), (2, None, None)]
    panels = make.table(
        "panels", {"channel1_id": 2, "channel2_id": 2, "channel3_id": 3}
    )
    assert values(
        fleet.build_latest_dashboard(panels, latest_df), "channel_id", "entry_id"
    ) == [(2, None)]


def test_summaries_count_hour_boundaries_and_rank_by_volume(make, any_limits):
    readings = make.readings(
        make_reading("2025-01-01 10:59", 0, 2),
        make_reading("2025-01-01 11:01", 0, 2),
        make_reading(NOW, 0, 9),
    )
    ranked_df = fleet.rank_channels_by_volume(
        fleet.summarize_channels(make.channels(1, 2, 3), readings)
    )
    assert values(
        ranked_df,
        "place",
        "channel_id",
        "total_readings",
        "data_span_hours",
        "days_with_data",
    ) == [
        (1, 2, 2, 1, 1),
        (2, 1, 0, None, 0),
        (3, 3, 0, None, 0),
    ]


def test_health_status_uses_first_matching_rule(make):
    high_volume_rows = [
        row
        for channel_id in (3, 4, 5)
        for row in make_reading_series([1] * 10, channel_id)
    ]
    readings = make.readings(
        make_reading(ago(hours=24, seconds=1)),
        *make_reading_series([1] * 9, 2),
        *high_volume_rows
    )
    scores = [
        (1, 100, 0),
        (3, 0, 1),
        (3, 0, 1),
        (3, 100, 2),
        (4, 80, 7),
        (4, 0, 8),
        (5, 50, 0),
    ]
    quality_checks = make.frame(
        "channel_id long, quality_score decimal(5,2), check_date timestamp_ntz",
        [(channel_id, score, ago(days=age)) for channel_id, score, age in scores],
    )
    ranked_df = fleet.rank_channels_by_health(
        fleet.classify_channel_health(
            make.channels(*range(1, 7)), readings, quality_checks, NOW
        )
    )
    assert values(ranked_df, "place", "channel_id", "health_status") == [
        (1, 4, "HEALTHY"),
        (2, 5, "FAIR"),
        (3, 6, "FAIR"),
        (4, 2, "LOW_VOLUME"),
        (5, 3, "POOR_QUALITY"),
        (6, 1, "STALE"),
    ]


@pytest.mark.parametrize(("minutes", "status"), [(59, "LOW_VOLUME"), (60, "STALE")])
def test_staleness_counts_hour_boundaries(make, minutes, status):
    as_of = NOW + timedelta(days=1, minutes=minutes)
    health = fleet.classify_channel_health(
        make.channels(1), make.readings(make_reading()), make.table("quality"), as_of
    )
    assert values(health, "health_status") == [status]


def test_one_future_reading_keeps_a_channel_active(make):
    ages = [(1, 1), (2, 2), (2, -1), (3, 2)]
    readings = make.readings(
        *(
            make_reading(ago(days=age), channel_id=channel_id)
            for channel_id, age in ages
        )
    )
    assert values(fleet.find_inactive_channels(readings, NOW), "channel_id") == [3]


@pytest.mark.parametrize(
    ("loaded", "minutes", "fresh"),
    [
        (ago(hours=2), 120, True),
        (ago(hours=2, seconds=1), 121, False),
        (None, None, False),
    ],
)
def test_imports_are_fresh_for_exactly_two_hours(make, loaded, minutes, fresh):
    assert values(
        fleet.check_import_freshness(
            make.readings(make_reading(imported_at=loaded)), NOW
        )
    ) == [(loaded, minutes, fresh)]


def test_reading_gaps_sum_to_channel_time_span(make, any_limits):
    readings = make.readings(
        *(make_reading(ago(seconds=age)) for age in (0, 90, 90, 0.5)),
        make_reading(channel_id=2)
    )
    assert sorted_values(
        continuity.reading_gaps(readings), "entry_id", "gap_seconds", "mean_gap_seconds"
    ) == [
        (1, 0.5, 30),
        (2, None, 30),
        (3, 0, 30),
        (4, 89.5, 30),
        (5, None, None),
    ]


def test_missing_entries_are_detected_in_id_order_not_time_order(make, any_limits):
    max_id = 2**63 - 1
    ids = [3, 4, 7, max_id]
    readings = make.readings(
        *(
            make_reading(ago(days=age), entry_id=entry_id)
            for age, entry_id in enumerate(ids)
        )
    )
    assert sorted_values(continuity.lost_entries(readings)) == [
        (1, 5, 6, 2, ago(days=1), ago(days=2)),
        (1, 8, max_id - 1, max_id - 8, ago(days=2), ago(days=3)),
    ]


def test_longest_outage_includes_gaps_at_start_and_end_of_week(make, any_limits):
    ages_by_channel = {1: [168, 167.5, 100], 2: [30, 1], 3: [160, 20], 4: [0, 169]}
    rows = [
        make_reading(ago(hours=age), channel_id=channel_id, field8=0)
        for channel_id, ages in ages_by_channel.items()
        for age in ages
    ]
    availability = continuity.channel_availability(
        make.channels(*ages_by_channel),
        make.readings(*rows, make_reading(ago(hours=50))),
        NOW,
    )
    assert sorted_values(availability) == [
        (1, 2, 2 / 168, 100 * 3600),
        (2, 2, 2 / 168, 138 * 3600),
        (3, 2, 2 / 168, 140 * 3600),
        (4, 0, 0, 168 * 3600),
    ]


def test_recommended_polling_tier_uses_median_gap_between_distinct_timestamps(
    make, any_limits
):
    ages_by_channel = {1: [0, 0, 0, 60], 2: [0, 10, 1800], 3: [0, 3601], 4: [0]}
    rows = (
        make_reading(ago(seconds=age), channel_id=channel_id)
        for channel_id, ages in ages_by_channel.items()
        for age in ages
    )
    roster = make.roster(
        *ages_by_channel,
        {"channel_id": 1, "poll_minutes": 5},
        {"channel_id": 5, "enabled": False}
    )
    assert sorted_values(
        polling.recommend_polling_tiers(roster, make.readings(*rows), NOW)
    ) == [
        (1, 5, 60, 5, 576),
        (2, 15, 900, 15, 192),
        (3, 15, 3601, 1440, 2),
        (4, 15, None, 1440, 2),
    ]


def test_channel_overflows_when_readings_per_interval_exceed_feed_limit(
    make, any_limits
):
    readings = make.readings(
        *make_reading_series([1] * 21),
        *make_reading_series([1] * 14, 2),
        make_reading(NOW),
        make_reading(ago(days=8))
    )
    roster = make.roster(1, 2, {"channel_id": 3, "poll_minutes": 1440})
    assert sorted_values(
        polling.compute_polling_capacity(roster, readings, NOW, results=14)
    ) == [
        (15, 2, 384, 384 / 86400, 5, 15, 1),
        (1440, 1, 2, 2 / 86400, 0, 0, 0),
    ]


def test_stuck_sensor_run_ignores_nulls_and_ends_on_value_change(make, any_limits):
    readings = make.readings(
        *make_reading_series([7] * 6 + [None] + ["7.0"] * 6 + [8] + [7] * 11)
    )
    assert values(
        continuity.stuck_sensors(readings),
        "first_entry_id",
        "stuck_value",
        "reading_count",
    ) == [(1, 7, 12)]

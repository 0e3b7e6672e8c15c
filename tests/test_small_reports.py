"""Tests for counts, lookups and meter consumption, using synthetic rows and hand-calculated expected values."""

from datetime import date

from sensorlake.jobs.rollups import serve_lookups
from sensorlake.operators import entries, fleet, rollup_reports, rollups
from sensorlake.operators.meters import compute_meter_consumption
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


def make_sample_readings(make):
    return make.readings(
        make_reading("2025-03-10 08:00", 1, imported_at=ago(days=1, microseconds=1)),
        make_reading("2025-03-12 08:10", 2, imported_at=ago(days=1), field2=7),
        make_reading("2025-03-12 08:50", 6, imported_at=NOW),
        make_reading("2025-03-12 09:00", 4, imported_at=ago(hours=1)),
        make_reading("2025-03-11 00:00", None, 2),
    )


def test_readings_are_counted_by_channel_and_by_import_date(make):
    assert sorted_values(
        fleet.count_readings_per_channel(make_sample_readings(make))
    ) == [(1, 4), (2, 1)]
    assert values(fleet.compute_import_volume(make_sample_readings(make), NOW)) == [
        (date(2025, 3, 12), 2),
        (date(2025, 3, 11), 1),
    ]


def test_status_lookups_and_daily_report_reflect_stored_rollups(make):
    stored = rollups.compute_rollups_on_arrival(make_sample_readings(make)).checkpoint()
    march_10, march_11, march_12 = (time(f"2025-03-{day}") for day in (10, 11, 12))
    assert sorted_values(rollup_reports.get_rollup_status(stored)) == [
        (1, "DAILY", 2, march_12, NOW),
        (1, "HOURLY", 3, time("2025-03-12 09:00"), NOW),
        (2, "DAILY", 1, march_11, None),
        (2, "HOURLY", 1, march_11, None),
    ]
    assert values(rollup_reports.rollup_lookup(stored, march_10)) == [
        (1, march_12, 4, 2, 6, 2),
        (1, march_10, 1, 1, 1, None),
        (2, march_11, None, None, None, None),
    ]
    assert values(
        rollup_reports.rollup_lookup(stored, march_11, "HOURLY", 2, [1]), "field2_avg"
    ) == [None, 7]
    assert sorted_values(
        rollup_reports.build_daily_rollup_report(
            stored, make.channels(1, {"is_active": False})
        )
    ) == [
        (1, "Greenhouse", march_10, march_11, 1, 1, 1, None, None, None, 1),
        (1, "Greenhouse", march_12, time("2025-03-13"), 4, 2, 6, 7, 7, 7, 3),
    ]


def test_lookups_return_periods_starting_in_range_even_if_not_materialized(
    store, make, any_limits
):
    store.readings.append(make_sample_readings(make))
    hourly_call = {
        "aggregation_type": "hourly",
        "start_date": "2025-03-10 08:00:01",
        "end_date": "2025-03-12 09:00",
    }
    other_calls = (
        {"aggregation_type": rollup_type} for rollup_type in ("WEEKLY", " DAILY", None)
    )
    result = serve_lookups(
        store,
        make.table(
            "rollup_calls", hourly_call, *other_calls, channel_id=1, called_at=NOW
        ),
    )
    assert values(result, "call_id", "period_start", "reading_count") == [
        (1, ago(hours=10), 2),
        (2, ago(hours=66), 4),
    ]
    assert sorted_values(store.refused_calls.read(), "call_id") == [3, 4]


def test_explode_entries_preserves_raw_values(make):
    feeds = entries.with_feed(
        make.polls(
            make_poll(
                make_entry(9, "never", field1=" 1.50"),
                make_entry("8", field1=2.25, status=True),
            )
        )
    )
    assert sorted_values(
        entries.explode_entries(feeds),
        "position",
        "entry_id",
        "created_at",
        "field1",
        "status",
    ) == [
        (0, 9, "never", " 1.50", None),
        (1, None, "2025-03-12T17:00:00Z", "2.25", "true"),
    ]


def test_meter_consumption_is_closing_value_delta_and_null_on_reset(make):
    totals = [
        ("01 08:00", 90),
        ("01 09:00", 99),
        ("01 09:00", 100),
        ("01 10:00", None),
        ("04 09:00", 130),
    ]
    totals += [("05 09:00", 130), ("06 09:00", 2)]
    readings = make.readings(
        *(
            make_reading(f"2025-03-{day_and_time}", 5, field3=total)
            for day_and_time, total in totals
        )
    )
    result = compute_meter_consumption(
        make.channels({"field1_name": "meter", "field3_name": " Meter TOTAL "}),
        readings,
    )
    assert [row[3:] for row in sorted_values(result)] == [
        (100, None, None),
        (130, 3, 30),
        (130, 1, 0),
        (2, 1, None),
    ]

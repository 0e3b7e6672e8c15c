"""Tests for rollup bucketing, upserts, backfills and reports."""

import random
from datetime import timedelta
from statistics import fmean, stdev

import pytest

from sensorlake.jobs.rollups import backfill_rollups, recompute_rollups, refresh_rollups
from sensorlake.operators import rollup_reports, rollups
from sensorlake.operators.rollups import BUCKET_WIDTHS, BucketSpec
from sensorlake.schemas import ROLLUP_KEY
from tests.builders import (
    NOW,
    ago,
    sorted_values,
    make_reading,
    make_reading_series,
    time,
    values,
)
from tests.comparing import assert_same_rows


def test_buckets_align_to_range_start_and_last_bucket_is_not_truncated(make):
    times_of_day = ["10:29:59", "10:30", "11:30", "12:15", "12:30"]
    readings = make.readings(
        *(make_reading(f"2025-01-01 {time_of_day}") for time_of_day in times_of_day)
    )
    result = rollups.compute_rollups(
        readings,
        [BucketSpec("HOURLY", time("2025-01-01 10:30"), time("2025-01-01 11:45"))],
    )
    assert sorted_values(result, "period_start", "period_end", "reading_count") == [
        (time("2025-01-01 10:30"), time("2025-01-01 11:30"), 1),
        (time("2025-01-01 11:30"), time("2025-01-01 12:30"), 2),
    ]


def test_null_readings_are_counted_but_excluded_from_statistics(make):
    result = rollups.compute_rollups(
        make.readings(*make_reading_series([1, 2, 3, None])), [BucketSpec("WEEKLY")]
    )
    columns = (
        "period_start",
        "field1_avg",
        "field1_min",
        "field1_max",
        "field1_stddev",
        "field2_avg",
        "reading_count",
    )
    assert values(result, *columns) == [(time("2025-03-10"), 2.0, 1, 3, 1.0, None, 4)]


def test_rejects_unknown_types_duplicate_types_and_invalid_fields(make):
    with pytest.raises(ValueError, match="rollup type"):
        BucketSpec("MONTHLY")
    with pytest.raises(ValueError, match="each type once"):
        rollups.compute_rollups(
            make.readings(), [BucketSpec("DAILY"), BucketSpec("DAILY")]
        )
    with pytest.raises(ValueError, match="fields 1 to 4"):
        rollup_reports.rollup_lookup(make.table("rollups"), NOW, field=5)


def test_refresh_zeroes_emptied_buckets_and_preserves_out_of_scope_buckets(
    store, make, any_limits
):
    earlier = ago(hours=1)
    store.readings.append(
        make.readings(
            make_reading(ago(days=9), 1),
            make_reading(ago(hours=5), 2),
            make_reading(ago(hours=5), 3, 2),
        )
    )
    recompute_rollups(store, [BucketSpec("HOURLY")], earlier)
    recompute_rollups(
        store,
        [BucketSpec("HOURLY", ago(hours=5.5), ago(hours=5))],
        earlier,
        make.channels(1),
    )
    store.readings.update(
        lambda _: make.readings(
            make_reading(ago(hours=2), 4), make_reading(ago(hours=-1), 6)
        )
    )
    for _ in range(2):
        refresh_rollups(store, NOW, make.channels(1))
    assert sorted_values(
        store.rollups.read(), *ROLLUP_KEY, "reading_count", "field1_avg", "refreshed_at"
    ) == [
        (1, "DAILY", time("2025-03-12"), 2, 5.0, NOW),
        (1, "HOURLY", ago(days=9), 1, 1.0, earlier),
        (1, "HOURLY", ago(hours=5.5), 1, 2.0, earlier),
        (1, "HOURLY", ago(hours=5), 0, None, NOW),
        (1, "HOURLY", ago(hours=2), 1, 4.0, NOW),
        (2, "HOURLY", ago(hours=5), 1, 3.0, earlier),
    ]


def test_backfill_applies_defaults_and_reports_rejected_calls(store, make):
    store.channels.append(make.channels(1))
    store.readings.append(
        make.readings(
            make_reading("2025-03-03", 1),
            make_reading("2025-03-02 23:00"),
            make_reading(channel_id=2),
        )
    )
    calls = make.table(
        "rollup_calls",
        {"aggregation_type": "weekly"},
        {"aggregation_type": "WEEKLY", "end_date": "9999-12-31"},
        {
            "aggregation_type": "DAILY",
            "start_date": "2025-03-03",
            "end_date": "2025-03-03",
        },
        {"aggregation_type": " DAILY"},
        {"aggregation_type": None},
        {"aggregation_type": "DAILY", "channel_id": 2},
        channel_id=1,
        called_at=NOW,
    )
    rejected_calls = backfill_rollups(store, calls, NOW)
    assert values(store.rollups.read(), *ROLLUP_KEY, "reading_count") == [
        (1, "WEEKLY", time("2025-03-03"), 1)
    ]
    assert sorted_values(rejected_calls) == [
        (4, 1, "unknown_type"),
        (5, 1, "unknown_type"),
        (6, 2, "unknown_channel"),
    ]
    store.readings.update(lambda df: df.limit(0))
    backfill_rollups(store, calls, NOW)
    assert values(store.rollups.read(), "reading_count", "field1_avg") == [(0, None)]
    assert store.refused_calls.read().count() == 3


@pytest.mark.parametrize(
    "grain", [timedelta(minutes=30), timedelta(minutes=30, microseconds=1)]
)
def test_overlapping_backfills_match_naive_per_bucket_aggregation(
    store, make, crowded, grain
):
    rng = random.Random(3)
    rows = [
        make_reading(
            ago(minutes=5 * rng.randrange(1200)), rng.randrange(99), rng.choice([1, 2])
        )
        for _ in range(300)
    ]
    calls, expected = [], {}
    for _ in range(40):
        channel_id, rollup_type, start = (
            rng.choice([1, 2]),
            rng.choice(list(BUCKET_WIDTHS)),
            NOW - rng.randrange(200) * grain,
        )
        end = start + timedelta(hours=rng.randrange(-5, 60))
        calls.append(
            {
                "channel_id": channel_id,
                "aggregation_type": rollup_type,
                "start_date": start,
                "end_date": end,
            }
        )
        while start < end:
            bucket_end = start + BUCKET_WIDTHS[rollup_type]
            bucket_rows = (
                row
                for row in rows
                if row["channel_id"] == channel_id
                and start <= row["created_at"] < bucket_end
            )
            expected[channel_id, rollup_type, start], start = [
                row["field1"] for row in bucket_rows
            ], bucket_end
    store.channels.append(make.channels(1, 2))
    store.readings.append(make.readings(*rows))
    backfill_rollups(store, make.table("rollup_calls", *calls, called_at=NOW), NOW)
    assert sorted_values(
        store.rollups.read(),
        *ROLLUP_KEY,
        "reading_count",
        "field1_avg",
        "field1_stddev",
    ) == [
        (
            *key,
            len(samples),
            pytest.approx(fmean(samples)),
            pytest.approx(stdev(samples)) if len(samples) > 1 else None,
        )
        for key, samples in sorted(expected.items())
        if samples
    ]


def test_daily_and_weekly_rollups_cascaded_from_hourly_match_direct_aggregation(make):
    rng = random.Random(5)
    timestamps = (ago(minutes=rng.paretovariate(0.3) % 30000) for _ in range(300))
    readings = make.readings(
        *(
            make_reading(created_at, rng.choice([None, rng.randrange(99)]))
            for created_at in timestamps
        )
    )
    unaligned = rollups.compute_rollups(
        readings, [BucketSpec("HOURLY", ago(days=30, minutes=30))]
    )
    derived = rollups.cascade_rollups(
        rollups.compute_rollups(
            readings, [BucketSpec("HOURLY"), BucketSpec("DAILY")]
        ).union(unaligned)
    )
    assert_same_rows(
        derived.drop("hours_with_data"),
        rollups.compute_rollups(readings, [BucketSpec("DAILY"), BucketSpec("WEEKLY")]),
    )


def test_only_readings_over_seven_days_late_need_a_backfill(make):
    created_at = ago(days=10)
    import_times = {
        1: None,
        10: created_at + timedelta(days=7),
        100: created_at + timedelta(days=7, minutes=30),
    }
    readings = make.readings(
        *(
            make_reading(created_at, value, imported_at=imported_at)
            for value, imported_at in import_times.items()
        ),
        make_reading(),
    )
    assert values(rollups.audit_late_readings(readings)) == [
        (1, created_at.date(), 3, 1, 168.5, 5.5, 37.0)
    ]


@pytest.fixture(scope="module")
def stored(make):
    readings = make.readings(
        make_reading(ago(hours=2), 1),
        make_reading(ago(hours=20), 2, 2),
        make_reading(ago(days=8), 3, 3),
    )
    return rollups.compute_rollups(
        readings, [BucketSpec(rollup_type) for rollup_type in BUCKET_WIDTHS]
    ).checkpoint()


def test_panels_include_periods_from_all_active_channels(make, stored):
    channels = make.channels(1, 2, {"channel_id": 3, "is_active": None})
    panels = make.table(
        "panels", {"channel1_id": 1, "channel2_id": 3, "channel5_id": 1}, {}
    )
    daily = rollup_reports.compare_channels_daily(stored, channels, panels)
    assert values(
        daily,
        "panel_id",
        "period_start",
        "channel1_name",
        "channel2_field1",
        "channel5_field1",
    ) == [
        (1, time("2025-03-12"), "Greenhouse", None, 1.0),
        (1, time("2025-03-11"), None, None, None),
        (2, time("2025-03-12"), None, None, None),
        (2, time("2025-03-11"), None, None, None),
    ]
    hourly = rollup_reports.compare_channels_hourly(
        stored, panels.filter("panel_id = 1"), NOW
    )
    assert values(hourly) == [
        (1, ago(hours=2), 1.0, None, None),
        (1, ago(hours=20), None, None, None),
    ]


def test_weekly_report_is_sorted_by_week_and_name(make, stored):
    channels = make.channels(
        {"channel_name": "b"},
        {"channel_name": "a", "is_active": False},
        {"channel_name": "a"},
    )
    assert values(
        rollup_reports.build_weekly_rollup_report(stored, channels, NOW), "channel_id"
    ) == [2, 1, 3]

"""Tests for trends, smoothing, sensor drift, extracts and profiles."""

from datetime import timedelta
from decimal import Decimal

import pytest

from sensorlake.functions.times import DAY, HOUR
from sensorlake.operators import profiles, trends
from tests.builders import (
    NOW,
    ago,
    sorted_values,
    make_reading,
    make_reading_series,
    values,
)


def test_trends_skip_days_without_values(make):
    values_by_age = {20: 10, 19: 12, 17: None, 16: 12, 1: 6, 31: 99}
    result = trends.trend_analysis(
        make.readings(
            *(
                make_reading(ago(days=age), value)
                for age, value in values_by_age.items()
            )
        ),
        NOW,
    )
    assert values(result, "day_over_day_change", "seven_day_ma", "trend") == [
        (-6, 10.0, "Decreasing"),
        (0, pytest.approx(34 / 3), "Stable"),
        (2, 11.0, "Increasing"),
        (None, 10.0, "Stable"),
    ]


def test_moving_average_spans_seven_rows_and_extreme_changes_do_not_overflow(make):
    max_value = Decimal("999999999999.999999")
    readings = make.readings(
        *make_reading_series(
            [max_value, -max_value, *range(1, 8)], step=DAY, start=ago(days=10)
        )
    )
    latest_day, *_, second_day, _ = trends.trend_analysis(
        readings, NOW, fields=[1]
    ).collect()
    assert (latest_day.seven_day_ma, second_day.day_over_day_change) == (
        4.0,
        -2 * max_value,
    )


def test_smoothing_follows_recurrence_and_preserves_constant_series_exactly(make):
    constant_series = make_reading_series(
        ["0.1"] * 30, channel_id=2, step=7 * HOUR, start=ago(days=20)
    )
    readings = make.readings(
        *make_reading_series([10, None, 20, 20], step=DAY),
        *constant_series,
        make_reading(field1=3, channel_id=3),
    )
    smoothed = trends.compute_smoothed_trend(readings)
    assert sorted_values(
        smoothed.filter("channel_id = 1"), "level", "next_forecast"
    ) == [
        (10, 10),
        (15, 16.5),
        (18.25, pytest.approx(20.275)),
    ]
    assert set(
        values(smoothed.filter("channel_id > 1"), "daily_avg", "level", "next_forecast")
    ) == {
        (0.1, 0.1, 0.1),
        (3, 3, 3),
    }


def test_drift_requires_thirty_values_spanning_a_day(make):
    hourly_kwargs = {"step": HOUR, "start": ago(days=2)}
    readings = make.readings(
        *make_reading_series(range(30), **hourly_kwargs),
        *make_reading_series(["1000000000.1"] * 30, 2, **hourly_kwargs),
        *make_reading_series(range(29), 3, **hourly_kwargs),
        *make_reading_series(range(30), 4, step=timedelta(0)),
    )
    assert sorted_values(trends.estimate_sensor_drift(readings, NOW)) == [
        (1, 1, 30, pytest.approx(24), pytest.approx(48)),
        (2, 1, 30, 0.0, 1000000000.1),
    ]


@pytest.mark.parametrize("results", [3, 1001])
def test_field_feed_keeps_null_readings_and_breaks_ties_by_id(make, results):
    rows = (
        make_reading(ago(minutes=600 - index // 2), field2=index % 3 or None)
        for index in range(1100)
    )
    feed = profiles.field_feed(make.readings(*rows), field=2, results=results)
    assert sorted_values(feed, "recency", "entry_id", "field_value") == [
        (rank, 1101 - rank, (1100 - rank) % 3 or None) for rank in range(1, results + 1)
    ]


def test_extracts_filter_by_time_range_and_sort_newest_first(make):
    age_channel_pairs = [(3, 1), (1, 1), (1, 1), (4, 1), (0, 1), (2, 2), (2, 3)]
    readings = make.readings(
        *(
            make_reading(ago(days=age), channel_id=channel_id)
            for age, channel_id in age_channel_pairs
        )
    )
    assert values(
        profiles.get_readings_between(readings, ago(days=3), NOW, [1, 2]), "entry_id"
    ) == [2, 3, 1, 6]


def test_profiles_are_sorted_and_handle_null_readings_as_documented(make):
    sunday = "2025-03-09 02:30"
    monday = "2025-03-10 01:00"
    readings = make.readings(
        make_reading(sunday, "1.0"),
        make_reading(sunday, "1.00"),
        make_reading(sunday, 4),
        make_reading(monday),
    )
    assert values(
        profiles.compute_daily_activity(readings, NOW),
        "reading_count",
        "distinct_values",
    ) == [(1, 0), (3, 2)]
    assert values(profiles.daily_stats(readings, ago(days=9)), "field1_avg") == [
        None,
        2.0,
    ]
    assert values(profiles.compute_hour_of_day_profile(readings, NOW)) == [
        (1, 1, 1, None),
        (1, 2, 3, 2.0),
    ]
    assert values(profiles.compute_weekday_hour_profile(readings, NOW)) == [
        (1, 1, 2, 2.0, 4, 3)
    ]


def test_labels_match_across_fields_ignoring_case_and_padding(make):
    channels = make.channels(
        {
            "field1_name": " Температура ",
            "field2_name": "ТЕМПЕРАТУРА",
            "field3_name": "  ",
        }
    )
    readings = make.readings(
        make_reading(field1=1, field2=3, field3=5), make_reading(field1=7, channel_id=2)
    )
    result = profiles.aggregate_measures_by_label(channels, readings)
    assert sorted_values(
        result, "label", "channel_count", "value_count", "avg_value"
    ) == [
        ("(unlabelled)", 2, 2, 6.0),
        ("температура", 1, 2, 2.0),
    ]

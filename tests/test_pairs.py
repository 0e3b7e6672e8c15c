"""Tests for weather and traffic analyses, checked against a brute-force join and ordinary least squares."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from sensorlake.operators import pairs
from tests.builders import (
    NOW,
    ago,
    sorted_values,
    make_reading,
    make_reading_series,
    values,
)

CHANNEL_PAIRS = [(1, 2), (1, 2), (3, 2), (2, 2), (1, 9), (9, 2)]
HOURLY = {"step": timedelta(hours=1), "start": ago(days=5)}


@pytest.fixture(scope="module")
def rows():
    """Generate readings on a coarse time grid with microsecond jitter, so many fall on or near a band join boundary."""
    rng = random.Random(4)
    return [
        make_reading(
            ago(
                days=7,
                minutes=2.5 * rng.randrange(-20, 8),
                microseconds=rng.choice([0, 0, 1, -1]),
            ),
            rng.choice([None, 10, 32, 49, 50, 80]),
            rng.choice([1, 2, 2, 3]),
            entry_id=entry_id,
        )
        for entry_id in range(150)
    ]


def brute_force_matches(rows):
    return [
        (pair_id, weather, traffic)
        for pair_id, channel_pair in enumerate(CHANNEL_PAIRS, 1)
        for weather in rows
        for traffic in rows
        if (weather["channel_id"], traffic["channel_id"]) == channel_pair
        and abs(weather["created_at"] - traffic["created_at"]) <= timedelta(minutes=5)
    ]


def classify_weather(weather):
    return {10: "Freezing", 32: "Cold", 49: "Cold"}.get(weather["field1"], "Normal")


def test_band_join_returns_each_match_once(make, rows, any_limits):
    joined_df = pairs.time_band_join(
        make.pairs(*CHANNEL_PAIRS), make.readings(*rows), NOW
    )
    expected = [
        (
            pair_id,
            NOW - weather["created_at"],
            weather["entry_id"],
            traffic["entry_id"],
            classify_weather(weather),
        )
        for pair_id, weather, traffic in brute_force_matches(rows)
        if weather["created_at"] >= ago(days=7)
    ]
    columns = (
        "pair_id",
        "weather_time",
        "weather_entry_id",
        "traffic_entry_id",
        "weather_condition",
    )
    assert [
        (pair_id, NOW - weather_time, *rest)
        for pair_id, weather_time, *rest in values(joined_df, *columns)
    ] == sorted(expected)


def test_weather_impact_matches_brute_force_aggregation(make, rows, any_limits):
    densities_by_condition = defaultdict(list)
    densities_by_pair = defaultdict(list)
    for pair_id, weather, traffic in brute_force_matches(rows):
        if traffic["field1"] is not None:
            densities_by_condition[pair_id, classify_weather(weather)].append(
                traffic["field1"]
            )
            densities_by_pair[pair_id].append(traffic["field1"])
    assert sorted_values(
        pairs.compute_weather_traffic_impact(
            make.pairs(*CHANNEL_PAIRS), make.readings(*rows)
        )
    ) == [
        (
            *key,
            len(densities),
            pytest.approx(fmean(densities)),
            max(densities),
            pytest.approx(fmean(densities) / fmean(densities_by_pair[key[0]])),
        )
        for key, densities in sorted(densities_by_condition.items())
    ]


def test_correlation_detects_lag_and_is_null_for_constant_series(make):
    measures = [3, 1, 4, 1, 5, 9, 2, 6]
    constant_series = make_reading_series(
        ["0.1"] * 20, 3, step=timedelta(minutes=23), start=HOURLY["start"]
    )
    readings = make.readings(
        *make_reading_series(measures, **HOURLY),
        *make_reading_series([0, 0, *measures], 2, **HOURLY),
        *constant_series
    )
    result = sorted_values(
        pairs.compute_weather_traffic_correlation(
            make.pairs((1, 2), (1, 3), (1, 9)), readings
        )
    )
    assert result[0] == (
        1,
        0,
        8,
        pytest.approx(np.corrcoef(measures, [0, 0, *measures[:6]])[0, 1]),
    )
    assert result[2] == (1, 2, 8, pytest.approx(1))
    assert [row[3] for row in result[4:]] == [None] * 8 and [
        row[2] for row in result[8:]
    ] == [0] * 4


def test_regression_matches_ols_and_is_null_for_insufficient_or_collinear_data(make):
    rng = np.random.default_rng(8)
    temperature, humidity = rng.uniform(20, 80, (2, 40)).round(2)
    density = (200 - 1.5 * temperature + 0.4 * humidity + rng.normal(0, 3, 40)).round(2)
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(40), temperature, humidity]), density
    )
    humidity_by_channel = {
        1: humidity,
        3: humidity[:23],
        4: [55] * 40,
        5: -temperature,
        9: [],
    }
    weather_rows = (
        {**row, "field2": value}
        for channel_id, humidity_values in humidity_by_channel.items()
        for row, value in zip(
            make_reading_series(temperature, channel_id, **HOURLY), humidity_values
        )
    )
    readings = make.readings(*weather_rows, *make_reading_series(density, 2, **HOURLY))
    fitted, *unfitted = sorted_values(
        pairs.fit_traffic_weather_model(
            make.pairs(*((channel_id, 2) for channel_id in humidity_by_channel)),
            readings,
        )
    )
    assert fitted == pytest.approx(
        (1, 40, *coefficients, np.sqrt(residual_sum_squares / 40))
    )
    assert unfitted == [
        (pair_id, hours, *[None] * 4)
        for pair_id, hours in [(2, 23), (3, 40), (4, 40), (5, 0)]
    ]


def test_rush_hours_break_ties_by_earliest_hour(make):
    weekday_rows = make_reading_series(
        [5, 9, 5, 5], 2, timedelta(hours=1), ago(hours=10)
    )
    readings = make.readings(
        *weekday_rows, make_reading("2025-03-08 23:00", 1, 2), make_reading(field1=99)
    )
    rush_hours = pairs.find_rush_hours(make.pairs((1, 2), (3, 2)), readings, NOW)
    assert sorted_values(
        rush_hours, "day_type", "place", "hour_of_day", "observations"
    ) == [
        ("weekday", 1, 9, 1),
        ("weekday", 2, 8, 1),
        ("weekday", 3, 10, 1),
        ("weekend", 1, 23, 1),
    ]

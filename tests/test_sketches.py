"""Tests that compare sketch estimates with exact results."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from sensorlake.operators import sketches
from tests.builders import ago, sorted_values, make_reading


@pytest.fixture(scope="module")
def measures():
    """Return samples by channel ID: many values, one value, and 18-digit values that exceed double precision."""
    rng = random.Random(9)
    return {
        1: [Decimal(f"{rng.lognormvariate(0, 2):.3f}") for _ in range(30_000)],
        2: [Decimal("-0.000001")],
        3: [
            Decimal("999999999999.999999") - Decimal(step) / 10**6 for step in range(40)
        ],
    }


@pytest.fixture(scope="module")
def readings(make, measures):
    rows = (
        make_reading(ago(days=index % 5), value, channel_id)
        for channel_id, samples in measures.items()
        for index, value in enumerate(samples)
    )
    return make.readings(*rows, make_reading(ago(days=9))).checkpoint()


def test_distinct_estimate_deduplicates_values_across_days(readings, measures):
    result = sorted_values(
        sketches.distinct_values(sketches.build_daily_value_sketches(readings))
    )
    assert result == [
        (
            channel_id,
            1,
            len(samples),
            min(len(samples), 5),
            pytest.approx(len(set(samples)), rel=0.03),
        )
        for channel_id, samples in measures.items()
    ]


def test_percentiles_are_observed_values_within_half_percent_rank_error(
    readings, measures
):
    result = sorted_values(sketches.estimate_field_percentiles(readings))
    assert [row[:3] for row in result] == [
        (channel_id, 1, len(samples)) for channel_id, samples in measures.items()
    ]
    for channel_id, _, count, *percentiles in result:
        samples = sorted(measures[channel_id])
        for quantile, value in zip((0.05, 0.5, 0.95, 0.99), percentiles, strict=True):
            assert value in samples
            assert (
                bisect_left(samples, value) / count - 0.005
                <= quantile
                <= bisect_right(samples, value) / count + 0.005
            )


def test_trailing_windows_use_calendar_days(make):
    rng = random.Random(10)
    channels_by_age = {
        age: rng.sample(range(9000), rng.randrange(1, 4000))
        for age in (0, 1, 6, 7, 29, 30, 36, 400)
    }
    rows = (
        make_reading(ago(days=age), channel_id=channel_id)
        for age, channel_ids in channels_by_age.items()
        for channel_id in channel_ids
    )

    def count_distinct_channels(age, window_days):
        return len(
            {
                channel_id
                for other_age, channel_ids in channels_by_age.items()
                if 0 <= other_age - age < window_days
                for channel_id in channel_ids
            }
        )

    assert sorted_values(
        sketches.estimate_reporting_channels(make.readings(*rows))
    ) == [
        (
            ago(days=age).date(),
            len(channel_ids),
            *(
                pytest.approx(count_distinct_channels(age, window_days), rel=0.03)
                for window_days in (1, 7, 30)
            ),
        )
        for age, channel_ids in reversed(channels_by_age.items())
    ]

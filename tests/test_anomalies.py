"""Tests for outlier detection, anomaly episodes and robust baselines."""

import random
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean, stdev

import numpy as np
import pytest

from sensorlake.operators import anomalies
from tests.builders import (
    NOW,
    ago,
    sorted_values,
    make_reading,
    make_reading_series,
    values,
)


def test_baseline_includes_outlier(make, any_limits):
    readings = make.readings(
        *make_reading_series([0] * 10 + [11, None]), make_reading(ago(days=31), 10**6)
    )
    actual = anomalies.detect_anomalies(readings, NOW)
    assert values(actual, "entry_id", "field_average", "field_stddev", "z_score") == [
        (11, 1.0, 3.316625, pytest.approx(3.015113))
    ]


def test_threshold_is_exclusive_and_constant_or_single_value_series_have_no_anomalies(
    make,
):
    readings = make.readings(
        *make_reading_series([1, 2, 3]),
        *make_reading_series(["999999999999.7"] * 50, 2),
        *make_reading_series([9], 3),
    )
    assert anomalies.detect_anomalies(readings, NOW, threshold=1).isEmpty()


def test_z_score_is_null_when_stddev_rounds_to_zero(make):
    actual = anomalies.detect_anomalies(
        make.readings(*make_reading_series([0] * 20 + ["0.000001"])), NOW
    )
    assert values(actual, "entry_id", "z_score") == [(21, None)]


def test_anomalies_are_sorted_newest_first_for_selected_fields(make):
    rows = [
        {**row, "field8": row["field1"]}
        for row in make_reading_series([50, *[0] * 40, -50])
    ]
    actual = anomalies.detect_anomalies(make.readings(*rows), NOW, fields=[8])
    assert values(actual, "field_number", "field_value") == [(8, -50), (8, 50)]
    with pytest.raises(ValueError, match="field number"):
        anomalies.detect_anomalies(make.readings(), NOW, fields=[9])


def test_episode_continues_across_sign_changes_and_nulls(make, any_limits):
    readings = make.readings(
        *make_reading_series([0] * 40 + [90, None, -100, 90] + [0] * 40 + [95])
    )
    episodes = anomalies.anomaly_episodes(readings, NOW)
    assert sorted_values(episodes, "first_entry_id", "reading_count", "ended_at") == [
        (41, 3, ago(days=1, minutes=-43)),
        (85, 1, ago(days=1, minutes=-84)),
    ]


def clip(samples, max_passes=10):
    def round_half_up(number):
        return number.quantize(Decimal("1e-6"), ROUND_HALF_UP)

    retained, passes = samples, 0
    while passes < max_passes and len(retained) > 1:
        average, max_deviation = round_half_up(mean(retained)), 3 * round_half_up(
            stdev(retained)
        )
        inliers = [
            sample
            for sample in retained
            if not max_deviation or abs(sample - average) <= max_deviation
        ]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    expected_stddev = (
        pytest.approx(float(stdev(retained))) if len(retained) > 1 else None
    )
    return (
        len(samples),
        passes,
        len(samples) - len(retained),
        pytest.approx(float(mean(retained))),
        expected_stddev,
    )


def test_clipped_baseline_matches_iterative_sigma_clipping(make, any_limits):
    rng = random.Random(11)
    noise = [Decimal(f"{rng.gauss(20, 1):.2f}") for _ in range(60)]
    channel_samples = {
        1: [*noise, Decimal(999999999999), Decimal(-999), Decimal(40)],
        2: [*noise, *(Decimal(6**power) for power in range(3, 16))],
        3: [Decimal(7)],
        4: [Decimal(0)] * 30 + [Decimal("0.000001")],
        5: [Decimal(1)] * 30 + [Decimal(9)],
    }
    readings = make.readings(
        *(
            row
            for channel_id, samples in channel_samples.items()
            for row in make_reading_series([*samples, None], channel_id)
        )
    )
    assert sorted_values(anomalies.clipped_baseline(readings, NOW)) == [
        (key, *clip(samples)) for key, samples in channel_samples.items()
    ]
    assert clip(channel_samples[2])[1] == 10 < clip(channel_samples[2], 99)[1]


def test_mahalanobis_distances_match_numpy_reference(make, any_limits):
    rng = np.random.default_rng(2)
    points = rng.multivariate_normal([1e9, 50], [[4, 3.6], [3.6, 4]], 200).round(3)
    points[0] = [1e9 + 2, 48]
    centred = points - points.mean(axis=0)
    distances = np.sqrt(
        (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1)
    )
    rows = [make_reading(field1=x, field2=y) for x, y in points]
    rows += [make_reading(field1=x, field2=y, channel_id=2) for x, y in points[:29]]
    rows += [make_reading(field1=x, field2=1, channel_id=3) for x in [0] * 40 + [99]]
    rows += [
        make_reading(field1=x, field2=-2 * x, channel_id=4) for x in [0] * 40 + [99]
    ]
    actual = anomalies.multivariate_anomalies(
        make.readings(*rows, make_reading(field1=5)), NOW
    )
    expected = [
        (entry_id, pytest.approx(distance, rel=1e-5))
        for entry_id, distance in enumerate(distances, 1)
        if distance > 3
    ]
    assert (
        sorted_values(actual, "entry_id", "distance") == expected
        and expected[0][0] == 1
    )

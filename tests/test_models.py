"""Tests for model accuracy on held-out data, look-ahead leakage and reproducibility."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from sensorlake.functions.times import DAY, HOUR, in_time_range
from sensorlake.models import clusters, forecast, silence
from sensorlake.sources.tables import read_table
from tests.builders import (
    NOW,
    ago,
    sorted_values,
    make_reading,
    make_reading_series,
    time,
    values,
)

START = ago(days=2)
SPLIT_DATES = (date(2025, 2, 27), date(2025, 3, 1), date(2025, 3, 9))


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "readings")


@pytest.fixture(scope="module")
def local_sample(sample):
    return (
        sample.select("channel_id", "created_at", col("field1").cast("double"))
        .toArrow()
        .to_pandas()
    )


def test_forecast_beats_hour_of_day_mean_baseline_for_most_channels(
    sample, local_sample
):
    observations = local_sample.dropna()
    hourly_means = (
        observations.groupby(["channel_id", observations.created_at.dt.floor("h")])
        .field1.mean()
        .reset_index()
    )
    training = hourly_means[
        hourly_means.created_at.between(START - 30 * DAY, START, inclusive="left")
    ]
    predictions = forecast.hourly_forecast(sample, START).toArrow().to_pandas()
    counts = training.channel_id.value_counts()
    assert predictions.channel_id.value_counts().to_dict() == dict.fromkeys(
        counts.index[counts >= 72], 48
    )
    assert np.isfinite(predictions.predicted).all()
    beats_baseline = []
    for channel_id, group in predictions.dropna().groupby("channel_id"):
        history = training[training.channel_id == channel_id]
        hour_of_day_means = history.groupby(history.created_at.dt.hour).field1.mean()
        baseline = group.hour_start.dt.hour.map(hour_of_day_means).fillna(
            history.field1.mean()
        )
        if len(group) >= 12:
            beats_baseline.append(
                (group.actual - group.predicted).abs().mean()
                <= (group.actual - baseline).abs().mean()
            )
    assert np.mean(beats_baseline) > 0.5


def test_forecast_captures_daily_seasonality_and_ignores_outliers_and_future_data(make):
    measures = [10 + hour % 24 for hour in range(24 * 7)]
    measures[30], measures[31] = 999999999999, None
    history = [
        *make_reading_series(measures, 1, HOUR, START - len(measures) * HOUR),
        *make_reading_series([1] * 71, 2, HOUR, START - 80 * HOUR),
    ]
    predictions = forecast.hourly_forecast(
        make.readings(*history, make_reading(START, -500), make_reading(START, 1, 2)),
        START,
    )
    assert sorted_values(predictions) == [
        (1, START + hour * HOUR, None if hour else -500, 10 + hour % 24)
        for hour in range(48)
    ]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_silence_risk_beats_last_reading_time_baseline(sample, local_sample):
    predictions = silence.silence_risk(sample, *SPLIT_DATES).toArrow().to_pandas()
    last_reading_at = (
        local_sample.groupby(["channel_id", local_sample.created_at.dt.date])
        .created_at.max()
        .to_dict()
    )
    keys = list(zip(predictions.channel_id, predictions.reading_date))
    assert sorted(keys) == sorted(
        key for key in last_reading_at if SPLIT_DATES[1] <= key[1] <= SPLIT_DATES[2]
    )
    assert list(predictions.went_silent) == [
        (channel_id, day + DAY) not in last_reading_at for channel_id, day in keys
    ]
    assert predictions.risk.between(0, 1).all()
    baseline_scores = pd.Series(
        [last_reading_at[key].normalize() - last_reading_at[key] for key in keys]
    )
    assert compute_roc_auc(predictions.went_silent, predictions.risk) > compute_roc_auc(
        predictions.went_silent, baseline_scores
    )


def test_silence_risk_does_not_depend_on_future_readings(sample):
    truncated_df = sample.where(
        in_time_range("created_at", until=time("2025-03-05"))
    ).repartition(5)
    columns = ("channel_id", "reading_date", "risk")
    expected_df = silence.silence_risk(sample, *SPLIT_DATES).where(
        "reading_date < '2025-03-05'"
    )
    assert sorted_values(
        silence.silence_risk(truncated_df, *SPLIT_DATES), *columns
    ) == sorted_values(expected_df, *columns)


def test_silence_risk_defaults_to_one_half_without_training_data(make):
    predictions = silence.silence_risk(
        make.readings(make_reading("2025-03-02")), *SPLIT_DATES
    )
    assert values(predictions, "went_silent", "risk") == [(True, 0.5)]


def make_hourly_readings(profiles):
    return [
        row
        for channel_id, profile in enumerate(profiles, 1)
        for row in make_reading_series(profile, channel_id, HOUR, time("2025-03-01"))
    ]


def test_cluster_inertia_is_close_to_brute_force_optimum(make):
    profiles = np.random.default_rng(3).normal(0, 1, (8, 24)).cumsum(axis=1).round(3)
    standardized = (profiles - profiles.mean(axis=1, keepdims=True)) / profiles.std(
        axis=1, keepdims=True
    )

    def compute_centroid_distances(labels):
        labels = np.array(labels)
        return np.linalg.norm(
            standardized
            - [standardized[labels == label].mean(axis=0) for label in labels],
            axis=1,
        )

    constant_profile = ["0.1"] * 24
    incomplete_profile = range(23)
    readings = make.readings(
        *make_hourly_readings([*profiles, constant_profile, incomplete_profile])
    )
    _, labels, distances = zip(
        *sorted_values(clusters.daily_profile_clusters(readings, NOW))
    )
    assert len(set(labels)) == 4 and all(
        labels.index(label) + 1 == label for label in labels
    )
    assert distances == pytest.approx(compute_centroid_distances(labels))
    min_inertia = min(
        (compute_centroid_distances((0, *assignment)) ** 2).sum()
        for assignment in product(range(4), repeat=7)
    )
    assert np.square(distances).sum() <= 1.05 * min_inertia


@pytest.mark.parametrize(
    ("kinds", "labels"),
    [([0], [1]), ([0, 0], [1, 1]), ([0, 1, 0, 1, 0], [1, 2, 1, 2, 1])],
)
def test_cluster_count_does_not_exceed_distinct_profile_count(make, kinds, labels):
    profiles = [
        [(index + 1) * (hour % (5 + kind)) + index for hour in range(24)]
        for index, kind in enumerate(kinds)
    ]
    result = sorted_values(
        clusters.daily_profile_clusters(
            make.readings(*make_hourly_readings(profiles)), NOW
        )
    )
    assert [row[1:] for row in result] == [
        (label, pytest.approx(0, abs=1e-9)) for label in labels
    ]


def test_clusters_do_not_depend_on_input_partitioning(sample):
    original, repartitioned = (
        clusters.daily_profile_clusters(df, NOW)
        for df in (sample, sample.repartition(5))
    )
    assert sorted_values(original, "channel_id", "cluster_id") == sorted_values(
        repartitioned, "channel_id", "cluster_id"
    )

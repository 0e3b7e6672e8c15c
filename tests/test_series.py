"""Tests that sliced windows and salted joins match their standard equivalents and mitigate channel skew."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from sensorlake.operators.series import SlicedSeries, merge_intervals, with_row_number
from sensorlake.operators.skew import join_lookup
from sensorlake.session import SLICE_ROWS_KEY, changed_settings
from tests.builders import NOW, sorted_values
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows():
    """Return sorted (channel, time, id, value) rows with a hot channel, timestamp ties, nulls and long runs of equal values."""
    rng, value, records = random.Random(7), 0, []
    for entry_id in range(400):
        value = value if rng.random() < 0.85 else rng.choice([None, 1, 2])
        channel = rng.choice([1, 5, 5, 5, 5, 5, 9, entry_id + 10])
        records.append(
            (channel, NOW + timedelta(microseconds=entry_id // 3), entry_id, value)
        )
    return sorted(records)


@pytest.fixture(params=[1, 5, 10**9])
def series(request, spark, make, rows):
    df = make.frame(
        "channel long, time timestamp_ntz, id long, value int",
        random.Random(1).sample(rows, len(rows)),
    )
    with changed_settings(spark, {SLICE_ROWS_KEY: str(request.param)}):
        return SlicedSeries.of(df.checkpoint(), ["channel"], ["time", "id"])


def channels(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_previous_rows_are_found_across_slice_boundaries(series, rows):
    expected = [
        (row[2], *previous[1:3])
        for group in channels(rows)
        for previous, row in zip([(None,) * 4, *group], group)
    ]
    assert sorted_values(
        series.with_previous().rows, "id", "previous_time", "previous_id"
    ) == sorted(expected)


def test_running_aggregates_carry_across_slice_boundaries(series, rows):
    result = (
        series.with_running_sums(total=col("id"))
        .with_running_maxima(peak=col("total") % 101)
        .rows
    )
    expected = []
    for group in channels(rows):
        totals = list(accumulate(row[2] for row in group))
        expected += zip(
            (row[2] for row in group),
            totals,
            accumulate((total % 101 for total in totals), max),
        )
    assert sorted_values(result, "id", "total", "peak") == sorted(expected)


@pytest.mark.parametrize("min_length", [1, 6])
def test_runs_are_merged_across_slice_boundaries(series, rows, min_length):
    runs = [
        list(run)
        for (_, value), run in groupby(rows, key=lambda row: (row[0], row[3]))
        if value is not None
    ]
    expected = [
        (
            run[0][2],
            run[-1][2],
            run[0][1],
            run[-1][1],
            run[0][3],
            len(run),
            max(row[2] % 7 for row in run),
        )
        for run in runs
        if len(run) >= min_length
    ]
    result = series.runs("value", min_length, peak=col("id") % 7)
    columns = (
        "first_id",
        "last_id",
        "first_time",
        "last_time",
        "value",
        "length",
        "peak",
    )
    assert sorted_values(result, *columns) == sorted(expected)


def test_slice_size_is_bounded_when_all_timestamps_are_equal(spark):
    same_time_df = spark.range(100_000).select(
        lit(1).alias("channel"), lit(0).alias("time"), "id"
    )
    with changed_settings(spark, {SLICE_ROWS_KEY: "2"}):
        slice_sizes = (
            SlicedSeries.of(same_time_df, ["channel"], ["time", "id"])
            .sliced.groupBy("_slice")
            .count()
        )
    assert slice_sizes.agg(F.max("count")).first()[0] == 2


def test_rows_are_numbered_without_gaps(make, any_limits):
    scores = [(index, index % 5) for index in range(60)]
    result = with_row_number(
        make.frame("id long, score int", scores), -col("score"), col("id")
    )
    by_rank = sorted(scores, key=lambda row: (-row[1], row[0]))
    assert sorted_values(result, "place", "id") == [
        (row_number, row[0]) for row_number, row in enumerate(by_rank, 1)
    ]


def test_nested_interval_does_not_truncate_merged_interval(make):
    hours = [(0, 10), (1, 2), (11, 12), (14, 15), (14, 15)]
    rows = [
        (1, NOW + timedelta(hours=start), NOW + timedelta(hours=end))
        for start, end in hours
    ]
    intervals = make.frame("k int, start timestamp_ntz, stop timestamp_ntz", rows)
    merged = merge_intervals(
        intervals, ["k"], "start", "stop", timedelta(hours=1), parts=count("*")
    )
    assert sorted_values(merged) == [(1, rows[0][1], rows[2][2], 3), (*rows[3], 2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join(make, rows, any_limits, how):
    facts = make.frame(
        "channel_id long, time timestamp_ntz, entry_id long, value int", rows
    )
    lookup = make.frame(
        "channel_id long, level int", [(5, 50), (5, 51), (9, 90), (2, 20)]
    )
    assert_same_rows(
        join_lookup(facts, lookup, how=how), facts.join(lookup, "channel_id", how)
    )


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, make, crowded):
    facts = spark.range(4000).select(
        lit(1).cast("long").alias("channel_id"), col("id").alias("entry_id")
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_lookup(
            facts.checkpoint(), make.frame("channel_id long, level int", [(1, 5)])
        )
        max_partition_rows = (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
    assert max_partition_rows < 1000

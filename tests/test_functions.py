"""Tests for time arithmetic, statistics and field number validation."""

import itertools
import random
import statistics
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unix_seconds

from sensorlake.functions import times
from sensorlake.functions.fields import field_name, stack_fields
from sensorlake.functions.statistics import (
    combine_summaries,
    rounded_mean,
    rounded_ratio,
    summarize,
)
from sensorlake.functions.times import DAY, HOUR, MINUTE, WEEK
from tests.builders import sorted_values, time, values


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(make):
    timestamps = make.frame("t timestamp_ntz", [("2025-03-09 02:30:00.25",)])
    result = timestamps.select(
        times.floor_time("t", HOUR).alias("hour"),
        times.floor_time("t", WEEK).alias("week"),
        times.to_utc_date("t").alias("day"),
        times.elapsed(time("2025-03-09 00:00"), "t").alias("seconds"),
        unix_seconds(times.to_zoned_timestamp("t")).alias("epoch"),
    )
    assert values(result) == [
        (
            time("2025-03-09 02:00"),
            time("2025-03-03"),
            date(2025, 3, 9),
            9000.25,
            1741487400,
        )
    ]


def test_pre_epoch_timestamps_are_rounded_down(make):
    timestamps = make.frame("t timestamp_ntz", [("1969-12-31 23:59:59.5",)])
    result = timestamps.select(times.floor_time("t", HOUR), times.to_utc_date("t"))
    assert values(result) == [(time("1969-12-31 23:00"), date(1969, 12, 31))]


@pytest.mark.parametrize(
    ("start", "end", "unit", "crossed"),
    [
        ("10:59", "11:01", HOUR, 1),
        ("10:00", "10:59", HOUR, 0),
        ("10:01:30", "10:00:59", MINUTE, -1),
    ],
)
def test_boundaries_are_counted_rather_than_elapsed_time(
    spark, start, end, unit, crossed
):
    column = times.boundaries_crossed(
        time(f"2025-01-01 {start}"), time(f"2025-01-01 {end}"), unit
    )
    assert spark.range(1).select(column).first()[0] == crossed


def test_timezone_aware_datetimes_are_converted_to_utc():
    assert times.to_naive_utc(
        datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == time("2024-12-31 23:00")


@pytest.mark.parametrize(
    ("moment", "months", "moved"),
    [
        ("2024-02-29 06:00", -12, "2023-02-28 06:00"),
        ("2025-03-31", -1, "2025-02-28"),
        ("2025-01-15", -1, "2024-12-15"),
    ],
)
def test_add_months_clamps_to_end_of_month(moment, months, moved):
    assert times.add_months(time(moment), months) == time(moved)


@given(st.datetimes())
def test_weeks_begin_on_monday_at_midnight(timestamp):
    start = times.floor_datetime(timestamp, WEEK)
    assert (
        start.weekday() == 0
        and start == times.floor_datetime(start, DAY)
        and timedelta(0) <= timestamp - start < WEEK
    )


@pytest.mark.parametrize("number", [0, 9, -1, "1", True, None, 1.5])
def test_field_name_rejects_invalid_field_numbers(number):
    with pytest.raises(ValueError, match="field number"):
        field_name(number)


def test_stack_fields_rejects_empty_list():
    with pytest.raises(ValueError, match="at least one"):
        stack_fields([])


def test_means_round_half_away_from_zero(make):
    rows = [
        (1, "0.000001"),
        (1, "0"),
        (2, "-0.000001"),
        (2, "0"),
        (3, None),
        (4, "999999999999.999999"),
    ]
    means = (
        make.frame("k int, v decimal(18,6)", rows)
        .groupBy("k")
        .agg(rounded_mean("v").alias("mean"))
    )
    assert sorted_values(means) == [
        (1, Decimal("1e-6")),
        (2, Decimal("-1e-6")),
        (3, None),
        (4, Decimal(rows[-1][1])),
    ]


def test_rounded_ratio_avoids_double_rounding(spark):
    ratio = rounded_ratio(lit(Decimal("499999999.999999")), lit(10**15), 6)
    assert spark.range(1).select(ratio).first()[0] == 0


def test_mean_is_exactly_zero_when_values_sum_to_zero(make):
    df = make.frame(
        "k int, v decimal(18,6)", [(1, "0.1"), (1, "0.2"), (1, "0.4"), (2, "-0.7")]
    )
    assert df.agg(*summarize("v")).first().v_avg == 0
    assert (
        df.groupBy("k").agg(*summarize("v")).agg(*combine_summaries("v")).first().v_avg
        == 0
    )


def test_stddev_is_null_for_single_value_and_exactly_zero_for_constant_values(make):
    rows = [(1, "5")] + [(2, "999999999999.1")] * 300
    summary = (
        make.frame("k int, v decimal(18,6)", rows)
        .repartition(7)
        .groupBy("k")
        .agg(*summarize("v"))
    )
    assert sorted_values(summary, "k", "v_stddev") == [(1, None), (2, 0.0)]


@pytest.mark.parametrize("level", [0, 10**9])
def test_combined_partial_summaries_match_direct_aggregation(make, level):
    rng = random.Random(level)
    measures = [level + Decimal(rng.randrange(-5000, 5000)) / 100 for _ in range(400)]
    rows = [(int(rng.paretovariate(1)), measure) for measure in measures] + [(-1, None)]
    partial_summaries = (
        make.frame("part int, v decimal(18,6)", rows)
        .groupBy("part")
        .agg(*summarize("v"))
    )
    combined = partial_summaries.agg(*combine_summaries("v")).first()
    assert (combined.reading_count, combined.v_count) == (401, 400)
    assert (combined.v_min, combined.v_max) == (min(measures), max(measures))
    assert combined.v_avg == pytest.approx(float(statistics.mean(measures)), rel=1e-15)
    assert combined.v_stddev == pytest.approx(
        float(statistics.stdev(measures)), rel=1e-7
    )


def test_mean_with_large_sentinel_values_is_exact_in_any_row_order(make):
    permutations = enumerate(
        itertools.permutations([999999999999, 21.5, -999999999999])
    )
    rows = [
        (key, index % 2, value)
        for key, permutation in permutations
        for index, value in enumerate(permutation)
    ]
    df = make.frame("k int, part int, v decimal(18,6)", rows)
    partial_summaries = df.groupBy("k", "part").agg(*summarize("v"))
    for summary in (
        df.groupBy("k").agg(*summarize("v")),
        partial_summaries.groupBy("k").agg(*combine_summaries("v")),
    ):
        assert {row.v_avg for row in summary.collect()} == {21.5 / 3}

"""Tests for merging incoming rollups into stored rollups: correctness and shuffle volume."""

from sensorlake.functions.times import HOUR
from sensorlake.operators import rollups
from sensorlake.session import changed_settings
from tests.builders import ago, make_reading, make_reading_series
from tests.comparing import assert_same_rows


def merge_rollups(make, stored, incoming):
    rollup_dfs = (
        rollups.compute_rollups_on_arrival(make.readings(*rows))
        .repartition(2)
        .checkpoint()
        for rows in (stored, incoming)
    )
    return rollups.combine_rollups(*rollup_dfs)


def count_shuffled_rows(node):
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_unaffected_stored_buckets_are_not_shuffled(spark, make):
    history = make_reading_series(range(48), step=HOUR, start=ago(hours=48))
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        merged = merge_rollups(
            make,
            history,
            [
                make_reading(ago(minutes=1), 5),
                make_reading(ago(hours=9), 5, channel_id=2),
            ],
        )
        assert len(merged.collect()) == 48 + 3 + 2
    # Only channel 1's latest hourly and daily buckets are shuffled, once from each input.
    assert count_shuffled_rows(merged._jdf.queryExecution().executedPlan()) == 4


def test_merge_matches_full_recompute_for_earlier_overlapping_and_later_buckets(
    make, any_limits
):
    stored = [
        make_reading(ago(hours=age), age, channel_id)
        for age in (20, 22, 50)
        for channel_id in (1, 2, 3)
    ]
    incoming = [
        *(make_reading(ago(hours=age), 7) for age in (0, 20, 21, 50, 99)),
        make_reading(ago(hours=20), None, 2),
    ]
    assert_same_rows(
        merge_rollups(make, stored, incoming),
        rollups.compute_rollups_on_arrival(make.readings(*stored, *incoming)),
    )

"""Tests that loads avoid redundant row processing. All polls are synthetic."""

from decimal import Decimal

from sensorlake.functions.statistics import summarize
from sensorlake.operators import entries, rollups
from sensorlake.operators.rollups import BucketSpec
from sensorlake.session import checkpointed
from tests.builders import (
    NOW,
    ago,
    make_entry,
    sorted_values,
    make_poll,
    make_reading,
    values,
)


def test_entry_parsing_avoids_interpreted_higher_order_functions(make, capsys):
    entries.parse_entries(
        checkpointed(entries.with_feed(make.polls(make_poll(make_entry(1)))))
    ).explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_upsert_does_not_reshuffle_new_rollups(make, capsys):
    hourly_spec = BucketSpec("HOURLY")
    new_df = rollups.compute_rollups(
        checkpointed(
            make.readings(make_reading(), make_reading(ago(hours=1))).repartition(2)
        ),
        [hourly_spec],
    )
    existing_df = checkpointed(
        make.table(
            "rollups", {"aggregation_type": "HOURLY", "period_start": NOW}
        ).repartition(2)
    )
    rollups.upsert_rollups(
        existing_df, hourly_spec.cover_rollup(), new_df, NOW
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_summary_sums_are_exact_at_any_magnitude(make):
    magnitudes = [
        "0.000001",
        "0.29",
        "1073.741824",
        "999999999.999999",
        "9007199254.740993",
        "999999999999.999999",
    ]
    groups = [
        [sign * Decimal(magnitude)] * 30 + [Decimal("0.000007")]
        for magnitude in magnitudes
        for sign in (1, -1)
    ]
    rows = [
        (key, value)
        for key, group in enumerate([*groups, []])
        for value in (*group, None)
    ]
    summary = (
        make.frame("k int, v decimal(18,6)", rows)
        .repartition(3)
        .groupBy("k")
        .agg(*summarize("v"))
    )
    assert sorted_values(summary, "k", "v_sum") == list(
        enumerate([*map(sum, groups), None])
    )

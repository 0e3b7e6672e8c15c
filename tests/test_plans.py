"""Tests for scans and shuffles in named query plans, plus smoke tests on the sample tables for queries without SQL."""

import re

import pytest

from sensorlake.operators.selection import filter_by_channels
from sensorlake.plans import get_named_queries
from sensorlake.plans.statements import list_statement_names
from sensorlake.session import BROADCAST_ROWS_KEY, changed_settings
from sensorlake.sources.service import ServiceOptions
from tests.builders import make_fake_transport, sorted_values
from tests.comparing import INPUT_TABLES, assert_same_rows, run_sql

QUERIES_WITHOUT_SQL = sorted(
    set(get_named_queries()) - set(list_statement_names()) - {"poll_live_feeds"}
)


@pytest.fixture
def plan(spark, data_root, capsys):
    """Provide a function that returns a named query's physical plan with broadcast joins disabled."""

    def explain(name):
        with changed_settings(
            spark,
            {BROADCAST_ROWS_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
        ):
            get_named_queries()[name](spark, str(data_root / "sf0.001")).explain(
                "formatted"
            )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("daily_stats", ["channel_id", "created_at", "field1"]),
        (
            "data_quality",
            ["channel_id", "created_at", "field1", "field2", "field3", "field4"],
        ),
        ("hourly_forecast", ["channel_id", "created_at", "field1"]),
        ("field_completeness", ["channel_id", "created_at", "field1", "field2"]),
    ],
)
def test_scan_uses_time_predicate_pushdown_and_column_pruning(plan, name, columns):
    ((filters, schema),) = re.findall(
        r"readings\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan(name)
    )
    assert "GreaterThanOrEqual(created_at" in filters
    assert re.findall(r"(\w+):", schema) == columns


@pytest.mark.parametrize(
    "name", ["field_feed", "last_entry", "alert_rules", "channel_activity"]
)
def test_top_n_per_channel_applies_partial_limit_before_shuffle(plan, name):
    assert re.search(r"(row_number|rank)\(.*\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["reading_gaps", "lost_entries", "stuck_sensors", "quality_history"]
)
def test_windows_over_raw_rows_are_partitioned_by_slice(plan, name):
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan(name))
    assert windows and all("_slice" in window for window in windows)


def test_latest_readings_handles_timestamp_ties_without_window_functions(plan):
    assert "windowspecdefinition" not in plan("latest_readings")


def test_band_join_is_an_equi_join_on_channel_and_time_bin(plan, monkeypatch):
    monkeypatch.setattr("sensorlake.operators.pairs.checkpointed", lambda df: df)
    assert re.search(
        r"Left keys \[2\]: \[traffic_channel_id#\w+, bin#", plan("time_band_join")
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_run_on_populated_and_empty_tables(
    spark, data_root, empty_dir, name
):
    populated_df, empty_df = (
        get_named_queries()[name](spark, str(data_dir))
        for data_dir in (data_root / "sf0.001", empty_dir)
    )
    assert populated_df.collect() and not empty_df.collect()
    assert populated_df.dtypes == empty_df.dtypes


@pytest.fixture(scope="module")
def empty_dir(make, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        make.table(name).write.parquet(str(data_dir / f"{name}.parquet"))
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "trend_analysis",
        "detect_anomalies",
        "data_quality",
        "rollup_readings",
        "rollup_lookup",
    ],
)
def test_single_channel_query_matches_filtered_full_result(spark, data_root, name):
    query = get_named_queries()[name]
    data_dir = str(data_root / "sf0.001")
    unfiltered_df = query(spark, data_dir)
    channel_ids = [unfiltered_df.first().channel_id]
    assert_same_rows(
        query(spark, data_dir, channel_ids=channel_ids),
        filter_by_channels(unfiltered_df, channel_ids),
    )


def test_polling_calls_every_endpoint_of_every_enabled_channel_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    unthrottled_options = ServiceOptions(2, None)
    enabled_ids = run_sql(
        data_dir, "SELECT DISTINCT channel_id FROM roster WHERE enabled ORDER BY 1"
    )[0].to_pylist()
    responses = get_named_queries()["poll_live_feeds"](
        spark, data_dir, make_fake_transport({}), unthrottled_options
    )
    calls = sorted_values(responses, "channel_id", "endpoint")
    assert calls == [
        (channel_id, endpoint)
        for channel_id in enabled_ids
        for endpoint in ("feed", "field", "info", "last")
    ]

"""Tests for run log summaries, target checks and alert rules."""

from sensorlake.operators import run_reports
from tests.builders import NOW, ago, sorted_values, make_reading, values


def make_run_log(make, *rows):
    return make.table("run_log", *rows, run_at=ago(hours=1), channel_id=1, success=True)


def test_reports_deduplicate_log_rows_and_exclude_failed_inserts(make):
    run_log = make_run_log(
        make,
        {"inserted": 5},
        {"inserted": None},
        {"success": False, "inserted": 9, "error_text": ""},
    )
    assert values(run_reports.summarize_runs(run_log.union(run_log))) == [
        (ago(hours=1), 3, 2, 1, 5, 1, False)
    ]
    assert values(run_reports.get_run_errors(run_log.union(run_log))) == [
        (ago(hours=1), 3, 1, "", ago(hours=1))
    ]


def test_target_checks_use_strict_thresholds_and_return_null_for_missing_metrics(make):
    succeeded = {"api_calls": 5, "finished_at": ago(minutes=48)}
    failed = {"api_calls": 5, "api_errors": 1, "success": False}
    assert sorted_values(
        run_reports.check_run_targets(
            make_run_log(make, *[succeeded] * 19, failed, {"run_at": NOW})
        )
    ) == [
        (ago(hours=1), 720, False, 0.01, False, 0.95, False),
        (NOW, None, None, None, None, 1, True),
    ]


def test_efficiency_is_grouped_by_shortest_enabled_interval(make):
    roster = make.roster(
        1,
        {"channel_id": 1, "poll_minutes": 60},
        2,
        {"channel_id": 3, "poll_minutes": 5},
    )
    run_log = make_run_log(
        make,
        {"api_calls": 2, "fetched": 10, "inserted": 8},
        {"channel_id": 9, "run_at": NOW},
    )
    readings = make.readings(
        make_reading(ago(minutes=29)), make_reading(ago(minutes=30), channel_id=2)
    )
    assert sorted_values(
        run_reports.compute_polling_efficiency(roster, run_log, readings)
    ) == [
        (5, 1, 0, None, None, 0, None, None, False),
        (15, 2, 0.5, 0.2, 0.5, 0.5, False, False, False),
    ]


def test_alert_rules_fire_only_beyond_their_thresholds(make):
    run_log = make_run_log(
        make,
        {"run_at": ago(hours=2), "api_calls": 30, "api_errors": 3},
        {"channel_id": 2, "success": False, "api_calls": 9, "api_errors": 1},
        *[{"channel_id": 3}] * 5,
        *(
            {"channel_id": 4, "inserted": inserted}
            for inserted in (1, 0, 0, None, 0, 0, 0)
        ),
        *(
            {"channel_id": 5, "inserted": inserted}
            for inserted in (0, 1, 0, 0, 0, 0, 0)
        ),
    )
    assert sorted_values(run_reports.alert_rules(run_log.union(run_log), NOW)) == [
        (2, "high_api_error_rate", "warning", None),
        (2, "no_recent_success", "critical", None),
        (4, "no_new_data", "info", ago(hours=1)),
    ]

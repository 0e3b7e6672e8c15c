"""End-to-end CLI tests, from loading an export to running reports on a store."""

import pytest

from sensorlake import cli
from sensorlake.sources import landing
from tests.builders import (
    NOW,
    ago,
    make_entry,
    make_fake_transport,
    sorted_values,
    make_poll,
    make_reading,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@name` arguments to paths under `tmp_path`."""

    def run_command(command, *extra_args, as_of=NOW):
        args = [
            str(tmp_path / arg[1:]) if arg.startswith("@") else arg
            for arg in command.split()
        ]
        return cli.main([*args, *extra_args, "--as-of", as_of.isoformat()], spark)

    return run_command


@pytest.fixture
def export(make, tmp_path):
    readings = make.readings(
        make_reading("2020-01-01", 1),
        make_reading(ago(hours=5), 3, imported_at=ago(hours=4)),
    )
    for name, df in {
        "channels": make.channels(1),
        "readings": readings,
        "roster": make.roster(1),
    }.items():
        df.write.parquet(str(tmp_path / "export" / f"{name}.parquet"))


def test_freshness_exit_code_distinguishes_fresh_from_stale(run, export, capsys):
    assert run("freshness --data @export") == 1
    assert run("freshness --data @export", as_of=ago(hours=3)) == 0
    assert [line.split(":")[0] for line in capsys.readouterr().out.splitlines()] == [
        "stale",
        "fresh",
    ]


def test_setup_poll_ingest_and_query_end_to_end(
    spark, run, export, store, make, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cli,
        "HttpTransport",
        lambda *_args: make_fake_transport(
            {1: [make_entry(2), make_entry(3, field1="5")]}
        ),
    )
    run("setup --store @store --data @export")
    run(
        "poll --roster @export/roster.parquet --landing @landing --url unused --requests-per-second 100"
    )
    run("ingest --store @store --landing @landing --roster @export/roster.parquet")
    run("rollup --store @store --types weekly --channels 1")
    run("check-quality --store @store")
    run("archive --store @store")
    run("compact --store @store")
    assert run("freshness --data @store") == 0
    assert sorted_values(store.readings.read(), "entry_id") == [2, 3]

    run("query weekly_rollup_report --data @store --set months=2 --output @weeks")
    assert values(
        spark.read.parquet(str(tmp_path / "weeks")), "field1_avg", "reading_count"
    ) == [(4, 2)]
    run(
        "sql --store @store --output @health",
        "SELECT health_status, quality_score FROM channel_health",
    )
    assert values(spark.read.parquet(str(tmp_path / "health"))) == [("LOW_VOLUME", 100)]


def test_run_command_polls_and_ingests_and_dashboard_reflects_new_data(
    spark, run, export, tmp_path, monkeypatch
):
    feeds = {1: [make_entry(3, field1="5")]}
    monkeypatch.setattr(cli, "HttpTransport", lambda *_args: make_fake_transport(feeds))
    base_command = "run --store @store --roster @export/roster.parquet --url unused --requests-per-second 100 --workers 1"
    run(f"{base_command} --schedule-minutes 5", as_of=ago(minutes=14))
    feeds[1].append(make_entry(4, field1="7"))
    run(f"{base_command} --adaptive")
    run("dashboard --store @store --output @shown")
    assert values(
        spark.read.parquet(str(tmp_path / "shown")),
        "total_readings",
        "today_field1_avg",
    ) == [(2, 6)]

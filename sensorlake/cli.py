"""Load, roll up and report on sensor telemetry. All times are UTC."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import (
    MINUTE,
    PERIODS,
    to_time_column,
    floor_datetime,
    now,
    to_naive_utc,
)
from sensorlake.jobs import ingest, maintenance, polling, quality, rollups
from sensorlake.jobs.views import view_definitions
from sensorlake.operators.polling import get_due_channels
from sensorlake.operators.rollups import SCHEDULED_TYPES, BUCKET_WIDTHS, BucketSpec
from sensorlake.operators.selection import (
    filter_by_time_range,
    get_enabled_channels,
    filter_by_channels,
)
from sensorlake.plans import monitoring, get_named_queries
from sensorlake.schemas import FIELD_NUMBERS, LONG, TABLES, build_struct
from sensorlake.session import build_session
from sensorlake.sources import landing, service
from sensorlake.sources.database import Database
from sensorlake.sources.tables import read_tables
from sensorlake.sources.transport import HttpTransport
from sensorlake.store import Store
from sensorlake.streaming import aggregates, alerts, band_join, dashboard
from sensorlake.streaming.batches import FILES_PER_BATCH
from sensorlake.streaming.ingest import TRIGGER_INTERVAL, ingest_polls

Arguments = argparse.Namespace

_SUMMARY_STREAMS = {
    "rollups": aggregates.keep_rollups,
    "latest": aggregates.keep_latest_readings,
    "quality": aggregates.keep_daily_quality,
    "sessions": aggregates.keep_sessions,
    "metrics": aggregates.keep_ingest_metrics,
}


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store)


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(path)


def _load_secrets(path: str | None) -> dict[str, str]:
    return json.loads(Path(path).read_text()) if path else {}


def _build_service_options(args: Arguments) -> service.ServiceOptions:
    api_keys = {
        int(channel_id): key
        for channel_id, key in _load_secrets(args.keys_file).items()
    }
    return service.ServiceOptions(args.workers, args.requests_per_second, api_keys)


def _get_trigger_interval(args: Arguments) -> timedelta | None:
    return None if args.until_caught_up else timedelta(minutes=args.every_minutes)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _run_setup(spark: SparkSession, args: Arguments) -> None:
    """Create the store's tables and views, and optionally import channels and readings from a data folder."""
    store = Store(spark, args.store, args.period, args.database)
    maintenance.create_tables(store, compared_channels=args.channels or ())
    if args.data:
        maintenance.import_history(
            store, *read_tables(spark, args.data, "channels", "readings")
        )


def _get_due_polls(roster: DataFrame, args: Arguments) -> DataFrame | None:
    """Return the polls due in the current scheduled run, or None if no schedule is given."""
    return args.schedule_minutes and get_due_channels(
        roster, floor_datetime(args.as_of, args.schedule_minutes * MINUTE)
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Fetch the roster's channels, load them, refresh their rollups and report the run."""
    store = _open_store(spark, args)
    roster = filter_by_channels(
        _read_table(spark, args.roster, "roster"), args.channels
    )
    transport = HttpTransport(args.url, args.results)
    options = _build_service_options(args)
    due_polls = _get_due_polls(roster, args)
    if not args.adaptive:
        polling.fetch_and_load(
            store, roster, transport, args.as_of, options, due_polls
        ).show()
        return
    roster = (
        roster
        if due_polls is None
        else roster.join(due_polls, "channel_id", "left_semi")
    )
    inactivity_threshold = timedelta(hours=args.silent_hours) or None
    outcomes = polling.poll_adaptively(
        store, roster, transport, args.as_of, options, inactivity_threshold
    )
    totals = (F.sum(name).alias(name) for name in ("api_calls", "inserted"))
    outcomes.groupBy("outcome").agg(F.count("*").alias("channels"), *totals).show()


def _run_poll(spark: SparkSession, args: Arguments) -> None:
    """Fetch the metadata and feeds of the roster's channels and write the responses to the landing folder."""
    roster = _read_table(spark, args.roster, "roster")
    due_polls = _get_due_polls(roster, args) or get_enabled_channels(roster).withColumn(
        "run_at", to_time_column(args.as_of)
    )
    polls = service.poll_channels(
        due_polls, HttpTransport(args.url, args.results), _build_service_options(args)
    )
    landing.land_polls(polls, args.landing)


def _run_fetch_fields(spark: SparkSession, args: Arguments) -> None:
    """Fetch single fields of the stored channels as typed entries."""
    store = _open_store(spark, args)
    transport = HttpTransport(args.url, args.results)
    channels = filter_by_channels(store.channels.read(), args.channels)
    _write_or_show(
        polling.fetch_fields(
            store,
            channels,
            transport,
            args.as_of,
            _build_service_options(args),
            args.fields,
        ),
        args,
    )


def _run_probe(spark: SparkSession, args: Arguments) -> None:
    """Fetch the metadata and last entry of candidate channels and append them to a probes table."""
    candidates = spark.read.schema(build_struct(channel_id=LONG)).parquet(
        args.candidates
    )
    probes = service.probe_channels(
        candidates, HttpTransport(args.url), args.as_of, _build_service_options(args)
    )
    probes.write.mode("append").parquet(args.probes)


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest landed polls as a scheduled run if a roster is given; otherwise ingest them and score daily quality."""
    store = _open_store(spark, args)
    with ingest.newly_landed(store, args.landing) as polls:
        if args.roster:
            outcomes = ingest.run_roster(
                store, _read_table(spark, args.roster, "roster"), polls, args.as_of
            )
            outcomes.groupBy("outcome").agg(
                F.count("*").alias("polls"), F.sum("inserted").alias("inserted")
            ).show()
        else:
            channels = ingest.run_and_score(store, polls, args.as_of)
            channels.groupBy("synced").agg(
                F.count("*").alias("channels"), F.sum("inserted").alias("inserted")
            ).show()


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest newly landed polls as a stream."""
    lines = landing.stream_landed(spark, args.landing, args.files_per_batch)
    store = _open_store(spark, args)
    ingest_polls(
        lines,
        store,
        lambda: _read_table(spark, args.roster, "roster"),
        _get_trigger_interval(args),
    ).awaitTermination()


def _run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the live tables from the store's readings and show a daily summary for each active channel."""
    store = _open_store(spark, args)
    for query in dashboard.follow_readings(store, files_per_batch=args.files_per_batch):
        query.awaitTermination()
    _write_or_show(dashboard.dashboard(store, args.as_of), args)


def _run_live(spark: SparkSession, args: Arguments) -> None:
    """Maintain a live table by streaming the store's readings or its run log."""
    store = _open_store(spark, args)
    trigger_interval = _get_trigger_interval(args)
    stream_df = (store.run_log if args.table == "metrics" else store.readings).stream(
        args.files_per_batch
    )
    if args.table == "matches":
        if not args.pairs:
            raise SystemExit("live matches needs --pairs")
        query = band_join.join_pairs(
            stream_df,
            store,
            _read_table(spark, args.pairs, "channel_pairs"),
            trigger_interval,
        )
    elif args.table == "alerts":
        if not alerts.get_baselines_table(store).exists():
            alerts.store_baselines(store.readings.read(), store, args.as_of)
        query = alerts.raise_alerts(stream_df, store, trigger_interval)
    else:
        query = _SUMMARY_STREAMS[args.table](stream_df, store, trigger_interval)
    query.awaitTermination()


def _run_rollup(spark: SparkSession, args: Arguments) -> None:
    """Recompute rollups from a start time, or for the last seven days by default."""
    store = _open_store(spark, args)
    bucket_specs = [
        BucketSpec(
            name,
            args.start or BucketSpec.recent(name, args.as_of).start,
            args.end or args.as_of,
        )
        for name in args.types
    ]
    channels = args.channels and filter_by_channels(
        store.channels.read(), args.channels
    )
    rollups.recompute_rollups(store, bucket_specs, args.as_of, channels)


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill rollups from a table of requests."""
    rejected = rollups.backfill_rollups(
        _open_store(spark, args),
        _read_table(spark, args.calls, "rollup_calls"),
        args.as_of,
    )
    rejected.groupBy("reject_reason").count().show()


def _run_check_quality(spark: SparkSession, args: Arguments) -> None:
    """Log the quality checks in a request table, or by default today's checks for the stored channels."""
    store = _open_store(spark, args)
    if args.calls:
        rejected = quality.log_quality_checks(
            store, _read_table(spark, args.calls, "quality_calls")
        )
        rejected.groupBy("reject_reason").count().show()
    else:
        quality.log_todays_quality(
            store, filter_by_channels(store.channels.read(), args.channels), args.as_of
        )


def _run_archive(spark: SparkSession, args: Arguments) -> None:
    """Move old readings from the live table to the archive."""
    archived = maintenance.archive_readings(
        _open_store(spark, args), args.as_of, args.keep_months
    )
    print(f"archived {archived.count()} readings")


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files, then print the folders no longer referenced by any table."""
    store = _open_store(spark, args)
    maintenance.compact(store, args.start, args.end, args.target_mb * 2**20)
    print(*store.unused_folders(), sep="\n")


def _run_publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a store's tables to a relational database, in full or incrementally from a start time."""
    store = _open_store(spark, args)
    credentials = _load_secrets(args.login_file)
    updated_at_cols = {
        "readings": "imported_at",
        "rollups": "refreshed_at",
        "quality": "checked_at",
    }
    tables = {
        name: filter_by_time_range(getattr(store, name).scan(), time_col, args.start)
        for name, time_col in updated_at_cols.items()
    }
    database = Database(
        spark, args.url, credentials, args.connections, batch_rows=args.batch_rows
    )
    for name, count in database.publish(store.channels.read(), **tables).items():
        print(f"{name}: {count} rows of unknown channels held back")


def _run_freshness(spark: SparkSession, args: Arguments) -> int:
    """Exit with 0 if anything was loaded in the last two hours, else with 1."""
    check = monitoring.import_freshness(spark, args.data, args.as_of).first()
    age = (
        "never"
        if check.last_import is None
        else f"{check.last_import} ({check.minutes_ago} minutes ago)"
    )
    print(f"{'fresh' if check.is_fresh else 'stale'}: last import {age}")
    return 0 if check.is_fresh else 1


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a data folder."""
    query = get_named_queries()[args.name]
    common_kwargs = {"as_of": args.as_of, "channel_ids": args.channels}
    supported_kwargs = {
        name: value
        for name, value in common_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    result = query(spark, args.data, **supported_kwargs | dict(args.set))
    if args.channels and "channel_id" not in result.columns:
        raise SystemExit(f"{args.name} doesn't report by channel")
    _write_or_show(filter_by_channels(result, args.channels), args)


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the store's tables and views. Views use the given as-of time and channels."""
    store = _open_store(spark.newSession(), args)
    if not spark.catalog.databaseExists(store.database):
        maintenance.create_tables(store)
    store.spark.catalog.setCurrentDatabase(store.database)
    for name, query in view_definitions(
        store.database, args.as_of, args.channels or ()
    ).items():
        store.spark.sql(f"CREATE TEMPORARY VIEW {name} AS {query}")
    _write_or_show(store.spark.sql(args.statement), args)


def _time(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _parse_option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, where the value is JSON, an ISO timestamp or a plain string."""
    name, _, value = text.partition("=")
    for parse in (json.loads, _time):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


_FLAGS = {
    "store": {"help": "the store's folder"},
    "period": {
        "choices": PERIODS,
        "default": "day",
        "help": "how a new store's tables are partitioned",
    },
    "database": {"help": "a new store's name in Spark's catalog"},
    "data": {"help": "a store, or a folder of <table>.parquet exports"},
    "landing": {"help": "the folder of landed polls"},
    "roster": {"help": "the roster table"},
    "calls": {"help": "the table of requests"},
    "candidates": {"help": "a table with a channel_id column"},
    "probes": {"help": "the probes table"},
    "pairs": {"help": "the table of weather and traffic pairs"},
    "fields": {
        "type": int,
        "nargs": "+",
        "choices": FIELD_NUMBERS,
        "default": FIELD_NUMBERS,
    },
    "adaptive": {
        "action": "store_true",
        "help": "ask for the last entry first, and fetch only changed channels",
    },
    "silent-hours": {
        "type": float,
        "default": 24,
        "help": "adaptive runs skip channels so long silent; 0: none",
    },
    "files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "the most files in one batch of a stream",
    },
    "batch-rows": {
        "type": int,
        "default": Database.batch_rows,
        "help": "rows per transaction",
    },
    "target-mb": {
        "type": int,
        "default": maintenance.TARGET_FILE_BYTES // 2**20,
        "help": "the size of merged files",
    },
    "channels": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "only these channels",
    },
    "url": {
        "help": "the base address of the service, or the JDBC address of the database"
    },
    "keys-file": {"help": "a JSON object of channel ids and their access keys"},
    "login-file": {
        "help": "a JSON object of JDBC properties, such as user and password"
    },
    "results": {"type": int, "default": 100, "help": "entries per feed"},
    "workers": {
        "type": int,
        "default": 8,
        "help": "tasks that call the service at the same time",
    },
    "requests-per-second": {
        "type": float,
        "default": 1.0,
        "help": "the request budget of all workers together",
    },
    "schedule-minutes": {
        "type": int,
        "help": "how often this command runs; then only due channels are polled",
    },
    "connections": {
        "type": int,
        "default": 8,
        "help": "database connections used at the same time",
    },
    "every-minutes": {
        "type": float,
        "default": TRIGGER_INTERVAL / timedelta(minutes=1),
        "help": "time between batches",
    },
    "until-caught-up": {
        "action": "store_true",
        "help": "stop once everything that has arrived is done",
    },
    "types": {
        "nargs": "+",
        "type": str.upper,
        "choices": list(BUCKET_WIDTHS),
        "default": SCHEDULED_TYPES,
    },
    "start": {"type": _time},
    "end": {"type": _time},
    "keep-months": {
        "type": int,
        "default": 12,
        "help": "calendar months that stay live",
    },
    "set": {
        "type": _parse_option,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a query option",
    },
    "output": {
        "help": "a new folder for the whole result as Parquet; without it the first rows are shown"
    },
    "rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "as-of": {"type": _time, "help": "the clock; now by default"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in required.split():
            subparser.add_argument(f"--{flag}", required=True, **_FLAGS[flag])
        for flag in [*optional.split(), "as-of"]:
            subparser.add_argument(f"--{flag}", **_FLAGS[flag])
        return subparser

    service_flags = "keys-file workers requests-per-second"
    streaming_flags = "every-minutes until-caught-up files-per-batch"
    add_command("setup", _run_setup, "store", "data period database channels")
    add_command(
        "run",
        _run,
        "store roster url",
        f"channels results schedule-minutes adaptive silent-hours {service_flags}",
    )
    add_command(
        "fetch-fields",
        _run_fetch_fields,
        "store url",
        f"channels fields results output rows {service_flags}",
    )
    add_command(
        "poll",
        _run_poll,
        "roster landing url",
        f"results schedule-minutes {service_flags}",
    )
    add_command("probe", _run_probe, "candidates probes url", service_flags)
    add_command("ingest", _run_ingest, "store landing", "roster")
    add_command("stream", _run_stream, "store landing roster", streaming_flags)
    add_command("dashboard", _run_dashboard, "store", "files-per-batch output rows")
    live_parser = add_command("live", _run_live, "store", f"pairs {streaming_flags}")
    live_parser.add_argument("table", choices=[*_SUMMARY_STREAMS, "alerts", "matches"])
    add_command("rollup", _run_rollup, "store", "types start end channels")
    add_command("backfill", _run_backfill, "store calls")
    add_command("check-quality", _run_check_quality, "store", "calls channels")
    add_command("archive", _run_archive, "store", "keep-months")
    add_command("compact", _run_compact, "store", "start end target-mb")
    add_command(
        "publish", _run_publish, "store url", "start login-file connections batch-rows"
    )
    add_command("freshness", _run_freshness, "data")
    query_parser = add_command("query", _run_query, "data", "channels set output rows")
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_command("sql", _run_sql, "store", "channels output rows").add_argument(
        "statement"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    args.as_of = args.as_of or now()
    return args.run(spark or build_session(), args) or 0

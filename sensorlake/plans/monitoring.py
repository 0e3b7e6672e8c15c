"""Named queries that monitor polling and ingestion. `options` are forwarded to the operator."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.times import HOUR, floor_datetime
from sensorlake.operators import audits, discovery, entries, fleet, polling, run_reports
from sensorlake.plans.common import SNAPSHOT_TIME
from sensorlake.sources.tables import read_table, read_tables


def import_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Check whether any readings were loaded in the last two hours."""
    return fleet.check_import_freshness(
        read_table(spark, data_dir, "readings"), as_of, **options
    )


def import_volume(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Count readings loaded in the last 24 hours, by load date."""
    return fleet.compute_import_volume(
        read_table(spark, data_dir, "readings"), as_of, **options
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize channels, successes, failures, inserted readings and errors for each logged run."""
    return run_reports.summarize_runs(read_table(spark, data_dir, "run_log"))


def run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's errors with their channel, message and timestamp."""
    return run_reports.get_run_errors(read_table(spark, data_dir, "run_log"))


def run_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run against the targets for duration, failed calls and successful channels."""
    return run_reports.check_run_targets(read_table(spark, data_dir, "run_log"))


def polling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness, duplicate rate, useful calls and channel activity per polling interval."""
    roster, run_log, readings = read_tables(
        spark, data_dir, "roster", "run_log", "readings"
    )
    return run_reports.compute_polling_efficiency(roster, run_log, readings)


def alert_rules(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return alerts for channels with no recent successful poll, many failed calls, or no new data."""
    return run_reports.alert_rules(read_table(spark, data_dir, "run_log"), as_of)


def polling_tier_advice(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Recommend a polling interval for each roster channel based on its observed update frequency."""
    roster, readings = read_tables(spark, data_dir, "roster", "readings")
    return polling.recommend_polling_tiers(roster, readings, as_of, **options)


def polling_capacity(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, **options
) -> DataFrame:
    """Report each polling interval's request budget usage and whether its feed size is sufficient."""
    roster, readings = read_tables(spark, data_dir, "roster", "readings")
    return polling.compute_polling_capacity(roster, readings, as_of, **options)


def due_channels(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    hours: int = 24,
    **options,
) -> DataFrame:
    """Return the roster channels due in each run over the next `hours` hours. Runs start every five minutes."""
    first_run = floor_datetime(as_of, polling.RUN_INTERVAL)
    return polling.get_due_channels(
        read_table(spark, data_dir, "roster"),
        first_run,
        first_run + hours * HOUR,
        **options,
    )


def changed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels whose latest probed entry differs from the latest stored entry."""
    probes, readings = read_tables(spark, data_dir, "probes", "readings")
    return discovery.find_changed_channels(probes, readings)


def roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies within the roster or between the roster and the stored channels."""
    roster, channels = read_tables(spark, data_dir, "roster", "channels")
    return audits.roster_audit(roster, channels)


def conflicting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polled values that ingestion would discard because their key is already stored with different values."""
    polls, readings = read_tables(spark, data_dir, "polls", "readings")
    return audits.conflicting_entries(entries.parse_polled_entries(polls), readings)


def resent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate samples stored under different entry IDs."""
    return audits.resent_samples(read_table(spark, data_dir, "readings"))


def clock_faults(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find channels whose clock was reset or runs ahead."""
    return audits.clock_faults(read_table(spark, data_dir, "readings"), **options)

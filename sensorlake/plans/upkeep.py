"""Named queries that create, archive, partition and publish the stored tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from sensorlake.functions.times import add_months, period_start_date
from sensorlake.jobs import maintenance
from sensorlake.jobs.quality import log_quality_checks
from sensorlake.jobs.rollups import recompute_rollups
from sensorlake.operators.rollups import BUCKET_WIDTHS, BucketSpec
from sensorlake.operators.selection import filter_by_time_range
from sensorlake.plans.common import SNAPSHOT_TIME, create_working_store
from sensorlake.session import make_work_path
from sensorlake.sources import database as published
from sensorlake.sources.tables import read_table, read_tables

DATABASE_URL_KEY = "spark.sensorlake.database.url"


def _time_span_aggregates() -> list[Column]:
    return [
        F.min("created_at").alias("first_reading"),
        F.max("created_at").alias("last_reading"),
    ]


def _summary_aggregates() -> list[Column]:
    return [
        count("*").alias("reading_count"),
        *_time_span_aggregates(),
        F.sum("field1").alias("field1_sum"),
    ]


def create_store(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Initialize a store from `data_dir` twice to demonstrate idempotency, and return row counts per table and view."""
    store = create_working_store(spark, data_dir)
    for _ in range(2):
        object_types = maintenance.create_tables(store, as_of)
        maintenance.import_history(
            store, *read_tables(spark, data_dir, "channels", "readings")
        )
    row_counts = (
        spark.table(f"{store.database}.{name}").agg(
            lit(name), lit(object_type), count("*")
        )
        for name, object_type in object_types.items()
    )
    return reduce(DataFrame.union, row_counts).toDF(
        "object_name", "object_type", "row_count"
    )


def archive_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Archive the readings older than a year, and summarize each channel's rows in the archive and the live table."""
    store = create_working_store(spark, data_dir, "readings")
    maintenance.archive_readings(store, as_of)
    return (
        store.archive.read()
        .withColumn("store", lit("archive"))
        .union(store.readings.read().withColumn("store", lit("live")))
        .groupBy("store", "channel_id")
        .agg(*_summary_aggregates())
    )


def partition_readings_by_month(
    spark: SparkSession,
    data_dir: str,
    reloaded_month: date = add_months(SNAPSHOT_TIME, -1).date(),
) -> DataFrame:
    """Write readings partitioned by month, overwrite only the `reloaded_month` partition, and summarize each month."""
    output_dir = make_work_path(spark, "readings-by-month")
    start = datetime(reloaded_month.year, reloaded_month.month, 1)
    readings = read_table(spark, data_dir, "readings").withColumn(
        "month", period_start_date("created_at", "month")
    )
    for batch in (
        readings,
        filter_by_time_range(readings, "created_at", start, add_months(start, 1)),
    ):
        writer = (
            batch.hint("rebalance", "month")
            .sortWithinPartitions("month", "channel_id", "created_at")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            output_dir, "overwrite", partitionBy="month"
        )
    return (
        spark.read.schema(readings.schema)
        .parquet(output_dir)
        .groupBy(col("month").alias("month_start"))
        .agg(
            count("*").alias("reading_count"),
            count_distinct("channel_id").alias("channel_count"),
            *_time_span_aggregates(),
        )
    )


def publish_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Publish channels and readings over JDBC, then summarize the database contents per channel.

    The JDBC URL comes from `url` or the `spark.sensorlake.database.url` setting. In local mode, both may be
    omitted to test against an embedded database that is visible only to the current process.
    """
    database = _get_database(spark, url)
    database.publish(*read_tables(spark, data_dir, "channels", "readings"))
    channel_names = database.read(published.CHANNELS).select(
        "channel_id", "channel_name"
    )
    reading_stats = (
        database.read(published.READINGS)
        .groupBy("channel_id")
        .agg(*_summary_aggregates())
    )
    return channel_names.join(reading_stats, "channel_id", "left").fillna(
        0, ["reading_count"]
    )


def publish_rollups_and_quality(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Publish like `publish_to_database`, plus rollups and requested quality checks. Return row counts per channel."""
    store = create_working_store(spark, data_dir, "channels", "readings")
    recompute_rollups(store, [BucketSpec(name) for name in BUCKET_WIDTHS], as_of)
    log_quality_checks(store, read_table(spark, data_dir, "quality_calls"))
    database = _get_database(spark, url)
    database.publish(
        store.channels.read(),
        store.readings.read(),
        store.rollups.read(),
        store.quality.read(),
    )
    report = database.read(published.CHANNELS).select("channel_id")
    for table in (published.READINGS, published.ROLLUPS, published.QUALITY):
        row_counts = (
            database.read(table)
            .groupBy("channel_id")
            .agg(count("*").alias(f"{table.name}_rows"))
        )
        report = report.join(row_counts, "channel_id", "left")
    return report.fillna(0)


def _get_database(spark: SparkSession, url: str | None) -> published.Database:
    return published.Database(
        spark,
        url
        or spark.conf.get(DATABASE_URL_KEY, None)
        or _get_embedded_database_url(spark),
    )


def _get_embedded_database_url(spark: SparkSession) -> str:
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {DATABASE_URL_KEY} to a database that all executors can reach"
        )
    location = urlsplit(make_work_path(spark, "database"))
    return f"jdbc:derby:{'directory' if location.scheme == 'file' else 'memory'}:{location.path};create=true"

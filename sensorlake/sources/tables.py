"""Read tables by name from a data directory.

A data directory is either an export with one `<name>.parquet` per table, or a `Store`, which holds the manually
maintained tables in that same format alongside its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import STORE_TABLES, TABLES
from sensorlake.store import Store


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Store tables include date columns for pruning in `filter_by_time_range`."""
    if name in STORE_TABLES and Store.is_at(spark, data_dir):
        return getattr(Store(spark, data_dir), name).scan()
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]

"""Shared DataFrame utilities for the operators. All are skew-safe: none sends every row of a key to a single task."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)

from sensorlake.session import (
    get_broadcast_row_limit,
    changed_settings,
    checkpointed,
    get_shuffle_partitions,
)
from sensorlake.store.folder import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_BYTES_PER_ROW = 64
# Upstream shuffle files are never read again once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each Arrow batch has several off-heap copies, across the JVM and the Python worker.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per non-null id, keeping the duplicate whose JSON representation sorts first.

    If the ids are already unique, only the id column is shuffled for the duplicate check.
    """
    non_null_df = df.filter(col(id_column).isNotNull())
    struct_df = non_null_df.select(col(id_column).alias("id"), struct("*").alias("row"))
    if struct_df.groupBy("id").count().filter("count > 1").count() == 0:
        return non_null_df
    return (
        struct_df.groupBy("id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def checkpoint_in_small_batches(df: DataFrame) -> DataFrame:
    """Checkpoint `df` using small Arrow batches, for plans that send full texts to Python workers."""
    with changed_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return checkpointed(df)


def prefer_small_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch limit for plans the caller runs later, unless the session already sets one."""
    for name, value in _SMALL_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the session's broadcast row limit.

    This runs a count, so `df` should be materialized and have no array columns. Every 64 bytes of string data count
    as an extra row. Larger inputs fall back to a shuffle join, where both sides come directly from a shuffle and
    Spark can split skewed keys itself.
    """
    text_bytes = (
        zeroifnull(F.sum(octet_length(name)))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    effective_rows = df.agg(count("*") + sum(text_bytes) / _BYTES_PER_ROW).first()[0]
    return (
        broadcast(df)
        if effective_rows <= get_broadcast_row_limit(df.sparkSession)
        else df
    )


def filter_by_ids(df: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in `ids`, once per distinct row of `ids` with that id."""
    return _join_ids(df, id_column, ids, "inner")


def exclude_ids(df: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in `ids`."""
    return _join_ids(df, id_column, ids, "left_anti")


def _join_ids(df: DataFrame, id_column: str, ids: DataFrame, how: str) -> DataFrame:
    """Join `df` to `ids` on the integer `id_column` and return the columns of `df` unchanged.

    The ids are packed into 64-bit bitmaps. For dense ids, up to 64 times as many fit under the broadcast limit,
    which avoids shuffling the texts.
    """

    def get_block_and_mask(name: str) -> tuple[Column, Column]:
        id_value = col(name).cast("long")
        bit_offset = id_value.bitwiseAND(63).cast("int")
        return shiftright(id_value, 6), call_function(
            "shiftleft", lit(1).cast("long"), bit_offset
        )

    block, mask = get_block_and_mask(id_column)
    bitmaps = ids.groupBy(block.alias("block"), *ids.drop(id_column).columns).agg(
        bit_or(mask).alias("bits")
    )
    bitmaps = broadcast_if_small(checkpointed(bitmaps.select("block", "bits"))).alias(
        "ids"
    )
    block, mask = get_block_and_mask(f"rows.{id_column}")
    is_member = (block == col("ids.block")) & (mask.bitwiseAND(col("ids.bits")) != 0)
    return (
        df.select(struct("*").alias("rows"))
        .join(bitmaps, is_member, how)
        .select("rows.*")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    salt_by: str,
    having: str = "true",
) -> DataFrame:
    """Add the group aggregates `aggs` to each row and keep the groups that satisfy `having`. Keys must not be null.

    A window would process each group in a single task. Instead, this partially aggregates before the shuffle and
    joins the results back with a salt derived from `salt_by`. Each group is replicated only for the salts it contains.
    """
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    aggregated_df = (
        salted_df.groupBy(*keys)
        .agg(
            collect_set("_salt").alias("_salt"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        .filter(having)
        .withColumn("_salt", explode("_salt"))
    )
    return salted_df.join(aggregated_df, [*keys, "_salt"]).drop("_salt")


def with_running_sum(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running sum of `value` within each group, including the current row. See `_with_running`."""
    return _with_running(
        df,
        name,
        F.sum,
        lambda local, carry: local + zeroifnull(carry),
        value,
        keys,
        order_by,
    )


def with_running_min(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running minimum of `value` within each group, including the current row. See `_with_running`."""
    return _with_running(df, name, F.min, least, value, keys, order_by)


def with_row_number(
    df: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number within each group. See `_with_running`."""
    return with_running_sum(df, name, lit(1), keys, order_by).withColumn(
        name, col(name) - 1
    )


def _with_running(
    df: DataFrame,
    name: str,
    agg_fn: Callable[[Column | str], Column],
    merge_fn: Callable[[Column, Column], Column],
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a running aggregate over groups of any size. `df` is scanned twice, and keys must not be null.

    Rows are range-partitioned, and each partition's running value is merged with the group's carry-over from earlier
    partitions. Only a partition's first group can have a carry-over, so at most one row per partition is broadcast.
    """
    range_df = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        range_df.groupBy(*keys, "_range")
        .agg(agg_fn(value).alias("_total"))
        .select(
            *keys, "_range", agg_fn("_total").over(preceding_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return range_df.join(broadcast(carry_df), [*keys, "_range"], "left").select(
        *df.columns,
        merge_fn(agg_fn(value).over(running_window), col("_carried")).alias(name),
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet in the shared folder. Tables are deleted on exit.

    Unlike a checkpoint, a table supports column pruning and gives the planner its actual size. Otherwise, size
    estimates would compound with each iteration of a loop.
    """
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as folder:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{folder.path}/{next(table_ids)}"
            with changed_settings(spark, _SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize

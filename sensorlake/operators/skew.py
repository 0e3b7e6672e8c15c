"""Skew-resistant joins of a large table to per-channel lookups, for when one channel has most of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle, which is not the case
when one of them is an aggregate on the join key. These joins therefore salt hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sensorlake.session import (
    get_broadcast_row_limit,
    checkpointed,
    get_shuffle_partitions,
    get_rows_per_slice,
)

# Salt buckets are smaller than a shuffle partition, so two buckets hashing to the same task don't cause skew.
_PARTS_PER_TASK = 8


class Lookup:
    """A stored or checkpointed lookup table of fixed-width columns, to be joined to a large table on `keys`.

    Rows are counted up front. Small lookups are broadcast to avoid shuffling the large table; others use a salted join.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str] = ("channel_id",)):
        self.rows = rows
        self.keys = list(keys)
        self.size = rows.count()

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        spread_by: str = "entry_id",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join `rows` to the lookup (inner, left, left_semi or left_anti). See `salted_join` for `spread_by` and `like`."""
        if self.size <= get_broadcast_row_limit(rows.sparkSession):
            return rows.join(broadcast(self.rows), self.keys, how)
        return salted_join(rows, self.rows, self.keys, how, spread_by, like)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = ("channel_id",),
    how: str = "inner",
    spread_by: str = "entry_id",
) -> DataFrame:
    """Checkpoint `lookup_df` so it is computed once, then join `rows` to it as a `Lookup`."""
    return Lookup(checkpointed(lookup_df), keys).join(rows, how, spread_by)


def semi_join_channels(
    rows: DataFrame, channel_ids: DataFrame, spread_by: str = "entry_id"
) -> DataFrame:
    """Filter `rows` to the channels in the single-column DataFrame `channel_ids`."""
    return join_lookup(
        rows,
        channel_ids.toDF("channel_id").distinct(),
        how="left_semi",
        spread_by=spread_by,
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `rows` by a hash of `spread_by` across as many tasks as it needs.

    Only the hot-key rows of `lookup_df` are replicated, once per salt. A stream can't be counted in advance, so its
    hot keys are detected from `like`, a stored DataFrame with a similar key distribution.
    """
    keys = list(keys)
    hot_keys = broadcast(
        _find_hot_keys(rows, keys)
        if like is None
        else checkpointed(_find_hot_keys(like, keys))
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose row count exceeds both the slice size and the target bucket size, with their `_salts` count.

    There are fewer hot keys than target buckets, so the shuffle partition count bounds the size of their broadcast.
    """
    spark = rows.sparkSession
    key_counts = rows.groupBy(*keys).count()
    bucket_size = key_counts.agg(F.sum("count")).scalar() / (
        get_shuffle_partitions(spark) * _PARTS_PER_TASK
    )
    num_salts = ceil(
        col("count") / greatest(bucket_size, lit(get_rows_per_slice(spark)))
    )
    return key_counts.select(*keys, num_salts.alias("_salts")).filter(col("_salts") > 1)

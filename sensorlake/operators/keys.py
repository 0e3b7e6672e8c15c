"""An exact, bitmap-encoded set of reading keys.

Keys have no time component and may reappear with a different timestamp, so deduplication must check the full history.
Entry IDs are sequential, so the set stays compact: each row covers one channel and a block of 64 IDs, one bit per ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    length,
    lit,
    pmod,
    shiftleft,
    shiftright,
    when,
)

from sensorlake.operators.skew import join_lookup

# Number of blocks per channel that count as recent, sized to cover more IDs than the longest feed contains.
RECENT_BLOCKS = 128
NUM_KEY_SHARDS = 256


def _block_index() -> Column:
    return shiftright("entry_id", 6)


def _bit_mask() -> Column:
    return expr("shiftleft(1L, int(entry_id & 63))")


def key_set(readings: DataFrame) -> DataFrame:
    """Build the bitmap key set for the given readings."""
    return merge_key_sets(
        readings.select(
            "channel_id", _block_index().alias("block"), _bit_mask().alias("bits")
        )
    )


def merge_key_sets(keys: DataFrame) -> DataFrame:
    """Merge bitmaps into one row per channel and block. The input may be a union of overlapping key sets."""
    return keys.groupBy("channel_id", "block").agg(bit_or("bits").alias("bits"))


def anti_join_keys(
    df: DataFrame, keys: DataFrame, keep_condition: Column | None = None
) -> DataFrame:
    """Return the rows whose key is not in `keys`, plus any rows that match `keep_condition`.

    The join key is channel and block, which spreads a high-volume channel across partitions.
    """
    same_block = (col("channel_id") == col("owner")) & (_block_index() == col("block"))
    join_condition = same_block & (col("bits").bitwiseAND(_bit_mask()) != 0)
    if keep_condition is not None:
        join_condition &= ~keep_condition
    return df.join(
        keys.withColumnRenamed("channel_id", "owner"), join_condition, "left_anti"
    )


def with_shard(keys: DataFrame, recent_keys: DataFrame) -> DataFrame:
    """Add a `shelf` column with the channel's hash shard for old blocks, and null for the rest.

    A block is old if it is at least `RECENT_BLOCKS` behind the channel's latest block in `recent_keys`.
    """
    max_blocks = recent_keys.groupBy("channel_id").agg(F.max("block").alias("newest"))
    shard = when(
        col("block") <= col("newest") - RECENT_BLOCKS,
        pmod(F.hash("channel_id"), lit(NUM_KEY_SHARDS)),
    )
    return (
        join_lookup(keys, max_blocks, how="left", spread_by="block")
        .withColumn("shelf", shard)
        .drop("newest")
    )


def get_max_entry_ids(keys: DataFrame) -> DataFrame:
    """Return each channel's highest entry ID in a key set, as `stored_entry_id`."""
    block_max_id = shiftleft("block", 6) + (length(F.bin("bits")) - 1)
    return keys.groupBy("channel_id").agg(F.max(block_max_id).alias("stored_entry_id"))

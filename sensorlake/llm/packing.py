"""Pack tokenized documents into fixed-length sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The plan is computed from a histogram of chunk lengths, whose size depends on the sequence
length rather than the corpus size. Chunks are then joined to the planned slots by length and rank within that length.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    when,
)

from sensorlake.llm.frames import checkpoint_in_small_batches, with_row_number
from sensorlake.llm.tasks import (
    encode_blobs,
    sizes_to_offsets,
    expand_run_indices,
    ship_package_to_executors,
    iter_text_blocks,
)
from sensorlake.llm.tokens import TextEncoder
from sensorlake.session import checkpointed

SEQUENCE_TOKENS = 4096
_BLOCK_BYTES = 4 * 2**20
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "per_pack",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by `packs` packs of `used` tokens each. `contents` holds (chunk length, chunk count) pairs."""

    used: int
    contents: tuple[tuple[int, int], ...]
    packs: int

    def with_piece(self, length: int, num_packs: int) -> PackingPattern:
        """Return a pattern for `num_packs` of these packs, each with a chunk of `length` tokens appended."""
        *preceding, (last_length, count) = self.contents
        contents = (
            (*preceding, (last_length, count + 1))
            if last_length == length
            else (*self.contents, (length, 1))
        )
        return PackingPattern(self.used + length, contents, num_packs)


def tokenize_into_chunks(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split documents over `capacity` into full chunks and a remainder.

    Each chunk has `doc_id`, its `start` offset in the document, `length`, `doc_tokens` and `token_ids`. Null or empty
    text yields only `eos_id`. Rows with a null `doc_id` are dropped. Duplicate ids are kept, since a data mix repeats
    documents intentionally. Other columns are ignored, and empty input yields no rows.
    """
    ship_package_to_executors(docs.sparkSession)
    # The vocabulary has a fixed size. Each worker reuses its broadcast copy, including the word cache, across tasks.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ids, offsets = broadcast_encoder.value.encode(block["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // capacity)
            starts = (
                expand_run_indices(np.zeros_like(chunk_counts), chunk_counts) * capacity
            )
            doc_tokens = np.repeat(doc_tokens, chunk_counts)
            lengths = np.minimum(doc_tokens - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(block["doc_id"].to_numpy(), chunk_counts),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens,
                    "token_ids": encode_blobs(ids, sizes_to_offsets(lengths)),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
    return texts.filter("doc_id IS NOT NULL").mapInArrow(tokenize_partition, schema)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk from `tokenize_into_chunks` a `sequence_id` and `offset`, both zero-based and without gaps.

    Chunks of equal length are assigned to slots in `doc_id`, `start` order. Existing `sequence_id` and `offset`
    columns are replaced, and all other columns are passed through.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    chunks = checkpoint_in_small_batches(
        chunks.withColumn("piece", monotonically_increasing_id())
    )
    chunk_lengths = checkpointed(
        chunks.select("piece", "row.length", "row.doc_id", "row.start")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunk_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")

    slots = broadcast(_slots(spark, compute_packing_patterns(histogram, capacity)))
    assignments = (
        with_row_number(chunk_lengths, "rank", ["length"], ["doc_id", "start", "piece"])
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < stop_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) div per_pack AS sequence_id",
            "first_offset + (rank - first_rank) % per_pack * length AS offset",
        )
    )
    return chunks.join(assignments, "piece").select("row.*", "sequence_id", "offset")


def build_packed_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate the output of `pack_chunks` into one training row per sequence.

    Each row has a `sequence_id`, `token_ids` padded to `capacity`, and the `doc_ids` and `lengths` of its chunks, from
    which attention masks and position ids can be derived. A sequence has at most `capacity` chunks.
    """
    sorted_chunks = sort_array(
        collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, 4 * capacity, lit(struct.pack("<I", pad_id))).alias(
                "token_ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def compute_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunks, longest first, to the shortest pack, opening a new pack when a chunk does not fit.

    Each length splits at most one pattern and creates at most two, so there are at most 3 * `capacity` patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_extended = min(shortest.packs, remaining)
            heapq.heappush(patterns, shortest.with_piece(length, num_extended))
            if num_extended < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_extended)
                )
            remaining -= num_extended
        while remaining:
            per_pack = min(capacity // length, remaining)
            num_new_packs, remaining = divmod(remaining, per_pack)
            heapq.heappush(
                patterns,
                PackingPattern(per_pack * length, ((length, per_pack),), num_new_packs),
            )
    return sorted(patterns, reverse=True)


def _slots(spark: SparkSession, patterns: Iterable[PackingPattern]) -> DataFrame:
    """Build one row per (pattern, length) with its rank range. A pattern has fewer than sqrt(2 * capacity) lengths."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in pattern.contents:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_pack * pattern.packs,
                    per_pack,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_pack * pattern.packs
            offset += per_pack * length
        sequence_id += pattern.packs
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))

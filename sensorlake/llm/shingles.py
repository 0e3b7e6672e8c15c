"""Build word shingle sets ordered by corpus-wide document frequency.

A corpus has about as many distinct shingles as words, so one row per shingle would be several times larger than the
text. Shingles are therefore shuffled as packed arrays, in three stages:

1. Each block of documents sends its distinct shingles to counting shards, with counts pre-aggregated per block. Even
   a shingle that occurs in every document adds only one entry per block to its shard.
2. Each shard sums the counts and responds only for shingles that occur in multiple documents.
3. Each block maps the responses back to its documents.

A shingle is identified by a 64-bit hash of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from sensorlake.llm.frames import get_shuffle_partitions
from sensorlake.llm.tasks import (
    encode_blobs,
    sizes_to_offsets,
    decode_blobs,
    run_start_mask,
    expand_run_indices,
    ship_package_to_executors,
    iter_text_blocks,
)

BLOCK_BYTES = 4 * 2**20
SHARD_BYTES = 12 * 2**20

# A token packs a shingle's finely quantized log frequency in the high bits and a unique serial number in the low bits.
_SERIAL_BITS = 47
_STEPS_PER_DOUBLING = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each block has a manifest row with a null `shard`, which bypasses counting. It lists the block's documents and the
# (shingle, document) postings omitted from the counted rows. `owners` holds indices into that document list.
# `shingles` holds hashes only in rows sent for counting. In all other rows it holds indices into the block's distinct
# shingles, with each row's range beginning at `start`.
_SHARD_MESSAGE_SCHEMA = "block long, shard int, start long, ids binary, sizes binary, shingles binary, owners binary, numbers binary"
_SHINGLE_SET_SCHEMA = "id long, size long, tokens array<long>, fingerprint binary"


def build_shingle_sets(
    texts: DataFrame, shingle_size: int, min_shared_fraction: Fraction
) -> DataFrame:
    """Return the `size`, `tokens` and `fingerprint` of each document's set of `shingle_size`-word shingles.

    Input rows must have a unique `id` and non-null `text`. `tokens` represents the shingles shared with other
    documents, rarest first, and is null unless they make up at least `min_shared_fraction` of the set. Non-null
    fingerprints match if and only if the sets are equal.
    """
    spark = texts.sparkSession
    ship_package_to_executors(spark)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(get_shuffle_partitions(spark), math.ceil(text_bytes / SHARD_BYTES))
    block_bytes = BLOCK_BYTES

    def emit_shard_messages(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes, np.iinfo(np.uint16).max):
            yield from _build_shard_messages(block, shingle_size, num_shards)

    return (
        # Sort so that a retried task produces the same blocks.
        texts.sortWithinPartitions("id")
        .mapInArrow(emit_shard_messages, _SHARD_MESSAGE_SCHEMA)
        .withColumn("uncounted", when(col("shard").isNull(), col("block")))
        .groupBy("shard", "uncounted")
        .applyInArrow(
            lambda messages: _assign_shared_shingle_tokens(
                messages.drop_columns("uncounted"), num_shards
            ),
            _SHARD_MESSAGE_SCHEMA,
        )
        .groupBy("block")
        .applyInArrow(
            lambda messages: _assemble_sets(messages, min_shared_fraction),
            _SHINGLE_SET_SCHEMA,
        )
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle occurrence. A text under `shingle_size` words is one shingle."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    dict_encoded = word_lists.flatten().dictionary_encode()
    vocabulary = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    word_counts = np.bincount(
        pc.list_parent_indices(word_lists).to_numpy()[is_word], minlength=len(texts)
    )

    # Zero-pad each text so that shingles do not cross document boundaries.
    offsets = sizes_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[expand_run_indices(offsets[:-1], word_counts)] = word_hashes[
        dict_encoded.indices.to_numpy()[is_word]
    ]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes += padded[shift : shift + len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MULTIPLIER
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return hashes[expand_run_indices(offsets[:-1], shingle_counts)], np.repeat(
        np.arange(len(texts), dtype=np.uint16), shingle_counts
    )


def _build_shard_messages(
    block: pa.RecordBatch, shingle_size: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    hashes, doc_indices = _hash_shingles(block["text"], shingle_size)
    order = np.argsort(hashes)
    hashes = hashes[order]
    is_new_hash = run_start_mask(hashes)
    distinct_hashes = hashes[is_new_hash]
    postings = np.sort((np.cumsum(is_new_hash) - 1) << 16 | doc_indices[order])
    postings = postings[run_start_mask(postings)]
    shingle_indices = postings >> 16
    doc_indices = postings.astype(np.uint16)
    is_first_posting = run_start_mask(shingle_indices)

    ids = block["id"].to_numpy()
    shard_ids = (distinct_hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(
        32
    )
    offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(distinct_hashes))
    nulls = pa.nulls(len(offsets) - 1, pa.binary())
    yield pa.record_batch(
        {
            "block": np.full(len(nulls), ids[0]),
            "shard": shard_ids[offsets[:-1]].astype(np.int32),
            "start": offsets[:-1],
            "ids": nulls,
            "sizes": nulls,
            "shingles": encode_blobs(distinct_hashes, offsets),
            "owners": encode_blobs(doc_indices[is_first_posting], offsets),
            "numbers": encode_blobs(
                np.bincount(shingle_indices).astype(np.uint16), offsets
            ),
        }
    )
    yield pa.record_batch(
        {
            "block": ids[:1],
            "shard": pa.nulls(1, pa.int32()),
            "start": [0],
            "ids": [ids.tobytes()],
            "sizes": [np.bincount(doc_indices, minlength=len(ids)).tobytes()],
            "shingles": [
                shingle_indices[~is_first_posting].astype(np.uint32).tobytes()
            ],
            "owners": [doc_indices[~is_first_posting].tobytes()],
            "numbers": pa.nulls(1, pa.binary()),
        }
    )


def _assign_shared_shingle_tokens(messages: pa.Table, num_shards: int) -> pa.Table:
    """Filter a shard's messages to shared shingles and replace the counts in `numbers` with tokens."""
    shard = messages["shard"][0].as_py()
    if shard is None:
        return messages
    hashes, offsets = decode_blobs(messages["shingles"], np.uint64)
    order = np.argsort(hashes)
    shingle_indices = np.empty(len(hashes), np.int32)
    shingle_indices[order] = (
        np.cumsum(run_start_mask(hashes[order]), dtype=np.int32) - 1
    )
    doc_frequency = np.bincount(
        shingle_indices, decode_blobs(messages["numbers"], np.uint16)[0]
    )
    serials = np.cumsum(doc_frequency > 1) * num_shards + shard
    shared_indices = np.flatnonzero((doc_frequency > 1)[shingle_indices])
    shingle_indices = shingle_indices[shared_indices]
    shared_offsets = np.searchsorted(shared_indices, offsets)
    tokens = (np.log2(doc_frequency[shingle_indices]) * _STEPS_PER_DOUBLING).astype(
        np.int64
    ) << _SERIAL_BITS | serials[shingle_indices]
    indices_in_block = shared_indices + np.repeat(
        messages["start"].to_numpy() - offsets[:-1], np.diff(shared_offsets)
    )
    responses = (
        messages.select(["block", "shard", "start", "ids", "sizes"])
        .append_column(
            "shingles", encode_blobs(indices_in_block.astype(np.uint32), shared_offsets)
        )
        .append_column(
            "owners",
            encode_blobs(
                decode_blobs(messages["owners"], np.uint16)[0][shared_indices],
                shared_offsets,
            ),
        )
        .append_column("numbers", encode_blobs(tokens, shared_offsets))
    )
    return responses.filter(np.diff(shared_offsets) > 0)


def _assemble_sets(messages: pa.Table, min_shared_fraction: Fraction) -> pa.Table:
    responses = messages.filter(pc.field("shard").is_valid())
    manifest = messages.filter(pc.field("shard").is_null())
    ids, sizes = (
        decode_blobs(manifest[name], np.int64)[0] for name in ("ids", "sizes")
    )
    response_shingles, manifest_shingles = (
        decode_blobs(table["shingles"], np.uint32)[0] for table in (responses, manifest)
    )
    tokens = decode_blobs(responses["numbers"], np.int64)[0]
    order = np.argsort(response_shingles)
    tokens = np.concatenate(
        [
            tokens,
            tokens[order[np.searchsorted(response_shingles[order], manifest_shingles)]],
        ]
    )
    doc_indices = np.concatenate(
        [decode_blobs(table["owners"], np.uint16)[0] for table in (responses, manifest)]
    )

    shared_counts = np.bincount(doc_indices, minlength=len(ids))
    meets_threshold = (shared_counts > 0) & (
        shared_counts * min_shared_fraction.denominator
        >= sizes * min_shared_fraction.numerator
    )
    tokens_by_doc = np.split(
        tokens[np.argsort(doc_indices, kind="stable")],
        sizes_to_offsets(shared_counts)[1:-1],
    )
    token_sets = [
        np.sort(doc_tokens) if eligible else None
        for doc_tokens, eligible in zip(tokens_by_doc, meets_threshold)
    ]
    is_fully_shared = meets_threshold & (shared_counts == sizes)
    fingerprints = [
        xxhash.xxh3_128_digest(doc_tokens) if fully_shared else None
        for doc_tokens, fully_shared in zip(token_sets, is_fully_shared)
    ]
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "tokens": pa.array(token_sets, pa.list_(pa.int64())),
            "fingerprint": pa.array(fingerprints, pa.binary()),
        }
    )

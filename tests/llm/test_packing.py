"""Tests for sequence packing against the underlying tokenizer and a reference worst-fit-decreasing packer."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm import queries
from sensorlake.llm.packing import (
    pack_chunks,
    build_packed_sequences,
    compute_packing_patterns,
    tokenize_into_chunks,
)
from sensorlake.llm.tasks import resolve_tokenizer_path
from sensorlake.llm.tokens import TextEncoder, WordEncoder
from tests.llm.corpora import make_documents, generate_words

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", "\u00a0", "\u0301", "'s", "Σ", "İ", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(resolve_tokenizer_path(queries.PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def forgetful():
    return WordEncoder(
        resolve_tokenizer_path(queries.PACKING_VOCABULARY), known_words=7
    )


def encode_with_eos(encoder, text):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join), max_size=4
    )
)
def test_word_encoder_matches_text_encoder_despite_cache_eviction(forgetful, texts):
    texts = pa.array(texts, pa.string())
    for _ in range(2):
        assert all(
            map(
                np.array_equal,
                forgetful.encode(texts),
                TextEncoder.encode(forgetful, texts),
            )
        )


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="encodes white space"):
        WordEncoder(resolve_tokenizer_path("byte_bpe_50k.json"))


@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_packing_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        pack_sizes.append(
            length
            + (pack_sizes.pop(0) if pack_sizes and pack_sizes[0] + length <= 24 else 0)
        )
    patterns = compute_packing_patterns(Counter(lengths), 24)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.packs)
    ) == sorted(pack_sizes)
    packed_lengths = [
        length
        for pattern in patterns
        for length, count in pattern.contents
        for _ in range(count * pattern.packs)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_packed_sequences_preserve_all_tokens(make, encoder, crowded):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        *(
            " ".join(generate_words(rng, count))
            for count in [3000, *range(12), *[2] * 40]
        ),
    ]
    packed_df = pack_chunks(
        tokenize_into_chunks(
            make_documents(make, texts, (3, texts[3]), (None, "lost")), encoder, 2, 64
        ),
        64,
    )
    sequences = sorted(
        build_packed_sequences(packed_df, pad_id=7, capacity=64).collect()
    )
    actual = []
    for row in sequences:
        *chunks, padding = np.split(
            np.frombuffer(row.token_ids, "<u4"), np.cumsum(row.lengths)
        )
        assert len(row.token_ids) == 4 * 64 and (padding == 7).all()
        actual += zip(row.doc_ids, map(list, chunks))
    encoded_docs = [
        (doc_id, encode_with_eos(encoder, text))
        for doc_id, text in [*enumerate(texts), (3, texts[3])]
    ]
    assert sorted(actual) == sorted(
        (n, ids[start : start + 64])
        for n, ids in encoded_docs
        for start in range(0, len(ids), 64)
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))


def test_empty_input_returns_no_chunks_and_oversized_chunk_raises(make, encoder):
    assert not pack_chunks(
        tokenize_into_chunks(make_documents(make, []), encoder, 2)
    ).collect()
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_chunks(make.frame("doc_id long, start long, length long", [(1, 0, 9)]), 8)


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir, encoder):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ids_by_doc = {doc["doc_id"]: encode_with_eos(encoder, doc["text"]) for doc in docs}
    sequence_lengths = Counter()
    doc_lengths = Counter()
    for chunk in (
        queries.packed_documents(spark, sample_dir).orderBy("offset").collect()
    ):
        token_ids = np.array(ids_by_doc[chunk.doc_id], "<u4")
        assert (chunk.offset, chunk.doc_tokens) == (
            sequence_lengths[chunk.sequence_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        doc_lengths[chunk.doc_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)

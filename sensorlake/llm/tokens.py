"""Batch encoding of texts to token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer

from sensorlake.llm.tasks import sizes_to_offsets, expand_run_indices

WORD_CACHE_SIZE = 2**21
_IDS_PER_SLOT = 8
_WORDS_PER_CALL = 32

# The concatenated token ids of a batch of texts, and the offsets that delimit each text.
EncodedTexts = tuple[np.ndarray, np.ndarray]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encoder that processes each text individually. Works with any tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode non-null texts without adding special tokens."""
        ids, offsets = array("I"), [0]
        for text in texts.to_pylist():
            ids.extend(self.tokenizer.encode(text, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return np.asarray(ids, np.uint32), np.asarray(offsets)


class WordEncoder(TextEncoder):
    """Caching encoder for tokenizers that split text into words and discard whitespace.

    Produces the same ids as `TextEncoder` several times faster. Each worker caches token ids per word in a hash table
    with `known_words` slots. A word's 128-bit hash both selects its slot and verifies a cache hit.
    """

    def __init__(self, path: str, known_words: int = WORD_CACHE_SIZE):
        super().__init__(path)
        self.known_words = known_words
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array(
            [" One word,\ttwo  words.\r\n3 'em ", "word,", "it's.", *added_tokens]
        )
        if not np.array_equal(
            _encode_by_word(_split_trailing_punctuation(probes), self._encode_words)[0],
            super().encode(probes)[0],
        ):
            raise ValueError(
                f"{path} encodes white space or looks across words, so it needs a TextEncoder"
            )

    def encode(self, texts: pa.Array) -> EncodedTexts:
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(
                _split_trailing_punctuation(words), self._look_up
            ),
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        id_dtype = np.min_scalar_type(self.tokenizer.get_vocab_size())
        return np.zeros(
            self.known_words,
            [
                ("hash", np.uint64, 2),
                ("size", np.uint8),
                ("ids", id_dtype, _IDS_PER_SLOT),
            ],
        )

    def _look_up(self, words: pa.Array) -> EncodedTexts:
        """Look up distinct words in the cache. Misses are encoded, then cached if their ids fit in a slot."""
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, word_bytes)), np.uint64
        ).reshape(-1, 2)
        slot_indices = (hashes[:, 0] % self.known_words).astype(np.intp)
        slots = self._slots.take(slot_indices)
        misses = np.flatnonzero((slots["hash"] != hashes).any(axis=1))
        new_ids, new_offsets = self._encode_words(words.take(misses))

        ids = np.concatenate(
            [slots["ids"].ravel(), new_ids, np.zeros(_IDS_PER_SLOT, np.uint32)]
        )
        starts = np.arange(len(words)) * _IDS_PER_SLOT
        sizes = slots["size"].astype(np.int64)
        starts[misses], sizes[misses] = slots["ids"].size + new_offsets[:-1], np.diff(
            new_offsets
        )
        cacheable = misses[sizes[misses] <= _IDS_PER_SLOT]
        new_entries = slots.take(cacheable)
        new_entries["hash"], new_entries["size"] = hashes[cacheable], sizes[cacheable]
        new_entries["ids"] = ids[starts[cacheable, None] + np.arange(_IDS_PER_SLOT)]
        self._slots.put(slot_indices[cacheable], new_entries)
        return ids[expand_run_indices(starts, sizes)], sizes_to_offsets(sizes)

    def _encode_words(self, words: pa.Array) -> EncodedTexts:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = array("I")
        word_indices = array("q")
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoded.ids)
            word_indices.fromlist([start + word_id for word_id in encoded.word_ids])
        return np.asarray(ids, np.uint32), sizes_to_offsets(
            np.bincount(np.asarray(word_indices, np.int64), minlength=len(words))
        )


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], EncodedTexts]
) -> EncodedTexts:
    """Encode each distinct word once, then assemble the token ids for each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    (ids, offsets), word_indices = (
        encode_distinct(dict_encoded.dictionary),
        dict_encoded.indices.to_numpy(),
    )
    sizes = np.diff(offsets)[word_indices]
    return (
        ids[expand_run_indices(offsets[word_indices], sizes)],
        sizes_to_offsets(sizes)[
            sizes_to_offsets(word_lists.value_lengths().to_numpy())
        ],
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split off a trailing comma or period so the bare word's encoding can be reused."""
    return pc.replace_substring_regex(words, r"([a-z])([.,])$", r"\1 \2")

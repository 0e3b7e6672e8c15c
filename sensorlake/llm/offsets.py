"""Tokenizers that return character offsets for each token and register custom markers as special tokens."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken

from sensorlake.llm.tokens import load_tokenizer

END_OF_TEXT = "<|endoftext|>"
# Pre-tokenization pattern for byte-level BPE. Whitespace is consumed 64 characters at a time where possible, which
# gives the same matches but keeps runs of millions of characters from overflowing the regex engine's stack.
BPE_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:(?>\s{64}))*\s+(?!\S)|\s+"""


class Tokens(NamedTuple):
    """Token ids with their start and end offsets in code points. A code point may span multiple tokens."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class GeneralTokenizer:
    """Tokenizer backed by any `tokenizers` vocabulary file."""

    def __init__(self, path: str, markers: Sequence[str]):
        self._tokenizer = load_tokenizer(path)
        self._tokenizer.add_special_tokens(list(markers))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.control_strings = [
            token.content for token in added_tokens if token.special
        ]

    def encode(self, text: str) -> Tokens:
        """Tokenize the text, encoding control strings as special tokens."""
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return Tokens(
            np.array(encoded.ids, np.int32),
            *np.array(encoded.offsets, np.int64).reshape(-1, 2).T,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


class BytePairTokenizer:
    """Tokenizer backed by a `tiktoken` rank file. Encoding is lossless, so offsets are cumulative token lengths.

    Offsets need no alignment through normalization, which makes it several times faster than `GeneralTokenizer`.
    `END_OF_TEXT` gets the first id after the ranks, followed by the markers.
    """

    def __init__(self, path: str, markers: Sequence[str]):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.control_strings = [END_OF_TEXT, *markers]
        special_tokens = {
            string: rank
            for rank, string in enumerate(self.control_strings, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            path,
            pat_str=BPE_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        # Lookup tables by token id: the number of code points that start in the token, and the number it overlaps.
        self._begun, self._touched = np.zeros((2, self._encoding.n_vocab), np.int32)
        for token, rank in (
            ranks | {string.encode(): rank for string, rank in special_tokens.items()}
        ).items():
            self._begun[rank] = sum(map(_is_code_point_start, token))
            self._touched[rank] = 1 + sum(map(_is_code_point_start, token[1:]))

    def encode(self, text: str) -> Tokens:
        """Tokenize the text, encoding control strings as special tokens."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        ends = self._begun[ids].cumsum(dtype=np.int64)
        return Tokens(ids, ends - self._touched[ids], ends)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self._encoding.decode(ids.tolist())


OffsetTokenizer = GeneralTokenizer | BytePairTokenizer


def load_offset_tokenizer(path: str, markers: Sequence[str]) -> OffsetTokenizer:
    """Load a vocabulary file, choosing the tokenizer by file extension."""
    return (
        BytePairTokenizer(path, markers)
        if path.endswith(".tiktoken")
        else GeneralTokenizer(path, markers)
    )


def _is_code_point_start(byte: int) -> bool:
    return not 0x80 <= byte < 0xC0

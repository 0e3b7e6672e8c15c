"""Tests that offsets computed from cumulative token lengths match those tracked by the `tokenizers` library."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorlake.llm.chat import MARKERS
from sensorlake.llm.offsets import END_OF_TEXT, load_offset_tokenizer
from sensorlake.llm.tasks import resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *"a 1\n\t.'s<|é温😀 ́",
    " " * 63,
    "\n" * 64,
    " word",
    *MARKERS,
    END_OF_TEXT,
]


@pytest.fixture(scope="module")
def added_up():
    return load_offset_tokenizer(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"), MARKERS
    )


@pytest.fixture(scope="module")
def traced():
    return load_offset_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json"), MARKERS)


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_tiktoken_and_json_vocabularies_produce_same_ids_and_offsets(
    added_up, traced, text
):
    assert np.array_equal(added_up.encode(text), traced.encode(text))
    assert added_up.decode(added_up.encode(text).ids) == text


@pytest.mark.parametrize("character", " \na1-温")
def test_encodes_over_a_million_repeated_characters_without_truncation(
    added_up, character
):
    text = character * 1_100_000 + "x"
    tokens = added_up.encode(text)
    assert tokens.ends[-1] == len(text) and len(added_up.decode(tokens.ids)) == len(
        text
    )

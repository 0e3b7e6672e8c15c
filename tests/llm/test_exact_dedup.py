"""Test exact deduplication against a reference that groups by full text."""

import re

from sensorlake.llm import queries, statements
from sensorlake.llm.exact_dedup import (
    find_exact_duplicate_groups,
    drop_exact_duplicates,
)
from tests.builders import sorted_values
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import make_documents


def test_distinguishes_texts_that_end_or_differ_at_level_boundaries(make, any_limits):
    texts = [
        "x" * length + suffix
        for length in (63, 64, 1087, 1088, 300_000)
        for suffix in ("", "é", "è", "é")
    ]
    texts += [
        None,
        "",
        " ",
        "\t\r\n",
        "a  b",
        "a\x0b\x0cb",
        "a b ",
        "a\u00a0b",
        "A b",
        "\x00",
        *["x" * 64] * 30,
    ]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    expected = [
        (n, normalized.index(text), normalized.count(text), normalized.index(text) == n)
        for n, text in enumerate(normalized)
    ]
    assert (
        sorted_values(find_exact_duplicate_groups(make_documents(make, texts)))
        == expected
    )


def test_drop_duplicates_preserves_columns_and_deduplicates_repeated_rows(make):
    docs = make_documents(make, ["a b", "a\nb", None], (0, "a b"), (None, "c"))
    deduped_df = drop_exact_duplicates(docs)
    assert (deduped_df.columns, sorted_values(deduped_df, "doc_id", "text")) == (
        docs.columns,
        [(0, "a b"), (2, None)],
    )


def test_empty_input_returns_no_rows(make):
    assert not drop_exact_duplicates(make_documents(make, [])).collect()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, statements.EXACT_COPIES_SQL, ["documents"])
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)

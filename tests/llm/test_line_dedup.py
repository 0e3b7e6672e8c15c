"""Tests for the suffix array against naive sorting, and for line deduplication against a brute-force search."""

import os
import random

import pytest

from sensorlake.llm.frames import scratch_tables
from sensorlake.llm.line_dedup import drop_repeated_lines, find_repeated_runs
from sensorlake.llm.suffix_array import build_lcp_array, rank_suffixes
from tests.builders import sorted_values
from tests.llm.corpora import make_documents


def brute_force_duplicate_runs(texts, min_chars, min_lines):
    docs = [text.split("\n") for text in texts]
    first_seen = {}
    runs = []
    for doc_id, lines in enumerate(docs):
        covered_end = 0
        for start in range(len(lines)):
            candidates = (
                tuple(lines[start:stop])
                for stop in range(start + min_lines, len(lines) + 1)
            )
            run = next(
                (
                    run
                    for run in candidates
                    if sum(len(line) + 1 for line in run) >= min_chars
                ),
                None,
            )
            source_id, source_start = first_seen.setdefault(run, (doc_id, start))
            length = len(
                os.path.commonprefix([lines[start:], docs[source_id][source_start:]])
            )
            if (
                run
                and (source_id, source_start) != (doc_id, start)
                and start + length > covered_end
            ):
                runs.append((doc_id, start, length, source_id, source_start))
                covered_end = start + length
    return runs


def test_suffix_and_lcp_arrays_match_naive_sort(spark, make):
    rng = random.Random(6)
    base = [rng.randrange(2) for _ in range(15)]
    sequences = [base + [0], base + [1], base[:8], base[3:], [0] * 7, [1], [2], [1]]
    rows = [
        (doc_id, position, symbol)
        for doc_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    suffixes = sorted(sequences[doc_id][position:] for doc_id, position, _ in rows)
    expected = [
        (rank, len(os.path.commonprefix(suffixes[rank - 1 : rank + 1])))
        for rank in range(1, len(rows))
    ]
    with scratch_tables(spark, "trial") as materialize:
        actual = build_lcp_array(
            rank_suffixes(
                make.frame("doc_id long, place int, symbol long", rows), materialize
            ),
            materialize,
        )
        assert sorted_values(actual, "slot", "common") == [
            (rank, lcp) for rank, lcp in expected if lcp
        ]


@pytest.mark.parametrize(("min_chars", "min_lines"), [(12, 1), (1, 3)])
def test_repeated_runs_match_brute_force(make, crowded, min_chars, min_lines):
    rng = random.Random(min_chars)
    line_pool = ["", "a", "bb", "ccccc", "a long enough line"]
    docs = [rng.choices(line_pool, k=8) for _ in range(10)]
    for i in range(30):
        variant = list(rng.choice(docs))
        variant[rng.randrange(len(variant))] = rng.choice([*line_pool, f"unique {i}"])
        docs.append(variant)
    texts = ["\n".join(lines[rng.randrange(3) :]) for lines in docs]
    actual = find_repeated_runs(make_documents(make, texts), min_chars, min_lines)
    assert sorted_values(actual) == brute_force_duplicate_runs(
        texts, min_chars, min_lines
    )


def test_removes_later_duplicate_runs_and_keeps_short_repeats_and_null_or_empty_texts(
    make,
):
    notice = "This made-up notice is long enough to count as a repeat."
    long_line = "é" * 1_000_000
    many_lines = "\n".join(map(str, range(20_000)))
    texts = [
        f"{notice}\nOk.\n{long_line}",
        f"Own.\n{notice}\nOk.\nEnd.\n{long_line}",
        "Ok.",
        None,
        "",
    ]
    texts += [f"{many_lines}\n{notice}", notice]
    assert sorted_values(
        drop_repeated_lines(make_documents(make, texts, (0, texts[0]), (None, notice)))
    ) == [
        (0, texts[0], 3, 0),
        (1, "Own.\nEnd.", 5, 3),
        (2, "Ok.", 1, 0),
        (3, None, 0, 0),
        (4, "", 1, 0),
        (5, many_lines, 20_001, 1),
        (6, "", 1, 1),
    ]


def test_empty_input_returns_no_rows(make):
    assert not drop_repeated_lines(make_documents(make, [])).collect()

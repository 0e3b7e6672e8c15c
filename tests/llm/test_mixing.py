"""Tests for source targets against iterative reallocation, and for sampling against its expected probabilities."""

import random

import pytest
from pyspark.sql.functions import col

from sensorlake.llm.mixing import (
    Mixture,
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tests.builders import sorted_values
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def compute_expected_allocations(sizes, weights):
    capped = {}
    while True:
        remaining, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        shares = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sources_reach_targets_with_full_epochs_first_regardless_of_row_order(make):
    rng = random.Random(8)
    counts = {
        "": 3,
        "B": 40,
        "a": 1,
        "b": 300,
        "c": 14,
        "\uffee": 30,
        "😀": 25,
        None: 60,
    }
    docs = [
        (source, rng.randrange(1, 30))
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows = [
        (doc_id, " \n".join(["word"] * size), source)
        for doc_id, (source, size) in enumerate(docs)
    ]
    sizes = {
        source: sum(size for doc_source, size in docs if doc_source == source)
        for source in counts
    }
    targets = compute_expected_allocations(
        sizes, {source: i % 3 + 1 for i, source in enumerate(counts)}
    )
    mixture = Mixture(round_robin_weights(1, 2, 3))
    plan, reversed_input_plan = (
        sorted(plan_mix(make.frame(SCHEMA, input_rows), mixture).collect())
        for input_rows in (rows, rows[::-1])
    )
    assert plan == reversed_input_plan and len(plan) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in plan if docs[row.doc_id][0] == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 15
        assert {row.copies - int(target // sizes[source]) for row in source_rows} <= {
            0,
            1,
        }
    assert max(row.copies for row in plan) == 3


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id div 2) AS source"
    )
    mixture = Mixture(
        round_robin_weights(1), budget=0.5, quality=lambda: col("doc_id") % 2 * 3 + 1
    )
    sampled_ids = sorted_values(plan_mix(docs, mixture).filter("copies > 0"), "doc_id")
    assert len(sampled_ids) == 3000 and sum(
        doc_id % 2 for doc_id in sampled_ids
    ) / 3000 == pytest.approx(0.8, abs=0.03)


def test_edge_case_rows_have_expected_copy_counts(make, crowded):
    rows = [
        (0, "w " * 300_000, "unwanted"),
        (1, None, None),
        (2, "", "blank"),
        *[(3, "%%", None)] * 2,
    ]
    docs = add_conflicting_columns(make.frame(SCHEMA, [*rows, (None, "a", None)]))
    mixed = mix_sources(docs, Mixture(named_weights({None: 1.0, "blank": 2.0})))
    assert (mixed.columns, sorted_values(mixed, "doc_id")) == (docs.columns, [3, 3, 3])


def test_empty_input_returns_no_rows(make):
    assert not mix_sources(
        make.frame(SCHEMA, []), Mixture(round_robin_weights(1))
    ).collect()

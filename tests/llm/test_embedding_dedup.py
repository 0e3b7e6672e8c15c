"""Test near-duplicate vector detection against brute-force pairwise comparison."""

import numpy as np
import pytest

from sensorlake.llm import embedding_dedup
from sensorlake.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    l2_normalize,
    probes_home_bucket,
)
from sensorlake.llm.embedding_dedup import find_near_duplicate_vectors
from tests.builders import sorted_values
from tests.llm.corpora import find_connected_components, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_with_similarity(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    values = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(values) == pytest.approx(matrix @ values)


@pytest.mark.parametrize(
    ("vectors", "dimension"), [(10**3, 64), (10**9, 64), (10**6, 300)]
)
def test_planned_lsh_tables_maintain_recall_across_corpus_sizes(vectors, dimension):
    lsh = CrossPolytopeHash.planned(vectors, dimension, 0.93, 0.99, 8, 0)
    rng = np.random.default_rng(5)
    base = l2_normalize(rng.normal(size=(400, dimension)))
    base_buckets = lsh.buckets(base)
    neighbor_buckets = lsh.buckets(make_vectors_with_similarity(rng, base, 0.93))
    assert (
        probes_home_bucket(base_buckets, neighbor_buckets)
        | probes_home_bucket(neighbor_buckets, base_buckets)
    ).any(axis=1).mean() >= 0.97
    assert probes_home_bucket(base_buckets, neighbor_buckets[::-1]).mean() < 0.01


def test_buckets_are_independent_of_batching_with_tied_coordinates():
    lsh = CrossPolytopeHash.planned(10**4, 8, 0.93, 0.99, 4, 0)
    vectors = np.concatenate(
        [np.eye(8), np.ones((1, 8)), np.random.default_rng(1).normal(size=(20, 8))]
    )
    unbatched_buckets = [
        lsh.buckets(l2_normalize(vector[None]))[0] for vector in vectors
    ]
    assert np.array_equal(lsh.buckets(l2_normalize(vectors)), unbatched_buckets)


def test_finds_duplicates_with_mixed_dimensions_and_more_probes_than_buckets(make):
    rows = [
        (0, [1.0, 2.0], 1),
        (1, [1.0, 2.0, 3.0], 1),
        (2, [1.0, 2.1], 1),
        (3, [1.0, 2.0, 3.1], 1),
    ]
    result = find_near_duplicate_vectors(make.frame(SCHEMA, rows).coalesce(1), probes=9)
    assert sorted_values(result) == [
        (0, 1, 0, True),
        (1, 1, 1, True),
        (2, 1, 0, False),
        (3, 1, 1, False),
    ]


def test_pairs_are_found_and_counted_once_in_tiled_buckets(make, monkeypatch, crowded):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 16)
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(150, 64)))
    cluster = make_vectors_with_similarity(rng, np.repeat(base[:1], 100, axis=0), 0.97)
    above_threshold, below_threshold = (
        make_vectors_with_similarity(rng, base, cosine) for cosine in (0.9301, 0.9299)
    )
    vectors = np.concatenate(
        [
            base,
            above_threshold * 7,
            below_threshold,
            cluster,
            np.repeat(cluster[:2], 20, axis=0),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    df = make.frame(SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    result = find_near_duplicate_vectors(df, label_column="label", recall=0.99999)
    assert sorted_values(result) == [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in components.items()
    ]


def test_invalid_or_incomparable_vectors_have_no_matches(make):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *((vector, 1) for vector in invalid_vectors * 2),
        *[([1.0, 2.0], None)] * 2,
        ([1.0, 2.0, 0.0], 1),
    ]
    rows = [(n, *row) for n, row in enumerate(rows)]
    duplicates = [
        (20, [1e-300, 2e-300], 1),
        (21, [1e300, 2e300], 1),
        *[(22, [1.0, 2.0], 1)] * 2,
        (None, [1.0, 2.0], 1),
    ]
    result = find_near_duplicate_vectors(
        add_conflicting_columns(make.frame(SCHEMA, rows + duplicates)),
        label_column="label",
    )
    assert sorted_values(result) == [(n, 0, n, True) for n, *_ in rows] + [
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    ]


def test_empty_input_returns_no_rows(make):
    assert not find_near_duplicate_vectors(make.frame(SCHEMA, [])).collect()

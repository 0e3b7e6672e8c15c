"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash function rotates a vector and returns the index and sign of its largest-magnitude coordinate. A table's bucket
id combines several hashes. In addition to its home bucket, a vector probes the next-closest buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_MIN_PADDED_DIMENSION = 64
_ROTATION_ROUNDS = 3
_CANDIDATE_VERTICES = 4
_BUCKETS_PER_VECTOR = 32
_TRIAL_COORDINATES = 2**16
_TRIAL_TABLES = 4


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH family with `tables` independent tables, each using `hashes` hash functions and `probes` probes."""

    hashes: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def planned(
        cls,
        n_vectors: int,
        dimension: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> CrossPolytopeHash:
        """Choose enough hashes to leave most buckets empty and enough tables to reach `recall` at `threshold`.

        The per-table collision probability depends only on a pair's angle and is estimated from random pairs.
        """
        padded_dim = _padded_dimension(dimension)
        hashes = math.ceil(
            math.log(max(n_vectors, 1) * _BUCKETS_PER_VECTOR, 2 * padded_dim)
        )
        trial = cls(
            hashes, _TRIAL_TABLES, min(probes, _CANDIDATE_VERTICES**hashes), seed
        )
        base, orthogonal = np.random.default_rng(seed).normal(
            size=(2, max(_TRIAL_COORDINATES // padded_dim, 128), padded_dim)
        )
        base = l2_normalize(base)
        orthogonal = l2_normalize(
            orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
        )
        left = trial.buckets(base)
        right = trial.buckets(
            threshold * base + math.sqrt(1 - threshold**2) * orthogonal
        )
        collision_prob = np.clip(
            (probes_home_bucket(left, right) | probes_home_bucket(right, left)).mean(),
            0.001,
            0.999,
        )
        return replace(
            trial, tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by (vector, table, probe), independent of batching. Probe 0 is the home bucket."""
        rotated = self._rotated(vectors)
        padded_dim = rotated.shape[-1]
        top_axes = _top_magnitude_axes(rotated)
        values = np.take_along_axis(rotated, top_axes, axis=-1)
        vertices = 2 * top_axes + (values < 0)
        vertex_costs = (np.abs(values[..., :1]) - np.abs(values)) ** 2

        shape = (len(vectors), self.tables, -1)
        buckets = np.zeros((*shape[:2], 1), np.int64)
        costs = np.zeros((*shape[:2], 1), np.float32)
        for hash_idx in range(self.hashes):
            buckets = (
                buckets[..., None] * (2 * padded_dim) + vertices[:, :, None, hash_idx]
            ).reshape(shape)
            costs = (costs[..., None] + vertex_costs[:, :, None, hash_idx]).reshape(
                shape
            )
            best = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            buckets = np.take_along_axis(buckets, best, axis=-1)
            costs = np.take_along_axis(costs, best, axis=-1)
        return buckets

    def rows_at_once(self, dimension: int) -> int:
        """Return the batch size that limits each array in `buckets` to a few megabytes."""
        return max(
            1, 2**19 // (self.tables * self.hashes * _padded_dimension(dimension))
        )

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate vectors using rounds of random sign flips and Hadamard transforms.

        The result is indexed by (vector, table, hash, axis).
        """
        n_vectors, dimension = vectors.shape
        padded_dim = _padded_dimension(dimension)
        rotated = np.zeros(
            (padded_dim, self.tables, self.hashes, n_vectors), np.float32
        )
        rotated[:dimension] = vectors.T[:, None, None]
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, *rotated.shape[:3], 1)
        )
        for round_signs in signs:
            rotated = hadamard_transform(rotated * round_signs)
        return np.ascontiguousarray(rotated.transpose(3, 1, 2, 0))


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the norm-preserving fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    shape, n_blocks = values.shape, 1
    while n_blocks < shape[0]:
        halves = values.reshape(n_blocks, 2, -1)
        values = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
        n_blocks *= 2
    return values.reshape(shape) * shape[0] ** -0.5


def probes_home_bucket(
    query_buckets: np.ndarray, candidate_buckets: np.ndarray
) -> np.ndarray:
    """Return whether any of the query's probes, along the last axis, matches the candidate's home bucket."""
    return (query_buckets == candidate_buckets[..., :1]).any(axis=-1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _top_magnitude_axes(rotated: np.ndarray) -> np.ndarray:
    """Return the axes of the largest-magnitude coordinates. Ties resolve to the lowest index on every processor."""
    magnitudes, axes = np.abs(rotated), []
    for _ in range(_CANDIDATE_VERTICES):
        axes.append(magnitudes.argmax(axis=-1, keepdims=True))
        np.put_along_axis(magnitudes, axes[-1], -1, axis=-1)
    return np.concatenate(axes, axis=-1)


def _padded_dimension(dimension: int) -> int:
    return max(_MIN_PADDED_DIMENSION, 1 << (dimension - 1).bit_length())

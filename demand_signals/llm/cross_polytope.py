"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance (Andoni et al., 2015)."""

from dataclasses import dataclass
from itertools import product

import numpy as np

from demand_signals.llm.arrays import mix64

# Use a fixed number of rotated coordinates so collision probability does not depend on the vector dimension.
_AXES = 64
_ROTATION_STEPS = 3
_CANDIDATE_VERTICES = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH in which each of ``tables`` hashes a vector by its nearest signed axis under ``polytopes`` random rotations.

    Each vector also probes its ``probes`` next-closest buckets. The defaults give two million buckets per table and
    over 99.9% recall at a cosine similarity of 0.93, with higher recall for closer pairs. More polytopes make buckets
    smaller; more tables or probes improve recall.
    """

    tables: int = 12
    polytopes: int = 3
    probes: int = 5
    seed: int = 0

    def buckets(self, vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return bucket keys by vector, table and probe, primary bucket first. Different ``groups`` share no bucket."""
        padded_dim = max(_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        columns = np.zeros((padded_dim, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        rng = np.random.default_rng([self.seed, padded_dim])
        signs = rng.choice(
            np.float32([-1, 1]),
            (self.tables, self.polytopes, _ROTATION_STEPS, padded_dim, 1),
        )
        keys = [
            self._probes(columns, signs[table], mix64(groups, table))
            for table in range(self.tables)
        ]
        return np.stack(keys, axis=1).view(np.int64)

    def _probes(
        self, columns: np.ndarray, signs: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        """Return keys for the vertex combinations (one per polytope) with the smallest squared gaps to the best."""
        choices = np.array(
            list(product(range(_CANDIDATE_VERTICES), repeat=self.polytopes))
        )
        keys, costs = salts[:, None], 0
        for polytope_signs, choice in zip(signs, choices.T, strict=True):
            vertices, score_gaps = _nearest_vertices(
                _rotate(columns, polytope_signs)[:_AXES].T
            )
            keys = mix64(keys + vertices[:, choice])
            costs = costs + np.square(score_gaps[:, choice])
        return np.take_along_axis(
            keys, np.argsort(costs, axis=1, kind="stable")[:, : 1 + self.probes], axis=1
        )


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    dim = len(columns)
    result = np.array(columns, order="C")
    for level in range(dim.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result / dim**0.5


def _rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for sign_flips in signs:
        columns = hadamard_transform(columns * sign_flips)
    return columns


def _nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest signed axes, closest first, and the gap between each one's score and the best."""
    row_indices = np.arange(len(rotated))
    magnitudes = np.abs(rotated, order="C")
    vertices, scores = [], []
    for _ in range(_CANDIDATE_VERTICES):
        axes = magnitudes.argmax(axis=1)
        vertices.append(2 * axes + (rotated[row_indices, axes] < 0))
        scores.append(magnitudes[row_indices, axes])
        magnitudes[row_indices, axes] = -1
    return np.transpose(vertices).astype(np.uint64), np.transpose(
        scores[0] - np.array(scores)
    )

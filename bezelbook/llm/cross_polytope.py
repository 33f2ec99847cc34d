"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each vector is rotated by three rounds of random sign flips and a Hadamard transform, then hashed to
the nearest signed axis. A table's bucket key combines several such hashes. In addition to its own
bucket, each vector probes the nearest alternative buckets.
"""

from dataclasses import dataclass, replace
from math import ceil, log, sqrt

import numpy as np

from bezelbook.llm.words import mix64

_MIN_WIDTH = 16
_ROTATION_ROUNDS = 3
_RUNNERS_UP = 2
_CALIBRATION_PAIRS = 1000
# Target number of random collisions per vector per table, assuming uniformly distributed vectors.
_RANDOM_COLLISIONS = 0.1


def padded_width(dimension: int) -> int:
    """Return the power-of-two width that a vector is zero-padded to."""
    return max(1 << (dimension - 1).bit_length(), _MIN_WIDTH)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column, scaled to preserve norms."""
    width, n_vectors = columns.shape
    result = np.ascontiguousarray(columns / columns.dtype.type(sqrt(width)))
    stride = 1
    while stride < width:
        blocks = result.reshape(width // (2 * stride), 2, stride * n_vectors)
        difference = blocks[:, 0] - blocks[:, 1]
        blocks[:, 0] += blocks[:, 1]
        blocks[:, 1] = difference
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes vectors of one padded `width` into `tables` tables, with `probes` buckets in each."""

    width: int
    hashes_per_table: int
    probes: int
    tables: int = 1
    seed: int = 0

    @classmethod
    def planned(
        cls,
        width: int,
        n_vectors: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Choose the hashes per table for `n_vectors` and the table count needed for `recall`.

        Single-table recall is estimated on random pairs with exactly the given cosine similarity.
        More similar pairs collide more often, so the recall target holds for any data.
        """
        n_hashes = max(
            ceil(log(n_vectors * probes**2 / _RANDOM_COLLISIONS, 2 * width)), 1
        )
        single_table = cls(width, n_hashes, probes, seed=seed)
        left, right = map(
            single_table.buckets, _sample_pairs_with_cosine(cosine, width)
        )
        n_collisions = (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).sum()
        miss_rate = 1 - (n_collisions + 0.5) / (_CALIBRATION_PAIRS + 1)
        return replace(single_table, tables=ceil(log(1 - recall) / log(miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket keys across all tables for each unit vector (one per row)."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        keys = np.concatenate(
            [self._probe(columns, table) for table in range(self.tables)]
        )
        return mix64(keys + np.uint64(vectors.shape[1])).T.view(np.int64)

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's primary and probe bucket keys for one table.

        A key is the sum of one random code per hash, so a probe only has to replace one term.
        """
        rng = np.random.default_rng([self.seed, table])
        vector_indices = np.arange(columns.shape[1])
        key = np.zeros(len(vector_indices), np.uint64)
        key_deltas, score_gaps = [], []
        for _ in range(self.hashes_per_table):
            rotated = columns
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_ROUNDS, self.width, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            codes = rng.integers(2**64, size=(self.width, 2), dtype=np.uint64)
            scores, ranked = np.abs(rotated).T.copy(), []
            for _ in range(1 + _RUNNERS_UP):
                axis = scores.argmax(axis=1)
                sign_index = (rotated[axis, vector_indices] < 0).astype(np.intp)
                ranked.append((codes[axis, sign_index], scores[vector_indices, axis]))
                scores[vector_indices, axis] = -1
            (best_code, best_score), *runners_up = ranked
            key += best_code
            key_deltas += [code - best_code for code, _ in runners_up]
            score_gaps += [best_score - score for _, score in runners_up]
        best_probes = np.argsort(score_gaps, axis=0, kind="stable")[: self.probes - 1]
        return np.vstack(
            [key, key + np.take_along_axis(np.array(key_deltas), best_probes, axis=0)]
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, prescaling to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _sample_pairs_with_cosine(
    cosine: float, width: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(0).normal(
        size=(2, _CALIBRATION_PAIRS, width)
    )
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + sqrt(1 - cosine**2) * orthogonal

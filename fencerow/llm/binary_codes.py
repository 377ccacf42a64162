"""Binary vector codes from iterative quantisation (ITQ), split into keys for multi-index hashing.

See Gong and Lazebnik, "Iterative quantization", CVPR 2011, and Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing", CVPR 2012.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

BITS_PER_ROTATION = 64
ROTATION_STEPS = 20
MAX_TABLES = 256
TURNED_TRIALS, NEIGHBOUR_TRIALS = 4096, 512


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as a binary code made up of one ``key_bits``-bit key per hash table.

    Pairs whose Hamming distance exceeds ``radius`` are not candidates for comparison.
    """

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    n_tables: int
    radius: int

    @property
    def code_bytes(self) -> int:
        """The size in bytes of one code stored as a Spark array."""
        return 4 * self.n_tables + 16

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per vector and one column per table."""
        signs = (normalize_rows(vectors) - self.mean) @ self.projection > 0
        bits = signs.reshape(len(vectors), self.n_tables, self.key_bits)
        return (bits @ (1 << np.arange(self.key_bits))).astype(np.int32)


def fit_coder(
    sample: np.ndarray, key_bits: int, threshold: float, recall: float, seed: int = 0
) -> BinaryCoder:
    """Fit a coder with enough hash tables to reach ``recall`` at cosine similarity ``threshold``.

    Tables are added until the key collision rate reaches ``recall`` on two sets of calibration
    pairs: sampled vectors with copies rotated to exactly the threshold (the hardest valid match),
    and sampled vectors with their true neighbours. Codes that need more bits than one rotation
    provides use additional rotations with different random initialisations. If ``MAX_TABLES`` is
    not enough, the keys are shortened, which only increases run time.
    """
    rng = np.random.default_rng(seed)
    sample = normalize_rows(sample)
    mean = sample.mean(axis=0)
    centred = sample - mean
    pca_axes = np.linalg.eigh(centred.T @ centred)[1][:, -BITS_PER_ROTATION:]
    reduced = centred @ pca_axes
    sampled_idx, direction_idx = rng.integers(len(sample), size=(2, TURNED_TRIALS))
    rotated = _rotate_vectors(
        sample[sampled_idx], centred[direction_idx], threshold, rng
    )
    matched_idx, neighbour_idx = _farthest_neighbours(sample, threshold)
    left = centred[np.append(sampled_idx, matched_idx)]
    right = np.vstack([rotated - mean, centred[neighbour_idx]])

    projection = np.empty((len(mean), 0))
    bit_diffs = np.empty((len(left), 0), bool)
    for n_bits in range(key_bits, 0, -1):
        collided = np.zeros(len(left), bool)
        for n_tables in range(1, MAX_TABLES + 1):
            code_bits = n_tables * n_bits
            while projection.shape[1] < code_bits:
                axes = pca_axes @ learn_rotation(reduced, rng)
                flips = (left @ axes > 0) != (right @ axes > 0)
                projection = np.hstack([projection, axes])
                bit_diffs = np.hstack([bit_diffs, flips])
            collided |= ~bit_diffs[:, code_bits - n_bits : code_bits].any(axis=1)
            if all(
                hits.sum() >= recall * len(hits)
                for hits in np.split(collided, [len(rotated)])
            ):
                distances = bit_diffs[:, :code_bits].sum(axis=1)
                radius = math.ceil(distances.max() + distances.std())
                return BinaryCoder(
                    mean, projection[:, :code_bits], n_bits, n_tables, radius
                )
    return BinaryCoder(mean, projection[:, :0], key_bits=0, n_tables=1, radius=0)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to a magnitude near 1 to avoid overflow or underflow when squaring.

    The scale factor is a power of two, so no precision is lost.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    vectors = rescale_rows(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def _farthest_neighbours(
    unit_vecs: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows that have neighbours, and of each row's least similar neighbour.

    Only the first ``NEIGHBOUR_TRIALS`` rows are queried. A neighbour is any other row with a cosine
    similarity of at least ``threshold``.
    """
    similarities = unit_vecs[:NEIGHBOUR_TRIALS] @ unit_vecs.T
    np.fill_diagonal(similarities, np.inf)
    similarities[similarities < threshold] = np.inf
    matched_idx = np.flatnonzero(np.isfinite(similarities).any(axis=1))
    return matched_idx, similarities.argmin(axis=1)[matched_idx]


def _rotate_vectors(
    vectors: np.ndarray, directions: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate unit vectors by ``arccos(cosine)`` towards ``directions`` sampled from the data."""
    directions = directions + 1e-6 * rng.normal(size=directions.shape)
    ortho = normalize_rows(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * ortho

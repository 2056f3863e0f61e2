"""Spherical locality-sensitive filters built from random product codes.

A filter is a spherical cap: a vector passes if its inner product with the filter's direction meets a threshold,
the cap height. A code's directions are all combinations of one codeword per block of randomly rotated coordinates.
A few hundred inner products therefore represent a million directions, and list decoding finds every cap that
contains a vector without scanning the rest (Becker, Ducas, Gama and Laarhoven, "New directions in nearest
neighbor searching", 2016).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from veilframe.llm.workers import lengths_to_offsets

# Caps are sized to contain this many unrelated vectors on average.
_FALSE_CANDIDATES_PER_CAP = 0.25
# Caps from the same code overlap, so several small codes find more pairs than one large code.
_CAPS_PER_CODE = 3
_BLOCKS = 3
_MIN_DIMENSIONS = 12
_TRIAL_PAIRS = 1500


@dataclass(frozen=True, eq=False)
class ProductCode:
    """A product code with codewords `words[block, word]`. A direction is a unit-length sum of one codeword per block."""

    words: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, dimension: int, n_words: int
    ) -> ProductCode:
        rotation, _ = np.linalg.qr(rng.standard_normal((dimension, dimension)))
        blocks = [
            _normalize(rng.standard_normal((n_words, len(axes)))) @ axes
            for axes in np.array_split(rotation, _BLOCKS)
        ]
        return cls((np.stack(blocks) / math.sqrt(_BLOCKS)).astype(np.float32))

    def nearest(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest direction for each unit vector."""
        return np.ravel_multi_index(
            self._products(unit_vectors).argmax(axis=2), self.words.shape[1:2] * _BLOCKS
        )

    def list_decode(
        self, unit_vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and direction ids of all pairs whose inner product is at least `threshold`.

        Codewords are searched block by block in descending score order. A branch is pruned once even
        the best codewords of the remaining blocks cannot bring its sum up to the threshold.
        """
        scores = self._products(unit_vectors)
        n_words = self.words.shape[1]
        max_scores = scores.max(axis=2)
        rows = np.arange(len(unit_vectors))
        direction_ids = np.zeros_like(rows)
        sums = np.zeros(len(unit_vectors))
        for block in range(_BLOCKS):
            order = np.argsort(-scores[block], axis=1)
            sorted_scores = np.take_along_axis(scores[block], order, axis=1)
            # Scores lie in [-1, 1], so spacing rows 8 apart lets a single searchsorted call handle all rows.
            search_keys = (
                8.0 * np.arange(len(unit_vectors))[:, None] - sorted_scores
            ).ravel()
            required_scores = (
                threshold - sums - max_scores[block + 1 :, rows].sum(axis=0)
            )
            counts = (
                np.searchsorted(search_keys, 8.0 * rows - required_scores, "right")
                - rows * n_words
            )
            parent = np.repeat(np.arange(len(rows)), counts)
            rows = rows[parent]
            rank = np.arange(len(parent)) - lengths_to_offsets(counts)[parent]
            direction_ids = direction_ids[parent] * n_words + order[rows, rank]
            sums = sums[parent] + sorted_scores[rows, rank]
        return rows, direction_ids

    def _products(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors.astype(np.float32) @ self.words[
            :, :, : unit_vectors.shape[1]
        ].transpose(0, 2, 1)


@dataclass(frozen=True, eq=False)
class CapFilters:
    """Independent product codes with a shared cap height. `labels` salt each code's direction ids to avoid collisions."""

    codes: tuple[ProductCode, ...]
    labels: np.ndarray
    height: float

    @property
    def batch_size(self) -> int:
        """Number of vectors to decode per batch, chosen to limit their inner products to a few megabytes."""
        return max(1, 2**20 // self.codes[0].words.shape[1])

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter that each vector passes."""
        unit_vectors = _normalize(vectors)
        rows, direction_ids = zip(
            *(code.list_decode(unit_vectors, self.height) for code in self.codes)
        )
        return np.concatenate(rows), np.concatenate(
            [ids ^ label for ids, label in zip(direction_ids, self.labels)]
        )

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of each vector's nearest direction in the first code. Unrelated vectors rarely collide."""
        return self.codes[0].nearest(_normalize(vectors)) ^ self.labels[0]


@lru_cache(maxsize=4)
def design_filters(
    dimension: int, n_vectors: int, cosine: float, recall: float, seed: int = 0
) -> CapFilters:
    """Build filters in which a pair with similarity `cosine` collides with probability `recall`.

    More similar pairs collide more often. Codes are added until simulated pairs reach the target recall.
    The codes are randomly rotated, so the probability holds for any data. The same arguments produce
    the same filters in every process.
    """
    rng = np.random.default_rng([seed, dimension])
    dimension = max(dimension, _MIN_DIMENSIONS)
    angles = np.linspace(0, math.pi, 20_001)
    angle_cdf = np.cumsum(np.sin(angles) ** (dimension - 2))
    angle_cdf /= angle_cdf[-1]
    # The cap radius must be well above the angle between vectors that should collide.
    target_radius = np.interp(
        _FALSE_CANDIDATES_PER_CAP / max(n_vectors, 1), angle_cdf, angles
    )
    radius = min(max(target_radius, 1.5 * math.acos(cosine)), math.pi / 2)
    n_words = math.ceil(
        (_CAPS_PER_CODE / np.interp(radius, angles, angle_cdf)) ** (1 / _BLOCKS)
    )

    anchors, tangents = _normalize(rng.standard_normal((2, _TRIAL_PAIRS, dimension)))
    tangents = _normalize(
        tangents - anchors * (anchors * tangents).sum(axis=1, keepdims=True)
    )
    neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * tangents
    codes = []
    has_collided = np.zeros(_TRIAL_PAIRS, bool)
    while has_collided.mean() < recall:
        codes.append(ProductCode.draw(rng, dimension, n_words))
        decoded = (
            codes[-1].list_decode(vectors, math.cos(radius))
            for vectors in (anchors, neighbors)
        )
        has_collided[
            np.intersect1d(*(ids * _TRIAL_PAIRS + rows for rows, ids in decoded))
            % _TRIAL_PAIRS
        ] = True
    return CapFilters(
        tuple(codes), rng.integers(2**63, size=len(codes)), math.cos(radius)
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

"""Numerics on batches of equally long vectors. They run inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_KEY_BITS = 62


def find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the indexes of its ``count`` closest candidates, or of all if fewer, and their distances."""
    closeness = queries @ candidates.T
    closeness -= (candidates**2).sum(axis=1) / 2
    indexes = np.empty((len(queries), min(count, len(candidates))), dtype=np.int64)
    for place in range(indexes.shape[1]):
        indexes[:, place] = closeness.argmax(axis=1)
        closeness[np.arange(len(queries)), indexes[:, place]] = -np.inf
    return indexes, np.linalg.norm(queries[:, None] - candidates[indexes], axis=2)


def fit_locality_key(
    sample: np.ndarray, seed: int
) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives vectors a sort key under which close vectors tend to be near each other.

    Each bit of the key halves the principal axis along which the sample is still widest. A seed other than 0
    shifts the cuts at random, so that each seed separates different neighbours.
    """
    centred = sample - sample.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(sample))
    widths = np.outer(np.sqrt(np.abs(variances)), 0.5 ** np.arange(_KEY_BITS))
    halved_axes = np.argsort(-widths, axis=None)[:_KEY_BITS] // _KEY_BITS
    landmarks = np.sort(sample @ axes, axis=0).T
    shares = np.linspace(0, 1, len(sample), endpoint=False)
    shifts = (
        np.random.default_rng(seed).random(len(axes)) if seed else np.zeros(len(axes))
    )

    def key(vectors: np.ndarray) -> np.ndarray:
        places = [
            (np.interp(values, marks, shares) + shift) % 1
            for values, marks, shift in zip((vectors @ axes).T, landmarks, shifts)
        ]
        keys = np.zeros(len(vectors), dtype=np.int64)
        for axis in halved_axes:
            places[axis], half = np.modf(places[axis] * 2)
            keys = keys * 2 + half.astype(np.int64)
        return keys

    return key

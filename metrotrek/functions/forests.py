"""Connectivity within one bounded batch of links. It runs inside tasks."""

from __future__ import annotations

import numpy as np


def label_connected_components(
    first: np.ndarray, second: np.ndarray, size: int
) -> np.ndarray:
    """For nodes 0 to size - 1 and links from ``first`` to ``second``, the lowest node that each is connected to."""
    root = np.arange(size)
    while (root[first] != root[second]).any():
        ends = root[first], root[second]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while (root[root] != root).any():
            root = root[root]
    return root

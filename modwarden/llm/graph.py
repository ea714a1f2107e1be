"""Links reduced to a forest within one task; :func:`connected_components` does the same for whole tables."""

from __future__ import annotations

import numpy as np

from modwarden.operators.components import connected_components

__all__ = ["connected_components", "spanning_forest"]


def spanning_forest(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For nodes 0 to ``n - 1``: one edge per node to the lowest node it is connected with, in place of all edges."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            node = np.flatnonzero(root != np.arange(n))
            return node, root[node]

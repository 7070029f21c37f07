"""Union-find for reducing the edges found by a task to at most one per node."""

import numpy as np

from foldcensus.operators.components import label_components


class UnionFind:
    """Disjoint sets over nodes ``0..n_nodes-1``, each rooted at its smallest node."""

    def __init__(self, n_nodes: int) -> None:
        self.root = np.arange(n_nodes)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the sets containing ``a[i]`` and ``b[i]`` for every ``i``."""
        a, b = self.root[a], self.root[b]
        roots_differ = a != b
        if roots_differ.any():
            self.root = label_components(
                a[roots_differ], b[roots_differ], len(self.root)
            )[self.root]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots."""
        nodes = np.flatnonzero(self.root != np.arange(len(self.root)))
        return nodes, self.root[nodes]

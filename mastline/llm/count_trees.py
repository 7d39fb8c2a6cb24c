"""Hash-consed segment trees of counts, with memoized sums over pairs of trees.

A group's counts, indexed by term id, are the leaves of a complete binary tree. Nodes are identified by
content (a leaf by its count, an internal node by its two children), so identical subtrees share one node
across all positions and groups. Node 0 of every level is the empty subtree, so the size of a sparse
group's tree scales with its number of nonzero counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Computes the cost of a leaf pair from the partner's index in the requested partners and the two counts.
CostFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CountForest:
    """One tree per group: the ``roots``, each node's two ``children`` by level (top down), and the leaf ``counts``."""

    roots: np.ndarray
    children: tuple[np.ndarray, ...]
    counts: np.ndarray

    @classmethod
    def build(
        cls,
        groups: np.ndarray,
        term_ids: np.ndarray,
        counts: np.ndarray,
        n_groups: int,
        height: int,
    ) -> CountForest:
        """Build trees over ``2 ** height`` term ids from positive counts sorted by group and term id."""
        positions = groups.astype(np.int64) << height | term_ids
        leaves, nodes = _intern_values(counts)
        levels = []
        for _ in range(height):
            is_first_child = np.diff(positions >> 1, prepend=-1) > 0
            packed_children = np.zeros(is_first_child.sum(), np.int64)
            np.add.at(
                packed_children,
                np.cumsum(is_first_child) - 1,
                nodes << np.where(positions & 1, 0, 32),
            )
            distinct, nodes = _intern_values(packed_children)
            levels.append(np.column_stack(np.divmod(distinct, 1 << 32)))
            positions = positions[is_first_child] >> 1
        roots = np.zeros(n_groups, np.int64)
        roots[positions] = nodes
        return cls(roots, tuple(reversed(levels)), leaves)

    def summed(
        self, group: int, partners: np.ndarray, cost_fn: CostFunction
    ) -> np.ndarray:
        """For each partner, sum ``cost_fn`` of the group's count and the partner's count over all term ids.

        Both trees are traversed together, level by level. At each level, node pairs are deduplicated and
        their visits counted, so each distinct pair is expanded, or evaluated at the leaves, only once.
        """
        partner_indices = np.arange(len(partners))
        visits = np.ones(len(partners), np.int64)
        group_nodes = np.full(len(partners), self.roots[group])
        partner_nodes = self.roots[partners]
        for children in self.children:
            n_nodes = children.max() + 1
            pairs = (
                partner_indices[:, None] * n_nodes + children[group_nodes]
            ) * n_nodes + children[partner_nodes]
            memo = pa.array(pairs.ravel()).dictionary_encode()
            visits = np.bincount(memo.indices.to_numpy(), np.repeat(visits, 2)).astype(
                np.int64
            )
            partner_indices, group_nodes, partner_nodes = np.unravel_index(
                memo.dictionary.to_numpy(), (len(partners), n_nodes, n_nodes)
            )
        sums = np.zeros(len(partners), np.int64)
        np.add.at(
            sums,
            partner_indices,
            visits
            * cost_fn(
                partner_indices, self.counts[group_nodes], self.counts[partner_nodes]
            ),
        )
        return sums


def _intern_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values (0 first) and each input's index among them."""
    encoded = pa.array(np.r_[0, values]).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()[1:].astype(
        np.int64
    )

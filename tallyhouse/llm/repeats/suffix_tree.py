"""Sparse suffix tree, built top-down and stored in flat arrays."""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.text.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    runs,
)


class InternalNodes(NamedTuple):
    """Internal nodes as parallel arrays: string ``depth``, index of the ``first`` leaf, and leaf count (``size``)."""

    depth: np.ndarray
    first: np.ndarray
    size: np.ndarray


class SuffixTree:
    """Compacted trie of the suffixes of ``symbols`` that begin at ``starts``, truncated to ``max_depth``.

    ``leaves`` lists the suffixes from left to right as indices into ``starts``; ties keep their input
    order. ``nodes`` holds the branching nodes, plus the nodes at ``max_depth`` shared by multiple suffixes.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, max_depth: int) -> None:
        self.leaves = np.arange(len(starts))
        nodes_by_depth = []
        # Active edges lead to two or more leaves and haven't branched yet. Each iteration extends them by one symbol.
        first, size = _drop_singleton_groups(np.array([0]), np.array([len(starts)]))
        for depth in range(max_depth):
            positions = concat_ranges(first, size)
            edges = np.repeat(np.arange(len(first)), size)
            next_symbols = symbols[starts[self.leaves[positions]] + depth]
            is_branching = np.zeros(len(first), bool)
            is_branching[
                edges[
                    next_symbols
                    != np.repeat(next_symbols[lengths_to_offsets(size)[:-1]], size)
                ]
            ] = True
            nodes_by_depth.append(
                InternalNodes(
                    np.full(is_branching.sum(), depth),
                    first[is_branching],
                    size[is_branching],
                )
            )

            to_split = np.flatnonzero(np.repeat(is_branching, size))
            child_first, child_size = self._branch(
                positions[to_split], edges[to_split] << 32 | next_symbols[to_split]
            )
            first = np.r_[first[~is_branching], child_first]
            size = np.r_[size[~is_branching], child_size]
        nodes_by_depth.append(
            InternalNodes(np.full(len(first), max_depth), first, size)
        )
        self.nodes = InternalNodes(
            *map(np.concatenate, zip(*nodes_by_depth, strict=True))
        )

    def later_leaves(self, min_depth: int, order_keys: np.ndarray) -> np.ndarray:
        """Flag each suffix that shares a node of depth >= ``min_depth`` with a suffix that has a smaller order key."""
        depth_mask = self.nodes.depth >= min_depth
        size = self.nodes.size[depth_mask]
        descendants = self.leaves[concat_ranges(self.nodes.first[depth_mask], size)]
        min_keys = np.minimum.reduceat(
            order_keys[descendants], lengths_to_offsets(size)[:-1]
        )
        is_duplicate = np.zeros(len(self.leaves), bool)
        is_duplicate[
            descendants[order_keys[descendants] > np.repeat(min_keys, size)]
        ] = True
        return is_duplicate

    def _branch(
        self, positions: np.ndarray, child_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the leaves at ``positions`` by child key and return the leaf ranges of the internal children."""
        order = np.argsort(child_keys, kind="stable")
        self.leaves[positions] = self.leaves[positions[order]]
        first, size = runs(run_start_mask(child_keys[order]))
        return _drop_singleton_groups(positions[first], size)


def _drop_singleton_groups(
    first: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return first[size > 1], size[size > 1]

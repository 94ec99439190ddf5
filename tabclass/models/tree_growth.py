"""Tree-building routines that each task runs on its partition of a forest's binned rows.

A row holds a bin index per feature slot, its class, and its sample count for the tree. The root has
node ID 1, and the children of node n have IDs 2n and 2n + 1. A node with zero `gain` is a leaf.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_CELLS = 2**17
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class SplitRules:
    """Node splitting rules that match MLlib's decision trees with Gini impurity."""

    n_bins: tuple[int, ...]
    categorical: frozenset[int]
    max_bins: int
    n_classes: int
    depth: int
    min_leaf_rows: int
    seed: int

    def leaves(self, node_ids: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Create leaf nodes. The `right` bitmask has a bit per bin plus one for unseen categories."""
        fields = [("number", "i8"), ("slot", "i4"), ("gain", "f8")]
        fields += [("counts", "f8", (self.n_classes,))]
        fields += [("right", "u1", (max(self.n_bins) // 8 + 1,))]
        nodes = np.zeros(len(node_ids), np.dtype(fields, align=True))
        nodes["number"], nodes["counts"] = node_ids, counts
        return nodes

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are impure and have not reached the maximum depth."""
        return (nodes["number"] < 2**self.depth) & (
            np.count_nonzero(nodes["counts"], axis=1) > 1
        )

    def histograms(
        self,
        tree_id: int,
        nodes: np.ndarray,
        rows: np.ndarray,
        node_indices: np.ndarray,
    ) -> np.ndarray:
        """Sum sample weights by candidate slot, node, bin and class.

        `node_indices` maps each row to an index in `nodes`.
        """
        slots = self._considered(tree_id, nodes)
        counts = np.empty((*slots.shape, max(self.n_bins), self.n_classes))
        base_offsets = node_indices * counts[0, 0].size + rows[:, -2]
        sample_weights = rows[:, -1].astype(float)
        for node_slots, out in zip(slots, counts, strict=True):
            bin_offsets = _get_bins_at_slots(rows, node_slots[node_indices]) * np.intp(
                self.n_classes
            )
            out[:] = np.bincount(
                base_offsets + bin_offsets, sample_weights, out.size
            ).reshape(out.shape)
        return counts

    def split(
        self, tree_id: int, nodes: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes with their best splits, and the two children of each split node."""
        slots = self._considered(tree_id, nodes)
        counts = histograms[0].sum(axis=1)
        nodes = self.leaves(nodes["number"], counts)
        left_counts = np.zeros_like(counts)
        for slot in np.unique(slots):
            if self.n_bins[slot] > 1:
                slot_positions, node_indices = np.nonzero(slots == slot)
                bin_counts = histograms[
                    slot_positions, node_indices, : self.n_bins[slot]
                ]
                gain, slot_left_counts, bits = self._best_split(
                    slot, bin_counts, counts[node_indices]
                )
                is_better = gain > nodes["gain"][
                    node_indices
                ] + _ROUNDING_TOLERANCE * counts[node_indices].sum(axis=1)
                node_indices = node_indices[is_better]
                (
                    nodes["slot"][node_indices],
                    nodes["gain"][node_indices],
                    left_counts[node_indices],
                ) = (slot, gain[is_better], slot_left_counts[is_better])
                nodes["right"][node_indices] = bits[is_better]
        is_split = nodes["gain"] > 0
        child_ids = 2 * nodes["number"][is_split, None] + [0, 1]
        child_counts = np.stack([left_counts, counts - left_counts], axis=1)[is_split]
        return nodes, self.leaves(
            child_ids.ravel(), child_counts.reshape(-1, self.n_classes)
        )

    def branch(self, tree_id: int, root: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Grow the subtree at `root` from all of its rows, processing nodes in batches."""
        batch_size = max(1, _BATCH_CELLS // (max(self.n_bins) * self.n_classes))
        subtree_nodes = []
        stack = [(root, rows, np.zeros(len(rows), np.intp))]
        while stack:
            nodes, rows, node_indices = stack.pop()
            nodes, children = self.split(
                tree_id, nodes, self.histograms(tree_id, nodes, rows, node_indices)
            )
            is_splittable = self.may_split(children)
            subtree_nodes += [nodes, children[~is_splittable]]
            frontier = children[is_splittable]
            frontier_indices = np.full(2 * len(nodes), -1)
            child_positions = np.flatnonzero(np.repeat(nodes["gain"] > 0, 2))
            frontier_indices[child_positions[is_splittable]] = np.arange(len(frontier))
            node_indices = frontier_indices[
                2 * node_indices
                + _get_split_directions(
                    nodes["slot"], nodes["right"], rows, node_indices
                )
            ]
            for start in range(0, len(frontier), batch_size):
                row_indices = np.flatnonzero(
                    (node_indices >= start) & (node_indices < start + batch_size)
                )
                stack.append(
                    (
                        frontier[start:][:batch_size],
                        rows.take(row_indices, axis=0),
                        node_indices[row_indices] - start,
                    )
                )
        return np.concatenate(subtree_nodes)

    def _considered(self, tree_id: int, nodes: np.ndarray) -> np.ndarray:
        """Sample a column of candidate slots per node, seeded by node ID so all tasks agree."""
        n_slots = len(self.n_bins)
        slot_seeds = np.random.SeedSequence([self.seed, tree_id]).generate_state(
            n_slots, np.uint64
        )
        hashes = (
            slot_seeds[:, None] + nodes["number"].astype(np.uint64) * 0x9E3779B97F4A7C15
        )
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> shift)) * factor
        return hashes.argsort(axis=0)[: math.ceil(math.sqrt(n_slots))]

    def _best_split(
        self, slot: int, bin_counts: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Find each node's best split on `slot`.

        Return the sample-weighted Gini decrease, the left class counts and the `right` bitmask.
        """
        (n_nodes, n_bins, _), is_categorical = (
            bin_counts.shape,
            slot in self.categorical,
        )
        node_indices = np.arange(n_nodes)
        bins = np.arange(n_bins)
        is_unordered = (
            is_categorical and self.n_classes > 2 and 2**n_bins - 2 <= self.max_bins
        )
        if is_unordered:
            subsets = np.arange(1, 2 ** (n_bins - 1))[:, None] >> bins & 1
            left_counts = subsets.astype(float) @ bin_counts
        elif is_categorical:
            order = self._category_order(bin_counts)
            ranks = order.argsort(axis=1)
            left_counts = bin_counts[node_indices[:, None], order].cumsum(axis=1)
        else:
            ranks = bins
            left_counts = bin_counts.cumsum(axis=1)

        n_total = counts.sum(axis=1)
        n_left = np.einsum("nbk->nb", left_counts)
        n_right = n_total[:, None] - n_left
        purities = _compute_purity(left_counts, n_left) + _compute_purity(
            counts[:, None] - left_counts, n_right
        )
        purities[np.minimum(n_left, n_right) < self.min_leaf_rows] = 0
        best = purities.argmax(axis=1)
        right_mask = np.zeros((n_nodes, max(self.n_bins) + 1), bool)
        right_mask[:, :n_bins] = (
            subsets[best] == 0 if is_unordered else ranks > best[:, None]
        )
        # Route unseen categories to the child with more categories.
        right_mask[:, n_bins] = 2 * right_mask.sum(axis=1) >= n_bins
        gain = purities[node_indices, best] - _compute_purity(counts, n_total)
        return (
            gain,
            left_counts[node_indices, best],
            np.packbits(right_mask, axis=1, bitorder="little"),
        )

    def _category_order(self, bin_counts: np.ndarray) -> np.ndarray:
        """Order categories by impurity, or by class 1 count if binary. Empty categories sort last."""
        sizes = np.einsum("nbk->nb", bin_counts)
        sort_keys = (
            -_compute_purity(bin_counts, sizes**2)
            if self.n_classes > 2
            else bin_counts[..., 1]
        )
        return np.where(sizes > 0, sort_keys, np.inf).argsort(axis=1, kind="stable")


def build_routing_arrays(
    nodes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the split slots, split bitmasks and left-child indices for nodes sorted by ID.

    A leaf points to itself.
    """
    is_split = nodes["gain"] > 0
    node_ids = nodes["number"]
    left_indices = np.where(
        is_split, np.searchsorted(node_ids, 2 * node_ids), np.arange(len(nodes))
    )
    return nodes["slot"].copy(), nodes["right"] * is_split[:, None], left_indices


def find_leaf_indices(
    slots: np.ndarray, bits: np.ndarray, lefts: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the leaf index for each row, using the arrays from `build_routing_arrays`."""
    node_indices = np.zeros(len(rows), np.intp)
    while not np.array_equal(
        child_indices := lefts[node_indices]
        + _get_split_directions(slots, bits, rows, node_indices),
        node_indices,
    ):
        node_indices = child_indices
    return node_indices


def prune_tree(nodes: np.ndarray) -> np.ndarray:
    """Collapse subtrees whose leaves all predict the same class, and return nodes sorted by ID."""
    nodes = nodes[nodes["number"].argsort()]
    gains = nodes["gain"]
    left_indices = build_routing_arrays(nodes)[2]
    keep_mask = np.ones(len(nodes), bool)
    predictions = np.where(gains > 0, -1, nodes["counts"].argmax(axis=1))
    while True:
        parents = np.flatnonzero(gains)
        parents = parents[
            (predictions[left_indices[parents]] >= 0)
            & (
                predictions[left_indices[parents]]
                == predictions[left_indices[parents] + 1]
            )
        ]
        if not len(parents):
            return nodes[keep_mask]
        gains[parents], predictions[parents] = 0, predictions[left_indices[parents]]
        keep_mask[left_indices[parents]] = keep_mask[left_indices[parents] + 1] = False


def _get_bins_at_slots(rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return rows.ravel().take(np.arange(0, rows.size, rows.shape[1]) + slots)


def _get_split_directions(
    slots: np.ndarray, bits: np.ndarray, rows: np.ndarray, node_indices: np.ndarray
) -> np.ndarray:
    bins = _get_bins_at_slots(rows, slots.take(node_indices))
    return (
        bits.ravel().take(node_indices * bits.shape[1] + (bins >> 3)) >> (bins & 7) & 1
    )


def _compute_purity(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.einsum("...k,...k->...", counts, counts) / np.maximum(sizes, 1)

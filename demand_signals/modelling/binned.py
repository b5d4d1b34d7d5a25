"""Task-level tree training: route a block of rows through a tree and aggregate label statistics per node.

Each row has a bin index per continuous feature and a slot, the index of its only active one-hot indicator.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_BINS = 64
NO_SLOT = -1

# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_ROWS = 50_000

# While node IDs fit in a byte, scanning all rows at every split is faster than looking up the split for each row.
_MAX_SWEPT_NODES = 256


@dataclass
class Node:
    """A decision tree node. A tree is a list of nodes, root first. Row counts are weighted by sample count.

    Rows go to the right child, ``left + 1``, if their bin for feature ``measure`` exceeds ``cut`` or their slot
    equals ``slot``. All other rows go to ``left``. With the defaults, no row goes right.
    """

    rows: float
    total: float
    gain: float = 0.0
    left: int = -1
    measure: int = 0
    cut: int = MAX_BINS
    slot: int = NO_SLOT - 1

    @property
    def mean(self) -> float:
        return self.total / self.rows if self.rows else 0.0


class Routes(NamedTuple):
    """An array representation of a tree, in which each leaf points to itself."""

    left: np.ndarray
    measure: np.ndarray
    cut: np.ndarray
    slot: np.ndarray
    depth: int

    @classmethod
    def of(cls, tree: Sequence[Node]) -> "Routes":
        depths = [0] * len(tree)
        for index, node in enumerate(tree):
            if node.left >= 0:
                depths[node.left] = depths[node.left + 1] = depths[index] + 1
        splits = [
            (max(node.left, index), node.measure, node.cut, node.slot)
            for index, node in enumerate(tree)
        ]
        left, feature, threshold, slot = map(np.array, zip(*splits, strict=True))
        return cls(
            left,
            feature,
            threshold.astype(np.uint8),
            slot.astype(np.int32),
            max(depths),
        )

    def leaves(self, bins: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each row. ``bins`` has shape (features, rows)."""
        if len(self.left) > _MAX_SWEPT_NODES:
            return self._leaves_by_lookup(bins, slots)
        node_ids = np.zeros(len(slots), np.uint8)
        for node, (left, slot) in enumerate(
            zip(self.left.tolist(), self.slot.tolist(), strict=True)
        ):
            if left > node:
                step = (
                    slots == slot
                    if slot > NO_SLOT
                    else bins[self.measure[node]] > self.cut[node]
                ).view(np.uint8)
                step += left - node
                step *= (node_ids == node).view(np.uint8)
                node_ids += step
        return node_ids

    def _leaves_by_lookup(self, bins: np.ndarray, slots: np.ndarray) -> np.ndarray:
        rows = np.arange(len(slots))
        nodes = np.zeros(len(slots), np.intp)
        offsets = self.measure * len(slots)
        for _ in range(self.depth):
            go_right = (
                bins.take(offsets.take(nodes) + rows) > self.cut.take(nodes)
            ) | (slots == self.slot.take(nodes))
            nodes = self.left.take(nodes) + go_right
        return nodes


class Block(NamedTuple):
    """Training rows sorted by slot. ``spread`` lists the slots that span multiple blocks."""

    keys: np.ndarray
    labels: np.ndarray
    bins: np.ndarray
    slots: np.ndarray
    spread: np.ndarray

    def pieces(self, chunk_size: int = _BLOCK_ROWS) -> Iterator["Block"]:
        """Yield chunks of about ``chunk_size`` rows. Only slots already in ``spread`` may be split across chunks."""
        start = 0
        while start < len(self.slots):
            end = min(start + chunk_size, len(self.slots))
            if (slot := self.slots[end - 1]) not in self.spread:
                end = np.searchsorted(self.slots, slot, side="right")
            row_arrays = self.keys, self.labels, self.bins, self.slots
            yield Block(
                *[array[..., start:end].copy() for array in row_arrays], self.spread
            )
            start = end


class Level(NamedTuple):
    """A partial tree, the ID, row count and label sum of each node to split next, and the minimum rows per child."""

    routes: Routes
    nodes: np.ndarray
    rows: np.ndarray
    totals: np.ndarray
    min_rows: int

    @property
    def largest(self) -> int:
        """The index into ``nodes`` of the node with the most rows."""
        return int(self.rows.argmax())


class Sums(NamedTuple):
    """Row counts and label sums. ``by_bin`` is feature x node x bin; ``by_slot`` has rows node, slot, count, sum.

    Each bin stores its row count in the real part and its label sum in the imaginary part, so one addition updates
    both. An extra node collects the rows of finished leaves. Below the root, the largest node's histogram is left
    empty because it can be derived by subtracting all the others from the root's.
    """

    by_bin: np.ndarray
    by_slot: np.ndarray

    def bins_of_nodes(
        self, level: Level, root_histogram: np.ndarray | None
    ) -> np.ndarray:
        """Return the complete histograms of the level's nodes. Levels below the root require ``root_histogram``."""
        by_bin = self.by_bin[:, :-1].copy()
        if root_histogram is not None:
            remainder = root_histogram - self.by_bin.sum(axis=1)
            by_bin[:, level.largest] = np.where(remainder.real > 0, remainder, 0)
        return by_bin

    def plus(self, other: "Sums") -> "Sums":
        return Sums(
            self.by_bin + other.by_bin, np.hstack([self.by_slot, other.by_slot])
        )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at valid ``indices``. Wrap mode skips NumPy's bounds check, which costs more than the copy."""
    return values.take(indices, axis=0, mode="wrap")


def to_bins(features: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [np.searchsorted(*pair) for pair in zip(thresholds, features, strict=True)],
        np.uint8,
    )


def block_sums(
    block: Block, level: Level, weights: np.ndarray | None, allowed: np.ndarray | None
) -> Sums:
    """Compute the block's partial aggregates for choosing the splits of a level.

    Among slots fully contained in this block, only each node's best can be chosen, so the task emits no others.
    ``weights`` holds each row's sample count, and ``allowed`` lists the slots each node may split on.
    """
    n_nodes = len(level.nodes)
    positions = np.full(len(level.routes.left), n_nodes)
    positions[level.nodes] = np.arange(n_nodes)
    leaves = level.routes.leaves(block.bins, block.slots)

    row_mask = (
        leaves != int(level.nodes[level.largest])
        if level.routes.depth
        else np.ones(len(leaves), bool)
    )
    row_indices = np.flatnonzero(
        row_mask if weights is None else row_mask & (weights > 0)
    )

    def select(values: np.ndarray) -> np.ndarray:
        return (
            values
            if len(row_indices) == len(values)
            else take_unchecked(values, row_indices)
        )

    label_stats = _weighted_label_stats(
        select(block.labels), None if weights is None else select(weights)
    )
    offsets = take_unchecked(
        (positions * MAX_BINS).astype(np.min_scalar_type((n_nodes + 1) * MAX_BINS)),
        select(leaves),
    )
    by_bin = np.zeros((len(block.bins), (n_nodes + 1) * MAX_BINS), complex)
    for histogram, feature_bins in zip(by_bin, block.bins, strict=True):
        np.add.at(
            histogram, (offsets + select(feature_bins)).astype(np.intp), label_stats
        )

    by_slot = np.empty((4, 0))
    if block.slots[-1] != NO_SLOT:
        by_slot = _slot_sums(
            block,
            level,
            take_unchecked(positions, leaves),
            _weighted_label_stats(block.labels, weights),
            allowed,
        )
    return Sums(by_bin.reshape(len(by_bin), n_nodes + 1, MAX_BINS), by_slot)


def _weighted_label_stats(labels: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    """Pack each row's weight (real part) and weighted label (imaginary part) into a complex number."""
    label_stats = np.empty(len(labels), complex)
    label_stats.real, label_stats.imag = (
        (1, labels) if weights is None else (weights, labels * weights)
    )
    return label_stats


def _slot_sums(
    block: Block,
    level: Level,
    row_nodes: np.ndarray,
    label_stats: np.ndarray,
    allowed: np.ndarray | None,
) -> np.ndarray:
    """Aggregate by node and slot, keeping the slots that span blocks and each node's best block-local slot."""
    width = len(level.nodes) + 1
    slot_starts = np.append(0, np.flatnonzero(block.slots[1:] != block.slots[:-1]) + 1)
    slots = block.slots[slot_starts]
    row_groups = (
        np.repeat(
            np.arange(len(slots)) * width, np.diff(slot_starts, append=len(row_nodes))
        )
        + row_nodes
    )
    if len(slots) * width < 4 * len(row_nodes):
        group_keys = np.arange(len(slots) * width)
    else:
        group_keys, row_groups = np.unique(row_groups, return_inverse=True)
    sums = np.zeros(len(group_keys), complex)
    np.add.at(sums, row_groups, label_stats)

    non_empty = np.flatnonzero(sums.real > 0)
    group_keys = take_unchecked(group_keys, non_empty)
    sums = take_unchecked(sums, non_empty)
    rank = group_keys // width
    node = group_keys - rank * width
    slot = take_unchecked(slots, rank)
    is_candidate = (node < len(level.nodes)) & (slot != NO_SLOT)
    if allowed is not None:
        is_candidate &= (allowed.take(node, axis=0, mode="clip") == slot[:, None]).any(
            axis=1
        )
    by_slot = np.vstack([node, slot, sums.real, sums.imag])
    partial = take_unchecked(np.isin(slots, block.spread), rank)
    complete_sums = by_slot.compress(is_candidate & ~partial, axis=1)
    return np.hstack(
        [
            by_slot.compress(is_candidate & partial, axis=1),
            best_slots(complete_sums, level),
        ]
    )


def best_slots(by_slot: np.ndarray, level: Level) -> np.ndarray:
    """Select each node's highest-gain slot from fully aggregated sums sorted by slot. Ties go to the first slot."""
    node = by_slot[0].astype(np.intp)
    gain = split_gains(
        by_slot[2], by_slot[3], level.rows[node], level.totals[node], level.min_rows
    )
    max_gain = np.zeros(len(level.nodes))
    np.maximum.at(max_gain, node, gain)
    best_indices = np.flatnonzero(gain == max_gain[node])
    return by_slot[:, best_indices[np.unique(node[best_indices], return_index=True)[1]]]


def split_gains(
    counts: np.ndarray,
    sums: np.ndarray,
    node_counts: np.ndarray,
    node_sums: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Return each split's reduction in mean squared error, or 0 if either child has fewer than ``min_rows`` rows.

    Gains are rounded to about ten significant digits so that summation order does not break ties between splits.
    """
    sibling_counts = node_counts - counts
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (
            counts
            * sibling_counts
            * ((sums / counts - (node_sums - sums) / sibling_counts) / node_counts) ** 2
        )
    mantissa, exponent = np.frexp(
        np.where((np.minimum(counts, sibling_counts) >= min_rows) & (gain > 0), gain, 0)
    )
    return np.ldexp(mantissa.round(10), exponent)

"""Tree-growing primitives: histogram aggregation, split finding and node storage."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabwright.functions.vectors import factorize
from tabwright.models.predictors import Trees
from tabwright.models.trees.settings import N_BINS


class SplitRule(NamedTuple):
    """Split search over ``n_slots`` features per node, using Gini impurity (classification) or squared error."""

    n_features: int
    n_slots: int
    n_classes: int = 0
    random_cuts: bool = False

    @property
    def n_sums(self) -> int:
        """Number of statistics per cell: the total weight, plus per-class weights or the weighted label sum."""
        return 1 + (self.n_classes or 1)

    def candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Sample candidate features per node, one from each of ``n_slots`` contiguous ranges at a random offset."""
        if self.n_slots == self.n_features:
            return np.broadcast_to(np.arange(self.n_slots), (len(seeds), self.n_slots))
        bounds = np.arange(self.n_slots + 1) * self.n_features // self.n_slots
        sampled = bounds[:-1] + uniform(
            seeds[:, None], 3 + np.arange(self.n_slots)
        ) * np.diff(bounds)
        return (
            sampled.astype(int)
            + (uniform(seeds[:, None], 2) * self.n_features).astype(int)
        ) % self.n_features

    def cells(
        self,
        seeds: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the flat (node, slot, bin) histogram index per sample and slot. ``node_idx`` indexes ``seeds``."""
        slot_bins = self._candidate_bins(seeds, bins, rows, node_idx)
        return (
            (node_idx * (self.n_slots * N_BINS))[:, None]
            + np.arange(0, self.n_slots * N_BINS, N_BINS)
            + slot_bins
        )

    def tally(
        self, cells: np.ndarray, n_cells: int, weights: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Aggregate statistics per histogram cell. ``targets`` are class indices or pre-weighted regression labels."""
        weights = weights.repeat(self.n_slots)
        if not self.n_classes:
            sums = (
                np.bincount(cells.ravel(), values, n_cells)
                for values in (weights, targets.repeat(self.n_slots))
            )
            return np.stack(list(sums)).T
        class_cells = (cells * self.n_classes + targets.astype(int)[:, None]).ravel()
        counts = np.bincount(class_cells, weights, n_cells * self.n_classes).reshape(
            n_cells, self.n_classes
        )
        return np.column_stack([np.einsum("ij->i", counts), counts])

    def histogram(
        self,
        seeds: np.ndarray,
        columns: np.ndarray,
        node_idx: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Build the (node, slot, bin) histogram, one slot at a time so that long binned ``columns`` stay in cache.

        ``node_idx`` has one row per tree and indexes ``seeds``, with -1 for samples that reach none of those nodes.
        """
        n_nodes = len(seeds) + 1
        n_outputs = self.n_classes or 1
        offsets = (node_idx + 1) * (n_outputs * N_BINS)
        if self.n_classes:
            offsets += targets.astype(int) * N_BINS
            increments = weights.astype(float)
        else:
            # Pack the weight and target into a complex number to accumulate both in one pass.
            increments = np.empty(node_idx.shape, complex)
            increments.real, increments.imag = weights, targets
        slot_columns = iter(columns)
        if self.n_slots < self.n_features:
            rows = np.arange(columns.shape[1])
            starts = self.candidates(seeds).T * columns.shape[1]
            slot_columns = (
                columns.take(slot_starts.take(node_idx) + rows)
                for slot_starts in starts
            )
        sums = np.zeros((self.n_slots, n_nodes * n_outputs * N_BINS), increments.dtype)
        for slot_sums, bins in zip(sums, slot_columns):
            np.add.at(slot_sums, (offsets + bins).ravel(), increments.ravel())
        sums = sums.reshape(self.n_slots, n_nodes, n_outputs, N_BINS).transpose(
            1, 0, 3, 2
        )[1:]
        parts = (
            [sums.sum(axis=3, keepdims=True), sums]
            if self.n_classes
            else [sums.real, sums.imag]
        )
        return np.concatenate(parts, axis=3)

    def splits_of_histogram(
        self, seeds: np.ndarray, histogram: np.ndarray
    ) -> np.ndarray:
        sums = histogram.reshape(-1, self.n_sums)
        cells = np.flatnonzero(sums[:, 0])
        return self.splits(seeds, cells, sums[cells])

    def splits(
        self, seeds: np.ndarray, cells: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Find the best split for each node from the sorted, non-empty histogram ``cells``.

        Returns one row per node: node index, feature, threshold bin, gain, left sums and total sums.
        """
        if not len(cells):
            return np.empty((0, 4 + 2 * self.n_sums))
        node_slots = cells // N_BINS
        starts, run_ids = _find_runs(node_slots)
        left = np.cumsum(np.ascontiguousarray(sums.T), axis=1)
        end_sums = left.take(np.append(starts[1:], len(cells)) - 1, axis=1)
        run_totals = np.diff(end_sums, axis=1, prepend=0)
        left -= (end_sums - run_totals).take(run_ids, axis=1)
        total = run_totals.take(run_ids, axis=1)
        gains = _compute_split_gains(left, total)

        if self.random_cuts:
            bins, (node_idx, slots) = cells % N_BINS, np.divmod(
                node_slots[starts], self.n_slots
            )
            sampled_cuts = self._drawn_cuts(
                seeds[node_idx], slots, bins[starts], np.maximum.reduceat(bins, starts)
            ).take(run_ids)
            gains *= (bins <= sampled_cuts) & (sampled_cuts < np.roll(bins, -1))

        starts, node_run_ids = _find_runs(node_slots // self.n_slots)
        max_gain_idx = np.flatnonzero(
            gains == np.maximum.reduceat(gains, starts).take(node_run_ids)
        )
        best = max_gain_idx[np.searchsorted(max_gain_idx, starts)]
        node_idx, slots = np.divmod(node_slots[best], self.n_slots)
        features = self.candidates(seeds[node_idx])[np.arange(len(best)), slots]
        midpoints = (
            cells[best] % N_BINS + cells.take(best + 1, mode="wrap") % N_BINS - 1
        ) // 2
        cuts = sampled_cuts[best] if self.random_cuts else midpoints
        return np.vstack(
            [
                node_idx,
                features,
                cuts,
                gains[best],
                left.take(best, axis=1),
                total.take(best, axis=1),
            ]
        ).T

    def splits_of_entries(
        self,
        seeds: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Compute ``splits`` from all samples in the nodes. Random cuts need only left/right sums, not a histogram."""
        if not self.random_cuts:
            unique_cells, cells = factorize(self.cells(seeds, bins, rows, node_idx))
            return self.splits(
                seeds,
                unique_cells,
                self.tally(cells, len(unique_cells), weights, targets),
            )
        nodes = np.arange(len(seeds))
        slots = np.arange(self.n_slots)
        slot_bins = self._candidate_bins(seeds, bins, rows, node_idx)
        node_slots = (node_idx * self.n_slots)[:, None] + slots
        low, high = (
            np.full((len(seeds), self.n_slots), initial, slot_bins.dtype)
            for initial in (N_BINS, 0)
        )
        np.minimum.at(low.ravel(), node_slots.ravel(), slot_bins.ravel())
        np.maximum.at(high.ravel(), node_slots.ravel(), slot_bins.ravel())
        cuts = self._drawn_cuts(seeds[:, None], slots, low, high).ravel()
        child_sums = self.tally(
            node_slots + cuts.size * (slot_bins > cuts.take(node_slots)),
            2 * cuts.size,
            weights,
            targets,
        ).T
        left, right = np.hsplit(child_sums, 2)
        total = left + right
        gains = _compute_split_gains(left, total)
        best_slots = gains.reshape(low.shape).argmax(axis=1)
        best = nodes * self.n_slots + best_slots
        features = self.candidates(seeds)[nodes, best_slots]
        return np.vstack(
            [nodes, features, cuts[best], gains[best], left[:, best], total[:, best]]
        ).T

    def _candidate_bins(
        self,
        seeds: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        if self.n_slots == self.n_features:
            return bins.take(rows, axis=0)
        return bins.take(
            rows[:, None] * self.n_features
            + self.candidates(seeds).take(node_idx, axis=0)
        )

    def _drawn_cuts(
        self, seeds: np.ndarray, slots: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return low + (uniform(seeds, 3 + self.n_slots + slots) * (high - low)).astype(
            low.dtype
        )


@dataclass
class Nodes:
    """Tree nodes stored as parallel arrays, with the roots first.

    A row is routed to ``left``, or to ``left + 1`` if its bin exceeds ``cut``. Leaves point to themselves.
    """

    seed: np.ndarray
    depth: np.ndarray
    sums: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    root: np.ndarray

    @classmethod
    def leaves(
        cls, seeds: np.ndarray, depths: np.ndarray, sums: np.ndarray, first_id: int = 0
    ) -> "Nodes":
        size = len(seeds)
        ids = first_id + np.arange(len(seeds))
        return cls(
            seeds,
            depths,
            sums,
            np.zeros(size, int),
            np.full(size, N_BINS, np.uint8),
            ids,
            ids.copy(),
        )

    @classmethod
    def roots(cls, n_trees: int, rule: SplitRule, seed: int) -> "Nodes":
        seeds = hashed(np.arange(n_trees, dtype=np.uint64), seed)
        return cls.leaves(
            seeds, np.zeros(n_trees, int), np.zeros((n_trees, rule.n_sums))
        )

    def route(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        levels: int | None = None,
    ) -> np.ndarray:
        offsets = rows * bins.shape[1]
        for _ in range(self.depth.max() if levels is None else levels):
            nodes = self.left.take(nodes) + (
                bins.take(offsets + self.feature.take(nodes)) > self.cut.take(nodes)
            )
        return nodes

    def places_among(self, active_nodes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the index of each node in ``active_nodes``, or -1 if it is absent."""
        indices = np.full(len(self.left), -1)
        indices[active_nodes] = np.arange(len(active_nodes))
        return indices.take(nodes)

    def places_of_rows(
        self, active_nodes: np.ndarray, bins: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """For each root, return the index in ``active_nodes`` of the leaf each row reaches, or -1 if it is absent."""
        return self.router().reached(
            bins, roots, self.places_among(active_nodes, np.arange(len(self.left)))
        )

    def split(self, active_nodes: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Store the active nodes' sums, split those with positive gain, and return the ids of the new children."""
        splits = splits.reshape(-1, 4 + 2 * self.sums.shape[1])
        nodes, (left, total), has_gain = (
            active_nodes[splits[:, 0].astype(int)],
            np.hsplit(splits[:, 4:], 2),
            splits[:, 3] > 0,
        )
        self.sums[nodes] = total
        parents = nodes[has_gain]
        first_id = len(self.left)
        self.feature[parents], self.cut[parents] = (
            splits[has_gain, 1],
            splits[has_gain, 2],
        )
        self.left[parents] = first_id + 2 * np.arange(len(parents))

        sums = np.hstack([left, total - left])[has_gain].reshape(-1, self.sums.shape[1])
        seeds = hashed(self.seed[parents, None], np.arange(2)).ravel()
        children = Nodes.leaves(
            seeds, self.depth[parents].repeat(2) + 1, sums, first_id
        )
        children.root = self.root[parents].repeat(2)
        for name, values in vars(children).items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))
        return children.left

    def router(self) -> Trees:
        """Return ``Trees`` with bin-index thresholds and no leaf values, for routing rows to leaves."""
        return self.as_trees(0, self.sums[:, :0])

    def as_trees(
        self, n_roots: int, values: np.ndarray, edges: np.ndarray | None = None
    ) -> Trees:
        """Convert to ``Trees`` that split on raw feature values, or on bin indices if ``edges`` is omitted."""
        is_split = self.cut < N_BINS
        children = np.column_stack([self.left, self.left + is_split]).astype(np.int32)
        features = self.feature.astype(np.int32)
        cuts = self.cut * is_split
        thresholds = cuts if edges is None else edges[features, cuts]
        leaf_values = np.where(is_split[:, None], 0, values)
        return Trees(
            np.arange(n_roots),
            features,
            thresholds,
            children,
            leaf_values,
            self.depth.max(),
            False,
        )


def hashed(seeds: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output for each seed at step ``salt``."""
    state = seeds + np.atleast_1d(salt + 1).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31


def uniform(seeds: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    return (hashed(seeds, salt) >> 32) / 2.0**32


def _compute_split_gains(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return each split's gain, up to a per-node factor. Inputs have one column per split, with weights in row 0."""
    diff = left[1:] * total[0] - total[1:] * left[0]
    return np.square(diff, out=diff).sum(axis=0) / np.maximum(
        left[0] * (total[0] - left[0]), 1
    )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values, and the run id of each element."""
    is_run_start = np.append(True, sorted_values[1:] != sorted_values[:-1])
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1

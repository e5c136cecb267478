"""Decision trees and averaged forests of any size and depth, based on PLANET (Panda et al., 2009).

The upper nodes (the ``Crown``: the roots and all nodes too large for a page) are split using histograms aggregated
over all blocks. The remaining nodes are packed into pages of bounded size. Their rows are shuffled once per bundle of
pages, and each page's subtrees are grown locally with the same split rule. Pages are stored in a DataFrame, so the
node count is unbounded. When the rows are much larger than all the histograms that depth-limited trees could need,
the whole forest is grown from histograms and no rows are shuffled.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa

from tabwright.functions.vectors import iter_row_slices, group_indices_by_key
from tabwright.limits import TREE_PAGE_CELLS
from tabwright.models.blocks import Blocks, Part, FitProblem, iter_problem_parts
from tabwright.models.predictors import Crown, Trees
from tabwright.models.trees.binning import LabelScale, binned, compute_label_scales
from tabwright.models.trees.nodes import Nodes, SplitRule, hashed
from tabwright.models.trees.paged import (
    PAGE_SCHEMA,
    PagedForest,
    pack_rows_by_bundle,
    to_page_batch,
    pages_per_bundle,
    serialize_page,
)
from tabwright.models.trees.settings import N_BINS, SEED, TreeParams
from tabwright.operators.partitions import by_costly_groups
from tabwright.sources.storage import materialize_and_release_shuffles

MAX_HISTOGRAM_SUMS = 1 << 22

# Limit on the combined worst-case node count of the forests that may skip paging in one training run.
MAX_UNPAGED_NODES = 1 << 21

# Approximate upper bound on a bundle's shuffle payloads, reached when its pages share no rows.
MAX_BUNDLE_BYTES = 64 << 20

# Estimated payload overhead per row (excluding its bins), and bytes shuffled per histogram sum across all tasks.
_ENTRY_BYTES = 12
_SUM_BYTES = 32

# Approximate number of (row, tree) pairs routed through the upper nodes at a time.
_MAX_ROUTED_ENTRIES = 1 << 19

# Bootstrap sampling draws each row a Poisson(1) number of times. This is that distribution's CDF, scaled to 32 bits.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]) * 2.0**32
).astype(np.uint32)


@dataclass
class _GrowthState:
    """Training state for the upper nodes of one problem's forest.

    ``pending`` holds the leaves that may be split later, and ``chosen`` holds those being split in the current pass.
    """

    settings: TreeParams
    rule: SplitRule
    scale: LabelScale
    edges: np.ndarray
    nodes: Nodes
    pending: np.ndarray
    chosen: np.ndarray
    may_skip_pages: bool = False

    def entries(self, part: Part) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, ``pending`` indices and weights for the (row, tree) pairs that reach a pending leaf."""
        for leaf_idx, positions, weights in self._reached(
            part, self.pending, max_entries=_MAX_ROUTED_ENTRIES
        ):
            is_entry = (positions >= 0) & (weights > 0)
            yield np.nonzero(is_entry)[1], leaf_idx[positions[is_entry]], weights[
                is_entry
            ]

    def histogram(self, part: Part) -> np.ndarray:
        sums = np.empty((len(self.chosen), self.rule.n_slots, N_BINS, self.rule.n_sums))
        columns = np.ascontiguousarray(part.features.T)
        labels = self.scale.in_units(part.labels)
        for leaf_idx, positions, weights in self._reached(
            part, self.chosen, max_entries=1 << 15
        ):
            targets = labels if self.rule.n_classes else labels * weights
            sums[leaf_idx] = self.rule.histogram(
                self.nodes.seed[self.chosen[leaf_idx]],
                columns,
                positions,
                weights,
                targets,
            )
        return sums

    def best_splits(self, histogram: np.ndarray) -> np.ndarray:
        return self.rule.splits_of_histogram(self.nodes.seed[self.chosen], histogram)

    def advance(self, splits: np.ndarray, page_cells: int) -> None:
        leaves = np.concatenate(
            [
                self.pending,
                self._open(self.nodes, self.nodes.split(self.chosen, splits)),
            ]
        )
        nodes_per_pass = max(
            MAX_HISTOGRAM_SUMS // (self.rule.n_slots * N_BINS * self.rule.n_sums), 1
        )
        self.chosen = leaves[
            (self._cells(leaves) > page_cells) | self._needs_no_pages()
        ][:nodes_per_pass]
        self.pending = np.setdiff1d(leaves, self.chosen)

    def page_numbers(self, page_cells: int) -> np.ndarray:
        return (np.cumsum(self._cells(self.pending)) // max(page_cells, 1)).astype(int)

    def page_bytes(self, page_cells: int) -> int:
        return math.ceil(page_cells / (self.rule.n_slots * self.rule.n_sums)) * (
            self.rule.n_features + _ENTRY_BYTES
        )

    def finish_bundle(
        self, roots: np.ndarray, page_ids: np.ndarray, payloads: list[tuple]
    ) -> Iterator[tuple[int, Trees]]:
        """Grow the subtrees below a bundle's pending leaves from its shuffled entries, yielding one page at a time."""
        offsets = np.cumsum([0, *(len(payload[0]) for payload in payloads)])
        reindexed = (
            (bins, labels, rows + offset, *rest)
            for (bins, labels, rows, *rest), offset in zip(payloads, offsets)
        )
        bins, labels, rows, node_ids, weights = map(np.concatenate, zip(*reindexed))
        for page_id, idx in group_indices_by_key(page_ids[node_ids]):
            root_idx = np.flatnonzero(page_ids == page_id)
            page_bins = bins.take(rows[idx], axis=0)
            yield page_id, self.finish_page(
                roots[root_idx],
                page_bins,
                labels[rows[idx]],
                node_ids[idx] - root_idx[0],
                weights[idx],
            )

    def finish_page(
        self,
        roots: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        node_ids: np.ndarray,
        weights: np.ndarray,
    ) -> Trees:
        """Grow the subtrees below ``roots``, given each entry's bins, label, index into ``roots`` and weight."""
        rows = np.arange(len(labels))
        weights, targets = weights.astype(float), self._amounts(labels, rows, weights)
        nodes = Nodes.leaves(
            self.nodes.seed[roots], self.nodes.depth[roots], self.nodes.sums[roots]
        )
        frontier = np.arange(len(roots))
        while len(frontier):
            positions = nodes.places_among(frontier, node_ids)
            active = np.flatnonzero(positions >= 0)
            rows, node_ids, weights, targets, positions = (
                arr.take(active)
                for arr in (rows, node_ids, weights, targets, positions)
            )
            splits = self.rule.splits_of_entries(
                nodes.seed[frontier], bins, rows, positions, weights, targets
            )
            frontier = self._open(nodes, nodes.split(frontier, splits))
            node_ids = nodes.route(bins, rows, node_ids, levels=1)
        return nodes.as_trees(len(roots), self._values(nodes))

    def crown(self, page_cells: int) -> Crown:
        page_ids = self.page_numbers(page_cells)
        values = self._values(self.nodes)
        exits = np.full((len(values), 2), -1)
        exits[self.pending] = np.column_stack(
            [page_ids, np.arange(len(page_ids)) - np.searchsorted(page_ids, page_ids)]
        )
        values[self.pending] = 0
        upper_trees = self.nodes.as_trees(self.settings.n_trees, values, self.edges)
        return Crown(**vars(upper_trees), exits=exits, edges=self.edges)

    def _reached(
        self, part: Part, leaves: np.ndarray, max_entries: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Route rows to the given leaves, one batch of trees at a time.

        Yield the indices into ``leaves`` that belong to the batch, each row's position among them (-1 if it reaches
        none), and each row's sample weight.
        """
        leaf_roots = self.nodes.root[leaves]
        router = self.nodes.router()
        node_positions = np.full(len(self.nodes.left), -1)
        roots, groups = np.unique(leaf_roots), []
        for trees in (
            roots[chunk]
            for chunk in iter_row_slices(len(roots), len(part.labels), max_entries)
        ):
            leaf_idx = np.flatnonzero(
                (leaf_roots >= trees[0]) & (leaf_roots <= trees[-1])
            )
            node_positions[leaves[leaf_idx]] = np.arange(len(leaf_idx))
            groups.append((trees, leaf_idx))
        node_positions = node_positions.astype(
            np.min_scalar_type(-node_positions.max() - 2)
        )
        for group_batch in batched(groups, _MAX_ROUTED_ENTRIES // max_entries):
            positions = router.reached(
                part.features,
                np.concatenate([trees for trees, _ in group_batch]),
                node_positions,
            )
            for trees, leaf_idx in group_batch:
                yield leaf_idx, positions[: len(trees)].astype(np.intp), self._weights(
                    part, trees
                )
                positions = positions[len(trees) :]

    def _weights(self, part: Part, trees: np.ndarray) -> np.ndarray:
        if not self.settings.bootstrap:
            return np.ones((len(trees), len(part.labels)), np.uint8)
        uniform_draws = (hashed(part.draws, trees[:, None]) >> 32).astype(np.uint32)
        return (
            (uniform_draws > _POISSON_CDF[:, None, None])
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )

    def _needs_no_pages(self) -> bool:
        n_splits = 1 << self.settings.depth
        sums_per_node = self.rule.n_slots * N_BINS * self.rule.n_sums
        row_bytes = float(self.nodes.sums[0, 0]) * (self.rule.n_features + _ENTRY_BYTES)
        return self.may_skip_pages and row_bytes > n_splits * sums_per_node * _SUM_BYTES

    def _amounts(
        self, labels: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        return self.scale.in_units(labels)[rows] * (
            1 if self.rule.n_classes else weights
        )

    def _cells(self, leaves: np.ndarray) -> np.ndarray:
        return self.nodes.sums[leaves, 0] * self.rule.n_slots * self.rule.n_sums

    def _open(self, nodes: Nodes, leaves: np.ndarray) -> np.ndarray:
        sums = nodes.sums[leaves]
        is_impure = sums[:, 0] > (sums[:, 1:].max(axis=1) if self.rule.n_classes else 1)
        return leaves[is_impure & (nodes.depth[leaves] < self.settings.depth)]

    def _values(self, nodes: Nodes) -> np.ndarray:
        """Return each node's contribution to the forest average, excluding trees with an empty bootstrap sample."""
        n_nonempty = max(
            np.count_nonzero(self.nodes.sums[: self.settings.n_trees, 0]), 1
        )
        weights = nodes.sums[:, :1]
        return (
            (self.scale.centre * weights + self.scale.unit * nodes.sums[:, 1:])
            / np.maximum(weights, 1)
            / n_nonempty
        )


def grow_forests(
    settings: TreeParams, blocks: Blocks, problems: list[FitProblem]
) -> list[PagedForest]:
    binned_data = binned(blocks)
    scales = compute_label_scales(blocks, problems)
    page_cells = TREE_PAGE_CELLS.of(blocks.table.sparkSession)
    states, roots = {}, np.arange(settings.n_trees)
    for problem in problems:
        n_features = len(problem.view)
        n_classes = problem.n_classes
        rule = SplitRule(
            n_features,
            settings.n_candidates(n_features, n_classes),
            n_classes,
            settings.random_cuts,
        )
        nodes = Nodes.roots(settings.n_trees, rule, SEED)
        states[problem] = _GrowthState(
            settings,
            rule,
            scales[problem],
            binned_data.edges_of(problem),
            nodes,
            roots[:0],
            roots,
        )
    for problem in problems[
        : MAX_UNPAGED_NODES // (settings.n_trees * (2 << settings.depth))
    ]:
        states[problem].may_skip_pages = True

    while active_states := {
        problem: state for problem, state in states.items() if len(state.chosen)
    }:
        for problem, splits in binned_data.blocks.total(
            active_states, _GrowthState.histogram, _GrowthState.best_splits
        ).items():
            states[problem].advance(splits, page_cells)

    ordered_states = list(states.values())
    n_pages = sum(
        len(np.unique(state.page_numbers(page_cells))) for state in ordered_states
    )
    max_bundle_pages = pages_per_bundle(blocks.table.sparkSession, n_pages)

    def assign_bundle_ids(state: _GrowthState) -> np.ndarray:
        pages_in_budget = MAX_BUNDLE_BYTES // max(state.page_bytes(page_cells), 1)
        return state.page_numbers(page_cells) // min(
            max(pages_in_budget, 1), max_bundle_pages
        )

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forest_id, part in iter_problem_parts(batch, problems):
                state = ordered_states[forest_id]
                bundle_ids = assign_bundle_ids(state)
                index_in_bundle = np.arange(len(bundle_ids)) - np.searchsorted(
                    bundle_ids, bundle_ids
                )
                for rows, leaf_idx, weights in state.entries(part):
                    entry_arrays = [index_in_bundle[leaf_idx], weights]
                    yield pack_rows_by_bundle(
                        forest_id,
                        bundle_ids[leaf_idx],
                        rows,
                        [part.features, part.labels],
                        entry_arrays,
                    )

    def grow_bundle(key: tuple, group: pa.Table) -> pa.Table:
        forest_id, bundle_id = (scalar.as_py() for scalar in key)
        state = ordered_states[forest_id]
        payloads = [pickle.loads(blob.as_buffer()) for blob in group["arrays"]]
        in_bundle = assign_bundle_ids(state) == bundle_id
        pages = state.finish_bundle(
            state.pending[in_bundle],
            state.page_numbers(page_cells)[in_bundle],
            payloads,
        )
        return pa.table(
            to_page_batch(
                forest_id, {page_id: serialize_page(page) for page_id, page in pages}
            )
        )

    grouped_payloads = by_costly_groups(
        binned_data.blocks.table.mapInArrow(build_payloads, PAGE_SCHEMA),
        ["forest", "page"],
        tasks_per_partition=2,
    )
    pages_df = materialize_and_release_shuffles(
        grouped_payloads.applyInArrow(grow_bundle, PAGE_SCHEMA)
    )
    return [
        PagedForest(state.crown(page_cells), pages_df, forest_id)
        for forest_id, state in enumerate(ordered_states)
    ]

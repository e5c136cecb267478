"""Feature binning, computed once and shared by all tree models and folds."""

from typing import NamedTuple

import numpy as np

from tabwright.models.blocks import Blocks, Part, FitProblem
from tabwright.models.trees.settings import N_BINS

# Labels are quantized to about this many steps per standard deviation, so that their sums are exact integers.
LABEL_QUANTIZATION_STEPS = 1 << 20

_NO_FOLD = -1


class BinnedBlocks(NamedTuple):
    """Blocks of binned features. ``edges[dataset][feature, bin]`` is the inclusive upper edge of that bin."""

    blocks: Blocks
    edges: dict[int, np.ndarray]

    def edges_of(self, problem: FitProblem) -> np.ndarray:
        return self.edges[problem.dataset][list(problem.view)]


class LabelScale(NamedTuple):
    centre: float = 0.0
    unit: float = 1.0

    def in_units(self, labels: np.ndarray) -> np.ndarray:
        return np.rint((labels - self.centre) / self.unit)


def binned(blocks: Blocks) -> BinnedBlocks:
    return blocks.derived.get("binned", lambda: _bin_blocks(blocks))


def bin_features(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, features.T)]
    ).astype(np.uint8)


def compute_label_scales(
    blocks: Blocks, problems: list[FitProblem]
) -> dict[FitProblem, LabelScale]:
    """Return each problem's label scale: the identity for classification, else centred with a power-of-two unit."""

    def compute_moments(_: None, part: Part) -> np.ndarray:
        return np.array(
            [len(part.labels), part.labels.sum(), part.labels @ part.labels]
        )

    scales = dict.fromkeys(problems, LabelScale())
    regression_problems = dict.fromkeys(
        problem for problem in problems if not problem.n_classes
    )
    for problem, (count, total, sum_squares) in blocks.total(
        regression_problems, compute_moments
    ).items():
        mean = total / max(count, 1)
        stddev = (
            np.sqrt(max(sum_squares / max(count, 1) - mean**2, 1e-12 * mean**2)) or 1.0
        )
        unit = 2.0 ** np.ceil(np.log2(stddev)) / LABEL_QUANTIZATION_STEPS
        scales[problem] = LabelScale(np.rint(mean / unit) * unit, unit)
    return scales


def _bin_blocks(blocks: Blocks) -> BinnedBlocks:
    problems = [
        FitProblem(dataset, _NO_FOLD, tuple(range(width)), 0)
        for dataset, width in enumerate(blocks.widths)
    ]
    edge_sums = blocks.total(
        dict.fromkeys(problems), lambda _, part: _compute_quantile_edges(part.features)
    )
    edges = {
        p.dataset: total.reshape(-1, N_BINS - 1) / blocks.counts[p.dataset]
        for p, total in edge_sums.items()
    }
    binned_blocks = blocks.changed(
        lambda dataset, block: {
            "features": bin_features(block["features"], edges[dataset])
        },
        in_runs=True,
    )
    return BinnedBlocks(binned_blocks, edges)


def _compute_quantile_edges(features: np.ndarray) -> np.ndarray:
    """Compute one block's bin edges, to be averaged over all blocks.

    Each edge is the midpoint between a quantile and the next distinct value.
    """
    edges = []
    for values in np.sort(features, axis=0).T:
        quantiles = values[np.arange(N_BINS - 1) * len(values) // (N_BINS - 1)]
        edges.append(
            quantiles / 2
            + values.take(np.searchsorted(values, quantiles, side="right"), mode="clip")
            / 2
        )
    return np.array(edges)

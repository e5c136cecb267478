"""Fitted models represented as NumPy arrays.

Every training algorithm produces one of these predictor types. They score a whole Arrow batch at once, so a
single pass over the rows serves every model and fold, and they are persisted as ordinary Parquet tables.
Outputs have one column per class probability, or a single column for regression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, fields, replace

import numpy as np

from tabwright.functions.vectors import iter_row_slices, squared_distances

ARRAY_RECORD_SCHEMA = (
    "kind string, field string, dtype string, shape array<bigint>, data binary"
)

# Down to this depth, evaluating every split for all rows is faster than traversing the tree row by row.
# A row's node position at that depth fits in one byte.
DENSE_LEVELS = 8


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Linear:
    weights: np.ndarray
    bias: np.ndarray
    gives_log_odds: bool

    def predict(self, features: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum uses the same summation order regardless of a row's position in the batch.
        scores = np.einsum("ij,jk->ik", features, self.weights) + self.bias
        return softmax(scores) if self.gives_log_odds else scores


@dataclass(frozen=True)
class GaussianBayes:
    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", over="ignore"):
            sq_dists = [
                ((features - mean) ** 2 / var).sum(axis=1)
                for mean, var in zip(self.means, self.variances)
            ]
            deviance = np.minimum(np.column_stack(sq_dists), 1e300) + np.log(
                self.variances
            ).sum(axis=1)
            return softmax(np.log(self.priors) - deviance / 2)


@dataclass(frozen=True)
class KernelMachine:
    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    gives_log_odds: bool

    def basis(self, features: np.ndarray) -> np.ndarray:
        """Return the RBF kernel between each row and each landmark, followed by an intercept column of ones."""
        kernel = np.exp(-self.gamma * squared_distances(features, self.landmarks))
        return np.column_stack([kernel, np.ones(len(features))])

    def predict(self, features: np.ndarray) -> np.ndarray:
        chunks = iter_row_slices(len(features), len(self.landmarks))
        scores = np.concatenate(
            [self.basis(features[chunk]) @ self.weights for chunk in chunks]
        )
        return softmax(scores) if self.gives_log_odds else scores


@dataclass(frozen=True)
class Trees:
    """An additive tree ensemble stored in shared node arrays. Both ``children`` of a leaf point to the leaf itself.

    When ``n_scores`` is greater than 1, each tree has a scalar output and is assigned to a score round-robin.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    gives_log_odds: bool
    n_scores: int = 1

    def predict(self, features: np.ndarray) -> np.ndarray:
        scores = np.empty((len(features), self.n_scores * self.value.shape[1]))
        for chunk, values in self._reached_in_chunks(features, self.roots, self.value):
            scores[chunk] = np.hstack(
                values.reshape(-1, self.n_scores, *values.shape[1:]).sum(axis=0)
            )
        return softmax(scores) if self.gives_log_odds else scores

    def reached(
        self, features: np.ndarray, roots: np.ndarray, names: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the index of the leaf each row reaches from each root, mapped through ``names`` if provided."""
        names = np.arange(len(self.feature)) if names is None else names
        leaf_ids = np.empty((len(roots), len(features)), names.dtype)
        for chunk, leaves in self._reached_in_chunks(features, roots, names):
            leaf_ids[:, chunk] = leaves
        return leaf_ids

    def _reached_in_chunks(
        self, features: np.ndarray, roots: np.ndarray, node_values: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each row slice with the ``node_values`` of the leaves its rows reach from each root.

        The upper levels are expanded into complete binary trees, so a row's left/right decisions there form the
        bits of its position in the next level.
        """
        levels = [roots[None]]
        for _ in range(min(max(self.depth, 1), DENSE_LEVELS)):
            levels.append(
                self.children[levels[-1]].transpose(2, 0, 1).reshape(-1, len(roots))
            )
        frontier = levels.pop().T.astype(np.intp, order="C")
        upper_nodes = np.concatenate(levels)
        offsets = np.arange(0, frontier.size, frontier.shape[1])[:, None]
        splits, split_ids = np.unique(
            self.feature[upper_nodes] + 1j * self.threshold[upper_nodes],
            return_inverse=True,
        )
        feature_ids = splits.real.astype(np.intp)
        thresholds = splits.imag.astype(self.threshold.dtype)[:, None]
        subtrees = replace(self, depth=self.depth - len(levels))
        frontier_values = node_values[frontier.ravel()]
        cells_per_row = max(
            len(roots) * max(node_values[:1].size // 4, 1),
            len(splits) * features.itemsize // 24,
        )
        for chunk in iter_row_slices(len(features), cells_per_row, max_cells=1 << 16):
            block = features[chunk]
            right_masks = np.packbits(
                np.ascontiguousarray(block.T).take(feature_ids, axis=0) > thresholds,
                axis=1,
            )
            positions = offsets + _places_below(right_masks, split_ids, len(block))
            if subtrees.depth > 0:
                yield chunk, node_values.take(
                    subtrees.leaves(
                        block, np.arange(len(block)), frontier.take(positions)
                    ),
                    axis=0,
                )
            else:
                yield chunk, frontier_values.take(positions, axis=0)

    def leaves(
        self, features: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaves reached from ``nodes``. ``row_indices`` and ``nodes`` are broadcast against each other."""
        flat_features = features.ravel()
        row_starts = row_indices * features.shape[1]
        children = self.children.ravel()
        for _ in range(max(self.depth, 1)):
            goes_right = flat_features.take(
                self.feature.take(nodes) + row_starts
            ) > self.threshold.take(nodes)
            nodes = children.take(2 * nodes + goes_right).astype(np.intp, copy=False)
        return nodes

    def on_features(self, edges: np.ndarray) -> "Trees":
        """Convert thresholds from bin indices to raw feature values, given the upper edge of each bin."""
        return replace(self, threshold=edges[self.feature, self.threshold])

    @classmethod
    def sum_of(cls, parts: Sequence["Trees"]) -> "Trees":
        offsets = np.cumsum([0, *(len(part.feature) for part in parts)]).tolist()
        return cls(
            np.concatenate(
                [part.roots + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.feature for part in parts]),
            np.concatenate([part.threshold for part in parts]),
            np.concatenate(
                [part.children + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.value for part in parts]),
            max(part.depth for part in parts),
            parts[0].gives_log_odds,
        )


@dataclass(frozen=True)
class Crown(Trees):
    """The upper nodes of a forest. ``exits`` maps a leaf to the page and root index of its subtree, or -1 if none.

    Pages split on bin indices, which are much cheaper to shuffle than raw features. ``edges`` holds the bin edges.
    """

    exits: np.ndarray = field(kw_only=True)
    edges: np.ndarray = field(kw_only=True)


Predictor = Linear | GaussianBayes | KernelMachine | Trees

_PREDICTOR_CLASSES = {
    cls.__name__: cls for cls in (Linear, GaussianBayes, KernelMachine, Trees, Crown)
}


def _places_below(answers: np.ndarray, test_of: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's node position below the dense levels of each tree, propagating row sets as bitmasks.

    ``test_of[node, tree]`` indexes the bitmask in ``answers`` that marks the rows going right at that node.
    """
    n_nodes, n_trees = test_of.shape
    node_masks = np.empty((n_nodes + 1, n_trees, answers.shape[1]), np.uint8)
    node_masks[0], positions = 255, np.zeros((n_trees, n_rows), np.uint8)
    for width in (1 << level for level in range(n_nodes.bit_length())):
        left = node_masks[:width]
        right = node_masks[width : 2 * width]
        np.bitwise_and(
            left, answers.take(test_of[width - 1 : 2 * width - 1], axis=0), out=right
        )
        left ^= right
        positions += np.unpackbits(
            np.bitwise_or.reduce(right), axis=1, count=n_rows
        ) * np.uint8(width)
    return positions


def to_records(predictor: Predictor) -> list[dict]:
    """Serialize a predictor to one ``ARRAY_RECORD_SCHEMA`` record per field."""
    class_name = type(predictor).__name__
    arrays = {f.name: np.asarray(getattr(predictor, f.name)) for f in fields(predictor)}
    return [
        {
            "kind": class_name,
            "field": name,
            "dtype": values.dtype.str,
            "shape": values.shape,
            "data": values.tobytes(),
        }
        for name, values in arrays.items()
    ]


def from_records(records: Sequence[dict]) -> Predictor:
    arrays = {
        rec["field"]: np.frombuffer(rec["data"], rec["dtype"]).reshape(rec["shape"])
        for rec in records
    }
    kwargs = {
        name: values if values.ndim else values.item()
        for name, values in arrays.items()
    }
    return _PREDICTOR_CLASSES[records[0]["kind"]](**kwargs)

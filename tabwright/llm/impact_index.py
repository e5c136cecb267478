"""A single shard of an impact-ordered inverted index over integer vectors, with score-at-a-time top-k search."""

import io
from dataclasses import dataclass

import numpy as np

NO_THRESHOLD = -(1 << 63)
MAX_SCORE = (1 << 63) - 1

QUERY_BATCH_SIZE = 128
RESCORE_BATCH_SIZE = 1 << 14

# Skip the early termination check while the median residual norm exceeds this fraction of the median vector norm.
SKIPPED_FRACTION = 0.45
# A query terminates early once it has pruned all but this fraction of the shard.
RESCORED_FRACTION = 1 / 16


@dataclass(frozen=True)
class ImpactIndex:
    """Impact-ordered index. An impact is a component quantised in units of ``step``; its level is its absolute value.

    A segment lists the rows with a given impact in a given dimension. ``segments`` holds (impact, dimension,
    start, end), with offsets into ``postings``, sorted by descending level. ``unread[level]`` is each vector's
    residual norm after processing the segments down to that level, including quantisation error.
    """

    ids: np.ndarray
    vectors: np.ndarray
    step: np.ndarray
    segments: np.ndarray
    postings: np.ndarray
    unread: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, n_levels: int
    ) -> "ImpactIndex":
        values = vectors.astype(np.float64)
        max_abs = np.abs(values).max(initial=0)
        step = max(np.ceil(max_abs / n_levels), 1)
        impacts = np.rint(values / step).astype(np.int32)

        rows, dimensions = np.nonzero(impacts)
        nonzero_impacts = impacts[rows, dimensions]
        order = np.lexsort((dimensions, nonzero_impacts, -np.abs(nonzero_impacts)))
        keys = np.column_stack([nonzero_impacts, dimensions])[order]
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=0).any(axis=1))
        segments = np.column_stack(
            [keys[starts], starts, np.append(starts, len(keys))[1:]]
        )

        residual_norms = [
            np.linalg.norm(values - step * impacts * (np.abs(impacts) >= level), axis=1)
            for level in range(n_levels + 2)
        ]
        postings = rows[order].astype(np.min_scalar_type(len(ids)))
        downcast_vectors = vectors.astype(_narrowest_int_type(max_abs) or np.int64)
        return cls(
            ids,
            downcast_vectors,
            np.array(step),
            segments,
            postings,
            np.array(residual_norms, np.float32),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "ImpactIndex":
        return cls(**np.load(io.BytesIO(data)))

    def search(self, queries: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
        """Return (query index, id, exact score) rows for each query's top ``k`` hits at or above its threshold."""
        hits = [np.empty((0, 3), np.int64)]
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            hits += self._search_batch(
                queries,
                thresholds,
                np.arange(start, min(start + QUERY_BATCH_SIZE, len(queries))),
                k,
            )
        return np.concatenate(hits)

    def _search_batch(
        self, queries: np.ndarray, thresholds: np.ndarray, active: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Process segments by descending level, finishing each query once it has few enough candidates to rescore."""
        norms = self.unread[-1]
        max_query_norm = np.linalg.norm(
            queries[active].astype(np.float64), axis=1
        ).max()
        # Rounding at most doubles a component, so no partial score can exceed this bound.
        accumulators = np.zeros(
            (len(self.ids), len(active)),
            _narrowest_int_type(2 * max_query_norm * norms.max()) or float,
        )
        hits = []
        for level in range(len(self.unread) - 2, 0, -1):
            self._add_level(accumulators, queries[active], level)
            if level > 1 and np.median(
                self.unread[level]
            ) > SKIPPED_FRACTION * np.median(norms):
                continue
            is_candidate = self._possible_members(
                accumulators, queries[active], thresholds[active], level, k
            )
            is_done = (
                is_candidate.sum(axis=1) <= k + RESCORED_FRACTION * len(self.ids)
            ) | (level == 1)
            query_indices, rows = np.nonzero(is_candidate[is_done])
            hits.append(
                self._best_of(
                    queries, thresholds, active[is_done][query_indices], rows, k
                )
            )
            active = active[~is_done]
            accumulators = accumulators.compress(~is_done, axis=1)
            if not len(active):
                break
        return hits

    def _add_level(
        self, accumulators: np.ndarray, queries: np.ndarray, level: int
    ) -> None:
        segments = self.segments[np.abs(self.segments[:, 0]) == level]
        contributions = (
            queries.T[segments[:, 1]] * (segments[:, :1] * float(self.step))
        ).astype(accumulators.dtype)
        for (start, end), contribution in zip(segments[:, 2:].tolist(), contributions):
            accumulators[self.postings[start:end]] += contribution

    def _possible_members(
        self,
        accumulators: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        level: int,
        k: int,
    ) -> np.ndarray:
        """Return a per-query mask of the rows whose score upper bound could still put them in the top ``k``.

        By Cauchy-Schwarz, the unprocessed postings add at most the query norm times the row's residual norm.
        """
        upper_bounds = np.ascontiguousarray(accumulators.T).astype(np.float64)
        cutoffs = thresholds
        if len(self.ids) >= k:
            top_rows = np.argpartition(upper_bounds, -k, axis=1)[:, -k:]
            scores = self._exact_scores(
                queries, np.arange(len(queries)).repeat(k), top_rows.ravel()
            )
            cutoffs = np.maximum(thresholds, scores.reshape(-1, k).min(axis=1))
        # The second term is a tolerance for floating-point error in the stored norms and in this computation.
        residual_bounds = self.unread[level].astype(np.float64) + 1e-6 * self.unread[-1]
        upper_bounds += np.outer(
            np.linalg.norm(queries.astype(np.float64), axis=1), residual_bounds
        )
        return (
            upper_bounds >= np.where(cutoffs == NO_THRESHOLD, -np.inf, cutoffs)[:, None]
        )

    def _best_of(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        query_indices: np.ndarray,
        rows: np.ndarray,
        k: int,
    ) -> np.ndarray:
        hits = np.column_stack(
            [
                query_indices,
                self.ids[rows],
                self._exact_scores(queries, query_indices, rows),
            ]
        )
        hits = hits[hits[:, 2] >= thresholds[query_indices]]
        hits = hits[np.lexsort((hits[:, 1], ~hits[:, 2], hits[:, 0]))]
        return hits[np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0]) < k]

    def _exact_scores(
        self, queries: np.ndarray, query_indices: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        fits_int64 = (
            np.abs(queries.astype(np.float64)).sum(axis=1).max()
            * float(self.unread[-1].max())
            < 2.0**62
        )
        scores = np.empty(len(rows), np.int64)
        for start in range(0, len(rows), RESCORE_BATCH_SIZE):
            batch = slice(start, start + RESCORE_BATCH_SIZE)
            left = queries[query_indices[batch]]
            right = self.vectors[rows[batch]]
            if fits_int64:
                scores[batch] = np.einsum("ij,ij->i", left, right.astype(np.int64))
            else:
                scores[batch] = (
                    (left.astype(object) * right.astype(object))
                    .sum(axis=1)
                    .clip(NO_THRESHOLD, MAX_SCORE)
                )
        return scores


def _narrowest_int_type(magnitude: float) -> type | None:
    """Return the narrowest integer dtype of up to 32 bits that can hold ``magnitude``, or None."""
    return next(
        (
            dtype
            for dtype in (np.int8, np.int16, np.int32)
            if magnitude < np.iinfo(dtype).max
        ),
        None,
    )

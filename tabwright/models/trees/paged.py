"""Forests whose subtrees are stored as pages in a DataFrame and scored by shuffling rows to those pages."""

import pickle
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.functions.columns import ROW_NO
from tabwright.functions.sql import aliased_columns
from tabwright.functions.vectors import (
    factorize,
    iter_row_slices,
    group_indices_by_key,
    to_matrix,
)
from tabwright.limits import BROADCAST_BYTES
from tabwright.models.predictors import Crown, Trees
from tabwright.models.trees.binning import bin_features

PAGE_SCHEMA = "forest bigint, page bigint, arrays binary"

# Consecutive pages are grouped into bundles. A row is shuffled once per bundle, no matter how many trees need it.
MAX_BUNDLE_PAGES = 32
MIN_BUNDLES_PER_CORE = 6

# Combined size limit for a model's forests across all folds, as a multiple of the broadcast threshold.
BROADCASTS_PER_MODEL = 2

# Sentinel page id for packets that carry per-row contributions from leaves in the crown (the top tree levels).
_CROWN_PAGE_ID = -1
_CONTRIBUTION_SCHEMA = f"fit int, {ROW_NO} bigint, place bigint, amount double"


@dataclass(frozen=True)
class PagedForest:
    """A forest stored in ``pages``. The DataFrame may hold several forests; ``number`` identifies this one."""

    crown: Crown
    pages: DataFrame
    number: int

    @property
    def own_pages(self) -> DataFrame:
        return self.pages.where(col("forest") == self.number)

    def fetched(self) -> "Trees | PagedForest":
        """Collect the forest to the driver if it is small enough to broadcast; otherwise return it unchanged."""
        if _total_uncompressed_size(self.own_pages) > BROADCAST_BYTES.of(
            self.pages.sparkSession
        ):
            return self
        return self.with_pages(self.own_pages.toArrow())

    def with_pages(self, stored: pa.Table) -> Trees:
        """Assemble the full forest from collected rows of ``pages``, ignoring rows from other forests."""
        forest_rows = stored.filter(np.asarray(stored["forest"]) == self.number)
        pages = map(
            _deserialize_page, forest_rows.sort_by("page")["arrays"].to_pylist()
        )
        merged = Trees.sum_of(
            [self.crown, *(page.on_features(self.crown.edges) for page in pages)]
        )
        n_trees = len(self.crown.roots)
        exit_nodes = np.flatnonzero(self.crown.exits[:, 0] >= 0)
        for values in (merged.feature, merged.threshold, merged.children, merged.value):
            values[exit_nodes] = values[merged.roots[n_trees:]]
        return replace(merged, roots=merged.roots[:n_trees])


@dataclass(frozen=True)
class InMemoryForest:
    """A collected forest that rounds its outputs the same way as ``paged_outputs`` to preserve tied votes."""

    trees: Trees

    def predict(self, features: np.ndarray) -> np.ndarray:
        outputs = self.trees.predict(features)
        should_round = (np.abs(outputs) >= 1e-3) & (np.abs(outputs) <= 2)
        outputs[should_round] = outputs[should_round].round(13)
        return outputs


def collect_small_forests(
    by_fit: Mapping[int, PagedForest],
) -> Mapping[int, InMemoryForest | PagedForest]:
    """Collect forests that share a pages DataFrame to the driver if together they are small enough to broadcast."""
    pages_df = next(iter(by_fit.values())).pages.where(
        col("forest").isin([forest.number for forest in by_fit.values()])
    )
    if _total_uncompressed_size(pages_df) > BROADCASTS_PER_MODEL * BROADCAST_BYTES.of(
        pages_df.sparkSession
    ):
        return by_fit
    collected_pages = pages_df.toArrow()
    return {
        fit_id: InMemoryForest(forest.with_pages(collected_pages))
        for fit_id, forest in by_fit.items()
    }


def serialize_page(page: Trees) -> bytes:
    """Pickle and compress a page, prefixed with an 8-byte header holding its uncompressed size."""
    pickled = pickle.dumps(vars(page))
    return len(pickled).to_bytes(8) + zlib.compress(pickled, level=1)


def pages_per_bundle(spark: SparkSession, n_pages: int) -> int:
    """Return the largest bundle size, up to ``MAX_BUNDLE_PAGES``, that leaves enough bundles to keep all cores busy."""
    return min(
        max(
            n_pages // (MIN_BUNDLES_PER_CORE * spark.sparkContext.defaultParallelism), 1
        ),
        MAX_BUNDLE_PAGES,
    )


def pack_rows_by_bundle(
    forest: int,
    bundle_ids: np.ndarray,
    rows: np.ndarray,
    row_arrays: Sequence[np.ndarray],
    entry_arrays: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Serialize one packet per bundle, holding its (row, tree) entries and their row data deduplicated across trees."""
    packets = {}
    for bundle_id, indices in group_indices_by_key(bundle_ids):
        unique_rows, row_idx = factorize(rows[indices])
        downcast = [
            arr.astype(np.min_scalar_type(arr.max()))
            for arr in (row_idx, *(arr[indices] for arr in entry_arrays))
        ]
        packets[bundle_id] = pickle.dumps(
            [*(arr.take(unique_rows, axis=0) for arr in row_arrays), *downcast]
        )
    return to_page_batch(forest, packets)


def to_page_batch(forest: int, payloads: Mapping[int, bytes]) -> pa.RecordBatch:
    """Build a ``PAGE_SCHEMA`` batch from serialized pages keyed by page id, or packets keyed by bundle id."""
    page_ids = pa.array(payloads, pa.int64())
    arrays = pa.array(payloads.values(), pa.binary())
    return pa.record_batch(
        {"forest": np.full(len(page_ids), forest), "page": page_ids, "arrays": arrays}
    )


def paged_outputs(rows: DataFrame, by_fit: Mapping[int, PagedForest]) -> DataFrame:
    """Predict ``output`` for each ``row_no`` with the forest for its ``fit``. All forests must share ``pages``."""
    crowns = {
        fit_id: (forest.number, forest.crown) for fit_id, forest in by_fit.items()
    }
    fit_by_forest = {forest.number: fit_id for fit_id, forest in by_fit.items()}
    n_pages = sum(int(crown.exits[:, 0].max()) + 1 for _, crown in crowns.values())
    bundle_size = pages_per_bundle(rows.sparkSession, n_pages)

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit_id, indices in group_indices_by_key(batch["fit"]):
                (forest_id, crown), fit_batch = crowns[fit_id], batch.take(indices)
                node_bundles, node_roots = _map_exits_to_bundles(crown, bundle_size)
                for chunk in iter_row_slices(
                    fit_batch.num_rows, len(crown.roots), max_cells=1 << 18
                ):
                    ids = np.asarray(fit_batch[ROW_NO])[chunk]
                    features = to_matrix(fit_batch["features"][chunk])
                    leaves = crown.reached(features, crown.roots)
                    yield to_page_batch(
                        forest_id,
                        {
                            _CROWN_PAGE_ID: pickle.dumps(
                                [ids, crown.value[leaves].sum(axis=0)]
                            )
                        },
                    )
                    is_exit = node_bundles[leaves] >= 0
                    bins = bin_features(features, crown.edges)
                    exits = leaves[is_exit]
                    yield pack_rows_by_bundle(
                        forest_id,
                        node_bundles[exits],
                        np.nonzero(is_exit)[1],
                        [ids, bins],
                        [node_roots[exits]],
                    )

    def score_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (forest_id, bundle_id, is_packet), group in groupby(
            records, key=itemgetter(0, 1, 2)
        ):
            if not is_packet:
                bundle = Trees.sum_of(
                    [_deserialize_page(payload) for *_, payload in group]
                )
                continue
            for packet in (pickle.loads(payload) for *_, payload in group):
                ids, sums = (
                    packet
                    if bundle_id == _CROWN_PAGE_ID
                    else _bundle_sums(bundle, *packet)
                )
                row_idx, output_idx = np.nonzero(
                    (sums != 0) | (bundle_id == _CROWN_PAGE_ID)
                )
                yield pa.record_batch(
                    [
                        np.full(len(row_idx), fit_by_forest[forest_id], np.int32),
                        ids[row_idx],
                        output_idx,
                        sums[row_idx, output_idx],
                    ],
                    ["fit", ROW_NO, "place", "amount"],
                )

    # Sort each bundle's pages just before its packets, so a task holds only one bundle and one packet at a time.
    pages_df = next(iter(by_fit.values())).pages.where(
        col("forest").isin(list(fit_by_forest))
    )
    pages_df = pages_df.selectExpr(
        "forest",
        f"page div {bundle_size} as bundle",
        "false as is_packet",
        "page",
        "arrays",
    )
    packets_df = rows.select("fit", ROW_NO, "features").mapInArrow(
        build_packets, PAGE_SCHEMA
    )
    packets_df = packets_df.selectExpr(
        "forest", "page as bundle", "true as is_packet", "0L as page", "arrays"
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled_df = (
        pages_df.union(packets_df)
        .repartition(n_partitions, "forest", "bundle")
        .sortWithinPartitions(*packets_df.columns[:-1])
    )
    totals_df = (
        shuffled_df.mapInArrow(score_packets, _CONTRIBUTION_SCHEMA)
        .groupBy(ROW_NO, "fit", "place")
        .agg(*aliased_columns(amount="sum(amount)"))
    )
    # Round so that tied votes stay tied regardless of floating-point summation order.
    rounded_expr = "if(abs(amount) between 1e-3 and 2, round(amount, 13), amount)"
    return totals_df.groupBy(ROW_NO, "fit").agg(
        *aliased_columns(
            output=f"sort_array(collect_list(struct(place, {rounded_expr} as it))).it"
        )
    )


def _total_uncompressed_size(pages_df: DataFrame) -> int:
    return (
        pages_df.selectExpr(
            "sum(bigint(conv(hex(substring(arrays, 1, 8)), 16, 10)))"
        ).first()[0]
        or 0
    )


def _deserialize_page(stored: bytes) -> Trees:
    return Trees(**pickle.loads(zlib.decompress(stored[8:])))


def _map_exits_to_bundles(
    crown: Crown, bundle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each crown node's bundle id (-1 for non-exit nodes) and its subtree's root index within that bundle."""
    bundle_ids = crown.exits[:, 0] // bundle_size
    root_idx = np.zeros(len(crown.exits), int)
    exits = np.flatnonzero(bundle_ids >= 0)
    root_idx[exits] = np.arange(len(exits)) - np.searchsorted(
        bundle_ids[exits], bundle_ids[exits]
    )
    return bundle_ids, root_idx


def _bundle_sums(
    bundle: Trees,
    ids: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    roots: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    leaf_values = bundle.value[
        bundle.leaves(bins, rows.astype(np.intp), bundle.roots[roots])
    ]
    return ids, np.column_stack(
        [np.bincount(rows, output, len(ids)) for output in leaf_values.T]
    )

"""Second stage of the k-NN join: match queries against the donors in neighbouring cells.

The cells that a query probes are close together, so they are grouped into regions and the query is shuffled once
per region instead of once per cell. Each task buffers one bounded shard of a region's donors and streams the queries.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tabwright.functions.sql import aliased_columns
from tabwright.functions.vectors import (
    to_ragged_list_array,
    group_indices_by_key,
    to_matrix,
)
from tabwright.operators import voronoi
from tabwright.sources.storage import create_small_df

# Target number of donor vector elements per region. Regions over twice this size are sharded.
REGION_VALUES = 1 << 22

# Maximum (query, cell) probes per block, as a multiple of the target number of donors per region.
VISITS_PER_DONOR = 32

_PLAN_SCHEMA = "space string, plan array<struct<first_block int, donor_shards int, query_shards int>>"
_MATCHES_SCHEMA = "space string, id bigint, matches array<struct<donor_id bigint, label double, distance double>>"


def probe_cells(
    queries: DataFrame,
    donors: DataFrame,
    centroids: Mapping[str, np.ndarray],
    k: int,
    skip_self: bool,
) -> DataFrame:
    """Return each query's top-k ``matches`` within its ``radius`` and ``cells``, one row per query and block."""
    spark = queries.sparkSession
    active_queries = queries.where("size(cells) > 0")
    plans, n_tasks = _plan_blocks(
        active_queries, donors.where(col("space").isin(list(centroids))), centroids
    )
    plans_df = broadcast(create_small_df(spark, plans.items(), _PLAN_SCHEMA))

    def shard_expr(hash_by_id: bool, n_shards: str) -> str:
        return (
            f"int(pmod(xxhash64(id), {n_shards}))"
            if hash_by_id
            else f"explode(sequence(0, {n_shards} - 1))"
        )

    def assign_blocks(
        points: DataFrame, is_donor: bool, region_expr: str, *extra_columns: str
    ) -> DataFrame:
        columns = ("space", "id", "vector", *extra_columns)
        block_expr = "region.first_block + donor_shard * region.query_shards + query_shard as block"
        return (
            points.join(plans_df, "space")
            .selectExpr(*columns, f"{region_expr} as region")
            .withColumn(
                "donor_shard", expr(shard_expr(is_donor, "region.donor_shards"))
            )
            .withColumn(
                "query_shard", expr(shard_expr(not is_donor, "region.query_shards"))
            )
            .selectExpr(*columns, block_expr, f"{is_donor} as is_donor")
        )

    donor_df = assign_blocks(donors, True, "plan[cell]", "label", "cell")
    query_df = assign_blocks(
        active_queries,
        False,
        "explode(array_distinct(transform(cells, it -> plan[it])))",
        "radius",
        "cells",
    )
    partitioned_df = donor_df.unionByName(
        query_df, allowMissingColumns=True
    ).repartitionById(n_tasks, col("block") % n_tasks)
    donors_first = partitioned_df.sortWithinPartitions(
        expr("2 * block - int(is_donor)")
    )
    return donors_first.mapInArrow(
        partial(_match_blocks, k, skip_self), _MATCHES_SCHEMA
    )


def _plan_blocks(
    queries: DataFrame, donors: DataFrame, centroids: Mapping[str, np.ndarray]
) -> tuple[dict[str, list], int]:
    """Return the block layout of each cell's region, keyed by space, and the number of tasks to use."""
    probes = queries.selectExpr("space", "explode(cells) as cell", "false as is_donor")
    by_cell = (
        donors.selectExpr("space", "cell", "true as is_donor")
        .union(probes)
        .groupBy("space", "cell")
    )
    cell_counts = {
        space: np.zeros((2, len(space_centroids)), int)
        for space, space_centroids in centroids.items()
    }
    for row in by_cell.agg(
        *aliased_columns(
            n_donors="count_if(is_donor)", n_visits="count_if(not is_donor)"
        )
    ).collect():
        cell_counts[row.space][:, row.cell] = row.n_donors, row.n_visits

    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_dims = max(c.shape[1] for c in centroids.values())
    total_donors, total_visits = sum(
        counts.sum(axis=1) for counts in cell_counts.values()
    )
    region_rows = max(
        min(REGION_VALUES // (n_dims + 1), math.ceil(total_donors / (2 * n_cores))), 1
    )
    plans, n_blocks = {}, 0
    for space, (n_donors, n_visits) in cell_counts.items():
        plan = np.empty((len(n_donors), 3), int)
        for region in voronoi.partition_cells(
            centroids[space], n_donors, math.ceil(n_donors.sum() / region_rows)
        ):
            donor_shards = max(math.ceil(n_donors[region].sum() / (2 * region_rows)), 1)
            query_shards = max(
                math.ceil(n_visits[region].sum() / (VISITS_PER_DONOR * region_rows)), 1
            )
            plan[region] = n_blocks, donor_shards, query_shards
            n_blocks += donor_shards * query_shards
        plans[space] = list(map(tuple, plan.tolist()))
    return plans, min(
        n_blocks,
        2 * math.ceil((total_donors + total_visits / VISITS_PER_DONOR) / region_rows),
    )


def _match_blocks(
    k: int, skip_self: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            for sort_key, indices in group_indices_by_key(
                2 * np.asarray(batch["block"]) - np.asarray(batch["is_donor"])
            ):
                yield sort_key, batch.slice(indices[0], len(indices))

    donors, expected_query_key = None, None
    for sort_key, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        group_batches = map(itemgetter(1), group)
        if sort_key % 2:
            donors = pa.Table.from_batches(group_batches).sort_by("id")
            expected_query_key = sort_key + 1
        elif sort_key == expected_query_key:
            for queries in _coalesce_batches(group_batches):
                yield from _match_queries(queries, donors, k, skip_self)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce query batches into size-bounded tables, large enough to search each cell for many queries at once."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= 8 * REGION_VALUES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _match_queries(
    queries: pa.Table, donors: pa.Table, k: int, skip_self: bool
) -> list[pa.RecordBatch]:
    query_vectors = to_matrix(queries["vector"])
    radius = np.asarray(queries["radius"])
    donor_vectors = to_matrix(donors["vector"])
    donors_by_cell = dict(group_indices_by_key(donors["cell"]))
    probe_query_idx = np.asarray(
        pc.list_parent_indices(queries["cells"].combine_chunks())
    )
    pairs = []
    for cell, probe_idx in group_indices_by_key(pc.list_flatten(queries["cells"])):
        if cell in donors_by_cell:
            cell_queries, cell_donors = probe_query_idx[probe_idx], donors_by_cell[cell]
            neighbours = voronoi.knn_within_radius(
                query_vectors[cell_queries],
                radius[cell_queries],
                donor_vectors[cell_donors],
                k + skip_self,
            )
            pairs.extend(
                (cell_queries[query_idx], cell_donors[donor_idx], distance)
                for query_idx, donor_idx, distance in neighbours
            )
    if not pairs:
        return []
    query_idx, donor_idx, distance = map(np.concatenate, zip(*pairs))
    donor_ids = np.asarray(donors["id"])[donor_idx]
    valid_idx = np.flatnonzero(
        (donor_ids != np.asarray(queries["id"])[query_idx]) | (not skip_self)
    )
    top_k = valid_idx[
        voronoi.top_k_pair_indices(
            query_idx[valid_idx], donor_ids[valid_idx], distance[valid_idx], k
        )
    ]
    matches = pa.StructArray.from_arrays(
        [
            donor_ids[top_k],
            np.asarray(donors["label"])[donor_idx[top_k]],
            distance[top_k],
        ],
        ["donor_id", "label", "distance"],
    )
    matched_idx, match_counts = np.unique(query_idx[top_k], return_counts=True)
    matched_queries = queries.select(["space", "id"]).take(matched_idx)
    return matched_queries.append_column(
        "matches", to_ragged_list_array(match_counts, matches)
    ).to_batches()

"""A k-nearest-neighbour join that avoids comparing all pairs.

Donors (the candidate neighbours) are partitioned into Voronoi cells around pivots fitted on a bounded sample.
Each query first searches its own cell to get a search radius. It then probes only the cells where the distance
to the border, plus the margin between that border and the cell's donors, is less than the radius, so the result
is exact (based on Lu et al., VLDB 2012). Oversized cells are sharded on both sides of the join, so that every
task processes a block of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tabwright.functions.sql import aliased_columns
from tabwright.functions.vectors import (
    to_ragged_list_array,
    group_indices_by_key,
    to_list_array,
    to_matrix,
)
from tabwright.limits import NEIGHBOUR_CELL_ROWS
from tabwright.operators import voronoi
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import top_n_per_group
from tabwright.operators.partitions import by_costly_groups
from tabwright.operators.sampling import sample_rows
from tabwright.operators.visits import probe_cells
from tabwright.sources.storage import materialize, materialize_with_metrics

MAX_CELLS = 8192

# A cell is sharded when it exceeds this multiple of the average cell size, or this many vector elements.
CELLS_PER_SHARD = 4
MAX_SHARD_VALUES = 1 << 22

_BLOCK_KEYS = ("space", "cell", "donor_shard", "query_shard")
_POINT_SCHEMA = "space string, id bigint, vector array<double>, label double, is_donor boolean, radius double"
_MATCHES_TYPE = "array<struct<donor_id bigint, label double, distance double>>"
_MARGIN_SCHEMA = "space string, cell int, other_cell int, margin double"
_RESULT_SCHEMA = f"space string, id bigint, vector array<double>, radius double, cells array<int>, matches {_MATCHES_TYPE}"


def find_nearest_neighbours(
    queries_df: DataFrame,
    donors_df: DataFrame,
    k: int,
    *,
    skip_self: bool = False,
    approximate: bool = False,
    per_space: bool = False,
) -> DataFrame:
    """Return each query's ``k`` nearest donors: ``id``, ``place`` (1-based rank), ``donor_id``, ``label``, ``distance``.

    Both inputs have a ``space``, an ``id`` and a finite ``vector``; donors also have a numeric ``label``.
    Only points in the same space are compared. A query that appears in several spaces gets its best matches
    across all of them, unless ``per_space`` is set. Distances are Euclidean and compared at nine decimal places,
    with ties broken by the lower id. ``approximate`` probes only the most promising cells, which suits
    high-dimensional vectors, where few cells can be pruned.
    """
    common_cols = ("string(space)", "bigint(id)", "vector")
    points_df, metrics = materialize_with_metrics(
        donors_df.selectExpr(
            *common_cols, "double(label)", "true as is_donor", "double(null) as radius"
        ).unionByName(
            queries_df.selectExpr(
                *common_cols,
                "double(null) as label",
                "false as is_donor",
                "double('inf') as radius",
            )
        ),
        n_donors="count_if(is_donor)",
        width="max(array_size(vector))",
    )
    points_df, n_dropped = _drop_excess_duplicates(points_df, k + skip_self)
    n_donors = metrics["n_donors"] - n_dropped
    rows_per_cell = max(
        NEIGHBOUR_CELL_ROWS.of(queries_df.sparkSession), n_donors // MAX_CELLS
    )
    pivots = _fit_centroids(points_df.where("is_donor"), n_donors, rows_per_cell)
    rows_per_shard = min(
        rows_per_cell * CELLS_PER_SHARD, MAX_SHARD_VALUES // (metrics["width"] or 1)
    )
    search = _KnnSearch(pivots, k, skip_self, approximate, rows_per_shard)

    if pivots:
        assigned_df = materialize(
            points_df.mapInArrow(search.with_home_cell, f"{_POINT_SCHEMA}, cell int")
        )
        home_matches_df = materialize(search.run(assigned_df, look_further=True))
        probe_matches_df = probe_cells(
            home_matches_df, assigned_df.where("is_donor"), pivots, k, skip_self
        )
        matches_df = home_matches_df.select(probe_matches_df.columns).union(
            probe_matches_df
        )
    else:
        matches_df = search.run(
            points_df.withColumn("cell", lit(0)), look_further=False
        )
    order_by = [expr(f"rint(distance * 1e{voronoi.DISTANCE_DECIMALS})"), "donor_id"]
    query_keys = ["space", "id"] if per_space else ["id"]
    return top_n_per_group(
        matches_df.selectExpr(*query_keys, "inline(matches)"),
        query_keys,
        order_by,
        k,
        "place",
    )


def _drop_excess_duplicates(
    points_df: DataFrame, max_copies: int
) -> tuple[DataFrame, int]:
    """Keep the ``max_copies`` lowest ids among identical donor vectors, since the others can never be selected.

    Returns the remaining points and the number dropped. Duplicates are counted by hash, so only vectors
    with too many copies are shuffled.
    """
    hash_keys = ["_high", "_low"]
    columns = points_df.columns
    hash_cols = aliased_columns(
        _high="xxhash64(1, space, vector)", _low="xxhash64(2, space, vector)"
    )
    hashed_df = points_df.where("is_donor").select("*", *hash_cols)
    counts_df = hashed_df.groupBy(*hash_keys).agg(
        *aliased_columns(_n_spare=f"count(*) - {max_copies}")
    )
    excess_lookup = Lookup.of(
        counts_df.where("_n_spare > 0"), hash_keys, weight="_n_spare"
    )
    if not excess_lookup.total_weight:
        return points_df, 0
    flagged_df = excess_lookup.attach(hashed_df, "left")
    lowest_ids_df = top_n_per_group(
        flagged_df.where("_n_spare is not null"), hash_keys, ["id"], max_copies, "_copy"
    )
    donors_df = (
        flagged_df.where("_n_spare is null")
        .select(columns)
        .union(lowest_ids_df.select(columns))
    )
    return donors_df.union(points_df.where("not is_donor")), excess_lookup.total_weight


def _fit_centroids(
    donors_df: DataFrame, n_donors: int, rows_per_cell: int
) -> dict[str, np.ndarray]:
    """Fit centroids for each space that needs multiple cells, up to roughly ``MAX_CELLS`` in total."""
    if n_donors <= rows_per_cell * CELLS_PER_SHARD:
        return {}
    sample_size = n_donors // rows_per_cell * voronoi.SAMPLE_ROWS_PER_CELL
    sample = sample_rows(donors_df, ["space", "id"], sample_size, n_donors).toArrow()
    return {
        space: voronoi.fit_centroids(to_matrix(sample["vector"].take(indices)))
        for space, indices in group_indices_by_key(sample["space"])
        if len(indices) >= 2 * voronoi.SAMPLE_ROWS_PER_CELL
    }


@dataclass(frozen=True)
class _KnnSearch:
    pivots: dict[str, np.ndarray]
    k: int
    skip_self: bool
    approximate: bool
    shard_rows: int

    def with_home_cell(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros(batch.num_rows, dtype=np.int32)
            for space, indices in group_indices_by_key(batch["space"]):
                if space in self.pivots:
                    cells[indices] = voronoi.assign_cells(
                        to_matrix(batch["vector"].take(indices)), self.pivots[space]
                    )
            yield batch.append_column("cell", pa.array(cells))

    def run(self, points_df: DataFrame, look_further: bool) -> DataFrame:
        """Match each cell's queries against its donors, in blocks of bounded size."""
        cell_stats_df = points_df.groupBy("space", "cell").agg(
            *aliased_columns(
                n_points="count(*)",
                donor_shards=f"greatest(1, int(ceil(count_if(is_donor) / {self.shard_rows})))",
                query_shards=f"int(ceil(count_if(not is_donor) / {self.shard_rows}))",
            )
        )

        def shard_expr(is_sharded_side: str, n_shards: str) -> str:
            return f"explode(if({is_sharded_side}, array(int(pmod(xxhash64(id), {n_shards}))), sequence(0, {n_shards} - 1)))"

        cell_lookup = Lookup.of(cell_stats_df, ["space", "cell"], weight="n_points")
        donor_sharded_df = cell_lookup.attach(points_df).withColumn(
            "donor_shard", expr(shard_expr("is_donor", "donor_shards"))
        )
        sharded_df = (
            donor_sharded_df.where("query_shards > 0")
            .withColumn("query_shard", expr(shard_expr("not is_donor", "query_shards")))
            .drop("n_points", "donor_shards", "query_shards")
        )
        blocks = by_costly_groups(sharded_df, _BLOCK_KEYS)
        if self.approximate or not look_further:
            return blocks.applyInArrow(
                lambda key, block: self._match_block(key, block, look_further),
                _RESULT_SCHEMA,
            )
        margins = by_costly_groups(
            self._margins(donor_sharded_df.where("is_donor"), cell_lookup.table),
            _BLOCK_KEYS,
        )
        return blocks.cogroup(margins).applyInArrow(
            lambda key, block, margin_table: self._match_block(
                key, block, look_further, margin_table
            ),
            _RESULT_SCHEMA,
        )

    def _margins(self, donors_df: DataFrame, cell_stats_df: DataFrame) -> DataFrame:
        """For each block that issues probes, compute the ``margin`` of every ``other_cell`` towards the block's cell."""

        def compute_shard_margins(
            key: tuple[pa.Scalar, ...], shard: pa.Table
        ) -> pa.Table:
            space, cell, _ = key
            margins = voronoi.compute_border_margins(
                to_matrix(shard["vector"]), self.pivots[space.as_py()], cell.as_py()
            )
            n_cells = len(margins)
            columns = [
                pa.repeat(space, n_cells),
                np.arange(n_cells, dtype=np.int32),
                pa.repeat(cell, n_cells),
                margins,
            ]
            return pa.table(columns, ["space", "cell", "other_cell", "margin"])

        multi_cell_df = donors_df.where(col("space").isin(list(self.pivots))).select(
            "space", "cell", "donor_shard", "vector"
        )
        shard_margins_df = by_costly_groups(
            multi_cell_df, ["space", "cell", "donor_shard"]
        ).applyInArrow(compute_shard_margins, _MARGIN_SCHEMA)
        min_margins_df = shard_margins_df.groupBy("space", "cell", "other_cell").agg(
            *aliased_columns(margin="min(margin)")
        )
        probing_blocks_df = cell_stats_df.where("query_shards > 0").selectExpr(
            "space",
            "cell",
            "0 as donor_shard",
            "explode(sequence(0, query_shards - 1)) as query_shard",
        )
        return min_margins_df.join(probing_blocks_df, ["space", "cell"])

    def _match_block(
        self,
        key: tuple[pa.Scalar, ...],
        block: pa.Table,
        look_further: bool,
        margin_table: pa.Table | None = None,
    ) -> pa.Table:
        space, cell, donor_shard, _ = (part.as_py() for part in key)
        is_donor = np.asarray(block["is_donor"])
        donors = block.filter(is_donor).sort_by("id")
        queries = block.filter(~is_donor)
        vectors = to_matrix(queries["vector"])
        n_neighbours = self.k + self.skip_self
        indices, distances = voronoi.knn_in_block(
            vectors, to_matrix(donors["vector"]), n_neighbours, self.approximate
        )
        donor_ids = np.asarray(donors["id"])[indices]
        is_match = distances <= np.asarray(queries["radius"])[:, None]
        if self.skip_self:
            is_match &= donor_ids != np.asarray(queries["id"])[:, None]
        is_match &= is_match.cumsum(axis=1) <= self.k
        matches = pa.StructArray.from_arrays(
            [
                donor_ids[is_match],
                np.asarray(donors["label"])[indices][is_match],
                distances[is_match],
            ],
            ["donor_id", "label", "distance"],
        )
        max_distances = np.where(is_match, distances, 0).max(axis=1, initial=0)
        radius = np.where(
            is_match.sum(axis=1) == self.k, voronoi.search_radius(max_distances), np.inf
        )
        query_indices = cells = np.empty(0, dtype=np.intp)
        # The matches from any one donor shard bound the radius, so only the first shard issues probes.
        if look_further and donor_shard == 0 and space in self.pivots:
            pivots = self.pivots[space]
            margins = np.zeros(len(pivots))
            if margin_table is not None:
                margins[np.asarray(margin_table["other_cell"])] = np.asarray(
                    margin_table["margin"]
                )
            query_indices, cells = voronoi.find_cells_to_probe(
                vectors, radius, pivots, cell, margins, self.approximate
            )
        cells_to_probe = to_ragged_list_array(
            np.bincount(query_indices, minlength=len(vectors)),
            pa.array(cells, pa.int32()),
        )
        return (
            queries.select(["space", "id"])
            .append_column(
                "vector", to_list_array(vectors if look_further else vectors[:, :0])
            )
            .append_column("radius", pa.array(radius))
            .append_column("cells", cells_to_probe)
            .append_column(
                "matches", to_ragged_list_array(is_match.sum(axis=1), matches)
            )
        )

"""Exact top-k inner-product search over a sharded, impact-ordered index.

Query blocks are searched against index shards in waves of 1, 7, 56, ... shards. Each wave passes every query's
current k-th best score to the next as a pruning threshold. Later shards can then terminate early and return few
rows, so the number of rows to merge grows logarithmically with the number of shards. Shards and blocks are
hash-partitioned by id, so even a vector that makes up a third of the table causes no skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm.impact_index import NO_THRESHOLD, ImpactIndex
from tabwright.operators.ordering import top_n_per_group
from tabwright.sources.storage import materialize, materialize_with_metrics

MIN_SHARDS = 4
WAVE_GROWTH = 8


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x); null if the vector is null or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
    impact_levels: int = 16,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both inputs need an integer id and an integer vector; other columns are ignored. The smaller id wins ties.
    Rows with a null id, vector or component are dropped, and empty input returns no rows. Duplicate ids are
    deduplicated by keeping the maximum vector. Shorter vectors are zero-padded. Scores saturate on 64-bit overflow.
    """
    queries, n_queries = _prepare_valid_vectors(queries, id_col, vector_col)
    candidates, n_candidates = _prepare_valid_vectors(candidates, id_col, vector_col)
    n_shards = max(math.ceil(n_candidates / shard_rows), MIN_SHARDS)
    n_blocks = max(
        math.ceil(n_queries / block_rows), min(n_queries // 128 + 1, MIN_SHARDS)
    )
    index = _build_index(candidates, n_shards, impact_levels)
    queries = queries.withColumn(
        "block", pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    )

    top_hits, wave_shards = None, range(1)
    while wave_shards:
        hits = _search_wave(
            _with_score_thresholds(queries, top_hits, k),
            index,
            wave_shards,
            n_blocks,
            k + exclude_self,
        )
        if exclude_self:
            hits = hits.where("query_id != vec_id")
        if top_hits is not None:
            hits = hits.unionByName(top_hits.drop("rank"))
        top_hits = materialize(
            top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
        )
        wave_shards = range(
            wave_shards.stop, min(wave_shards.stop * WAVE_GROWTH, n_shards)
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _prepare_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int]:
    vectors = df.select(
        column(id_col).cast("long"), column(vector_col).cast("array<long>")
    ).toDF("id", "vector")
    valid_vectors = vectors.where(
        "id is not null and forall(vector, x -> x is not null)"
    )
    deduplicated, metrics = materialize_with_metrics(
        valid_vectors.groupBy("id").agg(F.max("vector").alias("vector")), n="count(*)"
    )
    return deduplicated, metrics["n"]


def _build_index(vectors: DataFrame, n_shards: int, impact_levels: int) -> DataFrame:
    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        index = ImpactIndex.build(
            table["id"].to_numpy(), _to_padded_matrix(table["vector"]), impact_levels
        )
        return pa.table({"shard": pa.array(key), "index": [index.to_bytes()]})

    sharded = vectors.withColumn(
        "shard", pmod(xxhash64("id"), lit(n_shards)).cast("int")
    )
    return materialize(
        _group_round_robin(sharded, "shard", n_shards).applyInArrow(
            build_shard, "shard int, index binary"
        )
    )


def _with_score_thresholds(
    queries: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    if top_hits is None:
        return queries.withColumn("floor", lit(None).cast("long"))
    return queries.join(
        top_hits.where(f"rank = {k}").selectExpr("query_id as id", "score as floor"),
        "id",
        "left",
    )


def _search_wave(
    queries: DataFrame, index: DataFrame, shards: range, n_blocks: int, k: int
) -> DataFrame:
    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = np.empty((0, 3), np.int64)
        if block.num_rows and shard.num_rows:
            shard_index = ImpactIndex.from_bytes(shard["index"][0].as_py())
            vectors = _to_padded_matrix(block["vector"], shard_index.vectors.shape[1])
            hits = shard_index.search(
                vectors, block["floor"].fill_null(NO_THRESHOLD).to_numpy(), k
            )
            hits[:, 0] = block["id"].to_numpy()[hits[:, 0]]
        return pa.table(
            {"query_id": hits[:, 0], "vec_id": hits[:, 1], "score": hits[:, 2]}
        )

    # A cell is one (query block, index shard) pair in this wave.
    n_cells = len(shards) * n_blocks
    first_cell = f"(shard - {shards[0]}) * {n_blocks}"
    blocks = queries.selectExpr(
        "*", f"explode(sequence(block, {n_cells - 1}, {n_blocks})) as cell"
    )
    wave_index = index.where(col("shard").between(shards[0], shards[-1]))
    wave_index = wave_index.selectExpr(
        "index",
        f"explode(sequence({first_cell}, {first_cell} + {n_blocks - 1})) as cell",
    )
    cells = _group_round_robin(blocks, "cell", n_cells).cogroup(
        _group_round_robin(wave_index, "cell", n_cells)
    )
    return cells.applyInArrow(search_cell, "query_id long, vec_id long, score long")


def _group_round_robin(df: DataFrame, group_id_col: str, n_groups: int) -> GroupedData:
    """Assign groups to partitions round-robin. Hash partitioning so few keys would double some tasks' load."""
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(n_partitions, group_id_col).groupBy(group_id_col)


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, dropping components beyond ``width``, which would only multiply zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    has_value = np.arange(max(lengths.max(), width or 0)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix[:, :width]

"""Similarity join of 64-bit fingerprints within a Hamming radius, using meet-in-the-middle ball hashing.

Two fingerprints within the radius share a variant that is within half the radius, rounded up, of both. Each
fingerprint therefore emits that whole Hamming ball (2,081 variants for radius 3), and equal variants are grouped.

Variants are partitioned into cells by their low bits. All of a fingerprint's variants in one cell are shuffled as
a single row and expanded afterwards, which reduces the shuffle to a few dozen rows per fingerprint. An oversized
cell is split on additional bits until it fits in one task. A single variant always fits, because only fingerprints
in its own ball can produce it.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from tabwright.functions.columns import union_all
from tabwright.functions.sql import typed_literal
from tabwright.llm.batches import GOLDEN_RATIO_64
from tabwright.llm.components import local_connected_components
from tabwright.operators.lookup import Lookup
from tabwright.operators.partitions import by_costly_groups
from tabwright.sources.storage import materialize

FINGERPRINT_BITS = 64
SPLIT_BITS = 6
FILTER_BITS = 20


def build_hamming_edges(
    fingerprints: DataFrame, n_rows: int, radius: int, max_cell_variants: int = 1 << 21
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` must have ``n_rows`` distinct longs in the column ``fingerprint``. Each cell reduces its verified
    pairs to a spanning forest, so a dense cluster does not emit all its pairs. No cell exceeds ``max_cell_variants``
    variants.
    """
    max_flips = math.ceil(radius / 2)
    flip_masks = np.array(_flip_masks(FINGERPRINT_BITS, max_flips), np.uint64)
    max_cell_variants = max(max_cell_variants, len(flip_masks))
    # Start with cells half full on average, so that only real clusters need splitting.
    target_depth = max(
        (2 * n_rows * len(flip_masks) // max_cell_variants).bit_length(), SPLIT_BITS
    )

    df = fingerprints.selectExpr("fingerprint", "0L as cell")
    depth = 0
    finalized_dfs = []
    while True:
        while depth < target_depth:
            n_bits = min(SPLIT_BITS, target_depth - depth)
            df = _split_cells(df, depth, n_bits, max_flips)
            depth = depth + n_bits
        df = df.withColumn("depth", lit(depth))
        oversized_cells = _find_oversized_cells(df, depth, max_flips, max_cell_variants)
        if not oversized_cells.total_weight:
            break
        joined = oversized_cells.attach(df, "left")
        finalized_dfs.append(joined.where("n_rows is null").drop("n_rows"))
        df = materialize(joined.where("n_rows is not null"))
        target_depth = min(depth + SPLIT_BITS, FINGERPRINT_BITS)

    def build_cell_edges(key: tuple, cell_rows: pa.Table) -> pa.Table:
        members = cell_rows["fingerprint"].to_numpy().view(np.uint64)
        variants, sources = _enumerate_variants(
            members, key[0].as_py(), key[1].as_py(), flip_masks, max_flips
        )
        nodes, roots = local_connected_components(
            *_find_verified_pairs(
                *_filter_colliding_variants(variants, sources), radius
            )
        )
        return pa.table(
            {
                "left": roots[nodes != roots].view(np.int64),
                "right": nodes[nodes != roots].view(np.int64),
            }
        )

    return by_costly_groups(
        union_all([*finalized_dfs, df]), ["depth", "cell"]
    ).applyInArrow(build_cell_edges, "left long, right long")


def _flip_masks(n_bits: int, max_flips: int) -> list[int]:
    bit_combinations = (
        positions
        for n_flips in range(max_flips + 1)
        for positions in combinations(range(n_bits), n_flips)
    )
    return [sum(1 << bit for bit in positions) for positions in bit_combinations]


def _remaining_flips(depth: int, max_flips: int) -> Column:
    """Return how many bits a row's variants can still flip above the low bits fixed by its cell."""
    return (
        expr(
            f"{max_flips} - bit_count(shiftleft(fingerprint ^ cell, {FINGERPRINT_BITS - depth}))"
        )
        if depth
        else lit(max_flips)
    )


def _split_cells(df: DataFrame, depth: int, n_bits: int, max_flips: int) -> DataFrame:
    """Explode each row into one row per value that its variants take in the next ``n_bits`` bits."""
    masks = typed_literal(
        [_flip_masks(n_bits, remaining) for remaining in range(max_flips + 1)],
        "array<array<long>>",
    )
    exploded = df.withColumn("flip", explode(masks[_remaining_flips(depth, max_flips)]))
    next_bits = f"(shiftrightunsigned(fingerprint, {depth}) & {(1 << n_bits) - 1})"
    return exploded.selectExpr(
        "fingerprint", f"cell | shiftleft({next_bits} ^ flip, {depth}) as cell"
    )


def _find_oversized_cells(
    df: DataFrame, depth: int, max_flips: int, max_cell_variants: int
) -> Lookup:
    ball_sizes = np.cumsum(
        [
            math.comb(FINGERPRINT_BITS - depth, n_flips)
            for n_flips in range(max_flips + 1)
        ]
    ).tolist()
    n_variants = F.sum(
        typed_literal(ball_sizes, "array<long>")[_remaining_flips(depth, max_flips)]
    )
    cell_sizes = df.groupBy("cell").agg(
        n_variants.alias("n_variants"), count("*").alias("n_rows")
    )
    return Lookup.of(
        cell_sizes.where(f"n_variants > {max_cell_variants}").drop("n_variants"),
        ["cell"],
        weight="n_rows",
    )


def _enumerate_variants(
    members: np.ndarray, depth: int, cell: int, flip_masks: np.ndarray, max_flips: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants of ``members`` that fall in the cell, and the source fingerprint of each."""
    cell_mask = np.uint64((1 << depth) - 1)
    nearest = members & ~cell_mask | np.int64(cell).view(np.uint64)
    flips_used = np.bitwise_count(members ^ nearest)
    flip_masks = flip_masks[flip_masks & cell_mask == 0]
    variants, sources = [], []
    for n_used in range(max_flips + 1):
        allowed_masks = flip_masks[np.bitwise_count(flip_masks) <= max_flips - n_used]
        variants.append((nearest[flips_used == n_used, None] ^ allowed_masks).ravel())
        sources.append(members[flips_used == n_used].repeat(len(allowed_masks)))
    return np.concatenate(variants), np.concatenate(sources)


def _filter_colliding_variants(
    variants: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop most variants that occur only once. Sorting variants alone is much faster than sorting them with sources."""
    sorted_variants = np.sort(variants)
    has_collision = np.zeros(1 << FILTER_BITS, bool)
    has_collision[
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        * GOLDEN_RATIO_64
        >> (FINGERPRINT_BITS - FILTER_BITS)
    ] = True
    is_candidate = has_collision.take(
        (variants * GOLDEN_RATIO_64 >> (FINGERPRINT_BITS - FILTER_BITS)).view(np.int64)
    )
    return variants[is_candidate], sources[is_candidate]


def _find_verified_pairs(
    variants: np.ndarray, sources: np.ndarray, radius: int
) -> np.ndarray:
    """Pair each variant's source fingerprints with its hub (the closest source), deduplicate, and filter by distance.

    This preserves connectivity: if a variant is the midpoint of two sources, its hub is no further from it than
    either source, and so is within the radius of both.
    """
    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    sources = sources[order]
    members, member_indices = np.unique(sources, return_inverse=True)
    hub_indices = member_indices[np.searchsorted(variants, variants)]
    pair_keys = np.unique(
        (hub_indices * len(members) + member_indices)[hub_indices != member_indices]
    )
    pairs = members[np.array(np.divmod(pair_keys, max(len(members), 1)))]
    return pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= radius]

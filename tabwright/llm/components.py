"""Connected components of an edge list, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from tabwright.operators.lookup import Lookup
from tabwright.sources.storage import materialize, materialize_with_metrics


def connected_components(
    links: DataFrame, max_residual_edges: int = 500_000
) -> DataFrame:
    """Return (``node``, ``component``) for every endpoint of the edges (``left``, ``right``) in ``links``.

    Each component is labelled with one of its nodes. In each iteration, every node merges into the node with the
    lowest hash among itself and its neighbours. This shrinks any graph by a constant fraction, including long
    chains. Once at most ``max_residual_edges`` edges remain, they are labelled in a single task.
    """
    links, leader_mappings = materialize(links), []
    for seed in count():
        leaders = _choose_leaders(links, seed)
        leader_mappings.append(leaders.table)
        links, metrics = materialize_with_metrics(
            _contract_edges(links, leaders), n_links="count(*)"
        )
        if metrics["n_links"] <= max_residual_edges:
            break

    labels = (
        links.coalesce(1)
        .groupBy()
        .applyInArrow(_label_residual_edges, "node long, component long")
    )
    for mapping in reversed(leader_mappings):
        groups = mapping.groupBy("leader").agg(F.count("*").alias("followers"))
        groups = groups.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = Lookup.of(groups, ["leader"], weight="followers").attach(mapping)
        labels = labels.selectExpr("node", "coalesce(component, leader) as component")
    return labels


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return nodes, nodes[parent]


def _choose_leaders(links: DataFrame, seed: int) -> Lookup:
    min_hash_endpoint = (
        f"if(xxhash64(left, {seed}) < xxhash64(right, {seed}), left, right) as leader"
    )
    candidates = links.selectExpr(
        "explode(array(left, right)) as node", min_hash_endpoint
    )
    leader = min_by("leader", xxhash64("leader", lit(seed))).alias("leader")
    return Lookup.of(
        candidates.groupBy("node").agg(leader, F.count("*").alias("degree")),
        ["node"],
        weight="degree",
    )


def _contract_edges(links: DataFrame, leaders: Lookup) -> DataFrame:
    left_mapped = leaders.attach(links.selectExpr("left as node", "right")).selectExpr(
        "leader as other", "right as node"
    )
    contracted = leaders.attach(left_mapped).where("leader != other")
    return contracted.selectExpr(
        "least(leader, other) as left", "greatest(leader, other) as right"
    ).distinct()


def _label_residual_edges(links: pa.Table) -> pa.Table:
    nodes, components = local_connected_components(
        links["left"].to_numpy(), links["right"].to_numpy()
    )
    return pa.table({"node": nodes, "component": components})

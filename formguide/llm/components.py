"""Compute connected components of an edge list by alternating local contraction and pointer jumping."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.operators.joins import lookup_join
from formguide.session import register_pickle_by_value
from formguide.sources.scratch import materialize

EDGE_SCHEMA = "node BIGINT, root BIGINT"
EDGES_PER_GROUP = 1_000_000


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Contract each component to a star, with an edge from every other ``node`` to the smallest, its ``root``."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parents != np.arange(len(nodes))
    return {"node": nodes[non_root_mask], "root": nodes[parents[non_root_mask]]}


def connected_components(
    edges: DataFrame, links_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node has no row of its own. Each iteration contracts bounded groups of edges to stars and
    then points every edge at its root's root, so even a chain converges in a logarithmic number of iterations.
    Edges are grouped by their larger endpoint, so the centre of a large star never becomes a skewed grouping key.
    """

    def contract_group(group: pa.Table) -> pa.Table:
        return pa.table(
            contract_to_stars(group["node"].to_numpy(), group["root"].to_numpy())
        )

    edges = materialize(edges.select("node", "root"))
    edge_count = edges.count()
    while edge_count:
        group_id = F.pmod(
            F.xxhash64("node"), F.lit(math.ceil(edge_count / links_per_group))
        )
        edges = materialize(
            edges.withColumn("group", group_id)
            .groupBy("group")
            .applyInArrow(contract_group, EDGE_SCHEMA)
        )
        if _are_disjoint_stars(edges):
            break
        edge_count = edges.count()
        next_roots = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("next_root")
        )
        # Force a sort-merge join: materialized edges compress so well that Spark would broadcast a row per node.
        edges = lookup_join(edges, next_roots.hint("merge"), ["root"])
        edges = edges.select("node", F.coalesce("next_root", "root").alias("root"))
    return edges


def _are_disjoint_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.count_if(F.col("is_root") == 0).alias("roots"),
        F.max("is_root").alias("is_root"),
    )
    return node_stats.filter(F.col("roots") + F.col("is_root") > 1).count() == 0


register_pickle_by_value(__name__)

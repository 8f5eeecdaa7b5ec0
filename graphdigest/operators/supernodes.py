"""Coarsen a graph into groups of equivalent nodes with weighted links, at several levels of detail.

Level 0 groups nodes by kind. At each later level, two nodes stay in the same group if they have the same set of edge
features: type, direction and neighbour group. This is k-bisimulation, using the signatures from Luo et al.,
"Bisimulation Reduction of Big Graphs on MapReduce" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import StagedFrame, keep, stage

LEVELS = 2

# Number of independent 64-bit digests used to identify a set of edge features.
NUM_DIGESTS = 3


@dataclass(frozen=True)
class CoarsenedGraph:
    """A coarsened graph. Every DataFrame has a ``level`` column, and a group's id is its minimum node id.

    ``members`` maps each ``node_id`` to its ``group_id``, and ``groups`` has each group's ``kind`` and ``size``.
    ``links`` has edge counts per source group, edge type and target group, with the kinds and sizes of both groups.
    """

    members: DataFrame
    groups: DataFrame
    links: DataFrame


def _group_by_signature(signatures: DataFrame) -> tuple[StagedFrame, StagedFrame]:
    """Group nodes by ``signature`` and return the groups and their members."""
    groups = stage(
        signatures.groupBy("signature").agg(
            F.expr("min(node_id) AS group_id"), F.expr("count(*) AS size")
        )
    )
    return groups, stage(
        lookup_join(signatures, groups, "signature").select("node_id", "group_id")
    )


def _map_edges_to_groups(edges: DataFrame, members: StagedFrame) -> DataFrame:
    for id_col, group_col in (("src_id", "source_group"), ("dst_id", "target_group")):
        edges = lookup_join(
            edges,
            members.select(f"node_id AS {id_col}", f"group_id AS {group_col}"),
            id_col,
        )
    return keep(edges)


def _compute_signatures(mapped_edges: DataFrame) -> DataFrame:
    """Compute each node's signature from its current group and its set of edge features.

    A hub's feature set grows with the graph, so it is never collected. Each digest is the XOR of the
    feature hashes, which allows partial aggregation in every task.
    """
    endpoints_expr = "stack(2, src_id, source_group, true, target_group, dst_id, target_group, false, source_group)"
    features = mapped_edges.selectExpr(
        "edge_type", f"{endpoints_expr} AS (node_id, own, is_outgoing, other)"
    ).distinct()
    digests = ", ".join(
        f"bit_xor(xxhash64({seed}, edge_type, is_outgoing, other))"
        for seed in range(NUM_DIGESTS)
    )
    return keep(
        features.groupBy("node_id", "own")
        .agg(F.expr(f"array(own, {digests}) AS signature"))
        .drop("own")
    )


def coarsen_graph(
    kinds: DataFrame, edges: DataFrame, levels: int = LEVELS
) -> CoarsenedGraph:
    """Coarsen ``edges`` and their endpoints at levels 0 to ``levels``. Endpoints missing from ``kinds`` get kind ''."""
    if levels < 0:
        raise ValueError("The number of levels must not be negative.")
    edges = keep(edges.select("src_id", "dst_id", "edge_type"))
    endpoints = edges.selectExpr("explode(array(src_id, dst_id)) AS node_id").distinct()
    nodes = stage(
        endpoints.join(kinds, "node_id", "left").selectExpr(
            "node_id", "coalesce(node_kind, '') AS signature"
        )
    )

    level_results = []
    mapped_edges = None
    group_count = None
    converged = False
    for level in range(levels + 1):
        if not converged:
            groups, members = _group_by_signature(
                nodes.frame
                if mapped_edges is None
                else _compute_signatures(mapped_edges)
            )
            # Groups can only split, so an unchanged group count means the refinement has converged.
            converged = groups.rows == group_count
            group_count = groups.rows
            mapped_edges = (
                mapped_edges if converged else _map_edges_to_groups(edges, members)
            )
        links = mapped_edges.groupBy("source_group", "edge_type", "target_group").agg(
            F.expr("count(*) AS edge_count")
        )
        tables = (members.frame, groups.frame.drop("signature"), links)
        level_results.append(
            [table.selectExpr(f"{level} AS level", "*") for table in tables]
        )

    members, groups, links = (union_all(*by_level) for by_level in zip(*level_results))
    groups = stage(
        lookup_join(
            groups, nodes.select("node_id AS group_id", "signature AS kind"), "group_id"
        )
    )
    for endpoint in ("source", "target"):
        group_attrs = groups.select(
            "level",
            f"group_id AS {endpoint}_group",
            f"kind AS {endpoint}_kind",
            f"size AS {endpoint}_size",
        )
        links = lookup_join(links, group_attrs, ["level", f"{endpoint}_group"])
    enriched_links = links.select(
        *("level", "source_group", "edge_type", "target_group"),
        *("source_kind", "target_kind", "source_size", "target_size", "edge_count"),
    )
    return CoarsenedGraph(
        members,
        groups.frame.select("level", "group_id", "kind", "size"),
        enriched_links,
    )

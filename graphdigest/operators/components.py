"""Connected components by iterative graph contraction.

In each iteration, every node points to the lowest-ranked node in its neighbourhood under a pseudorandom ordering.
Nodes whose pointers resolve to the same leader are merged, and the edges between leaders form the next, smaller
graph. Chains shrink by a constant factor per iteration, so the iteration count is logarithmic in their
length. See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.runtime.files import Folder
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import StagedFrame, keep, scratch_folder, stage

# Number of pointers followed from a node to its leader.
POINTER_STEPS = 4

# Number of initial iterations that rank nodes by id before switching to hash order.
ID_ORDER_PASSES = 2

# Approximate region growth factor per iteration. Regions without room to grow by this factor are not merged further.
REGION_GROWTH = 4


def _assign_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node_id`` in ``edges`` with its ``leader`` for the given iteration.

    Each ordering is used for two iterations, the number needed to collapse a star. The first ordering
    is by id, since hubs tend to be among the oldest nodes.
    """

    def sort_key_sql(column: str) -> str:
        return (
            f"xxhash64({column}, {iteration // 2})"
            if iteration >= ID_ORDER_PASSES
            else column
        )

    leader_expr = f"IF({sort_key_sql('src_id')} < {sort_key_sql('dst_id')}, src_id, dst_id) AS leader"
    # Filter nulls explicitly: the joins below would infer this filter on one side only, preventing shuffle reuse.
    candidates = edges.selectExpr(
        "explode(array(src_id, dst_id)) AS node_id", leader_expr
    ).where("node_id IS NOT NULL")
    leaders = candidates.groupBy("node_id").agg(
        F.expr(f"min_by(leader, {sort_key_sql('leader')}) AS leader")
    )
    pointers = leaders.toDF("leader", "next")
    for _ in range(POINTER_STEPS - 1):
        leaders = lookup_join(leaders, pointers, "leader", "left").selectExpr(
            "node_id", "next AS leader"
        )
    return leaders


def _contract(edges: DataFrame, leaders: StagedFrame) -> DataFrame:
    """Replace edge endpoints with their leaders, dropping self-loops and duplicates."""
    for side in ("src", "dst"):
        edges = lookup_join(
            edges,
            leaders.select(f"node_id AS {side}_id", f"leader AS {side}"),
            f"{side}_id",
            "left",
        )
    return (
        edges.where("src != dst")
        .selectExpr("least(src, dst) AS src_id", "greatest(src, dst) AS dst_id")
        .distinct()
    )


def _resolve_final_leaders(mappings: list[StagedFrame]) -> DataFrame:
    """Resolve each node in the first mapping to its final leader, recursing on halves to keep query plans shallow."""
    if len(mappings) == 1:
        return mappings[0].frame
    mid = len(mappings) // 2
    later_leaders = _resolve_final_leaders(mappings[mid:]).toDF("leader", "last")
    joined = lookup_join(
        _resolve_final_leaders(mappings[:mid]), later_leaders, "leader", "left"
    )
    return joined.selectExpr("node_id", "coalesce(last, leader) AS leader")


def bounded_regions(
    nodes: StagedFrame, edges: DataFrame, max_weight: int, scratch: Folder
) -> DataFrame:
    """Group nearby nodes into regions of at most ``max_weight``, returning ``node_id``, ``weight`` and ``leader``.

    Regions grow by the same contraction used for connected components. Regions whose combined weight would exceed
    the limit stay separate and stop growing. A node above the limit forms its own region.
    """
    mappings, active_regions = [], nodes
    while True:
        active_regions = active_regions.where(
            f"weight * {REGION_GROWTH} <= {max_weight}"
        )
        for endpoint in ("src_id", "dst_id"):
            edges = lookup_join(
                edges, active_regions.select(f"node_id AS {endpoint}"), endpoint, "semi"
            )
        remaining = stage(edges, scratch)
        if not remaining.rows:
            break
        proposed = keep(
            lookup_join(
                _assign_leaders(remaining.frame, ID_ORDER_PASSES + len(mappings)),
                active_regions,
                "node_id",
            ),
            scratch,
        )
        # The leader may have joined another region, so pick the region id from among its own members.
        region_id = F.expr("min_by(node_id, (node_id != leader, node_id)) AS name")
        totals = proposed.groupBy("leader").agg(
            region_id, F.expr("sum(weight) AS weight")
        )
        accepted = stage(totals.where(f"weight <= {max_weight}"), scratch)
        merged = lookup_join(
            proposed, accepted.select("leader", "name"), "leader"
        ).selectExpr("node_id", "name AS leader")
        mappings.append(stage(merged, scratch))
        edges = _contract(remaining.frame, mappings[-1])
        active_regions = accepted.select("name AS node_id", "weight")
    singletons = nodes.select("node_id", "node_id AS leader")
    return lookup_join(
        _resolve_final_leaders([singletons, *mappings]), nodes, "node_id"
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> StagedFrame:
    """Add ``component_id`` (the smallest ``node_id`` in the connected component) and ``component_size``.

    The ``src_id`` and ``dst_id`` of every edge must exist in ``nodes``.
    """
    with scratch_folder(nodes.sparkSession) as scratch:
        mappings = []
        while True:
            mappings.append(stage(_assign_leaders(edges, len(mappings)), scratch))
            remaining = stage(_contract(edges, mappings[-1]), scratch)
            if not remaining.rows:
                break
            edges = remaining.frame
        with_leaders = nodes.join(
            _resolve_final_leaders(mappings).drop("passes"), "node_id", "left"
        )
        members = keep(
            with_leaders.withColumn("leader", F.expr("coalesce(leader, node_id)")),
            scratch,
        )
        components = members.groupBy("leader").agg(
            F.expr("min(node_id) AS component_id"), F.expr("count(*) AS component_size")
        )
        return stage(lookup_join(members, components, "leader").drop("leader"))


def find_missing_endpoints(edges: DataFrame, nodes: DataFrame) -> StagedFrame:
    """Return each ``node_id`` that is referenced by an edge but missing from ``nodes``."""
    references = union_all(
        nodes.selectExpr("node_id", "true AS known"),
        edges.selectExpr("explode(array(src_id, dst_id)) AS node_id", "false AS known"),
    )
    return stage(
        references.groupBy("node_id")
        .agg(F.expr("bool_or(known) AS known"))
        .where("NOT known")
    )


def drop_dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop edges with an endpoint missing from ``nodes``. Few are missing, so the edges rarely need a shuffle."""
    missing = find_missing_endpoints(edges, nodes)
    for endpoint in ("src_id", "dst_id") if missing.rows else ():
        edges = lookup_join(
            edges, missing.select(f"node_id AS {endpoint}"), endpoint, "anti"
        )
    return edges


def graph_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node_id`` with its ``component_id`` and ``component_size``, ignoring edge direction and type."""
    return with_component_ids(
        nodes.selectExpr("node_id"), drop_dangling_edges(edges, nodes)
    ).frame

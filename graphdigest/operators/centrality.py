"""PageRank on the summary subgraph that connects a set of anchors.

Every other node in the summary is an intermediate node, whose neighbours are all anchors. It only returns,
one iteration later, the score it received from them. Intermediate nodes are therefore collapsed into weights
between anchors, the iterations run on that smaller graph, and the original is read only before and after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import hops_from
from graphdigest.operators.paths import flag_hops_to_nodes
from graphdigest.runtime.joins import (
    broadcast_if_small,
    many_to_many_join,
    lookup_join,
    union_all,
)
from graphdigest.runtime.staging import StagedFrame, keep, stage, stage_parts

ITERATIONS_PER_CHECKPOINT = 5


def _summary_pairs(
    edges: DataFrame, anchors: StagedFrame
) -> tuple[StagedFrame, StagedFrame, int]:
    """Return the distinct anchor-to-anchor hops, the anchor-to-intermediate hops, and the intermediate node count.

    A hop to an intermediate node includes ``share``, the fraction of its score that node sends to each neighbour.
    """
    pairs = (
        hops_from(edges, anchors)
        .groupBy("node_id", "neighbor_id")
        .agg(F.expr("count(*) AS edges"))
    )
    anchor_hops, other_hops = stage_parts(
        flag_hops_to_nodes(pairs, anchors, "is_inner"), "is_inner", "is_inner IS NULL"
    )
    candidates = other_hops.frame.groupBy("neighbor_id").agg(
        F.expr("1 / count(*) AS share"), F.expr("sum(edges) AS spokes")
    )
    intermediates = stage(candidates.where("spokes > 1").drop("spokes"))
    return (
        anchor_hops,
        stage(
            lookup_join(
                other_hops.frame.drop("edges", "is_inner"), intermediates, "neighbor_id"
            )
        ),
        intermediates.rows,
    )


def _anchor_links(
    anchor_hops: StagedFrame, intermediate_hops: StagedFrame, anchors: StagedFrame
) -> DataFrame:
    """Return transition weights from ``node_id`` to ``target_id``: ``direct``, and ``relayed`` via intermediate nodes.

    An anchor's self-link also holds ``intake``, the score it receives if every intermediate node scores 1.
    """
    return_hops = intermediate_hops.select(
        "neighbor_id", "node_id AS target_id", "share"
    )
    terms = union_all(
        anchor_hops.frame.selectExpr(
            "node_id", "neighbor_id AS target_id", "1 AS edge"
        ),
        many_to_many_join(
            intermediate_hops.select("node_id", "neighbor_id"),
            return_hops,
            "neighbor_id",
        ).drop("neighbor_id"),
        anchors.frame.selectExpr("node_id", "node_id AS target_id"),
    )
    totals = terms.groupBy("node_id", "target_id").agg(
        F.expr("count(edge) AS edges"), F.expr("coalesce(sum(share), 0) AS shares")
    )
    return lookup_join(totals, anchors, "node_id").selectExpr(
        "node_id",
        "target_id",
        "edges / degree AS direct",
        "shares / degree AS relayed",
        "IF(node_id = target_id, shares, 0) AS intake",
    )


def page_rank(
    edges: DataFrame, anchors: StagedFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return ``node_id`` and PageRank ``score`` for the nodes on the paths that connect ``anchors``.

    Edge direction and parallel edges are ignored. Scores are initialized uniformly and sum to 1.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")
    anchor_hops, intermediate_hops, intermediate_count = _summary_pairs(edges, anchors)
    degrees = stage(
        union_all(anchor_hops.frame, intermediate_hops.frame)
        .groupBy("node_id")
        .agg(F.expr("count(*) AS degree"))
    )
    links = broadcast_if_small(
        stage(_anchor_links(anchor_hops, intermediate_hops, degrees))
    )

    node_count = max(degrees.rows + intermediate_count, 1)
    initial_sql, teleport_sql, damping_sql = (
        f"{value!r}D" for value in (1 / node_count, (1 - damping) / node_count, damping)
    )
    # Each anchor's state holds its score and ``due``, the next iteration's contribution from intermediate nodes.
    state = links.where("node_id = target_id").selectExpr(
        "node_id", f"{initial_sql} AS score", f"{initial_sql} * intake AS due"
    )
    for iteration in range(iterations):
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations - 1:
            state = keep(state)
        prev_state = state
        state = (
            state.join(links, "node_id")
            .groupBy(F.expr("target_id AS node_id"))
            .agg(
                F.expr(
                    f"{teleport_sql} + {damping_sql} * sum(score * direct + IF(node_id = target_id, due, 0)) AS score"
                ),
                F.expr(
                    f"sum({teleport_sql} * intake + {damping_sql} * score * relayed) AS due"
                ),
            )
        )

    contributions = stage(
        prev_state.join(degrees.frame, "node_id").selectExpr(
            "node_id", "score / degree AS gift"
        )
    )
    by_intermediate = lookup_join(
        intermediate_hops.frame, contributions, "node_id"
    ).groupBy(F.expr("neighbor_id AS node_id"))
    return union_all(
        state.drop("due"),
        by_intermediate.agg(
            F.expr(f"{teleport_sql} + {damping_sql} * sum(gift) AS score")
        ),
    )

"""Incrementally compute the paths added to or removed from a summary when edges and anchors change.

A two-edge path between anchors is a pair of spokes (hops from an anchor) with a common neighbour, so it changes only
if one of them does. Changed spokes are joined to the other spokes on that neighbour; unchanged paths are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import symmetrize_links, graph_key
from graphdigest.operators.paths import (
    as_second_hops,
    one_edge_paths,
    hop_pairs_to_paths,
)
from graphdigest.runtime.joins import (
    many_to_many_join,
    lookup_join,
    semi_join,
    union_all,
)
from graphdigest.runtime.staging import StagedFrame, stage_parts

# Array columns that uniquely identify a path. Captions are not part of the key.
PATH_IDENTITY = ("node_ids", "edge_ids", "relationships")


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows across two versions of a table, with ``in_old`` and ``in_new`` flags."""
    flagged = union_all(
        old.selectExpr("*", "false AS is_new"), new.selectExpr("*", "true AS is_new")
    )
    return flagged.groupBy(*new.columns).agg(
        F.expr("bool_or(NOT is_new) in_old"), F.expr("bool_or(is_new) in_new")
    )


def incident_edges(edges: DataFrame, anchors: StagedFrame) -> DataFrame:
    """Return the edges incident to ``anchors`` as undirected edges, with only the ids and type that paths depend on."""
    graph_cols, flagged = graph_key(edges), edges
    for side in ("src", "dst"):
        endpoints = anchors.select(
            *graph_cols, f"node_id AS {side}_id", f"true AS at_{side}"
        )
        flagged = lookup_join(flagged, endpoints, [*graph_cols, f"{side}_id"], "left")
    undirected = (
        "least(src_id, dst_id) AS src_id",
        "greatest(src_id, dst_id) AS dst_id",
    )
    return flagged.where("at_src OR at_dst").selectExpr(
        *graph_cols, "edge_id", *undirected, "edge_type"
    )


def _spokes(edges: DataFrame, anchors: StagedFrame) -> DataFrame:
    """Return hops from anchors, with per-version flags for whether each is a spoke and whether it is a one-edge path."""
    graph_cols = graph_key(edges)
    hops = symmetrize_links(
        edges, *graph_cols, "edge_id", "edge_type", "in_old", "in_new"
    )
    for side, how in (("node", "inner"), ("neighbor", "left")):
        anchor_flags = anchors.select(
            *graph_cols,
            f"node_id AS {side}_id",
            f"in_old AS old_{side}",
            f"in_new AS new_{side}",
        )
        hops = lookup_join(hops, anchor_flags, [*graph_cols, f"{side}_id"], how)
    return hops.selectExpr(
        *(*graph_cols, "node_id", "neighbor_id", "edge_id", "edge_type"),
        *(
            f"in_{version} AND {version}_node AS {version}_spoke"
            for version in ("old", "new")
        ),
        *(
            f"in_{version} AND {version}_node AND {version}_neighbor IS TRUE AS {version}_path"
            for version in ("old", "new")
        ),
    )


def path_changes(edges: DataFrame, anchors: StagedFrame) -> DataFrame:
    """Return the ``added`` and ``removed`` paths between anchors, as ``change_type`` and ``PATH_IDENTITY`` columns.

    Both inputs must carry the ``diff_versions`` flags, with ``incident_edges`` applied to the edges first. The edges
    are scanned twice. As long as the anchors and changes can be broadcast, only spokes that share a neighbour with
    a changed spoke are staged or shuffled.
    """
    graph_cols = graph_key(edges)
    spokes = _spokes(edges, anchors)
    join_keys = [*graph_cols, "neighbor_id"]
    predicates = ("old_spoke != new_spoke", "old_path != new_path")
    changed_spokes, changed_direct = stage_parts(
        spokes.where(" OR ".join(predicates)), *predicates
    )
    flags = ("old_spoke AS old_partner", "new_spoke AS new_partner")
    second_hops = as_second_hops(
        semi_join(spokes, changed_spokes, join_keys),
        *graph_cols,
        *flags,
        backwards=True,
    )
    pairs = many_to_many_join(changed_spokes, second_hops, join_keys).where(
        "edge_id != next_edge_id"
    )
    pairs = pairs.where("IF(new_spoke, new_partner, old_partner)")
    # If the second hop also changed, the join already produces the reverse path.
    paths = hop_pairs_to_paths(
        pairs,
        *graph_cols,
        "new_spoke AS is_added",
        "old_partner = new_partner AS partner_stays",
    )
    bidirectional = paths.selectExpr(
        "*", "explode(IF(partner_stays, array(false, true), array(false))) AS flipped"
    )
    path_exprs = (
        f"IF(flipped, reverse({column}), {column}) AS {column}"
        for column in PATH_IDENTITY
    )
    changes = union_all(
        bidirectional.selectExpr(*graph_cols, "is_added", *path_exprs),
        one_edge_paths(changed_direct.frame, *graph_cols, "new_path AS is_added"),
    )
    return changes.selectExpr(
        *graph_cols, "IF(is_added, 'added', 'removed') AS change_type", *PATH_IDENTITY
    )

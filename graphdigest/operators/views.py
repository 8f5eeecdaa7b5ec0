"""Compute the nodes and hops on a summary's paths from aggregate counts, without enumerating the paths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import hops_from
from graphdigest.operators.paths import seed_hops
from graphdigest.operators.requests import SeededRequests
from graphdigest.runtime.joins import many_to_many_join, lookup_join, union_all
from graphdigest.runtime.sieve import add_bloom_filter_flag
from graphdigest.runtime.staging import StagedFrame, stage
from graphdigest.runtime.threads import together
from graphdigest.settings import Mode

HOP_COLUMNS = ("edge_id", "source_id", "target_id", "edge_type")

# Takes hops and anchors, and returns the spokes (hops from an anchor) on paths between those anchors.
FindSpokes = Callable[[DataFrame, StagedFrame], DataFrame]


def find_junction_nodes(
    spokes: DataFrame, anchors: StagedFrame, *group_cols: str
) -> DataFrame:
    """Return each ``neighbor_id`` whose spokes (incoming hops from anchors) lie on paths between anchors.

    A spoke pairs with every other spoke that has the same neighbour, once as the first hop (``walks_out``)
    and once, reversed, as the second (``walks_back``). If the neighbour is an anchor, the spoke is also a
    one-hop path. ``first_anchor`` is the minimum anchor id among the neighbour's spokes.
    """
    junction_key = [*group_cols, "neighbor_id"]
    spokes_and_anchors = union_all(
        spokes.selectExpr(*junction_key, "node_id AS spoke"),
        anchors.frame.selectExpr(*group_cols, "node_id AS neighbor_id", "1 AS anchor"),
    )
    walk_counts = spokes_and_anchors.groupBy(*junction_key).agg(
        F.expr("count(spoke) - 1 + count(anchor) AS walks_out"),
        F.expr("count(spoke) - 1 AS walks_back"),
        F.expr("min(spoke) AS first_anchor"),
    )
    return walk_counts.where("walks_out > 0")


def _traversed_spokes(
    spokes: DataFrame, anchors: StagedFrame, *group_cols: str
) -> DataFrame:
    return lookup_join(
        spokes,
        find_junction_nodes(spokes, anchors, *group_cols),
        [*group_cols, "neighbor_id"],
    )


def connecting_spokes(edges: DataFrame, anchors: StagedFrame) -> DataFrame:
    """Return the distinct first hops of the paths that connect ``anchors``."""
    return _traversed_spokes(hops_from(edges, anchors), anchors)


def connecting_nodes(edges: DataFrame, anchors: StagedFrame) -> DataFrame:
    """Return the distinct ``node_id`` values on the paths that connect ``anchors``."""
    return (
        connecting_spokes(edges, anchors)
        .selectExpr("explode(array(node_id, neighbor_id)) AS node_id")
        .distinct()
    )


def connecting_edges(edges: DataFrame, anchors: StagedFrame) -> DataFrame:
    """Return the rows of ``edges`` that lie on the paths that connect ``anchors``."""
    flagged = edges
    for endpoint in ("src", "dst"):
        flagged = lookup_join(
            flagged,
            anchors.select(f"node_id AS {endpoint}_id", f"true AS from_{endpoint}"),
            f"{endpoint}_id",
            "left",
        )
    incident_edges = flagged.where("from_src OR from_dst").selectExpr(
        "*", "IF(from_src, dst_id, src_id) AS neighbor_id"
    )
    junctions = find_junction_nodes(hops_from(edges, anchors), anchors)
    return lookup_join(incident_edges, junctions, "neighbor_id", "semi").selectExpr(
        *edges.columns
    )


def connecting_size(edges: DataFrame, anchors: StagedFrame) -> DataFrame:
    """Return one row with the path, node and edge counts of the paths that connect ``anchors``."""
    spokes = connecting_spokes(edges, anchors)
    endpoints = spokes.selectExpr(
        "*", "posexplode(array(node_id, neighbor_id)) AS (side, end_id)"
    )
    return endpoints.selectExpr(
        "coalesce(sum(walks_out) FILTER (WHERE side = 0), 0) AS path_count",
        "count(DISTINCT end_id) AS node_count",
        "count(DISTINCT edge_id) AS edge_count",
    )


def path_hops(paths: DataFrame) -> DataFrame:
    """Explode paths into one row per hop, in traversal direction and without deduplicating."""
    return paths.selectExpr("*", "posexplode(edge_ids) AS (hop, edge_id)").selectExpr(
        "node_ids[hop] AS source_id",
        "node_ids[hop + 1] AS target_id",
        "edge_id",
        "relationships[hop] AS edge_type",
    )


def walked_hops(paths: DataFrame) -> DataFrame:
    """Return each distinct hop of captioned paths with its endpoint captions and traversal count (``walks``)."""
    hops = paths.selectExpr("*", "posexplode(edge_ids) AS (hop, edge_id)").selectExpr(
        "edge_id",
        "node_ids[hop] AS source_id",
        "node_ids[hop + 1] AS target_id",
        "relationships[hop] AS edge_type",
        "path_nodes[hop] AS source_caption",
        "path_nodes[hop + 1] AS target_caption",
    )
    return hops.groupBy(*hops.columns).agg(F.expr("count(*) AS walks"))


def path_node_counts(paths: DataFrame) -> DataFrame:
    """Return each ``node_id`` on captioned paths with its ``caption`` and the number of paths that contain it."""
    visits = paths.selectExpr("*", "posexplode(node_ids) AS (place, node_id)")
    first_visits = visits.where("array_position(node_ids, node_id) = place + 1")
    return first_visits.groupBy("node_id", F.expr("path_nodes[place] AS caption")).agg(
        F.expr("count(*) AS path_count")
    )


def _directed_walk_counts(
    hops: DataFrame, forward_expr: str, reverse_expr: str = "0", is_total: str = "false"
) -> DataFrame:
    """Unpivot each hop into forward and reverse walk counts, given as SQL expressions, and drop zero counts."""
    stack_expr = f"stack(2, node_id, neighbor_id, bigint({forward_expr}), neighbor_id, node_id, bigint({reverse_expr}))"
    walk_counts = hops.selectExpr(
        "request_id",
        "edge_id",
        "edge_type",
        f"{stack_expr} AS (source_id, target_id, walks)",
        f"{is_total} AS is_total",
    )
    return walk_counts.where("walks != 0")


def _flag_possible_members(
    hops: DataFrame, id_col: str, nodes: StagedFrame, flag_col: str
) -> DataFrame:
    """Flag hops whose ``id_col`` may be in ``nodes``. The Bloom filter avoids a shuffle but allows false positives."""
    return add_bloom_filter_flag(
        hops, nodes.select(f"node_id AS {id_col}"), id_col
    ).withColumnRenamed("may_be_wanted", flag_col)


def _count_loose_walks(
    edges: DataFrame, first_hops: DataFrame, seeds: StagedFrame
) -> DataFrame:
    """Compute partial walk counts for loose summaries.

    A first hop starts one path per edge incident to its target. Each hop from that target is traversed once per
    incoming first hop, excluding the one on the same edge. A hop with no seed endpoint thus has a single partial count.
    """
    seeded_hops = stage(seed_hops(first_hops, seeds, sieve=True))
    incoming_counts = stage(
        seeded_hops.frame.groupBy("request_id", F.expr("neighbor_id AS node_id")).agg(
            F.expr("count(*) AS arrivals")
        )
    )
    hops = hops_from(edges, incoming_counts, exact=False)
    flagged = _flag_possible_members(
        _flag_possible_members(hops, "node_id", seeds, "from_seed"),
        "neighbor_id",
        seeds,
        "to_seed",
    )
    second_hops = stage(
        flagged.selectExpr(*hops.columns, "from_seed OR to_seed AS at_seed")
    )
    degrees = second_hops.frame.groupBy(F.expr("node_id AS neighbor_id")).agg(
        F.expr("count(*) AS degree")
    )
    return union_all(
        _directed_walk_counts(
            lookup_join(seeded_hops.frame, degrees, "neighbor_id"), "degree", "-1"
        ),
        _directed_walk_counts(
            many_to_many_join(second_hops, incoming_counts, "node_id"),
            "arrivals",
            is_total="NOT at_seed",
        ),
    )


def _count_association_walks(
    anchor_hops: DataFrame,
    requests: SeededRequests,
    rule_nodes: StagedFrame,
    find_spokes: FindSpokes,
) -> DataFrame:
    """Compute partial walk counts for association summaries.

    Requests differ only at seeds that are not rule nodes and at those seeds' neighbours. Spokes to these nodes and to
    rule nodes are counted per request. The rest are computed once by ``find_spokes`` and replicated across requests;
    each of their hops has a single partial count.
    """
    anchors = stage(
        requests.anchors(rule_nodes)
        .selectExpr("request_id", "node_id")
        .where("request_id IS NOT NULL")
    )
    non_rule_hops = lookup_join(
        hops_from(anchor_hops, requests.seeds, exact=False),
        rule_nodes,
        "node_id",
        "anti",
    )
    per_request_nodes = stage(
        union_all(
            anchors.frame.select("node_id"),
            non_rule_hops.selectExpr("neighbor_id AS node_id"),
        ).distinct()
    )
    hops = _flag_possible_members(
        anchor_hops, "neighbor_id", per_request_nodes, "per_request"
    )
    per_request_spokes = _traversed_spokes(
        seed_hops(hops.where("per_request"), anchors, sieve=True), anchors, "request_id"
    )
    partial_counts = _directed_walk_counts(
        per_request_spokes, "walks_out", "walks_back"
    )
    if not anchors.rows:
        return partial_counts
    shared_spokes = many_to_many_join(
        find_spokes(hops.where("NOT per_request"), rule_nodes),
        anchors,
        "node_id",
        scatter=False,
    )
    return union_all(
        partial_counts,
        _directed_walk_counts(
            shared_spokes, "walks_out", "walks_back", is_total="true"
        ),
    )


def _partial_walk_counts(
    edges: DataFrame,
    requests: SeededRequests,
    rule_nodes: StagedFrame,
    find_spokes: FindSpokes,
) -> DataFrame:
    """Return partial counts that sum to the number of times each request's paths traverse each hop.

    A row flagged ``is_total`` is the only one for its request and hop, provided edge ids and request ids are unique.
    """

    def get_seeds(mode: Mode) -> StagedFrame:
        return requests.in_mode(mode).seeds.select("request_id", "node_id")

    anchor_hops = requests.hops_from_anchors(edges, rule_nodes, exact=False)
    return union_all(
        *together(
            edges.sparkSession,
            lambda: _count_loose_walks(edges, anchor_hops, get_seeds(Mode.LOOSE)),
            lambda: _count_association_walks(
                anchor_hops, requests.in_mode(Mode.ASSOCIATION), rule_nodes, find_spokes
            ),
            lambda: _directed_walk_counts(
                seed_hops(anchor_hops, get_seeds(Mode.STRICT), sieve=True),
                "1",
                is_total="true",
            ),
        )
    )


def _is_unique(df: DataFrame, column: str) -> bool:
    return not df.groupBy(column).count().where("count > 1").count()


def request_hops(
    edges: DataFrame, requests: SeededRequests, rule_nodes: StagedFrame
) -> DataFrame:
    """Return each request's distinct hops, with the number of its paths that traverse them as ``walks``.

    Only hops that may have multiple partial counts are shuffled for aggregation. With duplicate ids, that is all hops.
    """
    partial_counts, has_unique_ids = together(
        edges.sparkSession,
        lambda: _partial_walk_counts(edges, requests, rule_nodes, connecting_spokes),
        lambda: _is_unique(requests.requests.frame, "request_id")
        and _is_unique(edges, "edge_id"),
    )
    group_cols = ["request_id", *HOP_COLUMNS]
    is_total = "is_total" if has_unique_ids else "false"
    summed = (
        partial_counts.where(f"NOT {is_total}")
        .groupBy(*group_cols)
        .agg(F.expr("sum(walks) AS walks"))
    )
    return union_all(
        summed.where("walks > 0"),
        partial_counts.where(is_total).select(*group_cols, "walks"),
    )


def _spoke_ends(hops: DataFrame, rule_nodes: StagedFrame) -> DataFrame:
    """Return only the distinct endpoints of ``connecting_spokes``. None of the ``hops`` may end at a rule node.

    Omitting edges and counts avoids joining the spokes back to their junction nodes. The set collected per junction
    is bounded by the number of rule nodes, which does not grow with the graph.
    """
    by_neighbor = hops_from(hops, rule_nodes).groupBy("neighbor_id")
    junctions = by_neighbor.agg(
        F.expr("count(*) AS spokes"), F.expr("collect_set(node_id) AS starts")
    ).where("spokes > 1")
    placeholder_exprs = (
        "NULL AS edge_id",
        "NULL AS edge_type",
        "1 AS walks_out",
        "0 AS walks_back",
    )
    return junctions.selectExpr(
        "explode(starts) AS node_id", "neighbor_id", *placeholder_exprs
    )


def request_nodes(
    edges: DataFrame, requests: SeededRequests, rule_nodes: StagedFrame
) -> DataFrame:
    """Return each distinct ``node_id`` on each request's paths, with an ``is_seed`` flag."""
    endpoints = _partial_walk_counts(
        edges, requests, rule_nodes, _spoke_ends
    ).selectExpr(
        "request_id", "explode(array(source_id, target_id)) AS node_id", "false AS seed"
    )
    endpoints_and_seeds = union_all(
        endpoints,
        requests.seeds.frame.selectExpr("request_id", "node_id", "true AS seed"),
    )
    nodes = endpoints_and_seeds.groupBy("request_id", "node_id").agg(
        F.expr("bool_or(seed) AS is_seed"), F.expr("bool_or(NOT seed) AS on_path")
    )
    return nodes.where("on_path").drop("on_path")

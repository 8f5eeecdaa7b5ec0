"""Statistics for paths between anchors, computed by multiplying parallel edge counts instead of enumerating paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import hops_from
from graphdigest.operators.mining import MiningResult
from graphdigest.operators.nodes import node_kinds
from graphdigest.operators.paths import flag_hops_to_nodes
from graphdigest.operators.rules import RULE_NODES
from graphdigest.operators.views import connecting_spokes
from graphdigest.runtime.joins import (
    many_to_many_join,
    lookup_join,
    semi_join,
    plan_join,
    salted_join,
    union_all,
)
from graphdigest.runtime.staging import StagedFrame, stage
from graphdigest.runtime.threads import together

_RELATIONSHIPS = "array_compact(array(first_type, second_type)) AS relationships"


def route_counts(
    edges: DataFrame, anchors: StagedFrame, middle_kinds: DataFrame | None = None
) -> DataFrame:
    """Count the ``paths`` between anchors per route.

    A route is ``first_id``, ``first_type``, ``middle_id``, ``second_type`` and ``last_id``. One-edge routes have a
    null ``middle_id`` and ``second_type``. ``middle_kinds`` adds the ``node_kind`` of the second node.
    """
    spokes = hops_from(edges, anchors)
    join_plan = plan_join(spokes, spokes, "neighbor_id")
    edge_counts = spokes.groupBy("node_id", "neighbor_id", "edge_type").agg(
        F.expr("count(*) AS edges")
    )
    first_hops = flag_hops_to_nodes(edge_counts, anchors, "ends_at_anchor")
    extra_cols = []
    if middle_kinds is not None:
        first_hops = first_hops.join(
            middle_kinds.toDF("neighbor_id", "node_kind"), "neighbor_id", "left"
        )
        extra_cols = ["node_kind"]
    second_hops = edge_counts.toDF("next_id", "neighbor_id", "next_type", "next_edges")
    pairs = salted_join(first_hops, second_hops, "neighbor_id", join_plan)
    # A group of parallel edges joined to itself must not reuse an edge; that row also emits its one-edge paths.
    same_edge_group = "node_id = next_id AND edge_type = next_type"
    routes_expr = f"""stack(2,
        neighbor_id, next_type, next_id, edges * (next_edges - IF({same_edge_group}, 1, 0)),
        NULL, NULL, neighbor_id, IF({same_edge_group} AND ends_at_anchor, edges, 0)
    ) AS (middle_id, second_type, last_id, paths)"""
    return pairs.selectExpr(
        "node_id AS first_id", "edge_type AS first_type", *extra_cols, routes_expr
    ).where("paths > 0")


def anchor_links(edges: DataFrame, anchors: StagedFrame) -> DataFrame:
    """Return one weighted link per pair of distinct anchors connected by a path."""
    canonical_routes = route_counts(edges, anchors).where("first_id < last_id")
    return canonical_routes.groupBy(
        F.expr("first_id AS low_id"), F.expr("last_id AS high_id")
    ).agg(
        F.expr("sum(IF(middle_id IS NULL, paths, 0)) AS direct_paths"),
        F.expr("sum(IF(middle_id IS NULL, 0, paths)) AS two_hop_paths"),
        F.expr("count(DISTINCT middle_id) AS middle_nodes"),
    )


def path_patterns(
    nodes: DataFrame, edges: DataFrame, anchors: StagedFrame
) -> DataFrame:
    """Count paths between anchors, and their distinct endpoint pairs, per sequence of node kinds and edge types."""
    kinds = node_kinds(nodes)
    routes, anchor_kinds = together(
        edges.sparkSession,
        lambda: route_counts(edges, anchors, kinds),
        lambda: stage(semi_join(kinds, anchors, "node_id")),
    )
    middle_kind = F.expr(
        "IF(middle_id IS NULL, NULL, coalesce(node_kind, '')) AS middle_kind"
    )
    by_endpoints = routes.groupBy(
        "first_id", "first_type", middle_kind, "second_type", "last_id"
    ).agg(F.expr("sum(paths) AS paths"))
    for endpoint in ("first", "last"):
        endpoint_kinds = anchor_kinds.select(
            f"node_id AS {endpoint}_id", f"node_kind AS {endpoint}_kind"
        )
        by_endpoints = lookup_join(
            by_endpoints, endpoint_kinds, f"{endpoint}_id", "left"
        )
    kinds_expr = "array_compact(array(coalesce(first_kind, ''), middle_kind, coalesce(last_kind, ''))) AS node_kinds"
    return by_endpoints.groupBy(F.expr(kinds_expr), F.expr(_RELATIONSHIPS)).agg(
        F.expr("sum(paths) AS path_count"), F.expr("count(*) AS end_pairs")
    )


def path_routes(paths: DataFrame) -> DataFrame:
    """Convert enumerated paths to routes, each with a path count of 1."""
    return paths.selectExpr(
        "node_ids[0] AS first_id",
        "relationships[0] AS first_type",
        "get(relationships, 1) AS second_type",
        "element_at(node_ids, -1) AS last_id",
        "1L AS paths",
    )


def rule_evidence(edges: DataFrame, ranked_rules: StagedFrame) -> DataFrame:
    """Run ``count_routes_per_rule`` using only the edges incident to nodes in ``ranked_rules``."""
    anchors = stage(
        ranked_rules.frame.selectExpr(f"explode({RULE_NODES}) AS node_id").distinct()
    )
    return count_routes_per_rule(route_counts(edges, anchors), ranked_rules)


def count_routes_per_rule(routes: DataFrame, ranked_rules: StagedFrame) -> DataFrame:
    """Count paths from antecedent to consequent, per ranked rule and sequence of edge types.

    A rule with no matching path gets one row with no edge types and a count of 0.
    """
    rules = ranked_rules.frame.selectExpr("rank", "antecedent", "consequent")
    endpoints = stage(
        rules.selectExpr(
            "rank", "explode(antecedent) AS first_id", "consequent AS last_id"
        )
    )
    path_counts = (
        many_to_many_join(routes, endpoints, ["first_id", "last_id"], scatter=False)
        .groupBy("rank", "first_type", "second_type")
        .agg(F.expr("sum(paths) AS paths"))
    )
    return rules.join(path_counts, "rank", "left").selectExpr(
        "rank",
        "antecedent",
        "consequent",
        _RELATIONSHIPS,
        "coalesce(paths, 0) AS path_count",
    )


def summary_coverage(
    nodes: DataFrame, edges: DataFrame, mining: MiningResult
) -> DataFrame:
    """Count, per node kind, the nodes that have a basket, occur in a rule and appear in the general summary."""
    summary_spokes = connecting_spokes(edges, mining.rule_nodes)
    role_rows = union_all(
        mining.baskets.selectExpr("node_id", "true AS owner"),
        mining.rule_nodes.frame.selectExpr("node_id", "true AS in_rule"),
        summary_spokes.selectExpr(
            "explode(array(node_id, neighbor_id)) AS node_id", "true AS on_path"
        ),
    )
    flags = [
        F.expr(f"max({role}) AS {role}") for role in ("owner", "in_rule", "on_path")
    ]
    roles = role_rows.groupBy("node_id").agg(*flags)
    return (
        node_kinds(nodes)
        .join(roles, "node_id", "left")
        .groupBy("node_kind")
        .agg(
            F.expr("count(*) AS node_count"),
            F.expr("count(owner) AS basket_owners"),
            F.expr("count(in_rule) AS rule_nodes"),
            F.expr("count(on_path) AS summary_nodes"),
            F.expr("count(on_path) / count(*) AS kept_share"),
        )
    )

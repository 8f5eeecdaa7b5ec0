"""Rank a summary's paths and rules by relevance to its seeds, for use in personalised text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from graphdigest.operators.adjacency import hops_from
from graphdigest.operators.paths import (
    PATH_COLUMNS,
    as_second_hops,
    one_edge_paths,
    hop_pairs_to_paths,
)
from graphdigest.operators.ranking import top_n_per_group
from graphdigest.operators.requests import SeededRequests, has_mode
from graphdigest.operators.rules import (
    RULE_RANK_ORDER,
    rule_node_roles,
    strongest_rules_by_node,
)
from graphdigest.runtime.joins import many_to_many_join, lookup_join, union_all
from graphdigest.runtime.staging import stage
from graphdigest.settings import Mode

_RELEVANCE_ORDER = (
    "NOT ends_in_rule",
    "hops",
    "-lift",
    "end_id",
    "node_ids",
    "edge_ids",
)


def _best_path_per_endpoint(
    paths: DataFrame, top_n: int, *group_cols: str
) -> DataFrame:
    deduplicated = top_n_per_group(
        paths.drop("rank"), _RELEVANCE_ORDER, 1, per=[*group_cols, "end_id"]
    )
    return top_n_per_group(
        deduplicated.drop("rank"), _RELEVANCE_ORDER, top_n, per=group_cols
    )


def rank_relevant_paths(
    edges: DataFrame, requests: SeededRequests, rules: DataFrame, top_n: int
) -> DataFrame:
    """Return each request's ``top_n`` summary paths that start at a seed, deduplicated by ``end_id``.

    Paths to other rule nodes rank first, ordered by length and then by descending lift. Other edges incident to a
    seed follow, except in association mode. The result is the same as ranking the full summary, but only the top
    second hops of each intermediate node are kept, so the summary is never materialised.
    """
    node_lifts = stage(rule_node_roles(rules).selectExpr("node_id", "max_lift AS lift"))
    anchor_hops = requests.hops_from_anchors(edges, node_lifts)
    first_hops = hops_from(anchor_hops, requests.seeds).where("node_id != neighbor_id")

    rule_node_hops = top_n_per_group(
        lookup_join(anchor_hops, node_lifts, "node_id"),
        ["edge_id"],
        1,
        per=["neighbor_id", "node_id"],
    )
    # Keep one extra second hop, since one may lead back to the seed.
    second_hops = top_n_per_group(
        rule_node_hops.drop("rank"),
        ["-lift", "node_id"],
        top_n + 1,
        per=["neighbor_id"],
    )
    hop_pairs = many_to_many_join(
        first_hops, as_second_hops(second_hops, "lift", backwards=True), "neighbor_id"
    ).where("next_id != node_id")
    direct_hops = lookup_join(
        first_hops,
        node_lifts.select("node_id AS neighbor_id", "lift"),
        "neighbor_id",
        "left",
    )
    paths = union_all(
        one_edge_paths(
            direct_hops, "node_id", "neighbor_id AS end_id", "lift", "1 AS hops"
        ),
        hop_pairs_to_paths(
            hop_pairs, "node_id", "next_id AS end_id", "lift", "2 AS hops"
        ),
    ).selectExpr("*", "lift IS NOT NULL AS ends_in_rule")

    candidates = many_to_many_join(
        _best_path_per_endpoint(paths, top_n, "node_id", "hops", "ends_in_rule"),
        requests.seeds,
        "node_id",
    )
    mode_filter = f"(hops = 1 OR NOT {has_mode(Mode.STRICT)}) AND (ends_in_rule OR NOT {has_mode(Mode.ASSOCIATION)})"
    top_paths = _best_path_per_endpoint(
        candidates.where(mode_filter), top_n, "request_id"
    )
    return top_paths.selectExpr("request_id", "rank", "end_id", *PATH_COLUMNS)


def rank_nearest_rules(
    reached_nodes: DataFrame, rules: DataFrame, top_n: int
) -> DataFrame:
    """Rank each request's rules involving a reached ``node_id`` by ``hops`` from its ``seed``, then by strength."""
    candidates = many_to_many_join(
        reached_nodes, strongest_rules_by_node(rules, top_n), "node_id"
    )
    deduplicated = top_n_per_group(
        candidates, ["hops", "seed"], 1, per=["request_id", "antecedent", "consequent"]
    )
    return top_n_per_group(
        deduplicated.drop("rank"), ["hops", *RULE_RANK_ORDER], top_n, per=["request_id"]
    )

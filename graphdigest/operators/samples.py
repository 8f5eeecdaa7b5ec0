"""Sample a summary's first paths, ordered by ``node_ids`` and then ``edge_ids``, as evidence for its text.

The limit is pushed down to the hops to avoid enumerating every path from a hub.
Samples do not include captions; ``paths.with_captions`` adds them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from graphdigest.operators.adjacency import hops_from
from graphdigest.operators.paths import (
    PATH_COLUMNS,
    as_second_hops,
    flag_hops_to_nodes,
    one_edge_paths,
    hop_pairs_to_paths,
    request_specific_paths,
    shared_paths,
)
from graphdigest.operators.ranking import top_n_per_group
from graphdigest.operators.requests import SeededRequests, has_mode
from graphdigest.operators.views import find_junction_nodes
from graphdigest.runtime.joins import many_to_many_join, semi_join, union_all
from graphdigest.runtime.staging import ALL_ROWS, StagedFrame, stage, stage_parts
from graphdigest.runtime.threads import together
from graphdigest.settings import SAMPLE_PATHS, Mode

PATH_ORDER = ("node_ids", "edge_ids")
HOP_ORDER = ("node_id", "neighbor_id", "edge_id")


def _prune_spokes(count: int, spokes: DataFrame, *place: str) -> DataFrame:
    """Keep only the spokes needed for the first ``count`` paths through each junction, keyed by ``place``.

    Each hop needs the first ``count`` spokes, plus one because it cannot reuse the other hop's edge.
    """
    return top_n_per_group(spokes, HOP_ORDER, count + 1, per=place).drop("rank")


def first_connecting_paths(
    edges: DataFrame, anchors: StagedFrame, count: int = SAMPLE_PATHS
) -> DataFrame:
    """Return the first ``count`` paths that connect ``anchors``, with their ``rank``.

    Only the first ``count`` junction nodes can be the second node of these paths.
    """
    spokes = hops_from(edges, anchors)
    junctions = stage(
        top_n_per_group(
            find_junction_nodes(spokes, anchors), ["first_anchor", "neighbor_id"], count
        )
    )
    pruned_spokes = _prune_spokes(
        count, semi_join(spokes, junctions, "neighbor_id"), "neighbor_id"
    )
    first_hops = stage(flag_hops_to_nodes(pruned_spokes, anchors, "ends_at_anchor"))
    pairs = many_to_many_join(
        first_hops,
        as_second_hops(first_hops.frame, backwards=True),
        "neighbor_id",
        scatter=False,
    )
    return top_n_per_group(
        hop_pairs_to_paths(pairs.where("edge_id != next_edge_id OR ends_at_anchor")),
        PATH_ORDER,
        count,
    )


def _first_hops_per_node(
    edges: DataFrame, start_nodes: StagedFrame, count: int
) -> DataFrame:
    return top_n_per_group(
        hops_from(edges, start_nodes), HOP_ORDER, count, per=["node_id"]
    ).drop("rank")


def _seeded_candidates(
    edges: DataFrame, first_hops: DataFrame, seeds: StagedFrame, count: int
) -> DataFrame:
    """Return a superset of the first ``count`` paths for each strict or loose request.

    A one-edge path sorts before its extensions, so only a request's first ``count`` hops are needed.
    """
    request_hops = many_to_many_join(
        _first_hops_per_node(first_hops, seeds, count), seeds, "node_id"
    )
    top_hops = top_n_per_group(request_hops, HOP_ORDER, count, per=["request_id"]).drop(
        "rank"
    )
    staged_hops, loose_hops = stage_parts(top_hops, ALL_ROWS, has_mode(Mode.LOOSE))
    second_hops = _first_hops_per_node(
        edges, loose_hops.select("neighbor_id AS node_id"), count + 1
    )
    pairs = many_to_many_join(
        loose_hops, as_second_hops(second_hops), "neighbor_id"
    ).where("edge_id != next_edge_id")
    return union_all(
        one_edge_paths(staged_hops.frame, "request_id"),
        hop_pairs_to_paths(pairs, "request_id"),
    )


def first_request_paths(
    edges: DataFrame,
    requests: SeededRequests,
    rule_nodes: StagedFrame,
    count: int = SAMPLE_PATHS,
) -> DataFrame:
    """Return the first ``count`` summary paths for each request according to its mode, with their ``rank``."""
    association_requests = requests.in_mode(Mode.ASSOCIATION)
    anchor_hops = requests.hops_from_anchors(edges, rule_nodes)
    prune = partial(_prune_spokes, count)
    candidate_dfs = together(
        edges.sparkSession,
        lambda: _seeded_candidates(
            edges, anchor_hops, requests.in_mode(Mode.STRICT, Mode.LOOSE).seeds, count
        ),
        lambda: request_specific_paths(
            anchor_hops,
            association_requests.seeds,
            hops_from(anchor_hops, rule_nodes),
            rule_nodes,
            thin=prune,
        ),
        lambda: shared_paths(
            first_connecting_paths(anchor_hops, rule_nodes, count),
            association_requests,
            rule_nodes,
        ),
    )
    candidates = union_all(*candidate_dfs).selectExpr("request_id", *PATH_COLUMNS)
    return top_n_per_group(
        candidates, PATH_ORDER, count, per=["request_id"]
    ).selectExpr("request_id", "rank", *PATH_COLUMNS)

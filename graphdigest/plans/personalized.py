"""Personalised summaries for a single set of interests or a batch of requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from graphdigest.graph import Graph
from graphdigest.operators.adjacency import hops_from
from graphdigest.operators.interests import (
    interests_at_requests,
    find_matching_nodes,
    create_interests_df,
)
from graphdigest.operators.nodes import display_names, nodes_with_ids
from graphdigest.operators.paths import (
    PATH_COLUMNS,
    REQUEST_KEY,
    loose_paths,
    request_specific_paths,
    shared_paths,
    strict_paths,
    with_captions,
)
from graphdigest.operators.prompts import build_prompts
from graphdigest.operators.prose import (
    DISPLAY_NAME_SQL,
    verbalize_rules,
    build_personalized_texts,
)
from graphdigest.operators.relevance import rank_relevant_paths
from graphdigest.operators.requests import HAS_KNOWN_MODE, SeededRequests, has_mode
from graphdigest.operators.rules import top_rules
from graphdigest.operators.samples import first_request_paths
from graphdigest.operators.views import connecting_edges
from graphdigest.plans.indexing import indexed_loose_paths, indexed_summary
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import ALL_ROWS, StagedFrame, keep, stage, stage_parts
from graphdigest.runtime.threads import together
from graphdigest.settings import DEFAULT_MODE, Mode, TextLengths


def _build_seeded_requests(
    graph: Graph, requests: StagedFrame, modes: Sequence[Mode], interests: DataFrame
) -> SeededRequests:
    names = (
        graph.index.named_nodes(interests := keep(interests))
        if graph.index
        else graph.names
    )
    return SeededRequests(
        requests,
        modes,
        stage(find_matching_nodes(interests, names, *REQUEST_KEY, "used_mode")),
    )


def seed_requests(
    graph: Graph, events: DataFrame, requests: DataFrame
) -> SeededRequests:
    """Find the seed nodes for each row of ``distinct_requests``, using the user's interests as of the request time."""

    def replay_events() -> tuple[StagedFrame, list[Mode], DataFrame]:
        staged_requests, *by_mode = stage_parts(
            requests, ALL_ROWS, *map(has_mode, Mode)
        )
        modes = [
            mode for mode, mode_requests in zip(Mode, by_mode) if mode_requests.rows
        ]
        return (
            staged_requests,
            modes,
            interests_at_requests(
                events, staged_requests.where(HAS_KNOWN_MODE), "used_mode"
            ),
        )

    return _build_seeded_requests(graph, *graph.while_preparing(replay_events, "names"))


def build_single_request(
    graph: Graph, interests: Mapping[str, Sequence[str]], mode: Mode = DEFAULT_MODE
) -> SeededRequests:
    """Build a single request with ID 0 from ``interests``, a mapping of labels to node names."""
    request_exprs = (
        "0L AS request_id",
        "0L AS user_id",
        f"'{Mode(mode)}' AS used_mode",
    )
    requests = stage(
        graph.spark.range(0, 1, numPartitions=1).selectExpr(*request_exprs)
    )
    return _build_seeded_requests(
        graph,
        requests,
        [Mode(mode)],
        create_interests_df(graph.spark, interests).selectExpr(*request_exprs, "*"),
    )


def request_paths(
    graph: Graph, seeded_requests: SeededRequests, keep_general: bool = False
) -> DataFrame:
    """Return the captioned paths for each request according to its mode. Unknown modes produce no paths.

    Only the requested modes are computed, so rule mining runs only for association requests. All modes share
    a single scan for their first hops. Set ``keep_general`` to reuse the general summary in later calls.
    If the graph is indexed, strict and loose requests read only the hops they need from the index.
    """
    modes = seeded_requests.modes or [Mode.STRICT]
    strict, loose, association = map(seeded_requests.in_mode, Mode)
    if graph.index:
        captioned_hops = keep(
            graph.index.hops_from(seeded_requests.seeds.frame, exact=False)
        )
        first_hops = captioned_hops.drop("node_caption", "neighbor_caption")
        path_builders = {
            Mode.STRICT: [lambda: strict_paths(captioned_hops, strict.seeds)],
            Mode.LOOSE: [
                lambda: indexed_loose_paths(graph.index, captioned_hops, loose.seeds)
            ],
        }
    else:
        first_hops = (
            keep(hops_from(graph.edges, seeded_requests.seeds))
            if len(modes) > 1
            else graph.edges
        )
        path_builders = {
            Mode.STRICT: [
                lambda: strict_paths(first_hops, strict.seeds, graph.captions)
            ],
            Mode.LOOSE: [
                lambda: loose_paths(
                    graph.edges, loose.seeds, graph.captions, first_hops
                )
            ],
        }
    path_builders[Mode.ASSOCIATION] = [
        lambda: request_specific_paths(
            first_hops,
            association.seeds,
            graph.spokes,
            graph.rule_nodes,
            graph.captions,
        ),
        lambda: shared_paths(
            graph.kept_paths if keep_general else graph.paths,
            association,
            graph.rule_nodes,
        ),
    ]
    return union_all(
        *together(
            graph.spark, *(builder for mode in modes for builder in path_builders[mode])
        )
    )


def summarize_interests(
    graph: Graph, interests: Mapping[str, Sequence[str]], mode: Mode = DEFAULT_MODE
) -> DataFrame:
    """Return the captioned paths for ``interests``, a mapping of labels to node names.

    Strict and loose modes stage only the reachable hops and nodes, never the full node table. If the graph is
    indexed, the remaining hops and nodes are not read at all.
    """
    if graph.index and mode != Mode.ASSOCIATION:
        return indexed_summary(graph.index, interests, mode)
    seeded_request = build_single_request(graph, interests, mode)
    if mode == Mode.ASSOCIATION:
        return request_paths(graph, seeded_request).selectExpr(*PATH_COLUMNS)
    endpoints_expr = "explode(array(node_id, neighbor_id)) AS node_id"
    hops = keep(hops_from(graph.edges, seeded_request.seeds))
    if mode == Mode.LOOSE:
        hops = keep(hops_from(graph.edges, hops.selectExpr(endpoints_expr)))
    captions = stage(graph.captions_of(hops.selectExpr(endpoints_expr)))
    return (loose_paths if mode == Mode.LOOSE else strict_paths)(
        hops, seeded_request.seeds, captions
    ).selectExpr(*PATH_COLUMNS)


def build_interests_text(
    graph: Graph,
    interests: Mapping[str, Sequence[str]],
    mode: Mode = DEFAULT_MODE,
    lengths: TextLengths = TextLengths(),
) -> DataFrame:
    """Return a single row with the ``summary_text`` for the given interests."""
    return request_texts(
        graph, build_single_request(graph, interests, mode), lengths
    ).select("summary_text")


def paths_within_summary(graph: Graph, seeded_requests: SeededRequests) -> DataFrame:
    """Return uncaptioned paths for strict and loose requests, using only the edges of the general summary."""
    edges = keep(connecting_edges(graph.edges.drop("props"), graph.rule_nodes))
    paths = together(
        graph.spark,
        lambda: loose_paths(edges, seeded_requests.in_mode(Mode.LOOSE).seeds),
        lambda: strict_paths(edges, seeded_requests.in_mode(Mode.STRICT).seeds),
    )
    return union_all(*paths).drop("path_nodes")


def sample_paths(graph: Graph, seeded_requests: SeededRequests) -> DataFrame:
    """Return the first captioned paths of each request."""
    return with_captions(
        stage(first_request_paths(graph.edges, seeded_requests, graph.rule_nodes)),
        graph.captions_of,
    )


def request_prompts(graph: Graph, seeded_requests: SeededRequests) -> DataFrame:
    """Build one prompt per request from the graph's top rules and the request's sample paths."""
    requests = seeded_requests.requests.frame.selectExpr(*REQUEST_KEY)
    return build_prompts(
        top_rules(graph.rules),
        graph.profiles,
        sample_paths(graph, seeded_requests),
        requests,
    )


def request_texts(
    graph: Graph, seeded_requests: SeededRequests, lengths: TextLengths = TextLengths()
) -> DataFrame:
    """Build a short text for each request describing its interests, most relevant paths and related rules."""

    def get_display_names(node_ids: StagedFrame) -> DataFrame:
        return display_names(nodes_with_ids(graph.nodes, node_ids), graph.naming)

    def build_captioned_paths() -> DataFrame:
        top_paths = stage(
            rank_relevant_paths(
                graph.edges, seeded_requests, graph.rules, lengths.personal_paths
            )
        )
        return with_captions(
            top_paths,
            lambda ids: get_display_names(ids).selectExpr(
                "node_id", f"{DISPLAY_NAME_SQL} AS caption"
            ),
        )

    paths, seeds, rules = together(
        graph.spark,
        build_captioned_paths,
        lambda: keep(
            lookup_join(
                seeded_requests.seeds.frame,
                get_display_names(seeded_requests.seeds),
                "node_id",
            )
        ),
        lambda: keep(verbalize_rules(graph.rules, graph.profiles.drop("props"))),
    )
    return build_personalized_texts(
        seeded_requests.requests.frame, seeds, paths, rules, lengths
    )

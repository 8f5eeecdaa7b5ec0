"""Tests for path enumeration, and for counting and sampling paths without enumerating them."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from graphdigest import Mode
from graphdigest.operators import sizes
from graphdigest.operators.adjacency import hops_from
from graphdigest.operators.paths import (
    connecting_paths,
    loose_paths,
    request_specific_paths,
    shared_paths,
    strict_paths,
)
from graphdigest.operators.relevance import rank_relevant_paths
from graphdigest.operators.requests import SeededRequests
from graphdigest.operators.samples import first_request_paths
from graphdigest.operators.views import request_hops
from graphdigest.plans.personalized import summarize_interests
from graphdigest.runtime.staging import stage
from graphdigest.runtime.threads import together
from tests import brute_force, worlds
from tests.support import collect_multiset, frame, collect_tuples

NODE_IDS = st.integers(0, 6)
LINKS_AND_ANCHORS = st.tuples(
    st.lists(st.tuples(NODE_IDS, NODE_IDS), max_size=15), st.sets(NODE_IDS)
)
RULE_NODES = {0, 3, 4, 99}


@given(st.lists(LINKS_AND_ANCHORS, min_size=20, max_size=20))
def test_connecting_paths_match_brute_force_on_random_multigraphs(strained, cases):
    edges = [
        (graph_no, *edge)
        for graph_no, (pairs, _) in enumerate(cases)
        for edge in worlds.make_edge_rows(pairs)
    ]
    anchors = [
        (graph_no, node) for graph_no, (_, nodes) in enumerate(cases) for node in nodes
    ]
    paths = connecting_paths(
        frame(
            strained,
            edges,
            "graph_no int, edge_id long, src_id long, dst_id long, edge_type string",
        ),
        stage(frame(strained, anchors, "graph_no int, node_id long")),
    )
    assert collect_multiset(
        paths.select("graph_no", "node_ids", "edge_ids")
    ) == Counter(
        (graph_no, *path)
        for graph_no, (pairs, nodes) in enumerate(cases)
        for path in brute_force.paths(worlds.make_edge_rows(pairs), nodes, nodes)
    )


def test_path_returns_to_start_only_via_parallel_edge(spark, cinema):
    paths = connecting_paths(
        cinema.edges, stage(frame(spark, [(9,)], "node_id long")), cinema.captions
    )
    captions = ("Director:Eve", "Film:Dawn: Part 1", "Director:Eve")
    assert sorted(collect_tuples(paths)) == [
        ((9, 6, 9), (108, 109), captions, ("DIRECTED", "ACTED_IN")),
        ((9, 6, 9), (109, 108), captions, ("ACTED_IN", "DIRECTED")),
    ]


def test_summarize_interests_path_count_per_mode(spark, cinema):
    interests = {"Person": ["ada", "Ada", "nobody"], "Ghost": ["Boo"]}
    counts = together(
        spark,
        *(
            lambda mode=mode: summarize_interests(cinema, interests, mode).count()
            for mode in Mode
        ),
    )
    assert counts == [3, 13, 82]
    assert summarize_interests(cinema, {}).count() == 0


@pytest.fixture(scope="module")
def tangle():
    """Build a dense multigraph with many loops, and requests in all modes with their seeds and expected paths."""
    rng = Random(5)
    edges = worlds.make_edge_rows(
        [(rng.randrange(6), rng.randrange(12)) for _ in range(45)] + [(0, 1)] * 9
    )
    requests = {}
    for request_id in range(18):
        mode, seeds = list(Mode)[request_id % 3], set(
            rng.sample(range(14), request_id // 3)
        )
        anchors = seeds | RULE_NODES
        by_mode = {
            Mode.STRICT: [
                path for path in brute_force.paths(edges, seeds) if len(path[1]) == 1
            ],
            Mode.LOOSE: brute_force.paths(edges, seeds),
            Mode.ASSOCIATION: brute_force.paths(edges, anchors, anchors),
        }
        requests[request_id] = mode, seeds, by_mode
    return edges, requests


@pytest.fixture(scope="module")
def staged_tangle(spark, tangle):
    edges, requests = tangle
    request_rows = [
        (request_id, request_id, mode.value)
        for request_id, (mode, _, _) in requests.items()
    ]
    seed_rows = [
        (*request, seed) for request in request_rows for seed in requests[request[0]][1]
    ]
    schema = "request_id long, user_id long, used_mode string"
    staged_seeds = stage(frame(spark, seed_rows, f"{schema}, node_id long"))
    return (
        frame(spark, edges, "graph_edges"),
        SeededRequests(
            stage(frame(spark, request_rows, schema)), list(Mode), staged_seeds
        ),
        stage(frame(spark, [(node,) for node in RULE_NODES], "node_id long")),
    )


def expected_paths(tangle):
    return {
        request_id: by_mode[mode]
        for request_id, (mode, _, by_mode) in tangle[1].items()
    }


@pytest.mark.parametrize("mode", Mode)
def test_request_paths_match_brute_force(tangle, staged_tangle, mode):
    edges, requests, rule_nodes = staged_tangle
    if mode is Mode.ASSOCIATION:
        rule_hops = hops_from(edges, rule_nodes)
        shared = shared_paths(
            connecting_paths(rule_hops, rule_nodes), requests, rule_nodes
        )
        paths = shared.unionByName(
            request_specific_paths(edges, requests.seeds, rule_hops, rule_nodes)
        )
    else:
        paths = (strict_paths if mode is Mode.STRICT else loose_paths)(
            edges, requests.seeds
        )
    expected = Counter(
        (request_id, *path)
        for request_id, (_, _, by_mode) in tangle[1].items()
        for path in by_mode[mode]
    )
    assert (
        collect_multiset(paths.select("request_id", "node_ids", "edge_ids")) == expected
    )


@pytest.mark.parametrize("count", [3, 20])
def test_sample_returns_first_n_paths_per_request(tangle, staged_tangle, count):
    sample = first_request_paths(*staged_tangle, count).select(
        "request_id", "rank", "node_ids", "edge_ids"
    )
    assert collect_multiset(sample) == Counter(
        (request_id, rank, *path)
        for request_id, paths in expected_paths(tangle).items()
        for rank, path in enumerate(paths[:count], 1)
    )


def test_relevant_paths_match_top_ranked_paths_of_full_summary(
    spark, tangle, staged_tangle
):
    edges, requests, _ = staged_tangle
    rules = frame(
        spark,
        [([0], 99, 1.5), ([3], 4, 7.0)],
        "antecedent array<long>, consequent long, lift double",
    )
    lifts = {0: 1.5, 3: 7.0, 4: 7.0}
    expected = Counter()
    for request_id, (mode, seeds, by_mode) in tangle[1].items():
        seed_paths = [
            (nodes, ids)
            for nodes, ids in by_mode[mode]
            if nodes[0] in seeds - set(nodes[1:])
        ]
        ranked = sorted(
            (n[-1] not in lifts, len(ids), -lifts.get(n[-1], 0), n[-1], n, ids)
            for n, ids in seed_paths
        )
        best_by_end_node = {}
        for lacks_lift, length, _, end_node, *path in ranked:
            if not lacks_lift or (length == 1 and mode is not Mode.ASSOCIATION):
                best_by_end_node.setdefault(end_node, path)
        expected.update(
            (request_id, rank, *path)
            for rank, path in enumerate(list(best_by_end_node.values())[:2], 1)
        )
    actual = rank_relevant_paths(edges, requests, rules, 2).select(
        "request_id", "rank", "node_ids", "edge_ids"
    )
    assert collect_multiset(actual) == expected


def test_samples_billions_of_paths_without_enumerating_them(spark):
    edges = spark.range(100_000).selectExpr(
        "id AS edge_id", "1L AS src_id", "2L AS dst_id", "'TWIN' AS edge_type"
    )
    schema = "request_id long, user_id long, used_mode string, node_id long"
    seeds = stage(frame(spark, [(1, 1, "Association", 1), (2, 1, "Loose", 1)], schema))
    rule_nodes = stage(frame(spark, [(2,)], "node_id long"))
    sample = first_request_paths(
        edges, SeededRequests(seeds, list(Mode), seeds), rule_nodes, 2
    )
    expected = [
        (request_id, (1, 2), (edge_id,)) for request_id in (1, 2) for edge_id in (0, 1)
    ]
    assert (
        sorted(collect_tuples(sample.select("request_id", "node_ids", "edge_ids")))
        == expected
    )


def test_walk_counts(tangle, staged_tangle):
    hops = collect_tuples(
        request_hops(*staged_tangle).select(
            "request_id", "edge_id", "source_id", "walks"
        )
    )
    assert {hop[:3]: hop[3] for hop in hops} == Counter(
        (request_id, edge, source)
        for request_id, paths in expected_paths(tangle).items()
        for nodes, edges in paths
        for source, edge in zip(nodes, edges)
    )


@pytest.mark.parametrize("shared_seeds", [4, 100])
def test_summary_sizes_are_exact_regardless_of_shared_seed_limit(
    tangle, staged_tangle, monkeypatch, shared_seeds
):
    monkeypatch.setattr(sizes, "SHARED_SEED_ROWS", 0)
    monkeypatch.setattr(sizes, "FEW_SHARED_SEEDS", 1)
    monkeypatch.setattr(sizes, "MAX_SHARED_SEEDS", shared_seeds)
    edges, seeded, rule_nodes = staged_tangle
    actual = sizes.summary_sizes(
        edges,
        seeded.requests.frame,
        seeded.seeds.select("user_id", "node_id"),
        rule_nodes,
    )
    assert collect_multiset(actual) == Counter(
        (user, len(seeds), *(len(by_mode[mode]) for mode in Mode))
        for user, (_, seeds, by_mode) in tangle[1].items()
    )

"""Tests that the hop and node views of personalised summaries match their paths and shuffle few rows."""

from collections import Counter
from random import Random

import pytest

from graphdigest import Mode
from graphdigest.operators.interests import interests_at_requests, find_matching_nodes
from graphdigest.operators.nodes import with_label_and_name
from graphdigest.operators.requests import SeededRequests
from graphdigest.operators.views import HOP_COLUMNS, request_hops, request_nodes
from graphdigest.runtime.staging import stage
from tests import brute_force, worlds
from tests.events import recorded
from tests.support import collect_multiset, frame, collect_tuples

RULE_NODES = {0, 1, 2}

# Node 5 connects two rule nodes. Three edges have a null endpoint, and one has a null ID and type.
NULL_EDGES = [
    (1, 0, 5, "A"),
    (None, 5, 1, None),
    (3, 5, None, "A"),
    (4, None, 5, "A"),
    (6, 0, None, "A"),
]
NULL_REQUESTS = [
    (1, "Strict", {5}),
    (2, "Loose", {0, None}),
    (3, "Association", {None}),
    (None, "Association", ()),
]
EDGE_SCHEMA = "edge_id long, src_id long, dst_id long, edge_type string"


def stage_seeded_requests(spark, requests):
    """Stage ``(request_id, mode, seeds)`` tuples as ``SeededRequests`` and return them with the staged rule nodes."""
    request_rows = [
        (request_id, user_id, mode)
        for user_id, (request_id, mode, _) in enumerate(requests)
    ]
    seed_rows = [
        (*request, seed)
        for request, (*_, seeds) in zip(request_rows, requests)
        for seed in seeds
    ]
    request_schema = "request_id long, user_id long, used_mode string"
    seeds_df = stage(frame(spark, seed_rows, f"{request_schema}, node_id long"))
    rule_nodes_df = stage(
        frame(spark, [(node,) for node in RULE_NODES], "node_id long")
    )
    return (
        SeededRequests(
            stage(frame(spark, request_rows, request_schema)), list(Mode), seeds_df
        ),
        rule_nodes_df,
    )


def make_sparse_dataset(repeated):
    """Return edges, most of them far from any seed, and requests covering every mode."""
    rng = Random(3)
    pairs = [
        (rng.randrange(80), rng.randrange(rng.choice([3, 80]))) for _ in range(200)
    ]
    edges = worlds.make_edge_rows(
        [*pairs, (0, 0), (0, 1), (7, 7), (7, 8), (8, 7), (90, 2), (90, 2), (91, 2)]
    )
    seed_sets = [set(), {0, 99}, {7, 8}, {20, 91}]
    requests = [
        (request_id, list(Mode)[request_id % 3].value, seed_sets[request_id // 3])
        for request_id in range(12)
    ]
    if repeated == "edges":
        edges += edges[::3]
    if repeated == "requests":
        requests += [
            (2, "Strict", {1, 90}),
            (3, "Strict", {0}),
            (5, "Association", {8}),
            (6, "Loose", {2}),
        ]
    return edges, requests


def enumerate_paths(edges, requests):
    """Yield ``(request_id, nodes, edge_rows)`` for every path. Duplicate edges are treated as parallel edges."""
    indexed_edges = [(index, *edge[1:]) for index, edge in enumerate(edges)]
    anchors_by_request = {}
    for request_id, mode, seeds in requests:
        if mode == Mode.ASSOCIATION:
            anchors_by_request[request_id] = (
                anchors_by_request.get(request_id, RULE_NODES) | seeds
            )
            continue
        for nodes, edge_indices in brute_force.paths(indexed_edges, seeds):
            if mode == Mode.LOOSE or len(edge_indices) == 1:
                yield request_id, nodes, [edges[index] for index in edge_indices]
    for request_id, anchors in anchors_by_request.items():
        for nodes, edge_indices in brute_force.paths(indexed_edges, anchors, anchors):
            yield request_id, nodes, [edges[index] for index in edge_indices]


def residents(spark, num_nodes):
    """Return edges linking ``num_nodes`` nodes to both rule nodes 0 and 1, plus ten times as many unrelated edges."""
    incident_df = spark.range(2 * num_nodes).selectExpr(
        "id edge_id", "10 + id DIV 2 src_id", "id % 2 dst_id", "'A' edge_type"
    )
    return incident_df.union(
        spark.range(-20 * num_nodes, 0).selectExpr("id", "id", "id - 1", "'B'")
    )


parametrize_sparse_datasets = pytest.mark.parametrize(
    ("session", "repeated"),
    [("spark", None), ("strained", None), ("spark", "edges"), ("spark", "requests")],
)


@parametrize_sparse_datasets
def test_hops_match_brute_force_paths(request, session, repeated):
    spark, (edges, requests) = request.getfixturevalue(session), make_sparse_dataset(
        repeated
    )
    hop_counts = Counter(
        (request_id, edge[0], source, target, edge[3])
        for request_id, nodes, path_edges in enumerate_paths(edges, requests)
        for edge, source, target in zip(path_edges, nodes, nodes[1:])
    )
    hops_df = request_hops(
        frame(spark, edges, "graph_edges"), *stage_seeded_requests(spark, requests)
    )
    assert hops_df.columns == ["request_id", *HOP_COLUMNS, "walks"]
    assert collect_multiset(hops_df) == Counter(
        (*hop, count) for hop, count in hop_counts.items()
    )


def test_hops_with_null_ids_and_endpoints(shuffling):
    hops_df = request_hops(
        frame(shuffling, NULL_EDGES, EDGE_SCHEMA),
        *stage_seeded_requests(shuffling, NULL_REQUESTS),
    )
    assert collect_multiset(hops_df) == Counter(
        [(1, 1, 5, 0, "A", 1), (1, None, 5, 1, None, 1), (1, 3, 5, None, "A", 1)]
        + [(2, 1, 0, 5, "A", 3), (2, None, 5, 1, None, 1), (2, 3, 5, None, "A", 1)]
        + [
            (3, 1, 0, 5, "A", 1),
            (3, 1, 5, 0, "A", 1),
            (3, None, 1, 5, None, 1),
            (3, None, 5, 1, None, 1),
        ]
    )


def test_hops_are_not_shuffled_once_per_request(shuffling, tmp_path):
    staged_inputs = stage_seeded_requests(
        shuffling,
        [
            (request_id, "Strict" if request_id % 2 else "Association", {0})
            for request_id in range(40)
        ],
    )
    with recorded(shuffling, tmp_path) as metrics:
        hops = request_hops(residents(shuffling, 2_000), *staged_inputs).toArrow()
    assert len(hops) == 20 * 2_000 + 20 * 8_000
    assert 0 < metrics.shuffled_rows < len(hops) / 2


def test_seed_lookup_prunes_unrequested_events_and_names_before_shuffle(
    shuffling, tmp_path
):
    # Each synthetic user has an "add" event for one node name. User 0 and name 1 are null.
    name_expr = "string(nullif(id, 1))"
    ids_df = shuffling.range(20_000)
    event_exprs = (
        "id event_id",
        "nullif(id, 0) user_id",
        "timestamp_seconds(0) event_time",
        "'add' action",
    )
    events_df = ids_df.selectExpr(
        *event_exprs, "'Person' AS label", f"{name_expr} AS typed_name"
    )
    names_df = ids_df.selectExpr(
        "id AS node_id", "'Person' AS label", f"{name_expr} AS name_key"
    )
    requests_df = shuffling.range(4).selectExpr(
        "id request_id", "nullif(id, 0) user_id", "timestamp_seconds(1) requested_at"
    )
    with recorded(shuffling, tmp_path) as metrics:
        seeds = collect_tuples(
            find_matching_nodes(
                interests_at_requests(events_df.union(events_df), stage(requests_df)),
                names_df,
                "request_id",
            )
        )
    assert sorted(seeds) == [(2, 2), (3, 3)]
    assert 0 < metrics.shuffled_rows < 20_000 / 10


@parametrize_sparse_datasets
def test_nodes_match_brute_force_paths(request, session, repeated):
    spark, (edges, requests) = request.getfixturevalue(session), make_sparse_dataset(
        repeated
    )
    seed_pairs = {
        (request_id, seed) for request_id, _, seeds in requests for seed in seeds
    }
    expected_pairs = {
        (request_id, node)
        for request_id, nodes, _ in enumerate_paths(edges, requests)
        for node in nodes
    }
    nodes_df = request_nodes(
        frame(spark, edges, "graph_edges"), *stage_seeded_requests(spark, requests)
    )
    assert collect_multiset(nodes_df) == Counter(
        (*pair, pair in seed_pairs) for pair in expected_pairs
    )


def test_nodes_with_null_ids_endpoints_and_captions(shuffling):
    nodes_df = request_nodes(
        frame(shuffling, NULL_EDGES, EDGE_SCHEMA),
        *stage_seeded_requests(shuffling, NULL_REQUESTS),
    )
    caption_rows = [(0, "A:b"), (0, "A:c"), (1, None), (None, "X:y")]
    captions_df = stage(frame(shuffling, caption_rows, "node_id long, caption string"))
    parsed_captions = {0: [("A", "b"), ("A", "c")]}
    assert collect_multiset(
        with_label_and_name(nodes_df, captions_df, isolate=False).select(
            *nodes_df.columns, "label", "name"
        )
    ) == Counter(
        (request_id, node, node in seeds, *caption)
        for request_id, seeds, nodes in [
            (1, {5}, (0, 1, 5, None)),
            (2, {0, None}, (0, 1, 5, None)),
            (3, (), (0, 1, 5)),
        ]
        for node in nodes
        for caption in parsed_captions.get(node, [(None, None)])
    )


def test_request_nodes_shuffles_shared_incident_edges_once(spark, tmp_path):
    staged_inputs = stage_seeded_requests(spark, [(1, "Association", ())])
    with recorded(spark, tmp_path) as metrics:
        assert (
            len(request_nodes(residents(spark, 5_000), *staged_inputs).toArrow())
            == 5_002
        )
    assert 0 < metrics.shuffled_rows < 2.1 * 5_000


def test_caption_join_splits_skewed_node_across_tasks_without_extra_join_key(
    shuffling, tmp_path
):
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        shuffling.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    shuffling.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes_df = shuffling.range(50_000).selectExpr(
        "nullif(id, 0) AS request_id", "IF(id % 5 = 0, id, 0) AS node_id"
    )
    captions_df = stage(
        shuffling.range(100).selectExpr("id AS node_id", "'City:' || id AS caption")
    )
    with recorded(shuffling, tmp_path) as metrics:
        assert (
            len(
                with_label_and_name(
                    nodes_df.distinct(), captions_df, isolate=False
                ).toArrow()
            )
            == 50_000
        )
    assert 0 < max(
        metrics.rows_per_task("Join")
    ) < 50_000 / 4 and not metrics.rows_per_task("Join", "_route")

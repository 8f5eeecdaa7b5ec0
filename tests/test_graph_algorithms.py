"""Check connected components, distances and PageRank against brute-force implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from graphdigest.operators.blocks import partition_graph
from graphdigest.operators.components import graph_components
from graphdigest.operators.distances import nearest_sources, pairwise_distances
from graphdigest.runtime import staging
from graphdigest.runtime.staging import scratch_folder, stage, stage_parts
from tests import brute_force, worlds
from tests.support import collect_multiset, frame, collect_tuples


@pytest.fixture(scope="module")
def rule_nodes(on_odd):
    return sorted(row[0] for row in on_odd.stated("rule_nodes"))


@pytest.fixture
def writes(monkeypatch):
    """Record one entry for each table staged during a test."""
    calls = []

    def spy_stage_parts(*args, **kwargs):
        calls.append(None)
        return stage_parts(*args, **kwargs)

    monkeypatch.setattr(staging, "stage_parts", spy_stage_parts)
    return calls


def make_grid_edges(width, length):
    nodes = range(width * length)
    return [(n, n + 1) for n in nodes if (n + 1) % width] + [
        (n - width, n) for n in nodes[width:]
    ]


def reference_nearest_sources(edges, sources):
    return Counter(
        (node, *nearest)
        for node, nearest in brute_force.find_nearest_sources(edges, sources).items()
    )


def ids(spark, values):
    return frame(spark, [(value,) for value in values], "node_id long")


def reference_pairwise_distances(edges, sources):
    distances = {
        source: brute_force.compute_distances(edges, source) for source in sources
    }
    return Counter(
        (src, dst, distances[src].get(dst))
        for src, dst in combinations(sorted(sources), 2)
    )


def test_components_ignore_edges_to_missing_nodes(on_odd, odd_world):
    node_ids = {node[0] for node in odd_world["graph_nodes"]}
    assert Counter(on_odd["graph_components"]) == Counter(
        brute_force.find_connected_components(node_ids, odd_world["graph_edges"])
    )


def test_components_handle_long_chains_and_many_disconnected_subgraphs(spark):
    rng = Random(2)
    sparse_pairs = [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ]
    edges = worlds.make_edge_rows(
        [
            *pairwise(range(-300, 300)),
            *pairwise(rng.sample(range(400, 900), 500)),
            *sparse_pairs,
        ]
    )
    result_df = graph_components(
        ids(spark, range(-300, 1600)), frame(spark, edges, "graph_edges")
    )
    assert collect_multiset(result_df) == Counter(
        brute_force.find_connected_components(range(-300, 1600), edges)
    )


def test_nearest_sources_handles_long_chains_cycles_and_self_loops(spark):
    def make_cycle(nodes):
        return list(pairwise([*nodes, nodes[0]]))

    extra_pairs = [
        *pairwise([7, *range(1000, 3000)]),
        *make_cycle([2000, *range(3000, 3009)]),
        (1500, 2500),
        (3, 3),
        (1200, 1201),
    ]
    edges = worlds.make_edge_rows(
        [*make_cycle(range(400)), *extra_pairs, *make_cycle(range(5000, 5007))]
    )
    sources = [200, 0, 777]
    result_df = nearest_sources(
        frame(spark, edges, "graph_edges"), stage(ids(spark, sources))
    )
    expected = Counter(
        (node, *nearest)
        for node, nearest in brute_force.find_nearest_sources(edges, sources).items()
    )
    assert (
        collect_multiset(result_df.select("node_id", "hops", "nearest_id")) == expected
    )


def test_long_chain_between_sources_needs_few_iterations(spark, writes):
    leaf_pairs = [(node, -node) for node in range(100, 400)]
    edges = worlds.make_edge_rows(
        [
            *pairwise(range(2001)),
            *leaf_pairs,
            *pairwise([500, *range(3000, 3100), 700]),
            (9000, 9001),
        ]
    )
    sources = [0, 1, 1500, 2000, 9000, 9999]
    result_df = pairwise_distances(
        frame(spark, edges, "graph_edges"), stage(ids(spark, sources))
    )
    assert (
        collect_multiset(result_df) == reference_pairwise_distances(edges, sources)
        and len(writes) < 50
    )


@pytest.mark.parametrize("width, length", [(2, 1500), (40, 40)])
def test_grid_traversal_needs_few_iterations(spark, writes, width, length):
    edges = worlds.make_edge_rows(make_grid_edges(width, length))
    sources = [0, 777, width * length - 1]
    edges_df = frame(spark, edges, "graph_edges")
    staged_sources = stage(ids(spark, sources))
    assert collect_multiset(
        nearest_sources(edges_df, staged_sources)
    ) == reference_nearest_sources(edges, sources)
    assert collect_multiset(
        pairwise_distances(edges_df, staged_sources)
    ) == reference_pairwise_distances(edges, sources)
    assert len(writes) < 30


def test_distances_across_many_blocks_match_brute_force(spark):
    hub_pairs = [(-1, node) for node in (0, *range(1000, 1300))]
    edges = worlds.make_edge_rows(
        [*make_grid_edges(3, 70), *hub_pairs, (20, 150), (5000, 5001)]
    )
    edges_df = frame(spark, edges, "graph_edges")
    few_sources = [209, 100, 9999]
    many_sources = [*range(0, 210, 3), 1000, 5000, 9999]
    assert collect_multiset(
        nearest_sources(edges_df, stage(ids(spark, few_sources)), block_arcs=200)
    ) == reference_nearest_sources(edges, few_sources)
    assert collect_multiset(
        pairwise_distances(edges_df, stage(ids(spark, many_sources)), block_arcs=200)
    ) == reference_pairwise_distances(edges, many_sources)


def test_partition_graph_bounds_block_size_and_colocates_neighbors(spark):
    edges = [*make_grid_edges(2, 600), *((-1, node) for node in range(2000, 2900))]
    arcs = [*edges, *(edge[::-1] for edge in edges)]
    with scratch_folder(spark) as scratch:
        blocks = partition_graph(
            stage(frame(spark, arcs, "node_id long, neighbor_id long")), scratch, 200
        )
        inner_arcs = collect_tuples(blocks.inner.frame)
        crossing_arcs = collect_tuples(blocks.crossing.frame)
    assert Counter(arc[1:] for arc in inner_arcs + crossing_arcs) == Counter(arcs)
    assert max(Counter(block for block, *_ in inner_arcs).values()) <= 200
    assert not any(-1 in arc[1:] for arc in inner_arcs) and len(
        inner_arcs
    ) > 0.85 * 2 * len(make_grid_edges(2, 600))


def test_pairwise_distances_with_more_than_64_sources(spark):
    rng = Random(4)
    edges = worlds.make_edge_rows(
        [(rng.randrange(150), rng.randrange(20)) for _ in range(260)] + [(200, 202)]
    )
    sources = range(0, 204, 2)
    result_df = pairwise_distances(
        frame(spark, edges, "graph_edges"), stage(ids(spark, sources))
    )
    assert collect_multiset(result_df) == reference_pairwise_distances(edges, sources)


def test_pairwise_distances_with_thousands_of_sources(spark):
    star_edges = spark.range(1, 2000).selectExpr("id AS src_id", "0L AS dst_id")
    result_df = pairwise_distances(star_edges, stage(spark.range(2000).toDF("node_id")))
    assert dict(collect_tuples(result_df.groupBy("hops").count())) == {
        1: 1999,
        2: 1999 * 1998 // 2,
    }

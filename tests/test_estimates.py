"""Approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from graphdigest import FixedSupport
from graphdigest.operators.baskets import sample_baskets
from graphdigest.operators.itemsets import frequent_nodes
from graphdigest.operators.profiling import estimate_property_cardinality
from graphdigest.operators.rules import fixed_support_rules
from graphdigest.operators.sizes import estimate_loose_reach
from graphdigest.runtime.staging import stage
from tests import brute_force
from tests.events import recorded
from tests.support import collect_multiset, frame, collect_tuples


def is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= math.ceil(rel_tol * exact)


@pytest.fixture(scope="module")
def many_baskets(spark):
    """Stage 100,000 baskets. Node -2 is in every second basket; node -1 is in every fourth, always with -2."""
    items = "CASE id % 4 WHEN 0 THEN array(-2, -1, id) WHEN 2 THEN array(-2, id) ELSE array(id) END AS items"
    return stage(spark.range(100_000).selectExpr("id AS node_id", items))


def test_degree_quantiles(on_odd, odd_world):
    neighbors = brute_force.neighbors(odd_world["graph_edges"])
    degrees = defaultdict(list)
    for node, labels, _ in odd_world["graph_nodes"]:
        degrees[labels[0] if labels else ""].append(len(neighbors[node]))
    rows = on_odd["approx_degree_quantiles"]
    assert sorted(row[:2] for row in rows) == [
        (label, p) for label in sorted(degrees) for p in (25, 50, 75, 90, 99)
    ]
    for label, percentile, count, degree in rows:
        ranks = [
            rank
            for rank, value in enumerate(sorted(degrees[label]), 1)
            if value == degree
        ]
        assert count == len(degrees[label])
        assert any(
            abs(rank - count * percentile / 100) <= 0.001 * count + 1 for rank in ranks
        )


def test_property_cardinality(on_odd, odd_world):
    values_by_property = defaultdict(list)
    for _, labels, props in odd_world["graph_nodes"]:
        for label in set(labels) - {None}:
            for key in (key for key, value in props.items() if value is not None):
                values_by_property[label, key].append(props[key])
    rows = on_odd["approx_property_cardinality"]
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in values_by_property.items()
    }
    assert all(
        is_within_tolerance(row[3], len(set(values_by_property[row[:2]])), 0.05)
        for row in rows
    )


def test_property_cardinality_handles_high_cardinality_and_empty_strings(spark):
    nodes = spark.range(60_000).selectExpr(
        "array('A') AS labels", "map('serial', string(id), 'blank', '') AS props"
    )
    estimates = {
        row[1]: row[3] for row in collect_tuples(estimate_property_cardinality(nodes))
    }
    assert estimates["blank"] == 1 and 57_000 <= estimates["serial"] <= 60_000


def test_loose_reach(on_odd, odd_world):
    seeds = defaultdict(set)
    for user, node in on_odd.stated("interest_seeds"):
        seeds[user].add(node)
    rows = on_odd["approx_loose_reach"]
    assert {user: count for user, count, _ in rows} == {
        user: len(user_seeds) for user, user_seeds in seeds.items()
    }
    for user, _, estimate in rows:
        reachable = {
            node
            for nodes, _ in brute_force.paths(odd_world["graph_edges"], seeds[user])
            for node in nodes
        }
        assert is_within_tolerance(estimate, len(reachable), 0.05)


def test_loose_reach_through_hub_and_from_isolated_seed(spark):
    star_edges = spark.range(1, 50_000).selectExpr(
        "id AS edge_id", "id AS src_id", "0L AS dst_id", "'IN' AS edge_type"
    )
    seeds = stage(frame(spark, [(1, 7), (1, 0), (2, -1)], "user_id long, node_id long"))
    estimates = {
        user: estimate
        for user, _, estimate in collect_tuples(estimate_loose_reach(star_edges, seeds))
    }
    assert is_within_tolerance(estimates[1], 50_000, 0.05) and estimates[2] == 0


def test_loose_reach_does_not_shuffle_hub_sketches_per_user(shuffling, tmp_path):
    user_count = 10_000
    hub_count = 40
    leaves_per_hub = 1_000
    edge_exprs = (
        "id AS edge_id",
        "id AS src_id",
        f"-1 - id % {hub_count} AS dst_id",
        "'IN' AS edge_type",
    )
    star_edges = shuffling.range(hub_count * leaves_per_hub).selectExpr(*edge_exprs)
    # Each user has two seeds: a leaf of one hub, and the next hub itself.
    seeds = shuffling.range(user_count).selectExpr(
        "id AS user_id", f"explode(array(id, -1 - (id + 1) % {hub_count})) AS node_id"
    )
    with recorded(shuffling, tmp_path) as metrics:
        rows = collect_tuples(estimate_loose_reach(star_edges, stage(seeds)))
    assert len(rows) == user_count and all(
        count == 2 and is_within_tolerance(estimate, 2 * leaves_per_hub + 2, 0.05)
        for _, count, estimate in rows
    )
    assert metrics.shuffled_bytes < 1_000 * user_count


def test_loose_reach_includes_non_broadcast_hubs(spark, monkeypatch):
    monkeypatch.setattr("graphdigest.operators.sizes.MAX_SHARED_SKETCHES", 1)
    star_edges = spark.range(3_000).selectExpr(
        "id AS edge_id", "id AS src_id", "-1 - id % 3 AS dst_id", "'IN' AS edge_type"
    )
    seeds_by_user = {1: (0, 1, 2), 2: (0, 1, 2), 3: (-1, -2, -3), 4: (3, 4, -3)}
    seeds = stage(
        frame(
            spark,
            [(user, node) for user in seeds_by_user for node in seeds_by_user[user]],
            "user_id long, node_id long",
        )
    )
    rows = collect_tuples(estimate_loose_reach(star_edges, seeds))
    assert len(rows) == 4 and all(
        count == 3 and is_within_tolerance(estimate, 3_003, 0.05)
        for _, count, estimate in rows
    )


def test_frequent_nodes_are_exact_for_small_input(on_odd, odd_world):
    baskets = brute_force.baskets(odd_world["graph_edges"]).values()
    counts = Counter(node for basket in baskets for node in basket)
    assert Counter(on_odd["approx_frequent_nodes"]) == Counter(
        (*entry, len(baskets)) for entry in counts.items()
    )


def test_frequent_nodes_are_counted_in_all_baskets(many_baskets):
    counts = {
        node: count
        for node, count, _ in collect_tuples(frequent_nodes(many_baskets, one_in=10))
    }
    assert counts == {-2: 50_000, -1: 25_000}


def test_sampled_rules_are_exact_for_small_input(on_odd, odd_world):
    baskets = list(brute_force.baskets(odd_world["graph_edges"]).values())
    expected = brute_force.rules(baskets, math.ceil(0.002 * len(baskets)))
    assert Counter(on_odd["sampled_rules"]) == Counter(
        (*rule[:3], rule[4]) for rule in expected
    )


def test_sampled_rules_are_within_tolerance_and_independent_of_row_order(many_baskets):
    sample = sample_baskets(many_baskets, 10_000)
    assert is_within_tolerance(sample.rows, 10_000, 0.05)
    assert collect_multiset(
        sample_baskets(stage(many_baskets.frame.repartition(3)), 10_000).frame
    ) == collect_multiset(sample.frame)
    rules = fixed_support_rules(sample, FixedSupport(min_confidence=0.9)).select(
        "consequent", "confidence", "support"
    )
    assert collect_tuples(rules) == [(-2, 1.0, pytest.approx(0.25, rel=0.1))]

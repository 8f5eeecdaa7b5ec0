"""Tests that the exact search matches brute force on the highest support count that meets the coverage target."""

from random import Random

import pytest

from graphdigest import MiningSettings
from graphdigest.operators.coverage import mine_to_coverage
from tests import brute_force
from tests.support import frame, collect_tuples
from tests.worlds import make_edge_rows


def brute_force_support_search(node_count, edges, settings):
    baskets = list(brute_force.baskets(edges, settings.band).values())
    all_rules = brute_force.rules(baskets, 1, settings.min_confidence)
    for min_count in sorted(
        {round(rule[4] * len(baskets)) for rule in all_rules}, reverse=True
    ):
        rules = {
            rule for rule in all_rules if round(rule[4] * len(baskets)) >= min_count
        }
        if len(brute_force.get_rule_nodes(rules)) >= settings.coverage * node_count:
            return min_count, rules
    return None, set()


def search(spark, node_count, edges, settings=MiningSettings()):
    result = mine_to_coverage(
        spark.range(node_count), frame(spark, edges, "graph_edges"), settings
    )
    expected_count, expected_rules = brute_force_support_search(
        node_count, edges, settings
    )
    assert (result.search.min_count, sorted(collect_tuples(result.rules))) == (
        expected_count,
        sorted(expected_rules),
    )
    assert (result.search.meets_target, result.search.rule_node_count) == (
        bool(expected_rules),
        len(brute_force.get_rule_nodes(expected_rules)),
    )
    return result.search


@pytest.mark.parametrize(
    ("coverage", "confidence"),
    [(0.0, 0.5), (0.05, 0.5), (0.08, 1.0), (0.3, 0.8), (0.85, 0.5), (1.0, 0.5)],
)
def test_matches_brute_force_on_graph_with_hubs(spark, coverage, confidence):
    rng = Random(3)
    pairs = [
        (node, int(rng.paretovariate(0.7)) % 80)
        for node in range(80)
        for _ in range(rng.randint(1, 5))
    ]
    search(
        spark,
        85,
        make_edge_rows(pairs),
        MiningSettings(coverage=coverage, min_confidence=confidence),
    )


def test_finds_support_below_last_search_step_in_one_pass(strained):
    triangles = [
        (3 * n + a, 3 * n + b)
        for n in range(1_000)
        for a, b in ((0, 1), (1, 2), (2, 0))
    ]
    assert brute_force.mine(3_000, make_edge_rows(triangles)) == (10, set())
    result = search(strained, 3_000, make_edge_rows(triangles))
    assert (result.min_count, result.min_support, result.mined_at) == (3, 0.001, [3])


def test_lowers_support_threshold_while_frequent_pairs_yield_no_rules(spark):
    hub_edges = [(100 + n, hub) for n in range(90) for hub in (n % 3, 3 + n // 3 % 3)]
    result = search(spark, 96, make_edge_rows(hub_edges))
    assert (result.min_count, result.mined_at) == (1, [6, 3, 2, 1])


def test_skips_mining_when_baskets_cover_too_few_nodes(spark):
    assert search(spark, 1_000, make_edge_rows([(1, 2), (2, 3)])).mined_at == []

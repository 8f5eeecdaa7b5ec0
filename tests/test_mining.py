"""Tests for basket construction, association rule mining and the minimum support search."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from graphdigest import DegreeBand, FixedSupport, MiningSettings
from graphdigest.operators import itemsets
from graphdigest.operators.baskets import node_baskets
from graphdigest.operators.mining import mine_graph, mine_graphs
from tests import brute_force, worlds
from tests.events import recorded
from tests.support import collect_multiset, frame, collect_tuples

NODE_IDS = st.integers(-3, 12)


def test_builds_baskets_only_for_nodes_with_two_to_nine_neighbors(spark):
    star_pairs = [
        (degree, 100 * degree + leaf)
        for degree in (1, 2, 9, 10, 40)
        for leaf in range(degree)
    ] * 2
    baskets = dict(
        collect_tuples(
            node_baskets(
                frame(
                    spark,
                    worlds.make_edge_rows([*star_pairs, (7, 7), (7, 8)]),
                    "graph_edges",
                )
            )
        )
    )
    assert baskets == {2: (2, 200, 201), 9: (9, *range(900, 909)), 7: (7, 8)}


def test_neighbor_lists_are_limited_before_shuffle(cinema, capsys):
    node_baskets(cinema.edges).explain()
    assert "row_number(), 10, Partial" in capsys.readouterr().out


def test_support_search_converges_at_first_step_on_small_graph(cinema):
    search = cinema.mining.search
    assert (
        search.step,
        search.converged,
        search.basket_count,
        search.rule_node_count,
    ) == (0, True, 6, 11)
    assert (cinema.mining.itemsets.count(), cinema.mining.rules.count()) == (97, 229)


def test_final_support_threshold_is_used_but_not_marked_converged(cinema):
    mining = mine_graph(
        cinema.nodes, cinema.edges, MiningSettings(start_support=0.45, max_steps=1)
    )
    assert mining.search[2:5] == (1, False, 0.45 / 1.5)
    rules = {
        (antecedent, consequent): measures
        for antecedent, consequent, *measures in collect_tuples(mining.rules)
    }
    assert len(rules) == 22 and rules[(1,), 6][:2] == [0.5, 0.75]


@given(
    st.lists(
        st.lists(st.tuples(NODE_IDS, NODE_IDS), max_size=30), min_size=12, max_size=12
    )
)
def test_batch_mining_matches_mining_each_graph_independently(spark, graphs):
    settings = MiningSettings(start_support=0.9, max_steps=4, coverage=0.3)
    nodes = frame(
        spark,
        [(graph_no,) for graph_no in range(len(graphs)) for _ in range(graph_no)],
        "graph_no int",
    )
    edges = [
        (graph_no, *pair) for graph_no, pairs in enumerate(graphs) for pair in pairs
    ]
    mining = mine_graphs(
        nodes,
        frame(spark, edges, "graph_no int, src_id long, dst_id long"),
        len(graphs),
        settings,
    )

    expected = [
        brute_force.mine(graph_no, worlds.make_edge_rows(pairs), settings)
        for graph_no, pairs in enumerate(graphs)
    ]
    assert [search.step for search in mining.searches] == [step for step, _ in expected]
    assert collect_multiset(mining.rules) == Counter(
        (graph_no, *rule)
        for graph_no, (_, rules) in enumerate(expected)
        for rule in rules
    )


@pytest.mark.parametrize(
    "highest, inline_items",
    [(13, 1000), (9, 2)],
    ids=["long baskets", "many frequent nodes"],
)
def test_alternative_mining_strategies_match_brute_force(
    spark, monkeypatch, highest, inline_items
):
    monkeypatch.setattr(itemsets, "MAX_INLINE_ITEMS", inline_items)
    rng = Random(3)
    edges = worlds.make_edge_rows(
        (rng.randrange(8), rng.randrange(24)) for _ in range(80)
    )
    settings = MiningSettings(
        start_support=0.4, max_steps=2, coverage=0.9, band=DegreeBand(1, highest)
    )
    _, expected = brute_force.mine(24, edges, settings)
    assert expected
    assert collect_multiset(
        mine_graph(spark.range(24), frame(spark, edges, "graph_edges"), settings).rules
    ) == Counter(expected)


def test_long_baskets_are_pruned_by_frequent_pairs(spark, tmp_path):
    rng, min_counts = Random(5), [8, 9]
    rows = [(n % 2, sorted(rng.sample(range(200), 10))) for n in range(1_200)]
    rows += [(n % 2, [1, 2, 3, 4, 5, 100 + n]) for n in range(16)]
    with recorded(spark, tmp_path) as metrics:
        actual = collect_multiset(
            itemsets.frequent_itemsets(
                frame(spark, rows, "graph_no int, items array<long>"), min_counts
            )
        )
    counts = Counter(
        (n, itemset)
        for n, items in rows
        for size in range(1, 11)
        for itemset in combinations(items, size)
    )
    assert actual == Counter(
        (n, itemset, freq)
        for (n, itemset), freq in counts.items()
        if freq >= min_counts[n]
    )
    assert (0, (1, 2, 3, 4, 5), 8) in actual
    assert 0 < sum(metrics.rows_per_task("Generate")) < counts.total() / 5


def test_fixed_support_uses_max_of_absolute_and_relative_thresholds():
    assert [
        FixedSupport().min_count(basket_count) for basket_count in (0, 6000, 6001)
    ] == [3, 3, 4]


@pytest.mark.parametrize(
    "wrong",
    [{"start_support": 0}, {"support_divisor": 1}, {"max_steps": -1}, {"coverage": 2}],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        MiningSettings(**wrong)

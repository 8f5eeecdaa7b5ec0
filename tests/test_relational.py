"""Tests for converting relational tables to a graph."""

from collections import Counter

import pytest

from graphdigest.operators import relational
from tests import brute_force
from tests.support import collect_multiset, frame

ENDPOINT_LABELS = {
    "IN_REGION": ("Nation", "Region"),
    "LIVES_IN": ("Customer", "Nation"),
    "BASED_IN": ("Supplier", "Nation"),
    "BUYS_IN": ("Customer", "Region"),
    "SELLS_IN": ("Supplier", "Region"),
    "IN_SEGMENT": ("Customer", "Segment"),
    "PLACED": ("Customer", "Order"),
    "CONTAINS": ("Order", "Part"),
}


@pytest.fixture(scope="module")
def nodes(odd_world):
    """Return the expected node properties, keyed by label and source key."""
    rows = [("Region", key, {"name": name}) for key, name in odd_world["region"]]
    rows += [("Nation", key, {"name": name}) for key, name, _ in odd_world["nation"]]
    rows += [
        ("Customer", key, {"name": name, "mktsegment": segment})
        for key, name, _, segment in odd_world["customer"]
    ]
    rows += [
        ("Segment", segment, {"code": segment})
        for *_, segment in odd_world["customer"]
        if segment is not None
    ]
    rows += [
        ("Supplier", key, {"name": name}) for key, name, _ in odd_world["supplier"]
    ]
    rows += [
        ("Part", key, {"name": name, "brand": brand})
        for key, name, brand in odd_world["part"]
    ]
    rows += [
        ("Order", key, {"status": status, "priority": priority})
        for key, _, status, priority in odd_world["orders"]
    ]
    return {
        (label, str(key)): {k: v for k, v in props.items() if v is not None}
        for label, key, props in rows
    }


@pytest.fixture(scope="module")
def edges(odd_world, nodes):
    """Return the expected type, source key, target key and line number of every edge."""
    region_by_nation = {key: region for key, _, region in odd_world["nation"]}
    rows = [
        ("IN_REGION", key, region, None) for key, region in region_by_nation.items()
    ]
    for key, _, nation, segment in odd_world["customer"]:
        rows += [
            ("LIVES_IN", key, nation, None),
            ("BUYS_IN", key, region_by_nation.get(nation), None),
        ]
        rows += [("IN_SEGMENT", key, segment, None)]
    for key, _, nation in odd_world["supplier"]:
        rows += [
            ("BASED_IN", key, nation, None),
            ("SELLS_IN", key, region_by_nation.get(nation), None),
        ]
    rows += [
        ("PLACED", customer, key, None) for key, customer, *_ in odd_world["orders"]
    ]
    rows += [("CONTAINS", *line) for line in odd_world["lineitem"]]
    candidates = [
        (edge_type, str(src), str(dst), line) for edge_type, src, dst, line in rows
    ]
    return [
        edge
        for edge in candidates
        if all(node in nodes for node in zip(ENDPOINT_LABELS[edge[0]], edge[1:3]))
    ]


def test_every_row_becomes_a_node_with_a_unique_id(on_odd, nodes):
    rows = on_odd["nodes_from_tables"]
    assert {(label, key): props for label, key, _, props in rows} == {
        k: tuple(sorted(v.items())) for k, v in nodes.items()
    }
    assert len({row[2] for row in rows} - {None}) == len(rows) == len(nodes)


def test_every_valid_foreign_key_becomes_an_edge_between_matching_nodes(on_odd, edges):
    rows = on_odd["edges_from_keys"]
    keys_by_id = {
        node_id: (label, key) for label, key, node_id, _ in on_odd["nodes_from_tables"]
    }
    assert Counter(row[:4] for row in rows) == Counter(edges)
    assert len({row[4] for row in rows} - {None}) == len(rows)
    assert all(
        [keys_by_id[row[5]], keys_by_id[row[6]]]
        == list(zip(ENDPOINT_LABELS[row[0]], row[1:3]))
        for row in rows
    )


def test_relational_summary_matches_brute_force(on_odd, nodes, edges):
    market_edges = [edge for edge in edges if edge[0] not in ("PLACED", "CONTAINS")]
    edge_rows = [
        (i, *zip(ENDPOINT_LABELS[edge_type], (src, dst)))
        for i, (edge_type, src, dst, _) in enumerate(market_edges)
    ]
    _, rules = brute_force.mine(
        sum(label not in ("Part", "Order") for label, _ in nodes), edge_rows
    )
    anchors = brute_force.get_rule_nodes(rules)
    expected = Counter(
        (
            tuple(":".join(node) for node in path),
            tuple(
                f"{node[0]}:{nodes[node].get('name', nodes[node].get('code', 'Unknown'))}"
                for node in path
            ),
            tuple(market_edges[edge_id][0] for edge_id in edge_ids),
        )
        for path, edge_ids in brute_force.paths(edge_rows, anchors, anchors)
    )
    assert expected and Counter(on_odd["relational_summary"]) == expected


def test_surrogate_keys_are_unique_across_duplicates_and_independent_of_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(relational, "BUCKETS", 4)
    monkeypatch.setattr(relational, "RUN_LENGTH", 7)
    rows = [(1, "copy")] * 50 + [(None, None)] * 2 + [(n, "single") for n in range(30)]
    actual, reordered = (
        collect_multiset(
            relational.with_surrogate_key(frame(spark, data, "a int, b string"))
        )
        for data in (rows, rows[::-1])
    )
    assert actual == reordered
    assert Counter(row[:2] for row in actual) == Counter(rows) and len(
        {row[2] for row in actual}
    ) == len(rows)


def test_ids_stay_stable_and_unique_with_many_sources_and_max_long_key(spark):
    def build_graph_and_ids(keys):
        source = relational.NodeSource(
            "Row", frame(spark, [(key,) for key in keys], "id long"), "id", {}
        )
        endpoints = relational.Endpoint(
            source, "id", is_owner=True
        ), relational.Endpoint(source, "id")
        self_loops = [
            relational.EdgeSource(f"KEY_{i}", source.rows, *endpoints)
            for i in range(17)
        ]
        graph = relational.RelationalGraph([source], self_loops)
        return graph, set(
            collect_multiset(graph.nodes().select("source_key", "node_id"))
        )

    (_, base_ids), (graph, extended_ids) = build_graph_and_ids(
        [-3, 0, 8]
    ), build_graph_and_ids([-3, 0, 8, 2**63 - 1])
    assert (
        base_ids < extended_ids and len({node_id for _, node_id in extended_ids}) == 4
    )
    assert len(collect_multiset(graph.edges().select("edge_id"))) == 4 * 17

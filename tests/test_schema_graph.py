"""Tests that the schema graph is exact and that per-task input stays bounded as the edge count grows."""

from collections import Counter, defaultdict

from graphdigest.operators.profiling import schema_graph
from graphdigest.runtime import joins
from tests.events import recorded
from tests.support import collect_multiset, frame


def test_distributes_edges_across_tasks_and_counts_hub_once(
    shuffling, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "HELD_ROWS", 2_000, raising=False)
    shuffling.conf.set(joins.SLICE_ROWS_SETTING, "200")
    # Node 0 has high in-degree and out-degree. Nodes 290 and above are missing from the node table.
    labels = {node: [["Film"], ["Person", "Film"], []][node % 3] for node in range(290)}
    edges = [
        (n, n % 299 if n % 7 else 0, n % 297 if n % 2 else 0, "AB"[n % 5 == 0], [])
        for n in range(40_000)
    ]
    endpoints = defaultdict(list)
    for _, src, dst, edge_type, _ in edges:
        endpoints[
            (labels.get(src) or [""])[0], edge_type, (labels.get(dst) or [""])[0]
        ].append((src, dst))

    nodes = frame(
        shuffling,
        [(node, node_labels, []) for node, node_labels in labels.items()],
        "graph_nodes",
    )
    with recorded(shuffling, tmp_path) as metrics:
        actual = collect_multiset(
            schema_graph(nodes, frame(shuffling, edges, "graph_edges"))
        )
    assert actual == Counter(
        (*key, len(pairs), *(len(set(ids)) for ids in zip(*pairs)))
        for key, pairs in endpoints.items()
    )
    assert max(metrics.received_rows) < len(edges) / 4

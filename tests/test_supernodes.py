"""Tests that graph coarsening matches partition refinement on full neighborhood signatures."""

from collections import Counter, defaultdict
from random import Random

from graphdigest.operators.supernodes import coarsen_graph
from tests.support import collect_multiset, frame


def reference_refinement(kinds, edges, levels):
    signatures, groups_by_level = {
        node: kinds.get(node, "") for edge in edges for node in edge[1:3]
    }, []
    for _ in range(levels + 1):
        min_node_ids = {
            signature: node
            for node, signature in sorted(signatures.items(), reverse=True)
        }
        groups_by_level.append(
            groups := {
                node: min_node_ids[signature] for node, signature in signatures.items()
            }
        )
        neighborhoods = defaultdict(set)
        for _, src, dst, edge_type, _ in edges:
            neighborhoods[src].add((edge_type, "out", groups[dst]))
            neighborhoods[dst].add((edge_type, "in", groups[src]))
        signatures = {
            node: (groups[node], frozenset(neighborhood))
            for node, neighborhood in neighborhoods.items()
        }
    return groups_by_level


def test_groups_and_links_match_reference_at_every_level(spark):
    rng = Random(2)
    links = [(node, node + 1, "NEXT") for node in range(100, 107)] + [
        (50, 50, "A"),
        (51, 52, "A"),
        (52, 51, "A"),
    ]
    links += [
        (node, rng.randrange(3), rng.choice("Aa"))
        for node in range(3, 40)
        for _ in range(node % 3 + 1)
    ]
    edges = [(n, *link, {}) for n, link in enumerate(links)]
    kinds = {node: "XY"[node % 7 == 0] for node in range(60)}
    expected = reference_refinement(kinds, edges, 6)
    assert (
        expected[2] != expected[3]
        and expected[4] == expected[6]
        and expected[6][52] == 50
    )

    nodes = frame(spark, kinds.items(), "node_id long, node_kind string")
    coarsened = coarsen_graph(nodes, frame(spark, edges, "graph_edges"), 6)

    members = [
        (level, node, group)
        for level, groups in enumerate(expected)
        for node, group in groups.items()
    ]
    group_sizes = Counter(
        (level, group, kinds.get(group, "")) for level, _, group in members
    )
    link_counts = Counter(
        (n, groups[a], kind, groups[b])
        for n, groups in enumerate(expected)
        for a, b, kind in links
    )
    assert collect_multiset(coarsened.members) == Counter(members)
    assert collect_multiset(coarsened.groups) == Counter(
        (*group, size) for group, size in group_sizes.items()
    )
    assert {
        row[:4]: row[-1] for row in collect_multiset(coarsened.links)
    } == link_counts


def test_totals_at_each_level_match_summary_size(on_sample):
    on_sample.start("summary_size", "summary_supernodes")
    ((_, node_count, edge_count),) = on_sample["summary_size"]
    for level in range(3):
        links = [row for row in on_sample["summary_supernodes"] if row[0] == level]
        group_sizes = {row[1]: row[6] for row in links} | {
            row[3]: row[7] for row in links
        }
        assert (sum(group_sizes.values()), sum(row[8] for row in links)) == (
            node_count,
            edge_count,
        )

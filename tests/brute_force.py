"""Brute-force reference implementations of the library's algorithms, operating on lists of edge rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

from graphdigest import DegreeBand, MiningSettings


def hops(edges) -> dict[int, set[tuple[int, int]]]:
    """Build an undirected adjacency map from each node to its (edge id, neighbor) pairs."""
    adjacency = defaultdict(set)
    for edge_id, src, dst, *_ in edges:
        adjacency[src].add((edge_id, dst))
        adjacency[dst].add((edge_id, src))
    return adjacency


def neighbors(edges) -> dict[int, set[int]]:
    return defaultdict(
        set,
        {node: {dst for _, dst in incident} for node, incident in hops(edges).items()},
    )


def baskets(edges, band=DegreeBand()) -> dict[int, set[int]]:
    return {
        node: nbrs | {node}
        for node, nbrs in neighbors(edges).items()
        if band.lowest <= len(nbrs) <= band.highest
    }


def rules(transactions, min_count, min_confidence=0.5) -> set[tuple]:
    itemset_counts = Counter(
        subset
        for basket in transactions
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    mined_rules, total = set(), len(transactions)
    for itemset, freq in itemset_counts.items():
        for consequent in itemset if len(itemset) > 1 and freq >= min_count else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            confidence = freq / itemset_counts[antecedent]
            if confidence >= min_confidence:
                lift = confidence / (itemset_counts[(consequent,)] / total)
                mined_rules.add(
                    (antecedent, consequent, confidence, lift, freq / total)
                )
    return mined_rules


def get_rule_nodes(mined_rules) -> set[int]:
    return {
        node
        for antecedent, consequent, *_ in mined_rules
        for node in (*antecedent, consequent)
    }


def mine(node_count, edges, settings=MiningSettings()) -> tuple[int, set[tuple]]:
    """Return the final step and rules of the support threshold search, mining from scratch at every step."""
    transactions = list(baskets(edges, settings.band).values())
    support = settings.start_support
    for step in range(settings.max_steps + 1):
        mined_rules = rules(
            transactions,
            math.ceil(support * len(transactions)),
            settings.min_confidence,
        )
        if len(get_rule_nodes(mined_rules)) >= settings.coverage * node_count:
            break
        support /= settings.support_divisor
    return step, mined_rules


def paths(edges, sources, targets=None) -> list[tuple]:
    """Return all one- and two-edge paths from the sources as a sorted list of (node ids, edge ids)."""
    adjacency, all_paths = hops(edges), []
    for src in sources:
        for edge1, mid in adjacency[src]:
            all_paths.append(((src, mid), (edge1,)))
            all_paths += [
                ((src, mid, dst), (edge1, edge2))
                for edge2, dst in adjacency[mid]
                if edge2 != edge1
            ]
    return sorted(
        path for path in all_paths if targets is None or path[0][-1] in targets
    )


def compute_distances(edges, source) -> dict[int, int]:
    adjacency = neighbors(edges)
    distances = {source: 0}
    queue = [source]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def find_nearest_sources(edges, sources) -> dict[int, tuple[int, int]]:
    """Map each reachable node to (distance, nearest source), breaking ties by the smallest source id."""
    by_source = {source: compute_distances(edges, source) for source in sources}
    reachable = {node for dist in by_source.values() for node in dist}
    return {
        node: min((dist[node], src) for src, dist in by_source.items() if node in dist)
        for node in reachable
    }


def find_connected_components(node_ids, edges) -> set[tuple[int, int, int]]:
    subgraph_edges = [
        edge for edge in edges if edge[1] in node_ids and edge[2] in node_ids
    ]
    component_by_node = {}
    for node in node_ids:
        if node not in component_by_node:
            reachable = compute_distances(subgraph_edges, node)
            component_by_node.update(
                dict.fromkeys(reachable, (min(reachable), len(reachable)))
            )
    return {(node, *component) for node, component in component_by_node.items()}


def page_rank(edges) -> dict[int, float]:
    adj = neighbors(edges)
    scores = dict.fromkeys(adj, 1 / len(adj))
    for _ in range(20):
        scores = {
            node: 0.15 / len(adj)
            + 0.85 * sum(scores[nbr] / len(adj[nbr]) for nbr in adj[node])
            for node in adj
        }
    return scores


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

"""Shortest-path distances in hops from a set of source nodes, ignoring edge direction."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import symmetrize_links, neighbor_pairs
from graphdigest.operators.blocks import (
    BLOCK_ARCS,
    Arrival,
    Neighbors,
    SearchStrategy,
    partition_graph,
    search_blocks,
)
from graphdigest.runtime.files import Folder
from graphdigest.runtime.joins import lookup_join, union_all
from graphdigest.runtime.staging import (
    AppendOnlyLog,
    StagedFrame,
    keep,
    scratch_folder,
    stage,
    stage_parts,
)

# Sources in a graph's dense core reach each other within this many BFS levels. Beyond it, fall back to block search.
MAX_BFS_LEVELS = 5

WORD_BITS = 64


def _arcs(edges: DataFrame) -> DataFrame:
    return symmetrize_links(edges.where("src_id != dst_id")).drop("is_forward")


def _expand_frontier(
    arcs: DataFrame, frontier: StagedFrame, scratch: Folder
) -> tuple[StagedFrame, StagedFrame]:
    """Return the next BFS frontier and the distinct arcs not incident to the current one."""
    candidate_arcs = lookup_join(
        arcs, frontier.select("node_id AS neighbor_id"), "neighbor_id", "anti"
    )
    # Null out node_id on arcs leaving the frontier so they aggregate per target; other arcs are only deduplicated.
    merged = (
        lookup_join(candidate_arcs, frontier, "node_id", "left")
        .groupBy(F.expr("IF(hops IS NULL, node_id, NULL) AS node_id"), "neighbor_id")
        .agg(F.expr("min(hops) + 1 AS hops"), F.expr("min(nearest_id) AS nearest_id"))
    )
    reached, remaining = stage_parts(
        merged, "hops IS NOT NULL", "hops IS NULL", folder=scratch
    )
    return reached.select(
        "neighbor_id AS node_id", "hops", "nearest_id"
    ), remaining.select("node_id", "neighbor_id")


def _relax_nearest_sources(
    neighbors: Neighbors, known: list[Arrival], offers: list[Arrival]
) -> Iterator[Arrival]:
    """Propagate ``offers`` through a block and yield improved distances, breaking ties by the smaller source id."""
    best = defaultdict(lambda: (math.inf, math.inf))
    for node, hops, source in known:
        best[node] = min(best[node], (hops, source))
    queue = sorted((hops, source, node) for node, hops, source in offers)
    while queue:
        hops, source, node = heappop(queue)
        if (hops, source) < best[node]:
            best[node] = hops, source
            yield node, hops, source
            for neighbor in neighbors[node]:
                heappush(queue, (hops + 1, source, neighbor))


def _finish_in_blocks(
    arcs: StagedFrame, frontier: StagedFrame, scratch: Folder, block_arcs: int
) -> DataFrame:
    """Use block search to find the nearest source for the frontier and every node reachable from it."""
    blocks = partition_graph(arcs, scratch, block_arcs)
    arrivals = search_blocks(
        blocks, frontier.frame, SearchStrategy("min", _relax_nearest_sources), scratch
    )
    return (
        arrivals.groupBy("node_id")
        .agg(F.expr("min((hops, nearest_id)) AS best"))
        .selectExpr("node_id", "best.*")
    )


def nearest_sources(
    edges: DataFrame, sources: StagedFrame, block_arcs: int = BLOCK_ARCS
) -> DataFrame:
    """Return each reachable ``node_id`` with the ``hops`` to its nearest source, ``nearest_id`` (smallest on ties).

    Level-by-level BFS covers the dense core of the graph, continuing while each level doubles the frontier
    or halves the unexplored arcs. The sparse remainder is partitioned into blocks of about ``block_arcs``
    arcs, so that one iteration traverses a whole block.
    """
    frontier = sources.select("node_id", "0 AS hops", "node_id AS nearest_id")
    arcs = _arcs(edges)
    unexplored_count = math.inf
    levels = []
    with scratch_folder(edges.sparkSession) as scratch:
        while True:
            levels.append(frontier.frame)
            next_frontier, remaining = _expand_frontier(arcs, frontier, scratch)
            if not next_frontier.rows:
                break
            if (
                next_frontier.rows < 2 * frontier.rows
                and 2 * remaining.rows > unexplored_count
            ):
                levels.append(
                    _finish_in_blocks(remaining, next_frontier, scratch, block_arcs)
                )
                break
            frontier, arcs, unexplored_count = (
                next_frontier,
                remaining.frame,
                remaining.rows,
            )
        return keep(union_all(*levels))


def _words_to_bitset(words: list[int]) -> int:
    """Combine signed words, least significant first, into one bitset."""
    return sum(word % 2**WORD_BITS << WORD_BITS * i for i, word in enumerate(words))


def _bitset_to_words(bitset: int, word_count: int) -> list[int]:
    """Split a bitset into ``word_count`` signed words, least significant first."""
    sign_bit = 2 ** (WORD_BITS - 1)
    return [
        ((bitset >> WORD_BITS * i) + sign_bit) % (2 * sign_bit) - sign_bit
        for i in range(word_count)
    ]


def _bit_or_words(word_cols: list[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'bit_or({word})' for word in word_cols)}) AS seen"
    )


def _filter_unvisited(
    candidates: StagedFrame, visits: DataFrame, word_cols: list[str]
) -> DataFrame:
    """Clear the bits of sources that already visited each candidate's node, and drop candidates with no bits left."""
    seen = (
        lookup_join(visits, candidates.select("node_id"), "node_id", "semi")
        .groupBy("node_id")
        .agg(_bit_or_words(word_cols))
    )
    unseen_sql = ", ".join(
        f"{word} & ~coalesce(seen[{i}], 0)" for i, word in enumerate(word_cols)
    )
    masked = candidates.frame.join(seen, "node_id", "left").selectExpr(
        "node_id", "hops", f"array({unseen_sql}) AS bits"
    )
    # Filter on the array: filtering the word columns would make the optimiser infer exponentially many constraints.
    return masked.where("exists(bits, word -> word != 0)").selectExpr(
        "node_id", "hops", *(f"bits[{i}] AS {word}" for i, word in enumerate(word_cols))
    )


def _multi_source_bfs(
    arcs: DataFrame,
    indexed_sources: StagedFrame,
    initial_state: DataFrame,
    scratch: Folder,
) -> DataFrame | None:
    """Run BFS from all sources and return the arrivals, or ``None`` if it would exceed ``MAX_BFS_LEVELS``.

    Stops once all sources with an active search have reached each other.
    """
    word_cols = initial_state.columns[2:]
    arrivals = AppendOnlyLog(scratch, initial_state.schema)
    reached_by = defaultdict(int)
    frontier, level = arrivals.add(initial_state), 0
    while frontier.rows:
        # Collects at most one row per source, plus one with a null number for all non-source nodes.
        by_source, active = (
            lookup_join(frontier.frame, indexed_sources, "node_id", "left").groupBy(
                "number"
            ),
            0,
        )
        for source_index, words in by_source.agg(_bit_or_words(word_cols)).collect():
            active |= _words_to_bitset(words)
            reached_by[source_index] |= _words_to_bitset(words)
        if all(
            not active & ~reached_by[i]
            for i in range(indexed_sources.rows)
            if active >> i & 1
        ):
            break
        if (level := level + 1) > MAX_BFS_LEVELS:
            return None
        candidates = lookup_join(arcs, frontier, "node_id").selectExpr(
            "neighbor_id AS node_id", "hops + 1 AS hops", *word_cols
        )
        merged = candidates.groupBy("node_id", "hops").agg(
            *(F.expr(f"bit_or({word}) AS {word}") for word in word_cols)
        )
        frontier = arrivals.add(
            _filter_unvisited(stage(merged, scratch), arrivals.read(), word_cols)
        )
    return arrivals.read()


def _relax_multi_source(
    neighbors: Neighbors, known: list[Arrival], offers: list[Arrival]
) -> Iterator[Arrival]:
    """Propagate ``offers`` through a block and yield the arrivals that improve on ``known``.

    Searches that reach a node at the same distance are merged into one bitset and expanded together.
    """
    queue = sorted(
        (hops, node, is_candidate, _words_to_bitset(words))
        for is_candidate, arrivals in ((False, known), (True, offers))
        for node, hops, *words in arrivals
    )
    seen = defaultdict(int)
    while queue:
        hops, node, is_candidate, source_bits = heappop(queue)
        while queue and queue[0][:3] == (hops, node, is_candidate):
            source_bits |= heappop(queue)[3]
        new_bits = source_bits & ~seen[node]
        seen[node] |= source_bits
        if is_candidate and new_bits:
            yield node, hops, *_bitset_to_words(new_bits, len(offers[0]) - 2)
            for neighbor in neighbors[node]:
                if new_bits & ~seen[neighbor]:
                    heappush(queue, (hops + 1, neighbor, True, new_bits))


def _init_source_bitsets(indexed_sources: StagedFrame) -> DataFrame:
    """Return a zero-hop arrival per source with only its own bit set. The word columns hold one bit per source."""
    source_bit = f"shiftleft(1L, number % {WORD_BITS})"
    word_indices = range(indexed_sources.rows // WORD_BITS + 1)
    word_exprs = [
        f"IF(number div {WORD_BITS} = {i}, {source_bit}, 0L) AS word{i}"
        for i in word_indices
    ]
    return indexed_sources.frame.selectExpr("node_id", "0 AS hops", *word_exprs)


def pairwise_distances(
    edges: DataFrame, sources: StagedFrame, block_arcs: int = BLOCK_ARCS
) -> DataFrame:
    """Return ``low_id``, ``high_id`` and ``hops`` (null if unreachable) for each pair in a small set of sources.

    All searches run together, as in Then et al., "The More the Merrier: Efficient Multi-Source Graph
    Traversal" (2014). The edges are read once. If some sources are far apart, falls back to block search,
    where one iteration traverses a whole block of about ``block_arcs`` arcs.
    """
    indexed_sources = stage(
        sources.frame.selectExpr(
            "node_id", "row_number() OVER (ORDER BY node_id) - 1 AS number"
        )
    )
    initial_state = _init_source_bitsets(indexed_sources)
    low_index_expr = "explode(sequence(0, number - 1)) AS low"
    with scratch_folder(edges.sparkSession) as scratch:
        arcs = stage(
            neighbor_pairs(edges.where("src_id != dst_id")).select(
                "node_id", "neighbor_id"
            ),
            scratch,
        )
        arrivals = _multi_source_bfs(
            arcs.frame, indexed_sources, initial_state, scratch
        )
        if arrivals is None:
            blocks = partition_graph(arcs, scratch, block_arcs)
            arrivals = search_blocks(
                blocks,
                initial_state,
                SearchStrategy("bit_or", _relax_multi_source),
                scratch,
                reports_all=False,
            )
        source_arrivals = lookup_join(arrivals, indexed_sources, "node_id")
        source_arrivals = source_arrivals.select(
            "number", "hops", F.array(*initial_state.columns[2:]).alias("searches")
        )
        is_reached = f"getbit(searches[low div {WORD_BITS}], low % {WORD_BITS}) = 1"
        by_pair = (
            source_arrivals.where("number > 0")
            .selectExpr("*", low_index_expr)
            .groupBy("number", "low")
        )
        distances = keep(
            by_pair.agg(F.expr(f"min(IF({is_reached}, hops, NULL)) AS hops"))
        )
    with_low_ids = lookup_join(
        distances, indexed_sources.select("number AS low", "node_id AS low_id"), "low"
    )
    return lookup_join(with_low_ids, indexed_sources, "number").selectExpr(
        "low_id", "node_id AS high_id", "hops"
    )

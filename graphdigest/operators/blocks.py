"""Block-centric graph search, which traverses a whole block in each superstep.

A search that advances one edge per superstep is slow on high-diameter regions such as chains, ladders and grids. Here
the graph is partitioned into blocks of bounded size that keep neighbours together. Each task runs the search to a fixed
point within its block and only cross-block messages are exchanged, so the number of supersteps depends on the blocks
on a path rather than its edges. See Tian et al., "From 'Think Like a Vertex' to 'Think Like a Graph'" (2013).
The result does not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from graphdigest.operators.components import bounded_regions
from graphdigest.runtime.files import Folder
from graphdigest.runtime.joins import (
    many_to_many_join,
    lookup_join,
    semi_join,
    union_all,
)
from graphdigest.runtime.staging import (
    AppendOnlyLog,
    StagedFrame,
    keep,
    stage,
    stage_parts,
)
from graphdigest.runtime.workers import add_library_to_worker_path

# Approximate maximum number of arcs that one task holds in memory.
BLOCK_ARCS = 400_000

# Regions small enough for this many to fit in a block are hash-partitioned; with so many, block sizes stay balanced.
REGIONS_PER_SHARED_BLOCK = 16

# A node id, its hop count, and the payload values that the search propagates to it.
Arrival = tuple[int, ...]
Neighbors = Mapping[int, list[int]]


class SearchStrategy(NamedTuple):
    """The algorithm-specific parts of a search.

    ``merge`` names the SQL aggregate for payloads that reach a node with the same hop count. ``settle`` takes a block's
    adjacency lists, previous arrivals and incoming messages, and yields every arrival that improves on previous ones.
    """

    merge: str
    settle: Callable[[Neighbors, list[Arrival], list[Arrival]], Iterator[Arrival]]


@dataclass(frozen=True)
class PartitionedGraph:
    """Each node's ``block`` assignment, the intra-block arcs, and the cross-block arcs keyed by target ``block``."""

    members: StagedFrame
    inner: StagedFrame
    crossing: StagedFrame


def partition_graph(
    arcs: StagedFrame, scratch: Folder, block_arcs: int = BLOCK_ARCS
) -> PartitionedGraph:
    """Partition a graph whose ``arcs`` list every link in both directions, as ``node_id`` and ``neighbor_id``.

    A hub gets its own block. All its arcs are then cross-block, so no single task has to hold them.
    """
    if block_arcs < 1:
        raise ValueError("A block must hold at least one arc.")
    degrees = stage(
        arcs.frame.groupBy("node_id").agg(F.expr("count(*) AS weight")), scratch
    )
    if arcs.rows <= block_arcs:
        assignments = degrees.select("node_id", "0L AS block")
    else:
        regions = keep(
            bounded_regions(
                degrees, arcs.frame.toDF("src_id", "dst_id"), block_arcs, scratch
            ),
            scratch,
        )
        region_weights = regions.groupBy("leader").agg(F.expr("sum(weight) AS total"))
        large_regions = stage(
            region_weights.where(f"total * {REGIONS_PER_SHARED_BLOCK} > {block_arcs}"),
            scratch,
        )
        shared_block_sql = (
            f"pmod(xxhash64(leader), {math.ceil(arcs.rows / block_arcs)})"
        )
        block_sql = f"IF(total IS NULL, {shared_block_sql}, xxhash64(leader)) AS block"
        assignments = stage(
            lookup_join(regions, large_regions, "leader", "left").selectExpr(
                "node_id", block_sql
            ),
            scratch,
        )
    assigned_arcs = lookup_join(
        arcs.frame, assignments.select("node_id", "block AS from_block"), "node_id"
    )
    assigned_arcs = lookup_join(
        assigned_arcs,
        assignments.select("node_id AS neighbor_id", "block"),
        "neighbor_id",
    )
    parts = stage_parts(
        assigned_arcs, "block = from_block", "block != from_block", folder=scratch
    )
    return PartitionedGraph(
        assignments, *(part.select("block", "node_id", "neighbor_id") for part in parts)
    )


def _search_within_blocks(
    df: DataFrame, template_df: DataFrame, strategy: SearchStrategy, reports_all: bool
) -> DataFrame:
    """Run the search within each block of ``df`` and return the new arrivals with the schema of ``template_df``."""
    schema = to_arrow_schema(template_df.schema)

    def search_block(table: pa.Table) -> pa.Table:
        def get_rows(kind: str, *columns: str) -> list[tuple]:
            filtered = table.filter(pc.field("kind") == kind)
            return list(zip(*(filtered[column].to_pylist() for column in columns)))

        neighbors = defaultdict(list)
        tracked_nodes = set(get_rows("watched", "node_id"))
        for node, neighbor in get_rows("arc", "node_id", "neighbor_id"):
            neighbors[node].append(neighbor)
        arrivals = strategy.settle(
            neighbors,
            *(get_rows(kind, *schema.names[1:]) for kind in ("known", "offer")),
        )
        block = table["block"][0].as_py()
        results = [
            (block, *arrival)
            for arrival in arrivals
            if reports_all or arrival[:1] in tracked_nodes
        ]
        return (
            pa.table(list(zip(*results)), schema=schema)
            if results
            else schema.empty_table()
        )

    add_library_to_worker_path(df.sparkSession)
    return df.groupBy("block").applyInArrow(search_block, template_df.schema)


def search_blocks(
    graph: PartitionedGraph,
    sources: DataFrame,
    strategy: SearchStrategy,
    scratch: Folder,
    reports_all: bool = True,
) -> DataFrame:
    """Search from ``sources`` (``node_id``, ``hops`` and payload columns) and return them with all arrivals.

    Superseded arrivals remain in the result. If ``reports_all`` is false, only arrivals at source nodes and block
    boundaries are kept. Each superstep shuffles only the blocks that receive messages.
    """
    payload_cols = sources.columns[2:]
    columns = ("block", "node_id", "hops", *payload_cols)
    static_rows = graph.inner.frame.selectExpr("*", "'arc' AS kind")
    messages = stage(
        lookup_join(sources, graph.members, "node_id").select(*columns), scratch
    )
    if not reports_all:
        boundary_nodes = graph.crossing.frame.selectExpr(
            "block", "neighbor_id AS node_id"
        )
        tracked_nodes = keep(
            union_all(
                boundary_nodes, messages.frame.select("block", "node_id")
            ).distinct(),
            scratch,
        )
        static_rows = union_all(
            static_rows, tracked_nodes.selectExpr("*", "'watched' AS kind")
        )
    arrival_log = AppendOnlyLog(scratch, messages.frame.schema)
    while messages.rows:
        active_blocks = semi_join(
            union_all(
                static_rows, arrival_log.read().selectExpr("*", "'known' AS kind")
            ),
            messages,
            "block",
        )
        search_input = union_all(
            active_blocks, messages.frame.selectExpr("*", "'offer' AS kind")
        )
        arrivals = arrival_log.add(
            _search_within_blocks(search_input, messages.frame, strategy, reports_all)
        )
        if not (arrivals.rows and graph.crossing.rows):
            break
        outgoing = many_to_many_join(
            graph.crossing, arrivals.select(*sources.columns), "node_id", scatter=False
        )
        by_target = outgoing.groupBy(
            "block", F.expr("neighbor_id AS node_id"), F.expr("hops + 1 AS hops")
        )
        messages = stage(
            by_target.agg(
                *(F.expr(f"{strategy.merge}({col}) AS {col}") for col in payload_cols)
            ),
            scratch,
        )
    return union_all(sources, arrival_log.read().drop("block"))

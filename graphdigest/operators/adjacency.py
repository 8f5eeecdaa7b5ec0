"""Undirected adjacency views of the edges, the basis of every graph traversal.

A DataFrame may hold several graphs, identified by a zero-based integer column ``graph_no``.
Mining and path operators preserve that column when present, so one job processes all graphs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.runtime.joins import JoinSide, semi_join
from graphdigest.settings import DegreeBand

GRAPH_COLUMN = "graph_no"


def graph_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify a row's graph, or an empty list for a single graph."""
    return [GRAPH_COLUMN] if GRAPH_COLUMN in df.columns else []


def per_graph_value_sql(values: Sequence[int]) -> str:
    """Return a SQL expression that selects the element of ``values`` for a row's graph."""
    if len(values) < 2:
        return f"{values[0] if values else 0}L"
    return f"array({', '.join(f'{value}L' for value in values)})[{GRAPH_COLUMN}]"


def symmetrize_links(links: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert ``src_id`` and ``dst_id`` to ``node_id``, ``neighbor_id`` and ``is_forward`` in a single scan.

    Each link produces one row per direction; a self-loop produces only one.
    """
    directed = links.selectExpr("*", "explode(array(true, false)) AS is_forward").where(
        "is_forward OR src_id != dst_id"
    )
    return directed.selectExpr(
        "IF(is_forward, src_id, dst_id) AS node_id",
        "IF(is_forward, dst_id, src_id) AS neighbor_id",
        "is_forward",
        *passthrough_cols,
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Return every hop: an edge, with ``edge_id`` and ``edge_type``, traversed from ``node_id`` to ``neighbor_id``."""
    return symmetrize_links(edges, *graph_key(edges), "edge_id", "edge_type")


def hops_from(edges: DataFrame, sources: JoinSide, exact: bool = True) -> DataFrame:
    """Return each hop out of a ``node_id`` in ``sources`` once. Unless ``exact``, a few false positives may remain.

    To avoid a full edge scan, ``edges`` may be a previous result that covers these sources. The same applies to
    every operator that only traverses outward from given nodes.
    """
    hops = (
        edges if "neighbor_id" in edges.columns else adjacency(edges).drop("is_forward")
    )
    return semi_join(hops, sources, [*graph_key(edges), "node_id"], exact)


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Return one row per ``node_id`` and distinct ``neighbor_id``, with the ``edge_count`` between them.

    Pairs are grouped by both endpoints before being symmetrized, which halves the shuffle and avoids skew from hubs.
    """
    graph_cols = graph_key(edges)
    undirected = edges.selectExpr(
        *graph_cols,
        "least(src_id, dst_id) AS src_id",
        "greatest(src_id, dst_id) AS dst_id",
    )
    links = undirected.groupBy(*graph_cols, "src_id", "dst_id").agg(
        F.expr("count(*) AS edge_count")
    )
    return symmetrize_links(links, *graph_cols, "edge_count").drop("is_forward")


def with_neighbor_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's number of distinct neighbours as ``neighbor_count``."""
    counts = (
        neighbor_pairs(edges)
        .groupBy("node_id")
        .agg(F.expr("count(*) AS neighbor_count"))
    )
    return nodes.join(counts, "node_id", "left").fillna({"neighbor_count": 0})


def degree_bands(
    nodes: DataFrame, edges: DataFrame, band: DegreeBand = DegreeBand()
) -> DataFrame:
    """Classify each node's ``neighbor_count`` as below, inside or above the degree band."""
    return with_neighbor_counts(nodes, edges).selectExpr(
        "node_id",
        "neighbor_count",
        f"""CASE WHEN neighbor_count < {band.lowest} THEN 'below'
                 WHEN neighbor_count > {band.highest} THEN 'above'
                 ELSE 'inside' END AS band""",
    )

"""Build baskets for association rule mining from node neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.operators.adjacency import adjacency, graph_key, neighbor_pairs
from graphdigest.runtime.staging import StagedFrame, stage
from graphdigest.settings import DegreeBand


def collect_capped_neighbors(pairs: DataFrame, band: DegreeBand) -> DataFrame:
    """Collect distinct pairs into a sorted ``neighbors`` array per ``node_id``, capped at ``band.highest + 1``.

    The extra neighbour is enough to show that a node is above the band. Spark also applies the limit in each
    task before the shuffle, so a hub's edges never all end up in one task or one array.
    """
    key_cols = [*graph_key(pairs), "node_id"]
    partition_by = f"PARTITION BY {', '.join(key_cols)}"
    ranked = pairs.selectExpr(
        "*", f"row_number() OVER ({partition_by} ORDER BY neighbor_id) AS place"
    )
    collected = ranked.where(f"place <= {band.highest + 1}").selectExpr(
        "*", f"collect_list(neighbor_id) OVER ({partition_by}) AS neighbors"
    )
    return collected.where("place = 1").selectExpr(
        *key_cols, "sort_array(neighbors) AS neighbors"
    )


def in_degree_band_sql(neighbors: str, band: DegreeBand) -> str:
    """Return a SQL predicate for whether the size of a ``collect_capped_neighbors`` array is within the band."""
    return f"array_size({neighbors}) BETWEEN {band.lowest} AND {band.highest}"


def basket_items_sql(neighbors: str) -> str:
    """Return SQL for the sorted set of a node and its neighbours. A node with a self-loop appears only once."""
    return f"IF(array_contains({neighbors}, node_id), {neighbors}, sort_array(array_append({neighbors}, node_id)))"


def neighborhoods_to_baskets(neighborhoods: DataFrame, band: DegreeBand) -> DataFrame:
    """Convert the output of ``collect_capped_neighbors`` to ``node_id`` and ``items`` for nodes in the band."""
    in_band = neighborhoods.where(in_degree_band_sql("neighbors", band))
    return in_band.selectExpr(
        *graph_key(in_band), "node_id", f"{basket_items_sql('neighbors')} AS items"
    )


def node_baskets(edges: DataFrame, band: DegreeBand = DegreeBand()) -> DataFrame:
    """Return one basket per node in the degree band: ``node_id`` and ``items`` (the node and its neighbours)."""
    return neighborhoods_to_baskets(
        collect_capped_neighbors(neighbor_pairs(edges), band), band
    )


def label_baskets(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one basket per node, containing its labels (``label:...``) and incident edge types (``edge:...``)."""
    incident_edges = adjacency(edges).selectExpr("node_id", "edge_type")
    edge_types = incident_edges.groupBy("node_id").agg(
        F.expr("collect_set(concat('edge:', edge_type)) AS types")
    )
    items_sql = "concat(transform(labels, label -> concat('label:', label)), coalesce(types, array()))"
    nodes_with_types = nodes.join(edge_types, "node_id", "left")
    return nodes_with_types.selectExpr(
        "node_id", f"array_distinct(array_compact({items_sql})) AS items"
    )


def sample_baskets(baskets: StagedFrame, sample_size: int) -> StagedFrame:
    """Sample about ``sample_size`` baskets, or return all of them if there are at most that many.

    Sampling uses a hash of ``node_id``, so it is uniform and independent of row order.
    """
    if baskets.rows <= sample_size:
        return baskets
    return stage(
        baskets.frame.where(f"pmod(xxhash64(node_id), {baskets.rows}L) < {sample_size}")
    )

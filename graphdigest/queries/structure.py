"""Reports on graph structure and connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphdigest.graph import StoredGraph
from graphdigest.operators import components, profiling
from graphdigest.operators.adjacency import adjacency, degree_bands, neighbor_pairs
from graphdigest.operators.distances import nearest_sources, pairwise_distances
from graphdigest.operators.labeling import predict_labels
from graphdigest.sources.tables import Tables


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nodes and edges, including isolated nodes."""
    tables = Tables(spark, folder)
    return profiling.graph_size(tables.nodes, tables.edges)


def undirected_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each edge in both directions. Self-loops appear once."""
    hops = adjacency(Tables(spark, folder).edges)
    return hops.selectExpr(
        "edge_id", "node_id", "neighbor_id", "edge_type", "is_forward"
    )


def neighbor_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per distinct (node, neighbour) pair, with its edge count."""
    return neighbor_pairs(Tables(spark, folder).edges)


def degree_band(spark: SparkSession, folder: str) -> DataFrame:
    """Count each node's distinct neighbours and report whether the node qualifies for a basket."""
    tables = Tables(spark, folder)
    return degree_bands(tables.nodes, tables.edges)


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the neighbour count per node type, to help choose the degree band."""
    tables = Tables(spark, folder)
    return profiling.estimate_degree_quantiles(tables.nodes, tables.edges)


def schema_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Count the edges by edge type and endpoint node types."""
    tables = Tables(spark, folder)
    return profiling.schema_graph(tables.nodes, tables.edges)


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the graph's connected components, to identify those that no summary path reaches."""
    tables = Tables(spark, folder)
    return components.graph_components(tables.nodes, tables.edges)


def distance_to_rule_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's nearest rule node and hop count, to measure its distance from the summary."""
    graph = StoredGraph(spark, folder)
    distances = nearest_sources(graph.edges, graph.rule_nodes)
    return graph.nodes.join(distances, "node_id", "left").selectExpr(
        "node_id", "hops", "nearest_id"
    )


def rule_node_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise distances between rule nodes, including those beyond the summary's two-hop limit."""
    graph = StoredGraph(spark, folder)
    return pairwise_distances(graph.edges, graph.rule_nodes)


def predict_node_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict labels for unlabelled nodes and a 20% holdout of labelled nodes, based on their edges."""
    tables = Tables(spark, folder)
    return predict_labels(tables.nodes, tables.edges)

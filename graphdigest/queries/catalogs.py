"""Reports on labels, properties and node names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphdigest.functions.properties import sorted_properties
from graphdigest.graph import StoredGraph
from graphdigest.operators import nodes, profiling
from graphdigest.operators.catalog import audit_catalog, declared_properties
from graphdigest.plans.catalogs import (
    export_edge_catalog,
    export_node_catalog,
    store_catalog,
)
from graphdigest.runtime.staging import new_staging_path
from graphdigest.sources.tables import CATALOG, Tables


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the ordered label catalog, including each label's properties and naming property."""
    return store_catalog(
        Tables(spark, folder), new_staging_path(spark, "catalog")
    ).read(CATALOG)


def catalog_edge_types(spark: SparkSession, folder: str) -> DataFrame:
    """List the declared properties of each edge type."""
    return declared_properties(Tables(spark, folder)["edge_types"], "edge_type")


def discover_node_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the label catalog from the nodes and export it to CSV."""
    return export_node_catalog(
        Tables(spark, folder).nodes, new_staging_path(spark, "catalog")
    )


def discover_edge_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the endpoint labels and properties of each edge type and export them to CSV."""
    tables = Tables(spark, folder)
    return export_edge_catalog(
        tables.nodes, tables.edges, new_staging_path(spark, "catalog")
    )


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each label's declared properties with those found on its nodes."""
    graph = StoredGraph(spark, folder)
    return audit_catalog(graph.nodes, graph.catalog)


def property_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nodes with populated, placeholder and missing values per label and property."""
    return profiling.property_completeness(Tables(spark, folder).nodes)


def approx_property_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct value count per label and property to find properties that identify nodes."""
    return profiling.estimate_property_cardinality(Tables(spark, folder).nodes)


def nodes_by_label(
    spark: SparkSession, folder: str, label: str = "Person"
) -> DataFrame:
    """Return the nodes with the given label."""
    return nodes.nodes_with_label(Tables(spark, folder).nodes, label).withColumn(
        "props", sorted_properties()
    )


def clean_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Remove ``unknown`` placeholder values from all node properties."""
    return nodes.clean_properties(Tables(spark, folder).nodes)


def node_display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's display name, as used in summary texts."""
    graph = StoredGraph(spark, folder)
    return nodes.display_names(graph.nodes, graph.naming)


def node_captions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's caption, as used in summary paths."""
    graph = StoredGraph(spark, folder)
    return nodes.node_captions(graph.nodes, graph.naming)


def namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate node names within each label, which make interest matching ambiguous."""
    graph = StoredGraph(spark, folder)
    return nodes.find_duplicate_names(nodes.node_names(graph.nodes, graph.naming))

"""Store a graph's declared catalog, or generate catalog files for a graph that has none."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame

from graphdigest.operators.catalog import (
    declared_labels,
    discover_edge_types,
    discover_labels,
    find_unserializable_names,
)
from graphdigest.runtime.staging import keep
from graphdigest.sources.catalog_files import (
    build_edge_catalog_files,
    build_node_catalog_files,
    publish_catalog,
)
from graphdigest.sources.store import Store, overwrite
from graphdigest.sources.tables import CATALOG, Tables

# Maximum number of unserializable names to list in a warning.
MAX_NAMES_IN_WARNING = 20


def store_catalog(tables: Tables, graph_folder: str) -> Store:
    """Load the label list and node types from tables or CSV files into the catalog table of a graph's folder."""
    catalog = declared_labels(tables["node_labels"], tables["node_types"])
    return Store.open(tables.spark, graph_folder).commit(
        **{CATALOG: overwrite(catalog)}
    )


def _validate_catalog(catalog: DataFrame, name_col: str) -> DataFrame:
    catalog = keep(catalog)
    if (
        unserializable := find_unserializable_names(catalog, name_col)
        .orderBy("entry", "property")
        .take(MAX_NAMES_IN_WARNING)
    ):
        names = ", ".join(
            repr(entry if key is None else f"{entry}.{key}")
            for entry, key in unserializable
        )
        warnings.warn(
            f"Catalog files cannot hold some names, which will not read back as they are: {names}."
        )
    return catalog


def export_node_catalog(nodes: DataFrame, output: str) -> DataFrame:
    """Derive the label catalog from the nodes, publish it as two CSV files and return it."""
    catalog = _validate_catalog(discover_labels(nodes), "label")
    publish_catalog(
        Store.open(nodes.sparkSession, output), build_node_catalog_files(catalog)
    )
    return catalog


def export_edge_catalog(nodes: DataFrame, edges: DataFrame, output: str) -> DataFrame:
    """Derive the edge-type catalog from the graph, publish it as a CSV file and return it."""
    catalog = _validate_catalog(discover_edge_types(nodes, edges), "edge_type")
    publish_catalog(
        Store.open(nodes.sparkSession, output), build_edge_catalog_files(catalog)
    )
    return catalog


def export_catalogs(nodes: DataFrame, edges: DataFrame, output: str) -> DataFrame:
    """Publish the label and edge-type catalogs in one commit, and return the label catalog."""
    labels = _validate_catalog(discover_labels(nodes), "label")
    edge_types = _validate_catalog(discover_edge_types(nodes, edges), "edge_type")
    publish_catalog(
        Store.open(nodes.sparkSession, output),
        build_node_catalog_files(labels) | build_edge_catalog_files(edge_types),
    )
    return labels

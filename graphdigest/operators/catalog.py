"""Catalogs of labels and edge types, either declared in files or inferred from the graph.

A catalog has one row per label or type. It describes the schema and does not grow with the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdigest.functions.naming import EXPLODE_LABELS_SQL
from graphdigest.functions.properties import default_property, parse_property_list
from graphdigest.operators.adjacency import graph_key
from graphdigest.runtime.joins import lookup_join, union_all

# Header value of the label list, skipped on any line where it appears.
LABEL_HEADER = "label"

_USED_KEYS = "map_keys(map_filter(props, (key, value) -> value IS NOT NULL))"


def declared_labels(node_labels: DataFrame, node_types: DataFrame) -> DataFrame:
    """Return ``label``, ``pos``, ``properties`` and ``default_property`` from the lines of the two files.

    Labels are ordered by first occurrence. If a label has several property lines, the first is used.
    """
    lines = union_all(
        node_labels.where(f"label != '{LABEL_HEADER}'").selectExpr(
            "label", "line_no AS listed_on"
        ),
        node_types.where("line_no > 1").selectExpr(
            "label", "line_no AS typed_on", "property_list"
        ),
    )
    # Both files are small, so coalesce to one partition to avoid a shuffle.
    labels = (
        lines.coalesce(1)
        .groupBy("label")
        .agg(
            F.expr("min(listed_on) AS listed_on"),
            F.expr("min_by(property_list, typed_on) AS property_list"),
        )
    )
    catalog = labels.where("listed_on IS NOT NULL").select(
        "label",
        F.expr("row_number() OVER (ORDER BY listed_on) - 1 AS pos"),
        parse_property_list("property_list").alias("properties"),
    )
    return catalog.withColumn("default_property", default_property("properties"))


def declared_properties(lines: DataFrame, key_col: str) -> DataFrame:
    """Return the ``properties`` for each ``key_col`` value in a types file, using the last line per key."""
    entries = lines.where(f"line_no > 1 AND {key_col} IS NOT NULL")
    last_entries = entries.groupBy(key_col).agg(
        F.expr("max_by(property_list, line_no) AS property_list")
    )
    return last_entries.select(
        key_col, parse_property_list("property_list").alias("properties")
    )


def property_usage(nodes: DataFrame) -> DataFrame:
    """Count nodes per ``label`` and non-null ``property``. The row with a null property holds the label's total."""
    graph_cols = graph_key(nodes)
    labelled = nodes.selectExpr(*graph_cols, "props", EXPLODE_LABELS_SQL)
    occurrences = labelled.selectExpr(
        *graph_cols, "label", f"explode(array_append({_USED_KEYS}, NULL)) AS property"
    )
    return occurrences.groupBy(*graph_cols, "label", "property").agg(
        F.expr("count(*) AS node_count")
    )


def discover_labels(nodes: DataFrame) -> DataFrame:
    """Infer the label catalog from the nodes, in alphabetical order and with each label's ``node_count``."""
    graph_cols = graph_key(nodes)
    labels = (
        property_usage(nodes)
        .groupBy(*graph_cols, "label")
        .agg(
            F.expr("max(node_count) AS node_count"),
            F.expr("sort_array(collect_list(property)) AS properties"),
        )
    )
    partition_by = f"PARTITION BY {graph_cols[0]}" if graph_cols else ""
    return labels.select(
        *graph_cols,
        "label",
        F.expr(f"row_number() OVER ({partition_by} ORDER BY label) - 1 AS pos"),
        "node_count",
        "properties",
        default_property("properties").alias("default_property"),
    )


def discover_edge_types(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Infer the edge-type catalog: each type's ``edge_count``, source and target labels, and properties."""
    endpoints = edges.selectExpr(
        "edge_type", "stack(2, 'source', src_id, 'target', dst_id) AS (facet, node_id)"
    ).distinct()
    labels = endpoints.join(nodes, "node_id").selectExpr(
        "edge_type", "facet", "explode(labels) AS value"
    )
    keys = edges.selectExpr(
        "edge_type",
        "'key' AS facet",
        f"explode(array_append({_USED_KEYS}, NULL)) AS value",
    )
    facet_counts = (
        labels.unionByName(keys)
        .groupBy("edge_type", "facet", "value")
        .agg(F.expr("count(*) AS uses"))
    )
    facet_columns = {
        "source": "source_labels",
        "target": "target_labels",
        "key": "properties",
    }
    return facet_counts.groupBy("edge_type").agg(
        F.expr("max(uses) FILTER (WHERE facet = 'key') AS edge_count"),
        *(
            F.expr(
                f"sort_array(collect_list(value) FILTER (WHERE facet = '{facet}')) AS {column}"
            )
            for facet, column in facet_columns.items()
        ),
    )


def find_unserializable_names(catalog: DataFrame, key_col: str) -> DataFrame:
    """Return names that cannot round-trip through catalog files, as ``entry`` (from ``key_col``) and ``property``.

    Parsing alters a property that contains a comma or bracket, or has leading or trailing whitespace. A null property
    marks an entry that would be skipped: one with an empty name, or a label equal to the header.
    """
    skipped_names_sql = f"'', '{LABEL_HEADER}'" if key_col == "label" else "''"
    exploded = catalog.selectExpr(
        f"{key_col} AS entry", "explode(array_append(properties, NULL)) AS property"
    )
    fails_round_trip = parse_property_list("property") != F.array("property")
    return exploded.where(
        F.when(
            F.isnull("property"), F.expr(f"entry IN ({skipped_names_sql})")
        ).otherwise(fails_round_trip)
    )


def audit_catalog(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report whether each label and property pair is declared, used by nodes, or both."""
    pairs = union_all(
        property_usage(nodes).where("property IS NOT NULL"),
        catalog.selectExpr(
            "label", "explode(properties) AS property", "0L AS node_count"
        ),
    )
    counts = pairs.groupBy("label", "property").agg(
        F.expr("sum(node_count) AS node_count")
    )
    return lookup_join(
        counts,
        catalog.selectExpr("label", "properties", "default_property"),
        "label",
        "left",
    ).selectExpr(
        "label",
        "property",
        "node_count",
        """CASE WHEN properties IS NULL THEN 'unknown_label'
                WHEN node_count = 0 THEN 'unused'
                WHEN array_contains(properties, property) THEN 'ok'
                ELSE 'undeclared' END AS status""",
        "property <=> default_property AS is_default",
    )

"""Filter nodes and derive their names, captions and cleaned properties."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdigest.functions.naming import (
    EXPLODE_LABELS_SQL,
    UNKNOWN_NAME,
    Naming,
    caption_label,
    caption_name,
    node_kind,
)
from graphdigest.functions.properties import known_properties, placeholder_count
from graphdigest.operators.adjacency import GRAPH_COLUMN, graph_key
from graphdigest.operators.catalog import discover_labels
from graphdigest.runtime.joins import JoinSide, lookup_join, semi_join, union_all
from graphdigest.runtime.staging import stage


def nodes_with_label(nodes: DataFrame, label: str) -> DataFrame:
    """Return the nodes whose ``labels`` array contains an exact match for ``label``."""
    return nodes.where(F.array_contains("labels", label))


def nodes_with_ids(nodes: DataFrame, ids: JoinSide) -> DataFrame:
    """Return the nodes whose ``node_id`` is in ``ids``."""
    return semi_join(nodes, ids, [*graph_key(nodes), "node_id"])


def clean_properties(nodes: DataFrame) -> DataFrame:
    """Remove placeholder values from each node's ``props`` and report the number removed as ``dropped_count``."""
    return nodes.select(
        "node_id",
        known_properties().alias("props"),
        placeholder_count().alias("dropped_count"),
    )


def node_kinds(nodes: DataFrame) -> DataFrame:
    """Return ``node_id`` and ``node_kind``: the first label, or an empty string if there is none."""
    return nodes.select("node_id", node_kind().alias("node_kind"))


def display_names(nodes: DataFrame, naming: Naming) -> DataFrame:
    """Return ``node_id`` and the ``display_name`` used in generated text."""
    return naming.prepared(nodes).select(
        "node_id", naming.display_name().alias("display_name")
    )


def node_captions(nodes: DataFrame, naming: Naming) -> DataFrame:
    """Return ``node_id`` and the ``caption`` used in paths."""
    return naming.prepared(nodes).select("node_id", naming.caption().alias("caption"))


def describe_nodes(
    nodes: DataFrame, naming_by_graph: Mapping[int, Naming]
) -> DataFrame:
    """Return the ``caption``, ``display_name`` and cleaned ``props`` of each node in a batch of graphs.

    Graphs missing from ``naming_by_graph`` use a catalog inferred from their own nodes. An inferred catalog lists every
    label alphabetically, so a node's alphabetically first label determines its name.
    """
    graph_columns = graph_key(nodes)

    def select_description(
        df: DataFrame, caption: Column, display_name: Column
    ) -> DataFrame:
        columns = {
            "caption": caption,
            "display_name": display_name,
            "props": known_properties(),
        }
        return df.withColumns(columns).select(*graph_columns, "node_id", *columns)

    unconfigured_nodes = (
        nodes.where(~F.col(GRAPH_COLUMN).isin(list(naming_by_graph)))
        if naming_by_graph
        else nodes
    )
    catalogs = stage(
        discover_labels(unconfigured_nodes).selectExpr(
            *graph_columns, "label", "default_property"
        )
    )
    with_catalog = lookup_join(
        unconfigured_nodes.selectExpr("*", "array_min(labels) AS label"),
        catalogs,
        [*graph_columns, "label"],
        "left",
    )
    caption = F.expr(
        f"concat(get(labels, 0), ':', coalesce(props[default_property], '{UNKNOWN_NAME}'))"
    )
    return union_all(
        select_description(
            with_catalog,
            caption,
            F.expr(f"IF(label IS NULL, '{UNKNOWN_NAME}', props[default_property])"),
        ),
        *(
            select_description(
                naming.prepared(nodes.where(f"{GRAPH_COLUMN} = {graph_id}")),
                naming.caption(),
                naming.display_name(),
            )
            for graph_id, naming in naming_by_graph.items()
        ),
    )


def node_profiles(nodes: DataFrame, ids: JoinSide, naming: Naming) -> DataFrame:
    """Return the ``display_name`` and ``props`` of the nodes in ``ids``, with placeholder values removed."""
    return naming.prepared(nodes_with_ids(nodes, ids)).select(
        "node_id",
        naming.display_name().alias("display_name"),
        known_properties().alias("props"),
    )


def with_label_and_name(
    df: DataFrame, captions: JoinSide, isolate: bool = True
) -> DataFrame:
    """Add each caption's ``label`` and ``name`` with a ``lookup_join`` on ``node_id``; both are null if unmatched."""
    captioned = lookup_join(df, captions, "node_id", "left", isolate)
    return captioned.withColumns(
        {"label": caption_label("caption"), "name": caption_name("caption")}
    ).drop("caption")


def node_names(nodes: DataFrame, naming: Naming) -> DataFrame:
    """Return the non-null ``name`` and its lowercase ``name_key`` for each ``node_id`` and ``label``."""
    node_labels = naming.prepared(nodes).selectExpr("*", EXPLODE_LABELS_SQL)
    names = node_labels.withColumn("name", naming.name_under(F.col("label"))).where(
        "name IS NOT NULL"
    )
    return names.selectExpr("label", "lower(name) AS name_key", "name", "node_id")


def name_index(names: DataFrame) -> DataFrame:
    """Return, per ``label`` and ``name_key``, the ``node_count`` and the spelling that sorts first as ``actual_name``."""
    return names.groupBy("label", "name_key").agg(
        F.expr("count(*) AS node_count"), F.expr("min(name) AS actual_name")
    )


def find_duplicate_names(names: DataFrame) -> DataFrame:
    """Return the names shared by multiple nodes with the same label, ignoring case."""
    spellings = names.groupBy("label", "name_key", "name").agg(
        F.expr("count(*) AS nodes"), F.expr("min(node_id) AS node_id")
    )
    name_counts = spellings.groupBy("label", "name_key").agg(
        F.expr("sum(nodes) AS node_count"),
        F.expr("count(*) AS spelling_count"),
        F.expr("min(name) AS actual_name"),
        F.expr("min(node_id) AS first_node_id"),
    )
    return name_counts.where("node_count > 1")
